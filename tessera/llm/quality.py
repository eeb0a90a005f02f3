"""Quality rules whose limits follow each language and source.

Mergeable quantile sketches of simple text measures give every language and source
its own upper limits; documents beyond them are rejected by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import WHITE_SPACE, text_bytes, text_slices, word_hashes
from tessera.session import materialize
from tessera.sources.tables import read_table

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))
SKETCH_SIZE = 200
MIN_GROUP = 100
#: A measure's limit lies this many times its spread above its median, and at least the given share
#: of words, characters or lines above it.  The spread is the way from the median to the upper
#: quartile, which a quarter of junk can't move; for normal values the limit is 5 deviations up.
SPREAD = 7.6
LEAST_MARGIN = {"symbol_share": 0.05, "doubled_share": 0.15, "dup_line_share": 0.5}
_WEIGHTS = np.random.default_rng(8).integers(0, 1 << 63, REPEAT_WINDOW, np.uint64) * np.uint64(2) + np.uint64(1)


def _repeated_words(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text, its words in windows of REPEAT_WINDOW words that it holds twice or more."""
    total = len(codes)
    text = np.repeat(np.arange(len(counts)), counts)
    starts = np.flatnonzero(text[: max(0, total - REPEAT_WINDOW + 1)] == text[REPEAT_WINDOW - 1 :])
    windows = text[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for i, weight in enumerate(_WEIGHTS):
        windows += codes[starts + i] * weight
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(total + 1, np.int64)
    edges[starts[twice]] += 1
    edges[starts[twice] + REPEAT_WINDOW] -= 1
    return np.bincount(text[np.cumsum(edges[:-1]) > 0], minlength=len(counts))


def measure(docs: DataFrame) -> DataFrame:
    """Counts of every whole text; a null text has none.

    Returns doc_id, lang, source, n_words, word_chars (code points in words), n_symbols, n_lines (with
    a word), n_dup_lines (of these, equal to an earlier one), n_repeat_words (in windows
    of 8 words that the text holds twice or more) and n_doubled (words equal to the one before).
    """
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_doubled"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = text_bytes(part)
            codes, counts = word_hashes(texts, fold_case=False)
            text = np.repeat(np.arange(len(texts)), counts)
            doubled = (codes[1:] == codes[:-1]) & (text[1:] == text[:-1])
            lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
            columns = [
                counts,
                [len(t.translate(None, WHITE_SPACE + _CONTINUATION)) for t in texts],
                [len(t) - len(t.translate(None, SYMBOLS)) for t in texts],
                list(map(len, lines)),
                [len(x) - len(set(x)) for x in lines],
                _repeated_words(codes, counts),
                np.bincount(text[1:][doubled], minlength=len(texts)),
            ]
            same = part.select(["doc_id", "lang", "source"]).columns
            yield pa.record_batch([*same, *(pa.array(c, pa.int64()) for c in columns)], names=["doc_id", "lang", "source", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")))
    return rows.mapInArrow(run, f"doc_id {kind}, lang string, source string, " + ", ".join(f"{n} bigint" for n in names))


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """Upper limits of each measure for every lang and source, from mergeable quantile sketches.

    A source with under MIN_GROUP documents in a language takes the limits of the whole
    language, and a small language those of all documents.  A spread counts only as far as the lower
    half of the group, or the language and all documents, spread as well: more junk than a
    quarter doesn't widen the limit of its own source.  The wider sketches are merged from the
    narrower ones, so the documents are read once.
    """
    names = list(LEAST_MARGIN)
    sketch = [F.kll_sketch_agg_double(c, SKETCH_SIZE).alias(c) for c in names]
    merge = [F.kll_merge_agg_double(c).alias(c) for c in names]
    own = measured.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *sketch)
    by_lang = own.groupBy("lang").agg(F.sum("n").alias("n"), *merge)
    whole = by_lang.agg(F.sum("n").alias("n"), *merge)

    def quartiles(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        def at(c: str, q: float):
            return F.kll_sketch_get_quantile_double(c, F.lit(q))

        return df.select(
            *keys,
            F.col("n").alias(f"{prefix}_n"),
            *(
                F.struct(
                    at(c, 0.5).alias("middle"), (at(c, 0.75) - at(c, 0.5)).alias("up"), (at(c, 0.5) - at(c, 0.25)).alias("down")
                ).alias(f"{prefix}_{c}")
                for c in names
            ),
        )

    joined = quartiles(own, ["lang", "source"], "own").join(quartiles(by_lang, ["lang"], "lang"), "lang")
    joined = joined.join(F.broadcast(quartiles(whole, [], "all")))  # one row

    def limit(c: str, prefix: str):
        x, wider = F.col(f"{prefix}_{c}"), F.least(f"lang_{c}.up", f"all_{c}.up")
        return x["middle"] + F.greatest(F.lit(LEAST_MARGIN[c]), SPREAD * F.least(x["up"], F.greatest(x["down"], wider)))

    return joined.select(
        "lang",
        "source",
        *(
            F.when(F.col("own_n") >= MIN_GROUP, limit(c, "own"))
            .when(F.col("lang_n") >= MIN_GROUP, limit(c, "lang"))
            .otherwise(limit(c, "all"))
            .alias(f"max_{c}")
            for c in names
        ),
    )


def judge(docs: DataFrame) -> DataFrame:
    """The counts of measure() with base_failed and kept for every document.

    base_failed: under 20 words, or over 30% of them in repeated windows.  The others are kept if
    no measure passes the limit of their lang and source.  Limits come from documents that
    passed the base rules; nulls in lang or source form a group of their own.
    """
    measured = materialize(measure(docs), "measures").withColumns(
        {
            "base_failed": F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"),
            "symbol_share": F.expr("n_symbols / greatest(word_chars, 1)"),
            "doubled_share": F.expr("n_doubled / greatest(n_words, 1)"),
            "dup_line_share": F.expr("n_dup_lines / greatest(n_lines, 1)"),
        }
    )
    limits = adaptive_limits(measured.where("not base_failed"))
    within = " and ".join(f"{c} <= max_{c}" for c in LEAST_MARGIN)
    # A group without limits has no document that passed the base rules.
    judged = measured.join(limits, ["lang", "source"], "left")
    return judged.withColumn("kept", F.expr(f"not base_failed and {within}"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and the verdict of the quality rules for the documents table."""
    judged = judge(read_table(spark, folder, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", F.coalesce("kept", F.lit(False)).alias("kept"))
