"""Language identification with one Bloom filter per language, stored as bit slices.

Slot i of the filter table is a bit mask: bit l says that language l's filter has bit i
set.  Combining the slots of an n-gram with AND gives every language that contains
it in one look-up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.batches import text_slices
from tessera.session import materialize
from tessera.sources.tables import read_table

GRAM_BYTES = 5
# Labelled documents per language that the filters learn from; every n-gram of theirs counts.
LEARNED_DOCUMENTS = 5_000
PROBES = 3
SLOTS_PER_GRAM = 16
MIN_SCORE = 0.2
UNDETERMINED = "und"
_FLUSH_GRAMS = 1 << 20
_LETTERS_ONLY = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of lower-cased letters with single spaces at word ends, and how many each text has."""
    plain = [b" ".join([b"", *(t or "").lower().encode().translate(_LETTERS_ONLY).split(), b""]) for t in texts]
    joined = np.frombuffer(b"".join(plain) + bytes(8), np.uint8)
    packed = np.zeros(len(joined) - 8, np.uint64)
    for i in range(GRAM_BYTES):
        packed |= joined[i : i + len(packed)].astype(np.uint64) << np.uint64(8 * i)
    lengths = np.fromiter(map(len, plain), np.int64, len(plain))
    counts = np.maximum(lengths - GRAM_BYTES + 1, 0)
    starts = np.cumsum(lengths) - lengths
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return packed[np.repeat(starts, counts) + within], counts


def _probes(grams: np.ndarray, slots: int) -> list[np.ndarray]:
    """The slots of each n-gram; slots is a power of two."""
    x = grams * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    step, mask = (x >> np.uint64(32)) | np.uint64(1), np.uint64(slots - 1)
    return [(x + np.uint64(i) * step) & mask for i in range(PROBES)]


@dataclass(frozen=True)
class LanguageFilters:
    """languages by falling frequency; masks[slot] has one bit for each of them."""

    languages: list[str]
    masks: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """How likely a filter claims an n-gram that it was never given."""
        bits = np.unpackbits(self.masks, axis=1, bitorder="little")[:, : len(self.languages)]
        return bits.mean(axis=0) ** PROBES

    def shares(self, texts: list[str | None], rates: np.ndarray) -> np.ndarray:
        """For each text and language, the share of n-grams it contains, less false positives."""
        grams, counts = _grams(texts)
        hits = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(counts)
        if len(full):
            first, *rest = _probes(grams, len(self.masks))
            found = self.masks[first]
            for probe in rest:
                found &= self.masks[probe]
            ends = np.cumsum(counts[full])
            for i in range(len(self.languages)):
                bit = (found[:, i // 8] >> (i % 8)) & 1
                hits[full, i] = np.add.reduceat(bit, ends - counts[full], dtype=np.int64)
        raw = hits / np.maximum(counts, 1)[:, None]
        return np.clip((raw - rates) / np.maximum(1 - rates, 1e-9), 0, 1)


def learn_filters(docs: DataFrame, max_documents: int = LEARNED_DOCUMENTS) -> LanguageFilters:
    """Filters of all n-grams of a language's labelled documents.

    docs: text and lang; rows where either is null teach nothing.  Of a language with more than
    max_documents different texts, those with the smallest hashes are taken, whole.  This bounds the filters.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)

        def merged(lang: str) -> tuple[np.ndarray, np.ndarray]:
            grams, at = np.unique(np.concatenate([g for g, _ in held[lang]]), return_inverse=True)
            return grams, np.bincount(at, np.concatenate([n for _, n in held[lang]])).astype(np.int64)

        def rows(lang: str) -> pa.RecordBatch:
            grams, n = merged(lang)
            return pa.record_batch(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)],
                names=["lang", "gram", "n"],
            )

        for part in text_slices(batches):
            by_lang = defaultdict(list)
            for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist(), strict=True):
                by_lang[lang].append(text)
            for lang, texts in by_lang.items():
                held[lang].append(np.unique(_grams(texts)[0], return_counts=True))
                if sum(len(g) for g, _ in held[lang]) > _FLUSH_GRAMS:
                    held[lang] = [merged(lang)]
                    if len(held[lang][0][0]) > _FLUSH_GRAMS // 2:
                        yield rows(lang)
                        del held[lang]
        for lang in held:
            yield rows(lang)

    known = docs.select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    hashed = known.withColumn("hash", F.xxhash64("text"))
    # The window keeps max_documents hashes per language and task before it shuffles; texts stay where they are.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = hashed.select("lang", "hash").distinct().withColumn("place", place).where(F.col("place") <= max_documents)
    limits = chosen.groupBy("lang").agg(F.max("hash").alias("last"))  # a row per language
    known = hashed.join(F.broadcast(limits), "lang").where(F.col("hash") <= F.col("last")).select("text", "lang")
    counts = known.mapInArrow(run, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = materialize(counts, "language-grams")
    found = counts.toPandas()  # the n-grams of at most max_documents texts per language
    sizes = found.groupby("lang").agg(total=("n", "sum"), grams=("gram", "size")).reset_index()
    sizes = sizes.sort_values(["total", "lang"], ascending=[False, True])
    slots = 1 << int(SLOTS_PER_GRAM * max(sizes["grams"], default=1)).bit_length()
    masks = np.zeros((slots, -(-max(len(sizes), 1) // 8)), np.uint8)
    for i, lang in enumerate(sizes["lang"]):
        grams = found.loc[found["lang"] == lang, "gram"].to_numpy(np.int64).view(np.uint64)
        for probe in _probes(grams, slots):
            masks[probe, i // 8] |= np.uint8(1 << i % 8)
    return LanguageFilters(list(sizes["lang"]), masks)


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """doc_id, lang_pred and score of every whole text.

    score is the share of the text's n-grams in the predicted language's filter, corrected
    for false positives.  The most frequent language wins ties, and so names a text too
    short for an n-gram, with score 0.  A null text, one without a letter, and any text when
    no language was learned are `und` with score 0.  A repeated row is predicted each time; an empty
    table gives no rows.  Other columns are ignored.
    """
    # Bounded by the number of documents learned from.
    shared = docs.sparkSession.sparkContext.broadcast((filters.languages, filters.masks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = LanguageFilters(*shared.value)
        rates = own.false_positive_rates()
        for part in text_slices(batches):
            texts = part.column("text").to_pylist()
            lettered = np.array([bool(own.languages) and any(c.isalpha() for c in t or "") for t in texts])
            names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            if lettered.any():
                shares = own.shares(texts, rates)
                best = shares.argmax(axis=1)
                names[lettered] = np.array(own.languages, object)[best[lettered]]
                scores[lettered] = shares.max(axis=1)[lettered]
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                names=["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """True for the third of documents that the filters never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def keep_identified(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents in a language that was learned from the labelled ones, with all their columns."""
    found = identify(docs, learn_filters(docs.where(~held_out())))
    unknown = found.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_score))
    rejected = unknown.select(F.col("doc_id").alias("_rejected_id")).distinct()
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["_rejected_id"]), "left_anti")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs, learn_filters(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
