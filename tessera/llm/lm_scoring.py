"""Cross-entropy difference of a target and a background n-gram model.

Both are interpolated bigram models over one vocabulary, with the same smoothing, and the larger
corpus counts as if it had the size of the smaller one.  A document's score is its loss per
token under the target model less that under the background model: the lower, the
more it reads like the target.

Every word and pair of words counts, however rare.  Documents are dealt with in chunks: a chunk
sends the counts of its n-grams to where equal ones meet, gets their totals back, and
is scored with those, so no task needs more of the model than its own texts do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import text_bytes, text_slices, word_hashes
from tessera.session import materialize
from tessera.sources.tables import read_table

BIGRAM_WEIGHT = 0.6
ADDED_COUNT = 0.5
ID_BLOCK = 2048
#: Text of a chunk, and text whose n-grams meet in one part: a task holds a few numbers for each word of one of them.
CHUNK_BYTES = 1 << 22
PART_BYTES = 1 << 23
_PAIR = np.uint64(0x9FB21C651E98DF25)
_ONE = np.uint64(1)
KEY_BITS = 56
SIZES = ("n_words", "n_target", "n_background")


def _ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words (even) and of all neighbours in a text (odd), each pair's second word, and words per text."""
    codes, counts = word_hashes(texts)
    cut = np.uint64(64 - KEY_BITS)
    words = codes >> cut & ~_ONE
    text = np.repeat(np.arange(len(counts)), counts)
    second = np.flatnonzero(text[1:] == text[:-1]) + 1
    return words, (codes[second - 1] * _PAIR + codes[second]) >> cut | _ONE, second, counts


def _pack(rows: np.ndarray) -> bytes:
    """Rows of whole numbers, compressed in planes of bytes as most numbers are small."""
    planes = np.ascontiguousarray(rows).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes, rows: int) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<u8").reshape(rows, -1)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their counts (a row each for target and background)."""
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.stack([np.bincount(at, np.concatenate([n[i] for n in counts]), len(found)) for i in (0, 1)])


def _counts(chunks: DataFrame, parts: int) -> DataFrame:
    """The n-gram counts of every chunk: its sorted keys of each of `parts` equal ranges, with target and background."""

    def run(rows: pa.Table) -> pa.Table:
        held = []
        for batch in text_slices(rows.to_batches(), "data"):
            words, pairs, second, counts = _ngrams(text_bytes(batch, "data"))
            in_target = np.repeat(batch.column("is_target").to_numpy(zero_copy_only=False), counts)
            in_target = np.concatenate([in_target, in_target[second]])
            held.append(_summed([words, pairs], [np.stack([x, ~x]) for x in np.split(in_target, [len(words)])]))
        keys, n = _summed(*zip(*held, strict=True))
        edges = np.searchsorted((keys >> np.uint64(KEY_BITS - 32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64))
        used = np.flatnonzero(np.diff(edges)).tolist()
        own = [slice(edges[i], edges[i + 1]) for i in used]
        data = [_pack(np.stack([np.diff(keys[x], prepend=np.uint64(0)), *n[:, x].astype(np.uint64)])) for x in own]
        chunk = rows.column("chunk")[0].as_py()
        return pa.table([pa.array([chunk] * len(used), pa.int64()), pa.array(used, pa.int32()), pa.array(data, pa.binary())], names=["chunk", "part", "data"])

    return chunks.groupBy("chunk").applyInArrow(run, "chunk bigint, part int, data binary")


def _totals(counts: DataFrame, parts: int) -> DataFrame:
    """For the keys that each chunk sent to each part, in their order, the counts in the whole corpus.

    n_words, n_target and n_background of all rows add up to the numbers of distinct words and of
    words in either corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = [r for batch in batches for r in batch.to_pylist()]
        if not sent:
            return
        unpacked = [_unpack(r["data"], 3) for r in sent]
        keys = [np.cumsum(x[0]) for x in unpacked]
        found, total = _summed(keys, [x[1:] for x in unpacked])
        words = found & _ONE == 0
        sizes = dict(zip(SIZES, [int(words.sum()), *total[:, words].sum(axis=1).astype(int).tolist()], strict=True))
        for r, own in zip(sent, keys, strict=True):
            data = _pack(total[:, np.searchsorted(found, own)])
            yield pa.RecordBatch.from_pylist([{"chunk": r["chunk"], "part": r["part"], **sizes, "data": data}], schema)
            sizes = dict.fromkeys(SIZES, 0)

    schema = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), *((c, pa.int64()) for c in SIZES), ("data", pa.binary())])
    figures = ", ".join(f"{c} bigint" for c in SIZES)
    return counts.repartitionById(parts, F.col("part")).mapInArrow(run, f"chunk bigint, part int, {figures}, data binary")


def _own_counts(text: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How often each key occurs in its text."""
    order = np.lexsort((keys, text))
    new = np.ones(len(keys), bool)
    new[1:] = (keys[order][1:] != keys[order][:-1]) | (text[order][1:] != text[order][:-1])
    run = np.cumsum(new) - 1
    out = np.zeros(len(keys))
    out[order] = np.bincount(run)[run] if len(keys) else 0
    return out


def score(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Losses of every whole text under a model of the target documents and one of all others.

    target_ids: doc_id (a whole number) of the target documents.  All documents are counted, and each is scored without
    its own counts, so a target document has no advantage.  Returns doc_id, is_target,
    n_tokens, target_loss, background_loss (nats per token) and score, their
    difference.  A text without words, or null, has no losses; with an empty target or
    background, words are equally likely there.
    """
    # Ids of one block make one small row.  Texts needn't be shuffled to meet them until the ids
    # of the target, at about two bytes each, are too many for Spark to broadcast.
    block, place = (F.expr(f"floor(doc_id / {ID_BLOCK})"), F.expr(f"smallint(pmod(doc_id, {ID_BLOCK}))"))
    chosen = target_ids.where("doc_id is not null").groupBy(block.alias("_block")).agg(F.collect_set(place).alias("_ids"))
    chosen = materialize(chosen, "target")
    marked = docs.select("doc_id", "text").join(chosen, block == F.col("_block"), "left")
    is_target = F.coalesce(F.array_contains("_ids", place), F.lit(False))

    # A document's chunk follows from its content, so that it is the same in both passes.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // CHUNK_BYTES + 1))
    chunks = marked.select(chunk.alias("chunk"), "doc_id", is_target.alias("is_target"), F.col("text").cast("binary").alias("data"))
    parts = size // PART_BYTES + 1
    totals = materialize(_totals(_counts(chunks, parts), parts), "ngrams")
    n_words, *sizes = (n or 0 for n in totals.agg(*map(F.sum, SIZES)).first())
    sizes = np.array(sizes, float)
    scale = sizes.min() / np.maximum(sizes, 1) if sizes.min() else np.ones(2)

    def run(rows: pa.Table) -> pa.Table:
        is_text = rows.column("part").is_null()
        counted = rows.filter(rows.column("part").is_valid()).select(["part", "data"]).sort_by("part")
        total = np.concatenate([_unpack(d, 2) for d in counted.column("data").to_pylist()] or [np.zeros((2, 0))], axis=1)
        slices = list(text_slices(rows.filter(is_text).to_batches(), "data"))
        ngrams = [_ngrams(text_bytes(part, "data")) for part in slices]
        keys = np.unique(np.concatenate([k for words, pairs, _, _ in ngrams for k in (words, pairs)]))
        out = []
        for part, (words, pairs, second, counts) in zip(slices, ngrams, strict=True):
            text = np.repeat(np.arange(len(counts)), counts)
            in_target = part.column("is_target").to_numpy(zero_copy_only=False)
            word_at, pair_at = np.searchsorted(keys, words), np.searchsorted(keys, pairs)
            own_word, own_pair = _own_counts(text, word_at), _own_counts(text[second], pair_at)
            losses = []
            for i, own in ((0, in_target), (1, ~in_target)):
                c_word = (total[i][word_at] - own_word * own[text]) * scale[i]
                size = (sizes[i] - counts[text] * own[text]) * scale[i]
                p = (c_word + ADDED_COUNT) / (size + ADDED_COUNT * n_words)
                c_pair = (total[i][pair_at] - own_pair * own[text[second]]) * scale[i]
                before = c_word[second - 1]
                seen = np.minimum(c_pair / np.maximum(before, 1e-9), 1) * (before > 0)
                weight = BIGRAM_WEIGHT * (before > 0)
                p[second] = weight * seen + (1 - weight) * p[second]
                losses.append(np.bincount(text, -np.log(p), len(counts)) / np.maximum(counts, 1))
            empty = counts == 0
            figures = [pa.array(x, mask=empty) for x in (*losses, losses[0] - losses[1])]
            columns = [part.column("doc_id"), part.column("is_target"), pa.array(counts, pa.int64()), *figures]
            out.append(pa.record_batch(columns, names=["doc_id", "is_target", "n_tokens", "target_loss", "background_loss", "score"]))
        return pa.Table.from_batches(out)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return chunks.unionByName(totals.select("chunk", "part", "data"), allowMissingColumns=True).groupBy("chunk").applyInArrow(
        run,
        f"doc_id {kind}, is_target boolean, n_tokens bigint, target_loss double, background_loss double, score double",
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score the documents table against those that are labelled good and not toxic."""
    good = read_table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return score(read_table(spark, folder, "documents"), good.select("doc_id"))
