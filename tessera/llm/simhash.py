"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

Two fingerprints within `distance` differing bits agree on at least one of
2**(distance + 1) - 1 structured masks, so looking only at fingerprints that
share a masked key loses no pair.  Copies collapse to one fingerprint before any
comparison, and links come from shared midpoints, so neither a large group
of copies nor one of near copies produces pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import text_bytes, text_slices
from tessera.llm.components import connected_components
from tessera.session import materialize
from tessera.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def _shingle_hashes(text: bytes, words_per_shingle: int) -> list[int]:
    """XXH64 of every run of words, lower-cased in ASCII and joined by single spaces."""
    words = text.lower().split()  # bytes.split() breaks at space and 0x09-0x0D only
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    k = min(words_per_shingle, len(words))
    starts = [0, *(ends[: len(words) - k] + 1).tolist()]
    pieces = (joined[i:j] for i, j in zip(starts, ends[k - 1 :].tolist(), strict=True))
    return list(map(xxhash.xxh64_intdigest, pieces, repeat(HASH_SEED)))


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of counts[i] hashes, the bits set in over half of them; 0 for an empty run."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    ends = np.cumsum(counts[full])
    starts = ends - counts[full]
    # One byte per bit; eight of them add up as one 64-bit number while no byte passes 255.
    lanes = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
    blocks = [np.arange(a, b, 255) for a, b in zip(starts, ends, strict=True)]
    sums = np.add.reduceat(lanes, np.concatenate(blocks), axis=0).view(np.uint8).reshape(-1, BITS)
    firsts = np.cumsum([0, *(len(b) for b in blocks[:-1])])
    set_bits = np.add.reduceat(sums.astype(np.int64), firsts, axis=0)
    bits = (2 * set_bits > counts[full][:, None]).astype(np.uint8)
    out[full] = np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the 64-bit SimHash of every whole text (signed long).

    A bit is 1 if it is set in over half of the hashes of the word shingles,
    repeats included.  A text with fewer words than a shingle is one shingle; a
    null text or one without words has fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            hashes = [_shingle_hashes(t, shingle_words) for t in text_bytes(part)]
            counts = np.fromiter(map(len, hashes), np.int64, len(hashes))
            flat = np.fromiter((h for hs in hashes for h in hs), np.uint64, int(counts.sum()))
            marks = _majority(flat, counts).view(np.int64)
            yield pa.record_batch([part.column("doc_id"), pa.array(marks)], names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def covering_masks(distance: int) -> list[int]:
    """Bit masks of which at least one avoids any `distance` bit positions.

    Position i carries a non-zero vector of distance + 1 bits.  Mask v keeps the
    positions whose vector has an odd overlap with v.  Up to `distance` vectors
    leave a non-zero v that is orthogonal to all of them, so mask v drops them all.
    """
    width = 2 ** (distance + 1) - 1
    return [
        sum(1 << i for i in range(BITS) if ((i % width + 1) & v).bit_count() % 2)
        for v in range(1, width + 1)
    ]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def similar_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links a, b that connect all distinct fingerprints within `distance` bits.

    prints: distinct values in a column `fingerprint`.  Not every close pair is
    listed, but each is connected.  Candidates are the fingerprints that share a
    masked key with another.  Two of them are within an even `distance` exactly if
    some value lies within half of it from both; each such midpoint has a
    bounded number of fingerprints around it, which are linked to the least.
    """
    if distance < 0 or distance % 2:
        raise ValueError("distance must be even")
    keys = F.array(
        *(
            F.struct(F.lit(t).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
            for t, m in enumerate(covering_masks(distance))
        )
    )
    tables = prints.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.t", "k.key")
    shared = tables.groupBy("t", "key").agg(F.min("fingerprint").alias("lo"), F.max("fingerprint").alias("hi"))
    close = tables.join(shared.where("lo <> hi").select("t", "key"), ["t", "key"], "left_semi")
    flips = [
        _signed(sum(1 << i for i in c)) for n in range(distance // 2 + 1) for c in combinations(range(BITS), n)
    ]
    around = close.select("fingerprint").distinct().select(
        "fingerprint",
        F.explode(F.transform(F.array(*map(F.lit, flips)), lambda x: F.col("fingerprint").bitwiseXOR(x))).alias("mid"),
    )
    near = around.groupBy("mid").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    return near.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    component_id is the least doc_id reachable over links between fingerprints
    that differ in at most `distance` bits.  Equal texts, and all texts without words,
    share a fingerprint and so a component.  A null doc_id keeps its row and
    can't name a component, unless its component has no other id (then null).
    """
    marked = materialize(fingerprints(docs, shingle_words), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = similar_fingerprints(first.select("fingerprint"), distance)
    groups = connected_components(links).withColumnsRenamed({"node": "fingerprint"})
    # Labels are per distinct fingerprint, so copies add nothing here.
    named = first.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(least, "component").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents whose doc_id names their component, with all their columns.

    Rows that repeat a kept doc_id stay as they are; a document without an id can't be
    told from others and stays too.
    """
    found = near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("_copy_id")).distinct()
    return docs.join(found, docs["doc_id"] == found["_copy_id"], "left_anti")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table; the fingerprint as 16 hex digits."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
