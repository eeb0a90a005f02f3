"""Document fingerprints: the smallest shingle hashes of a text.

A sketch is a sorted array of the `SKETCH_SIZE` smallest hashes of a text's shingles.  Sketches of
parts merge into the sketch of the whole, and two of them tell how much their texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.layout import region_of
from tessera.sources.tables import read_table

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
HASH_RANGE = float(1 << 63)


# -- sketches --------------------------------------------------------------------
def with_sketch(rows: DataFrame, text: str, name: str, size: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> DataFrame:
    """Add column `name`, the sketch of column `text`.

    Words are what white space (space and 0x09-0x0D) separates.  A text of fewer words than a
    shingle has one shingle of all of them; a text without words, or null, has an empty sketch.
    """
    spaced = F.translate(F.coalesce(F.col(text), F.lit("")), "\t\n\x0b\x0c\r", " " * 5)
    tokens = F.array_remove(F.split(spaced, " "), "")
    # The words are hashed once: every shingle reads its hashes from the column.
    rows = rows.withColumn("_words", F.transform(tokens, lambda w: F.xxhash64(w)))
    own = F.col("_words")
    shingles = F.transform(own, lambda h, i: F.xxhash64(h, *[F.get(own, i + j) for j in range(1, words)]))
    whole = F.slice(shingles, F.lit(1), F.greatest(F.size(own) - (words - 1), F.least(F.size(own), F.lit(1))))
    positive = F.transform(whole, lambda h: F.shiftrightunsigned(h, 1))
    return rows.withColumn(name, F.slice(F.sort_array(F.array_distinct(positive)), 1, size)).drop("_words")


def merge(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The share of both texts' shingles that they have in common, 0 to 1; 1 for two empty texts."""
    together = merge(a, b, size)
    shared = F.size(F.array_intersect(together, F.array_intersect(a, b)))
    return F.when(F.size(together) == 0, F.lit(1.0)).otherwise(shared / F.size(together))


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """About how many different shingles a text has; exact below `size`."""
    estimate = F.lit((size - 1) * HASH_RANGE) / F.element_at(a, -1)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(estimate)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """About which share of a's shingles b has too, 0 to 1; 1 for an empty a."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    share = F.least(F.lit(1.0), shared / distinct_shingles(a, size))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(share)


def as_text(sketch: Column) -> Column:
    """A sketch as 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


# -- neighbours --------------------------------------------------------------------
def with_next(docs: DataFrame, columns: list[str], add=lambda rows: rows) -> DataFrame:
    """Add `next_<column>` for each of `columns`: its value in the next document by doc_id.

    The last document is followed by the first.  Documents without an id come last; equal ids are
    ordered by text.  `add` may compute some of the columns where the documents have been dealt.

    Documents go into ranges of ids, each with a copy of the first document of the range after it,
    so texts are shuffled once and no range needs another.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 20 * ranges)).first()[0]
    cuts = sorted(set(cuts or []))
    place = F.when(F.col("doc_id").isNull(), F.lit(len(cuts))).otherwise(region_of(F.col("doc_id"), cuts) if cuts else F.lit(0))
    firsts = docs.groupBy(place.alias("range")).agg(F.min("doc_id").alias("first_id"))
    in_order, every = Window.orderBy("range"), Window.partitionBy()  # one row per range
    before = F.coalesce(F.lag("range").over(in_order), F.max("range").over(every))
    firsts = firsts.select("first_id", before.alias("range_before"))
    dealt = docs.withColumn("range", place).join(F.broadcast(firsts), F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
    own = F.struct(F.col("range").alias("range"), F.lit(False).alias("guest"))
    guest = F.when(F.col("range_before").isNotNull(), F.struct(F.col("range_before").alias("range"), F.lit(True).alias("guest")))
    dealt = dealt.withColumn("_at", F.explode(F.array_compact(F.array(own, guest)))).drop("range", "first_id", "range_before")
    dealt = add(dealt.repartitionById(len(cuts) + 1, F.col("_at.range")).withColumn("_range", F.col("_at.range")))
    line = Window.partitionBy("_range").orderBy("_at.guest", F.col("doc_id").asc_nulls_last(), "text")
    following = dealt.select("*", *[F.lead(c).over(line).alias(f"next_{c}") for c in columns])
    return following.where(~F.col("_at.guest")).drop("_at", "_range")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the same text with its last quarter replaced by the start of the
    next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next:
    the resemblance to the edited text and to the next document.  A null text counts as empty, a
    repeated row as a document of its own; an empty table gives no rows.  Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts, ["text", "sketch"], add=lambda dealt: with_sketch(dealt, "text", "sketch"))
    n = F.length("text")
    moved = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - moved), F.substring("next_text", F.lit(1), moved))
    rows = rows.select("doc_id", n.cast("bigint").alias("n_chars"), edited.alias("edited"), "sketch", "next_sketch")
    rows = with_sketch(rows, "edited", "edited_sketch")
    sketch = F.col("sketch")
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(sketch).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(sketch, F.col("edited_sketch")).alias("near_edited"),
        resemblance(sketch, F.col("next_sketch")).alias("near_next"),
    )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the documents table."""
    return compare_with_edits(read_table(spark, folder, "documents"))
