"""Contiguous shards of nearly equal bytes, from global prefix sums of document sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import materialize
from tessera.sources.tables import read_table

SHARDS = 40
ROW_OVERHEAD = 16


def balanced_shards(docs: DataFrame, shards: int = SHARDS, row_overhead: int = ROW_OVERHEAD) -> DataFrame:
    """Put documents, in doc_id order, into `shards` runs of nearly equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus row_overhead; a null text has
    none), text_crc32, shard (0 to shards - 1) and slot (position in the shard, without
    gaps).  A document belongs to the shard in which its middle byte falls, so a shard
    misses its target by at most half a document at either end.  Null ids come first;
    rows with equal ids are ordered by size and checksum.  An empty table gives no rows.

    Only ids, sizes and checksums are sorted, never texts.  They are range-partitioned, and a
    prefix sum is the total of the partitions before plus the running sum within one.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + row_overhead).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    order = ["doc_id", "size", "text_crc32"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = sized.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    # Range bounds are sampled: they are settled by writing the rows once.
    rows = materialize(
        ranged.withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "sizes"
    )
    totals = rows.groupBy("part").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"), F.min("row").alias("first_row")
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = totals.select(
        "part",
        (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first_row")).alias("row_shift"),
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    running = F.sum("size").over(Window.partitionBy("part").orderBy("row"))
    placed = (
        rows.withColumn("running", running)
        .join(F.broadcast(starts), "part")  # one row per partition
        .withColumn("index", F.col("row") + F.col("row_shift"))
        .withColumn("shard", F.expr(f"int(({shards} * (2 * (bytes_before + running) - size)) div (2 * all_bytes))"))
    )
    firsts = placed.groupBy("shard").agg(F.min("index").alias("first_index"))
    return placed.join(F.broadcast(firsts), "shard").select(  # one row per shard
        "doc_id", "size", "text_crc32", "shard", (F.col("index") - F.col("first_index")).alias("slot")
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of the documents table, balanced by bytes."""
    placed = balanced_shards(read_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
