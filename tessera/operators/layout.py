"""Range layout of day tables: region sizing, split keys, region assignment, bulk-load order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import with_position, with_running_total
from tessera.session import materialize

# Region sizing: 128-byte rows, 256 MiB regions.
ROW_BYTES = 128
REGION_BYTES = 256 * 1024 * 1024
# Files per region per family: default 1, at most 32.
MAX_FILES_PER_REGION = 32


def region_count(line_count: Column, row_bytes: int = ROW_BYTES, region_bytes: int = REGION_BYTES) -> Column:
    """max(1, floor(rows * row_bytes / region_bytes)) as INT."""
    return F.greatest(F.lit(1), F.floor(line_count * F.lit(row_bytes) / F.lit(region_bytes))).cast("int")


def exact_split_keys(keys: DataFrame, regions: DataFrame) -> DataFrame:
    """Exact split keys per day.

    keys: (day, key), already distinct.  regions: (day, regions, distinct_keys).
    Keys are ranked from 0 by UTF-8 bytes without pulling a day into one task;
    a key's bucket is floor(rank * regions / m) and each bucket but the first
    contributes its smallest key.  Returns (day, split_keys ARRAY ascending).
    """
    ranked = with_position(keys, ["day"], [F.col("key").asc()], name="_rank1")
    b = ranked.join(regions.select("day", "regions", "distinct_keys"), "day").withColumn(
        "_bucket", F.floor((F.col("_rank1") - 1) * F.col("regions") / F.col("distinct_keys"))
    )
    firsts = b.where(F.col("_bucket") > 0).groupBy("day", "_bucket").agg(F.min("key").alias("key"))
    # One row per region boundary: bounded by data size / region size.
    return firsts.groupBy("day").agg(F.array_sort(F.collect_list("key")).alias("split_keys"))


# Bytes a cell takes besides its texts: the version.
CELL_OVERHEAD = 8


def cell_bytes() -> Column:
    """Size of a cell: the UTF-8 bytes of its key, column and value, plus its version."""
    texts = [F.octet_length(F.col(c)) for c in ("row_key", "family", "qualifier", "value")]
    return sum(texts[1:], texts[0]).cast("bigint") + CELL_OVERHEAD


def weighted_split_keys(keys: DataFrame, regions: int) -> DataFrame:
    """Split keys per day that cut it into at most `regions` regions of about equal bytes.

    keys: (day, key, bytes), one row per key.  A key belongs to the share in which the bytes of all
    smaller keys end, so a region exceeds its share by less than its last key's bytes.  A key
    that fills several shares leaves them to one region.  Returns (day, split_keys ARRAY ascending).
    """
    summed = with_running_total(keys, ["day"], ["key"], "bytes", "_before")
    totals = keys.groupBy("day").agg(F.sum("bytes").alias("_all"))
    # totals has one row per day.
    shares = summed.join(F.broadcast(totals), "day").withColumn("_share", F.expr(f"(_before * {regions}) div _all"))
    firsts = shares.groupBy("day", "_share").agg(F.min("key").alias("key"))
    # One row per region.
    return firsts.groupBy("day").agg(F.array_sort(F.collect_list("key")).alias("_k")).select(
        "day", F.slice("_k", F.lit(2), F.size("_k")).alias("split_keys")
    )


def sampled_split_keys(keys: DataFrame, n: int, per_region: int = 200, seed: int = 17) -> DataFrame:
    """Approximate split keys per day from a sample of its keys, as a range sort does.

    keys: (day, key) distinct.  Each day keeps about `per_region` sampled keys
    per region (all keys of a small day); the sample is ranked exactly and cut
    into n equal buckets, each bucket but the first giving its smallest key.
    Only the sample is sorted, so the cost is independent of the day's size.
    Returns (day, split_pos INT from 1, split_key).
    """
    from pyspark.sql import Window

    counts = keys.groupBy("day").agg(F.count(F.lit(1)).alias("_m"))
    frac = F.least(F.lit(1.0), F.lit(float(per_region * n)) / F.col("_m"))
    # counts has one row per day.  The sample is random, so it is written once: ranks
    # and sizes must see the same rows.
    sample = materialize(
        keys.join(F.broadcast(counts), "day").where(F.rand(seed) < frac).select("day", "key"), "key_sample"
    )
    ranked = with_position(sample, ["day"], [F.col("key").asc()], name="_rank1")
    sizes = sample.groupBy("day").agg(F.count(F.lit(1)).alias("_s"))
    b = ranked.join(sizes, "day").withColumn("_bucket", F.floor((F.col("_rank1") - 1) * F.lit(n) / F.col("_s")))
    firsts = b.where(F.col("_bucket") > 0).groupBy("day", "_bucket").agg(F.min("key").alias("split_key"))
    w = Window.partitionBy("day").orderBy("split_key")
    return firsts.select("day", F.row_number().over(w).cast("int").alias("split_pos"), "split_key")


# Split lists longer than this are searched in two levels.
LINEAR_SPLITS = 64
# Splits per block of the two-level search.
SPLIT_BLOCK = 128


def _count_le(arr: Column, key: Column) -> Column:
    """How many elements of arr are <= key, without building an array per row."""
    return F.aggregate(arr, F.lit(0), lambda acc, s: acc + F.when(s <= key, 1).otherwise(0))


def split_blocks(splits: Column, block: int = SPLIT_BLOCK) -> Column:
    """The first split of every block of `block` splits, for a two-level region search.
    Computed once per day table, not per row."""
    n_blocks = F.floor((F.size(splits) + block - 1) / block).cast("int")
    return F.transform(
        F.sequence(F.lit(0), n_blocks - 1), lambda i: F.get(splits, i * block)
    ).alias("_blocks")


def region_of(key: Column, splits: Sequence[str] | Column, blocks: Column | None = None, block: int = SPLIT_BLOCK) -> Column:
    """Number of split keys <= key (UTF-8 bytes): a key equal to a split goes up.

    With `blocks` (see split_blocks) the sorted splits are searched in two
    levels, first the block, then within it: O(blocks + block) comparisons
    per key instead of one per split, for days with many regions.
    """
    if isinstance(splits, (list, tuple)):
        arr = F.array(*[F.lit(s) for s in splits])
        if len(splits) <= LINEAR_SPLITS:
            return _count_le(arr, key).cast("int")
        return region_of(key, arr, split_blocks(arr, block), block)
    if blocks is None:
        return _count_le(splits, key).cast("int")
    j = _count_le(blocks, key)
    inner = _count_le(F.slice(splits, F.greatest((j - 1) * block + 1, F.lit(1)), F.lit(block)), key)
    return F.when(j == 0, F.lit(0)).otherwise((j - 1) * block + inner).cast("int")


def salt_of(key: Column, files: int) -> Column:
    """Content hash salt: first 8 hex digits of md5(key) as unsigned, modulo files."""
    if not 1 <= files <= MAX_FILES_PER_REGION:
        raise ValueError(f"files per region must be 1 to {MAX_FILES_PER_REGION}, got {files}")
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(files)).cast("int")


def file_number(key: Column, splits: Sequence[str] | Column, files: int, blocks: Column | None = None) -> Column:
    """region * files + salt: spreads one region over several files."""
    return (region_of(key, splits, blocks) * F.lit(files) + salt_of(key, files)).cast("int")


def partition_for_load(cells: DataFrame, layout: DataFrame, files_per_region: int = 1) -> DataFrame:
    """Route cells (day, row_key, family, ...) as route_to_files does, and sort them by row key,
    qualifier and ts descending within the task."""
    # day leads so the partitioned writer's own ordering requirement is met and it
    # does not re-sort the files.
    routed = route_to_files(cells, layout, files_per_region)
    return routed.sortWithinPartitions("day", "family", "row_key", "qualifier", F.col("ts").desc()).drop("_task")


def route_to_files(rows: DataFrame, layout: DataFrame, files_per_region: int = 1) -> DataFrame:
    """Route rows (day, row_key, family, ...) to one task per (day, region, file, family).  Adds its number, _task.

    Tasks follow days and regions in order.  Spark knows that a _task is in one place, so grouping
    by _task and other columns moves no rows.

    layout: (day, split_keys, families).  Each (day, file, family) triple gets a
    dense task id so repartitionById places exactly one sorted file set per
    family and region in each task; days differ in region and family counts,
    so ids are offsets into a cumulative file count.  Rows of a family the
    day does not declare are not routed.
    """
    from pyspark.sql import Window

    lay = layout.select(
        "day",
        "split_keys",
        split_blocks(F.col("split_keys")),
        "families",
        ((F.size("split_keys") + 1) * F.lit(files_per_region) * F.size("families")).alias("_files"),
    )
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # layout has one row per day: a global window over it is small.
    lay = lay.withColumn("_base", F.coalesce(F.sum("_files").over(w), F.lit(0)))
    total = lay.agg(F.sum("_files")).first()[0] or 1
    fam_index = F.array_position(F.col("families"), F.col("family")) - 1
    # lay has one row per day with its split keys (regions - 1 of them).
    routed = (
        rows.join(F.broadcast(lay), "day")
        .where(fam_index >= 0)
        .withColumn(
            "_task",
            (
                F.col("_base")
                + file_number(F.col("row_key"), F.col("split_keys"), files_per_region, F.col("_blocks"))
                * F.size("families")
                + fam_index
            ).cast("int"),
        )
    )
    routed = routed.drop("split_keys", "_blocks", "families", "_files", "_base")
    return routed.repartitionById(int(total), F.col("_task"))
