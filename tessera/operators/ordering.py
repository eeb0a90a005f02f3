"""Exact positions in a sorted order without pulling a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize


def with_running_total(df: DataFrame, group_cols: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the sum of `value` over the rows before each row in its group, by `order` (a total order).

    As in with_position a large group spans many tasks: each sums its own rows, and one
    total per (group, task) gives what came before.
    """
    n = _default_partitions(df)
    ranged = df.repartitionByRange(n, *group_cols, *order).withColumn("_pid", F.spark_partition_id())
    rows = materialize(ranged, "ordered")
    w = Window.partitionBy(*group_cols, "_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*group_cols, "_pid").agg(F.sum(value).alias("_total"))
    offsets = totals.select(*group_cols, "_pid", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    # offsets holds one row per (group, task) pair.
    out = rows.withColumn("_own", F.coalesce(F.sum(value).over(w), F.lit(0))).join(F.broadcast(offsets), [*group_cols, "_pid"])
    return out.withColumn(name, F.col("_offset") + F.col("_own")).drop("_pid", "_own", "_offset")


def _default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    name: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row within its group in `order`.

    `order` must be a total order within a group (end it with a unique
    column).  Rows are range-partitioned on (group, order) and sorted within
    partitions, so a large group spans many tasks.  Each partition numbers its
    rows with monotonically_increasing_id; a small table of per-(group,
    partition) counts, at most groups + partitions rows, gives each
    partition's offset.
    """
    n = num_partitions or _default_partitions(df)
    keys = [F.col(c) for c in group_cols]
    ranged = df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
    # The ids are not deterministic across recomputation (a lost executor, a
    # second branch of the plan), so they are written once to the shared
    # folder and read back.
    return number_rows(materialize(mark_order(ranged), "ordered"), group_cols, name)


def mark_order(rows: DataFrame) -> DataFrame:
    """Add the partition of each row and its order there, for number_rows.  They must be stored before they are used."""
    return rows.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())


def number_rows(ids: DataFrame, group_cols: Sequence[str], name: str = "pos") -> DataFrame:
    """The 1-based position within its group of each row that mark_order has marked.

    Groups must follow each other in the marked partitions, a group's rows in their order.
    """
    stats = ids.groupBy(*group_cols, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(*group_cols, "_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    # offsets holds one row per (group, partition) pair: bounded by groups + partitions.
    out = ids.join(F.broadcast(offsets), [*group_cols, "_pid"])
    return out.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint")).drop(
        "_pid", "_mid", "_first", "_offset"
    )
