"""Sizes of the day tables from small summaries, so that only new cells are read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import terminal_of_key
from tessera.operators import cells as C
from tessera.plans.writes import DECLARED_FAMILIES
from tessera.session import fresh_dir, materialize
from tessera.sources.store import CellTable, PartitionedStore
from tessera.sources.tables import read_table

ALL_DAYS = "all"
# 2 ** 15 registers count within about half a percent.
SKETCH_BITS = 15
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("cells", T.LongType()),
        T.StructField("row_keys", T.BinaryType()),
        T.StructField("terminals", T.BinaryType()),
    ]
)


def day_summaries(spark: SparkSession, root: str) -> PartitionedStore:
    """One summary per day: its number of cells, and sketches of its row keys and terminals."""
    return PartitionedStore(spark, f"{root}/summaries", "day", SUMMARY_SCHEMA)


def summarize(cells: DataFrame) -> DataFrame:
    """Summaries of the days in `cells`."""
    return cells.groupBy("day").agg(
        F.count(F.lit(1)).alias("cells"),
        F.hll_sketch_agg("row_key", F.lit(SKETCH_BITS)).alias("row_keys"),
        F.hll_sketch_agg(terminal_of_key("row_key"), F.lit(SKETCH_BITS)).alias("terminals"),
    )


def merge_summaries(summaries: DataFrame, *by: str) -> DataFrame:
    """Several summaries as one; what occurs in more than one counts once, apart from cells."""
    merged = [F.hll_union_agg(c).alias(c) for c in ("row_keys", "terminals")]
    return summaries.groupBy(*by).agg(F.sum("cells").alias("cells"), *merged)


def append_cells(table: CellTable, summaries: PartitionedStore, cells: DataFrame) -> None:
    """Append cells to their day tables and bring those days' summaries up to date.  The stored cells
    are not read."""
    table.append_log(cells.repartitionByRange(*C.ROW), families=DECLARED_FAMILIES)
    new = materialize(summarize(cells), "summaries")
    days = [r.day for r in new.select("day").collect()]
    summaries.replace(merge_summaries(summaries.read(days).unionByName(new), "day"), days)


def day_sizes(summaries: PartitionedStore) -> DataFrame:
    """Cells and about how many row keys and terminals each day has, and all days together."""
    days = summaries.read()
    # One row per day.
    every = merge_summaries(days).where("cells IS NOT NULL").select(F.lit(ALL_DAYS).alias("day"), "cells", "row_keys", "terminals")
    counts = [F.hll_sketch_estimate(c).cast("double").alias(c) for c in ("row_keys", "terminals")]
    return days.unionByName(every).select("day", "cells", *counts)


def size_days_from_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the day tables, append late cells, and tell their sizes from the summaries."""
    out = fresh_dir(spark, "size_days")
    table, summaries = CellTable(spark, out), day_summaries(spark, out)
    for name in ("gps_cells", "late_cells"):
        append_cells(table, summaries, read_table(spark, folder, name))
    return day_sizes(summaries)
