"""Load clean days into their tables and the index, and report each day's figures from the same run."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import terminal_of_key
from tessera.operators import enrich, gps
from tessera.operators.gps import CLEAN_FIELDS
from tessera.operators.index import DOC_KEY
from tessera.operators.layout import partition_for_load
from tessera.plans.indexing import GPS_FAMILY, before_changes, dimension_stats, gps_to_cells
from tessera.plans.tables import EXISTING_DAYS, day_layout
from tessera.session import fresh_dir
from tessera.sources.store import CellTable, PartitionedStore, index_table
from tessera.sources.tables import read_table

FIGURES = ["lines", "malformed", "cells", "joined_rows", "unmatched", "documents"]


class DayFigures:
    """Totals per day that Spark counts while a job writes, without a second pass over the data."""

    def __init__(self, days: list[str]):
        self.days = days
        self.seen: list[Observation] = []

    def count(self, rows: DataFrame, day: str, **totals: Column) -> DataFrame:
        """rows, whose totals are counted per value of the column `day` when they are written.

        Rows must be shuffled by key or not at all between here and the write, since a range
        partitioning reads them twice.
        """
        seen = Observation()
        self.seen.append(seen)
        figures = [
            F.coalesce(F.sum(F.when(F.col(day) == d, value)), F.lit(0)).cast("bigint").alias(f"{i}.{name}")
            for i, d in enumerate(self.days) for name, value in totals.items()
        ]
        return rows.observe(seen, *figures)

    def get(self, day: str) -> dict[str, int]:
        """All totals of a day, once the rows have been written."""
        start = f"{self.days.index(day)}."
        return {k.removeprefix(start): v for seen in self.seen for k, v in seen.get.items() if k.startswith(start)}


def load_days(table: CellTable, documents: PartitionedStore, lines: DataFrame, bus_info: DataFrame) -> DataFrame:
    """Load clean day lines (seq, file_name, line) into the day tables that exist, and index all of them.

    Returns per day: has_table, lines, malformed lines, cells written, joined_rows (fixes times the dimension
    rows of their terminal), unmatched fixes and documents written.
    """
    spark, have = table.spark, table.cells.own_parts()
    days = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    figures, one = DayFigures(days), F.lit(1)

    parsed = gps.parse_clean(lines).withColumnRenamed("file_name", "day")
    malformed = F.when(F.col("n_fields") != CLEAN_FIELDS, 1)
    parsed = figures.count(parsed, "day", lines=one, malformed=malformed)
    cells = gps_to_cells(gps.well_formed(parsed), int(time.time() * 1000))
    cells = figures.count(cells.where(F.col("day").isin(have)), "day", cells=one)
    table.cells.append(partition_for_load(cells, day_layout(table.cells, have)), create_missing=False)

    fixes = gps.well_formed(gps.parse_clean(lines)).withColumn("terminal_id", terminal_of_key("row_key"))
    fixes = fixes.withColumnRenamed("file_name", "doc_type")
    joined = enrich.enrich(fixes, dimension_stats(bus_info), F.col("terminal_id"), how="left")
    joined = figures.count(joined, "doc_type", joined_rows=F.col("_dim_rows"), unmatched=F.when(F.col("_dim_rows").isNull(), 1))
    best = F.max_by(F.struct("terminal_id", "row_key", "gps_time", "line_name", "seq"), "seq").alias("_d")
    docs = joined.where("_dim_rows IS NOT NULL").groupBy("doc_type", F.col("row_key").alias("doc_id")).agg(best)
    docs = before_changes(docs.select(*DOC_KEY, "_d.*")).withColumn("deleted", F.lit(False))
    documents.replace(figures.count(docs, "doc_type", documents=one).repartition("doc_type"), days)

    # One row per day.
    rows = [(d, d in have, *[figures.get(d)[name] for name in FIGURES]) for d in days]
    return spark.createDataFrame(rows, ", ".join(["day string, has_table boolean", *[f"{name} bigint" for name in FIGURES]]))


def report_day_loads(spark: SparkSession, folder: str, existing: list[str] | None = None) -> DataFrame:
    """Load and index all clean days, of which some have a table, and report what became of their lines."""
    out = fresh_dir(spark, "report_day_loads")
    table = CellTable(spark, out)
    table.cells.create([(d, [GPS_FAMILY], []) for d in existing or EXISTING_DAYS])
    return load_days(table, index_table(spark, out), read_table(spark, folder, "gps_day_lines"), read_table(spark, folder, "bus_info"))
