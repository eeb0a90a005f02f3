"""Typed status reports <-> binary STATUS cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import build_row_key, day_of_value
from tessera.operators import cells as C
from tessera.operators import typed
from tessera.plans.tables import bulk_load_cells
from tessera.plans.writes import put_cells, scan_table
from tessera.session import fresh_dir
from tessera.sources.store import CellTable
from tessera.sources.tables import read_table


def encode_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Encode status reports into binary STATUS cells; invalid JSON is reported."""
    spark.conf.set(typed.REPEATED_KEYS, "true")
    reports = read_table(spark, folder, "status_reports")
    typed.invalid_json_reports(reports).write.parquet(f"{fresh_dir(spark, 'encode_cells')}/invalid_json")
    return typed.status_cells_from_reports(reports)


def decode_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Decode binary status cells into one typed row per key; failures are reported."""
    spark.conf.set(typed.REPEATED_KEYS, "true")
    cells = read_table(spark, folder, "status_cells")
    typed.decode_failures(cells).write.parquet(f"{fresh_dir(spark, 'decode_cells')}/failures")
    return typed.decode_cells(cells)


def status_rows(reports: DataFrame) -> DataFrame:
    """Status reports as rows of the day tables: day, row_key and data, a map from column name to
    bytes without the null columns; report_id and reported_at order the reports of one key.

    Texts are stored as they are, JSON included.
    """
    def stored(name: str):
        return F.encode(F.col(name), "UTF-8") if name == "extra" else typed.encode_value(name, F.col(name))

    pairs = [x for q in typed.STATUS_TYPES for x in (F.lit(q), F.when(F.col(q).isNotNull(), stored(q)))]
    # A time without zone as text never shifts.
    time = F.col("reported_at").cast("timestamp_ntz").cast("string")
    data = F.map_filter(F.create_map(*pairs), lambda _, v: v.isNotNull())
    return reports.select(
        "report_id", "reported_at", day_of_value(time).alias("day"), build_row_key(F.col("terminal_id"), time).alias("row_key"), data.alias("data")
    )


def store_status_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Put status reports into empty day tables as maps of bytes, bulk-load the same maps into
    a second set of tables, and return the columns stored by the puts."""
    out = fresh_dir(spark, "store_status_reports")
    cells = C.flatten_map(status_rows(read_table(spark, folder, "status_reports")), typed.STATUS_FAMILY)
    cells = cells.withColumn("ts", F.lit(None).cast("bigint"))
    put, loaded = (CellTable(spark, f"{out}/{name}", T.BinaryType()) for name in ("put", "loaded"))
    put_cells(put, cells, ["reported_at", "report_id"])
    bulk_load_cells(loaded, cells, ["reported_at", "report_id"], [typed.STATUS_FAMILY])
    return scan_table(put).drop("family")
