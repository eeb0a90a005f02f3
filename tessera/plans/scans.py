"""Scans of the stored day tables (the gps_cells table, all days)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import terminal_of_key
from tessera.operators import cells as C
from tessera.operators import enrich
from tessera.sources.tables import read_table

# Parameters of the registered scans.
SCAN_COLUMNS = [("GPSDATA", "GPSSJ"), ("GPSDATA", "JD"), ("STATUS", "speed")]
SCAN_FAMILIES = ["GPSDATA", "NOTE"]
SPEED_LIMIT = 60
KEY_RANGE = ("3201400000", "3201500000")
KEY_PREFIX = "3201460912 "
TIME_WINDOW = (1715212800000, 1715472000000)
MAX_VERSIONS = 3
FIX_QUALIFIERS = {"GPSSJ": "gps_time", "JD": "lon", "WD": "lat"}


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gps_cells")


def scan_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Latest value of GPSDATA:GPSSJ, GPSDATA:JD and STATUS:speed."""
    return C.scan_columns(_cells(spark, folder), SCAN_COLUMNS)


def scan_columns_ts(spark: SparkSession, folder: str) -> DataFrame:
    """scan_columns with each value's version timestamp."""
    return C.scan_columns(_cells(spark, folder), SCAN_COLUMNS, with_ts=True)


def scan_families(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of GPSDATA and NOTE, latest value each."""
    return C.scan_families(_cells(spark, folder), SCAN_FAMILIES)


def scan_families_ts(spark: SparkSession, folder: str) -> DataFrame:
    """scan_families with timestamps."""
    return C.scan_families(_cells(spark, folder), SCAN_FAMILIES, with_ts=True)


def scan_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Each row key with all its current cells in stored cell order."""
    return C.scan_raw(_cells(spark, folder))


def scan_cell_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Latest STATUS:speed versions whose integer value is at least 60."""
    pred = (
        (F.col("family") == "STATUS")
        & (F.col("qualifier") == "speed")
        & F.coalesce(F.col("value").try_cast("bigint") >= SPEED_LIMIT, F.lit(False))
    )
    return C.scan_cells_where(_cells(spark, folder), pred)


def scan_row_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Whole rows whose latest STATUS:door is exactly 'open'."""
    return C.scan_rows_where(_cells(spark, folder), "STATUS", "door", F.col("value") == "open")


def scan_key_range(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with keys in [3201400000, 3201500000) on every day."""
    return C.scan_range(_cells(spark, folder), start=KEY_RANGE[0], stop=KEY_RANGE[1])


def scan_key_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the hot terminal by key prefix."""
    return C.scan_range(_cells(spark, folder), prefix=KEY_PREFIX)


def scan_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """The tables as they stood within a version window."""
    return C.scan_range(_cells(spark, folder), min_ts=TIME_WINDOW[0], max_ts=TIME_WINDOW[1])


def scan_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three newest versions of every column."""
    return C.newest_versions(_cells(spark, folder), MAX_VERSIONS).select(*C.COLUMN, F.col("version").cast("int"), "ts", "value")


def export_day_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """One flat fix per (day, row key) from the GPSDATA family's latest values."""
    return day_fixes(_cells(spark, folder))


def day_fixes(cells: DataFrame, columns: dict[str, str] = FIX_QUALIFIERS) -> DataFrame:
    """Cells as flat fixes: day, row_key and the columns that `columns` names for GPSDATA qualifiers.

    A single aggregation by row picks each qualifier's latest version, so the
    pivot costs one shuffle.
    """
    cells = cells.where((F.col("family") == "GPSDATA") & F.col("qualifier").isin(list(columns)))
    picks = [
        F.max_by("value", F.when(F.col("qualifier") == q, F.struct("ts", "seq"))).alias(name)
        for q, name in columns.items()
    ]
    return cells.groupBy("day", "row_key").agg(*picks)


def line_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored fix of a vehicle with a line, numbered in time order within its day.

    Numbering happens per terminal and day, which bounds a group by the seconds of a day.
    """
    fixes = export_day_fixes(spark, folder).where(F.col("gps_time").isNotNull())
    fixes = fixes.withColumn("terminal_id", terminal_of_key("row_key"))
    lines = enrich.lookup_table(read_table(spark, folder, "bus_info"))
    tracks = enrich.enrich(fixes, lines, F.col("terminal_id"), how="inner")
    in_time = Window.partitionBy("day", "terminal_id").orderBy("gps_time", "row_key")
    return tracks.select(
        "day", "line_name", "terminal_id", F.row_number().over(in_time).cast("bigint").alias("point_no"),
        "row_key", "gps_time", "lon", "lat",
    )
