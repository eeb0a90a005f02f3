"""Enrichment of clean fixes from the bus dimension, and the dimension indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import terminal_before_space, terminal_of_key
from tessera.operators import enrich, gps
from tessera.session import fresh_dir
from tessera.sources.tables import read_table

# Terminal whose line defines the fixes_on_line search; it is also the fleet's busiest.
HOT_TERMINAL = "3201460912"
# Terms answered by lookup_line_by_terminal: a known terminal and a prefix that must not match.
LOOKUP_TERMS = ["3201460912", "32011"]
FIX_COLUMNS = ["seq", "day", "terminal_id", "row_key", "gps_time", "line_name"]


def clean_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed clean day lines: seq, day, row_key, gps_time, lon, lat."""
    parsed = gps.well_formed(gps.parse_clean(read_table(spark, folder, "gps_day_lines")))
    return parsed.select("seq", F.col("file_name").alias("day"), "row_key", "gps_time", "lon", "lat")


def enrich_known_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join to one line per terminal (all dimension rows); unknown terminals drop out."""
    fixes = clean_fixes(spark, folder).withColumn("terminal_id", terminal_before_space("row_key"))
    lines = enrich.terminal_lines(read_table(spark, folder, "bus_info"))
    return enrich.enrich(fixes, lines, F.col("terminal_id"), how="inner").select(*FIX_COLUMNS)


def enrich_default(spark: SparkSession, folder: str) -> DataFrame:
    """Left join to one line per terminal; unknown terminals get NotFound."""
    fixes = clean_fixes(spark, folder).withColumn("terminal_id", terminal_before_space("row_key"))
    lines = enrich.terminal_lines(read_table(spark, folder, "bus_info"))
    return enrich.enrich(fixes, lines, F.col("terminal_id"), how="left", default=enrich.NOT_FOUND).select(*FIX_COLUMNS)


def enrich_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each fix with the bus_info index's line for its terminal, NULL on a miss."""
    fixes = clean_fixes(spark, folder).withColumn("terminal_id", terminal_of_key("row_key"))
    lookup = enrich.lookup_table(read_table(spark, folder, "bus_info"))
    return enrich.enrich(fixes, lookup, F.col("terminal_id"), how="left").select(*FIX_COLUMNS)


def terminal_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One line name per terminal for map-side enrichment."""
    return enrich.terminal_lines(read_table(spark, folder, "bus_info"))


def terminal_line_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals with more than one line in the bus_info index."""
    return enrich.line_conflicts(read_table(spark, folder, "bus_info"))


def lookup_line_by_terminal(spark: SparkSession, folder: str, terms: list[str] | None = None) -> DataFrame:
    """Term queries on the bus_info index: the first hit's line name or NULL, per term."""
    t = spark.createDataFrame([(x,) for x in (terms or LOOKUP_TERMS)], "term STRING")
    return enrich.term_lookup(read_table(spark, folder, "bus_info"), t)


def lookup_lines_for_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """The term query for every terminal seen in status reports, as one join."""
    terms = read_table(spark, folder, "status_reports").select("terminal_id").distinct()
    lookup = enrich.lookup_table(read_table(spark, folder, "bus_info"))
    return enrich.enrich(terms, lookup, F.col("terminal_id"), how="left").select("terminal_id", "line_name")


def fixes_on_line(spark: SparkSession, folder: str, terminal: str = HOT_TERMINAL) -> DataFrame:
    """Every clean fix of the buses on the same line as `terminal`.

    The target line is a one-row DataFrame joined back, so no value goes
    through the driver.
    """
    lookup = enrich.lookup_table(read_table(spark, folder, "bus_info"))
    target = lookup.where(F.col("terminal_id") == terminal).select(F.col("line_name").alias("_target"))
    # target is one row: the line of one terminal.
    on_line = lookup.join(F.broadcast(target), F.col("line_name") == F.col("_target")).select("terminal_id", "line_name")
    fixes = clean_fixes(spark, folder).withColumn("terminal_id", terminal_of_key("row_key"))
    return enrich.enrich(fixes, on_line, F.col("terminal_id"), how="inner").select(*FIX_COLUMNS)


def load_bus_info_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the bus_info index (type bus, id bus_id) and return it as stored."""
    path = f"{fresh_dir(spark, 'bus_info_index')}/bus_info/bus"
    enrich.bus_info_documents(read_table(spark, folder, "bus_info")).write.parquet(path)
    return spark.read.parquet(path)


def load_bus_line_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the bus_line index (type bus, id line_id) and return it as stored."""
    path = f"{fresh_dir(spark, 'bus_line_index')}/bus_line/bus"
    enrich.bus_line_documents(read_table(spark, folder, "bus_line")).write.parquet(path)
    return spark.read.parquet(path)


def terminal_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and terminal (first 10 characters of the row key): clean fixes, distinct row
    keys, first and last valid fix time, fixes with an unparsable time, and the terminal's
    line from the bus_info index (NULL when unknown).

    Every aggregate combines map-side, so the busiest terminal does not gather in one task.
    """
    from tessera.functions.times import parse_gps_time

    fixes = clean_fixes(spark, folder).withColumn("terminal_id", terminal_of_key("row_key"))
    valid = parse_gps_time(F.col("gps_time")).isNotNull()
    per_day = fixes.groupBy("day", "terminal_id").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count_distinct("row_key").alias("distinct_keys"),
        F.min(F.when(valid, F.col("gps_time"))).alias("first_fix"),
        F.max(F.when(valid, F.col("gps_time"))).alias("last_fix"),
        F.count(F.when(~valid, F.lit(1))).alias("unparsable_times"),
    )
    lookup = enrich.lookup_table(read_table(spark, folder, "bus_info"))
    return enrich.enrich(per_day, lookup, F.col("terminal_id"), how="left").select(
        "day", "terminal_id", "fixes", "distinct_keys", "first_fix", "last_fix", "unparsable_times", "line_name"
    )


STATUS_FIELDS = ["speed", "heading", "odometer", "passengers", "fuel", "door_open"]


def latest_status_by_terminal(spark: SparkSession, folder: str) -> DataFrame:
    """Each terminal's most recent status report (latest reported_at, then highest
    report_id) with its typed values and the terminal's line from the bus_info index.

    One aggregation by terminal that combines map-side, then a join to the
    one-row-per-terminal lookup.
    """
    reports = read_table(spark, folder, "status_reports")
    order = F.struct("reported_at", "report_id")
    best = F.max_by(F.struct("report_id", "reported_at", *STATUS_FIELDS), order).alias("_r")
    latest = reports.groupBy("terminal_id").agg(best).select("terminal_id", "_r.*")
    lookup = enrich.lookup_table(read_table(spark, folder, "bus_info"))
    return enrich.enrich(latest, lookup, F.col("terminal_id"), how="left").select(
        "terminal_id", "report_id", "reported_at", *STATUS_FIELDS, "line_name"
    )
