"""The nightly run: raw days to clean files, day tables and the search index, each day as a whole."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import day_of_value
from tessera.operators import index
from tessera.operators.gps import clean_line, clean_order
from tessera.operators.layout import route_to_files
from tessera.operators.ordering import mark_order, number_rows
from tessera.plans.cleaning import accept_lines, raw_days, read_clean_table, write_clean_table, write_lines
from tessera.plans.indexing import GPS_FAMILY, before_changes, fix_documents, gps_to_cells
from tessera.plans.scans import FIX_QUALIFIERS, day_fixes
from tessera.plans.tables import create_planned, plan_keys
from tessera.session import fresh_dir, materialize
from tessera.sources.store import CellTable, index_table
from tessera.sources.tables import read_table

# Fixes that may move to another day keep the day they were delivered for.
DELIVERED_FIX = FIX_QUALIFIERS | {"DELIVERED": "from_day"}


def store_days(
    spark: SparkSession, fixes: DataFrame, bus_info: DataFrame, out: str, days: list[str],
    columns: dict[str, str] = FIX_QUALIFIERS, last_by: str = "seq",
) -> None:
    """Replace the clean lines, cells and documents of `days` under `out` by those of the fixes (seq, day, row_key,
    gps_time, lon, lat, from_day), of which the last by seq, or by pos in the clean day, counts for a row key.

    Days without a table get one, with the split keys they need; a day of which no fix is left keeps an
    empty table.  Cells carry the time their table was created, so a second run changes nothing.  The text
    of a day is one compressed part file for each of its regions.
    """
    table, documents = CellTable(spark, out), index_table(spark, out)
    new = fixes.where(~F.col("day").isin(table.cells.parts()))
    plan = materialize(plan_keys(new.select("day", F.col("row_key").alias("key"))), "day_plan")
    create_planned(table.cells, plan, [GPS_FAMILY])
    layout = table.cells.layout_frame().where(F.col("part").isin(days)).withColumnRenamed("part", "day")

    # All fixes go to their regions once.  What is written below comes from there, without another shuffle.
    routed = route_to_files(fixes.withColumn("family", F.lit(GPS_FAMILY)), layout)
    order = ["seq"] if last_by == "seq" else clean_order()
    later = Window.partitionBy("_task", "day", "row_key").orderBy(*order)
    routed = routed.withColumn("is_last", F.lead("seq").over(later).isNull()).drop("_task", "family")
    ordered = mark_order(routed.sortWithinPartitions("day", *clean_order())).persist(StorageLevel.DISK_ONLY)
    try:
        clean = number_rows(ordered, ["day"])
        lines = ordered.withColumn("line", clean_line(ordered)).sortWithinPartitions("day", "_mid")
        write_lines(lines, f"{out}/days", days, "gzip")

        placed = clean.withColumn("seq", F.col(last_by))
        # One row per day.
        versions = F.broadcast(layout.select("day", F.col("created_ms").alias("ts")))
        cells = gps_to_cells(placed, 0, columns=columns).drop("ts").join(versions, "day")
        cells = cells.sortWithinPartitions("day", "family", "row_key", "qualifier")
        table.cells.replace(cells, [d for d in days if table.cells.exists(d)])
        for day in table.tombstones.files(days):  # old deletes must not hide the new cells
            table.tombstones.drop(day)

        docs = before_changes(fix_documents(placed.where("is_last"), bus_info)).withColumn("deleted", F.lit(False))
        documents.replace(docs, days)
        # At the end, since the fixes may come from this table.
        write_clean_table(clean, out, days)
    finally:
        ordered.unpersist()


def stored_fixes(spark: SparkSession, out: str, days: list[str] | None = None, columns: dict[str, str] = FIX_QUALIFIERS) -> DataFrame:
    """Fixes as the day tables under `out` hold them, with the line name of their document."""
    documents = index.present(index_table(spark, out).read(days))
    lines = documents.select(F.col("doc_type").alias("day"), "row_key", "line_name")
    return day_fixes(CellTable(spark, out).cells.read(days), columns).join(lines, ["day", "row_key"], "left")


def ingest_job(spark: SparkSession, raw: DataFrame, bus_info: DataFrame, out: str) -> DataFrame:
    """Take raw lines (seq, dir_name, line) into the clean files, day tables and index under `out`.

    The days given are replaced as a whole: a corrected delivery leaves no line, cell or document of
    the earlier one.  Malformed lines go to `out`/quarantine.  Returns the stored fixes of these days.
    """
    days = raw_days(raw)
    # A fix's place in its clean day is its write order: of several for a row key the last counts.
    store_days(spark, accept_lines(raw, out, days), bus_info, out, days, last_by="pos")
    return stored_fixes(spark, out, days)


def ingest_raw_days(spark: SparkSession, folder: str) -> DataFrame:
    """Raw GPS days through cleaning, table creation, loading and indexing in one run."""
    raw, bus_info = read_table(spark, folder, "gps_raw_lines"), read_table(spark, folder, "bus_info")
    return ingest_job(spark, raw, bus_info, fresh_dir(spark, "ingest_raw_days"))


def move_late_fixes(spark: SparkSession, bus_info: DataFrame, out: str) -> list[str]:
    """Move fixes delivered for another day than their own to their own day's clean file, table and index.

    A fix whose time has no valid date stays where it is.  Every day that loses or gains a fix is replaced
    as a whole, the others are left alone.  Returns the changed days: none when run again.
    """
    time = F.substring("gps_time", 1, 10)
    dated = time.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_timestamp(time, F.lit("yyyy-MM-dd")).isNotNull()
    clean = read_clean_table(spark, out).withColumn("own_day", F.when(dated, day_of_value(time)).otherwise(F.col("from_day")))
    moves = clean.where(F.col("own_day") != F.col("day")).select("day", "own_day").distinct().collect()
    days = sorted({d for r in moves for d in r})
    if days:
        changed = clean.where(F.col("day").isin(days)).withColumn("day", F.col("own_day"))
        fixes = changed.select("seq", "day", "row_key", "gps_time", "lon", "lat", "from_day")
        store_days(spark, fixes, bus_info, out, days, DELIVERED_FIX)
    return days


def refile_late_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Store raw fixes by delivery day, then move the late ones to their own day; the fixes as stored after."""
    out, bus_info = fresh_dir(spark, "refile_late_fixes"), read_table(spark, folder, "bus_info")
    raw = read_table(spark, folder, "gps_raw_lines")
    days = raw_days(raw)
    store_days(spark, accept_lines(raw, out, days), bus_info, out, days, DELIVERED_FIX)
    move_late_fixes(spark, bus_info, out)
    return stored_fixes(spark, out, columns=DELIVERED_FIX)
