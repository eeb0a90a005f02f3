"""Raw GPS logs to clean, key-sorted day files, with quarantine and per-day reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import day_of_raw_dir
from tessera.operators import gps
from tessera.operators.ordering import with_position
from tessera.session import fresh_dir
from tessera.sources.store import folders, overwrite_partitions, read_partitions
from tessera.sources.tables import read_table

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("gps_time", T.StringType()),
        T.StructField("lon", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("from_day", T.StringType()),
    ]
)


def parsed_raw(spark: SparkSession, folder: str) -> DataFrame:
    return gps.parse_raw(read_table(spark, folder, "gps_raw_lines"))


def clean_days(fixes: DataFrame) -> DataFrame:
    """Number each day's fixes in clean order (pos from 1) and render the clean line.

    from_day, where fixes lack it, is their day.
    """
    if "from_day" not in fixes.columns:
        fixes = fixes.withColumn("from_day", F.col("day"))
    ranked = with_position(fixes, ["day"], gps.clean_order(), name="pos")
    return ranked.withColumn("line", gps.clean_line(ranked)).select(*CLEAN_SCHEMA.fieldNames())


def write_day_files(clean: DataFrame, path: str, days: list[str] | None = None, files_per_day: int = 1) -> None:
    """Write clean lines as text, one folder per day, in pos order.  The folders of `days`, by default
    those that occur, are replaced.

    With files_per_day=1 each day is one file (one writer task per day);
    larger values range-split a day into that many ordered part files, whose
    names sort in line order.
    """
    if days is None:
        days = [r[0] for r in clean.select("day").distinct().collect()]
    if files_per_day == 1:
        parts = clean.repartition(F.col("day"))
    else:
        parts = clean.repartitionByRange(max(1, len(days) * files_per_day), "day", "pos")
    write_lines(parts.sortWithinPartitions("day", "pos"), path, days)


def write_lines(ordered: DataFrame, path: str, days: list[str], compression: str = "none") -> None:
    """Replace the text files of `days` by lines whose partitions are sorted and follow each other: part files sort in line order."""
    overwrite_partitions(ordered.select("day", "line"), path, "day", days, "text", compression=compression)


def clean_raw_days(spark: SparkSession, folder: str) -> DataFrame:
    """Raw day directories -> clean day files of 3201 terminals, key-sorted."""
    return clean_job(spark, read_table(spark, folder, "gps_raw_lines"), fresh_dir(spark, "clean_raw_days"))


def clean_job(spark: SparkSession, raw: DataFrame, out: str, files_per_day: int = 1) -> DataFrame:
    """Clean raw lines (seq, dir_name, line), e.g. from sources.files.read_raw_days, into `out`.

    Malformed lines go to `out`/quarantine, the sorted result to the Parquet table `out`/clean and
    the text files `out`/days, each with a folder per day.  A run replaces the days it was given
    as a whole, also those of which no line is left, and leaves the other days alone.
    """
    days = raw_days(raw)
    write_clean_table(clean_days(accept_lines(raw, out, days)), out, days)
    table = read_clean_table(spark, out, days)
    write_day_files(table, f"{out}/days", days, files_per_day)
    return table.select("day", "pos", "row_key", "gps_time", "lon", "lat", "line")


def accept_lines(raw: DataFrame, out: str, days: list[str]) -> DataFrame:
    """The fixes of raw lines, not yet in order; malformed lines of these days go to `out`/quarantine."""
    parsed = gps.parse_raw(raw)
    overwrite_partitions(gps.raw_quarantine(parsed), f"{out}/quarantine", "day", days)
    return gps.clean_fixes(parsed).select("seq", "day", "row_key", "gps_time", "lon", "lat", F.col("day").alias("from_day"))


def raw_days(raw: DataFrame) -> list[str]:
    """The days that raw lines were delivered for."""
    return sorted(r[0] for r in raw.select(day_of_raw_dir("dir_name")).distinct().collect())


def write_clean_table(clean: DataFrame, out: str, days: list[str]) -> None:
    """Replace `days` of the clean table under `out`.  A line repeats other columns, so it is left out."""
    stored = clean.select(*[c for c in CLEAN_SCHEMA.fieldNames() if c != "line"])
    overwrite_partitions(stored, f"{out}/clean", "day", days, compression="zstd")


def read_clean_table(spark: SparkSession, out: str, days: list[str] | None = None) -> DataFrame:
    """The given or all days that clean_job stored under `out`: the clean fixes with their place in the
    day, their line, seq and the day they were delivered for."""
    path = f"{out}/clean"
    if days is None:
        days = [name.partition("=")[2] for name in folders(spark, path)]
    table = read_partitions(spark, path, "day", CLEAN_SCHEMA, days)
    return table.withColumn("line", gps.clean_line(table))


def quarantine_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines the cleaner cannot parse, with the reason."""
    return gps.raw_quarantine(parsed_raw(spark, folder))


def quarantine_clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Clean-format lines without exactly four fields."""
    return gps.clean_quarantine(gps.parse_clean(read_table(spark, folder, "gps_day_lines")))


def late_fixes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned fixes filed under a day other than their own date."""
    return gps.late_fixes(gps.clean_fixes(parsed_raw(spark, folder)))


def duplicate_fix_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Row keys of a day carrying several fixes, with their times in clean order."""
    return gps.duplicate_keys(gps.clean_fixes(parsed_raw(spark, folder)))


def day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw day: lines, malformed lines, kept fixes and distinct row keys."""
    return gps.day_counts(parsed_raw(spark, folder))
