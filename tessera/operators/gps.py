"""GPS line parsing, cleaning and per-key reports.

Raw device lines: record_no,terminal_id,gps_time,lon,lat[,extras].
Clean day lines:  row_key,gps_time,lon,lat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import (
    build_row_key,
    day_of_raw_dir,
    day_of_value,
    field,
    split_fields,
)
from tessera.functions.times import time_order, time_rank

# Fleet terminals that the cleaning job keeps.
TERMINAL_PREFIX = "3201"
# A raw line needs record_no, terminal, time, lon and lat; a clean line exactly four fields.
RAW_MIN_FIELDS = 5
CLEAN_FIELDS = 4
TIME_WIDTH = 19


def _with_fields(df: DataFrame, line_col: str) -> DataFrame:
    """Add `_f`, the line's fields, computed once per line.

    The split comes out of a one-element explode: filters on the parsed
    columns are not pushed below a generator, so the optimizer cannot copy
    the split into each predicate and evaluate it several times per line.
    """
    return df.select(*df.columns, F.explode(F.array(split_fields(line_col))).alias("_f"))


def parse_raw(raw: DataFrame, dir_col: str = "dir_name", line_col: str = "line") -> DataFrame:
    """Parse raw lines.  Adds day, reason (NULL when well formed), terminal, gps_time, lon, lat, row_key.

    reason is 'too_few_fields' for fewer than five fields after trailing
    commas are removed, else 'short_time' when the time field has fewer than
    19 characters.  Field 0 and any extras are ignored.
    """
    with_fields = _with_fields(raw, line_col)
    f = F.col("_f")
    time_field = field(f, 2)
    reason = F.when(F.size(f) < RAW_MIN_FIELDS, F.lit("too_few_fields")).when(
        F.length(time_field) < TIME_WIDTH, F.lit("short_time")
    )
    gps_time = F.substring(time_field, 1, TIME_WIDTH)
    parsed = with_fields.select(
        *[c for c in raw.columns],
        day_of_raw_dir(dir_col).alias("day"),
        reason.alias("reason"),
        field(f, 1).alias("terminal_id"),
        gps_time.alias("gps_time"),
        field(f, 3).alias("lon"),
        field(f, 4).alias("lat"),
    )
    return parsed.withColumn(
        "row_key", F.when(F.col("reason").isNull(), build_row_key(F.col("terminal_id"), F.col("gps_time")))
    )


def raw_quarantine(parsed: DataFrame) -> DataFrame:
    """Malformed raw lines with their reason: seq, day, line, reason."""
    return parsed.where(F.col("reason").isNotNull()).select("seq", "day", "line", "reason")


def clean_fixes(parsed: DataFrame, prefix: str = TERMINAL_PREFIX) -> DataFrame:
    """Well-formed raw fixes whose row key starts with the fleet prefix (exact bytes)."""
    return parsed.where(F.col("reason").isNull() & F.col("row_key").startswith(prefix))


def clean_order(seq_col: str = "seq") -> list[Column]:
    """Order of a clean day: row key, then parsed time (unparsable last), then seq."""
    return [F.col("row_key").asc(), *time_order(F.col("gps_time")), F.col(seq_col).asc()]


def clean_line(df: DataFrame) -> Column:
    """The clean text line row_key,gps_time,lon,lat."""
    return F.concat_ws(",", "row_key", "gps_time", "lon", "lat")


def parse_clean(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse clean day lines.  Adds n_fields, row_key, gps_time, lon, lat (NULL unless exactly four fields)."""
    with_fields = _with_fields(lines, line_col)
    f = F.col("_f")
    ok = F.size(f) == CLEAN_FIELDS
    return with_fields.select(
        *lines.columns,
        F.size(f).alias("n_fields"),
        *[F.when(ok, field(f, i)).alias(name) for i, name in enumerate(["row_key", "gps_time", "lon", "lat"])],
    )


def well_formed(parsed_clean: DataFrame) -> DataFrame:
    """Clean lines with exactly four fields."""
    return parsed_clean.where(F.col("n_fields") == CLEAN_FIELDS)


def clean_quarantine(parsed_clean: DataFrame, day_col: str = "file_name") -> DataFrame:
    """Clean-format lines without exactly four fields: seq, day, line, n_fields."""
    return parsed_clean.where(F.col("n_fields") != CLEAN_FIELDS).select(
        "seq", F.col(day_col).alias("day"), "line", F.col("n_fields").cast("int").alias("n_fields")
    )


def late_fixes(fixes: DataFrame) -> DataFrame:
    """Fixes filed under a day other than their own date: seq, day, row_key, gps_time, fix_day."""
    return (
        fixes.select("seq", "day", "row_key", "gps_time", day_of_value("gps_time").alias("fix_day"))
        .where(F.col("fix_day") != F.col("day"))
    )


def duplicate_keys(fixes: DataFrame) -> DataFrame:
    """(day, row_key) groups with several fixes, times in clean order.

    Keys are counted first (a numeric count that combines map-side); only
    fixes of repeated keys go on to the shuffle that builds the ordered lists,
    and each list holds one key's fixes of one day.
    """
    repeated = fixes.groupBy("day", "row_key").agg(F.count(F.lit(1)).alias("n_fixes")).where(F.col("n_fixes") >= 2)
    dups = fixes.join(repeated, ["day", "row_key"], "inner")
    order_key = F.struct(time_rank(F.col("gps_time")).alias("r"), F.col("seq").alias("s"), F.col("gps_time").alias("t"))
    grouped = dups.groupBy("day", "row_key").agg(
        F.first("n_fixes").alias("n_fixes"), F.collect_list(order_key).alias("_times")
    )
    return grouped.select(
        "day",
        "row_key",
        "n_fixes",
        F.transform(F.array_sort("_times"), lambda x: x["t"]).alias("gps_times"),
    )


def day_counts(parsed: DataFrame, prefix: str = TERMINAL_PREFIX) -> DataFrame:
    """Per raw day: raw_lines, malformed, kept (prefix-matching fixes) and their distinct row keys."""
    kept = F.col("reason").isNull() & F.col("row_key").startswith(prefix)
    return parsed.groupBy("day").agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count(F.col("reason")).alias("malformed"),
        F.count(F.when(kept, F.lit(1))).alias("kept"),
        F.count_distinct(F.when(kept, F.col("row_key"))).alias("distinct_keys"),
    )
