"""Where vehicles were and how they moved, from their GPS fixes.

A busy terminal may hold a large share of all fixes.  Fixes are therefore put in order per terminal
and day, and only a few rows per day meet in the step that joins a terminal's days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import terminal_of_key
from tessera.operators import gps

EARTH_RADIUS_KM = 6371
# A vehicle that is silent for longer has ended its trip.
PAUSE_SECONDS = 30 * 60
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
_DAY = ["terminal_id", "day"]


def timed_fixes(lines: DataFrame) -> DataFrame:
    """Fixes of clean day lines with a valid time: seq, terminal_id, gps_time, lon, lat, at."""
    at = F.when(F.col("gps_time").rlike(_TIME), F.col("gps_time").try_cast("timestamp_ntz"))
    fixes = gps.well_formed(gps.parse_clean(lines)).withColumn("at", at).where(F.col("at").isNotNull())
    return fixes.select("seq", terminal_of_key("row_key").alias("terminal_id"), "gps_time", "lon", "lat", "at")


def located_fixes(fixes: DataFrame) -> DataFrame:
    """Fixes whose lon and lat are plain decimal numbers in range, as doubles."""
    for name, limit in (("lon", 180), ("lat", 90)):
        degrees = F.when(F.col(name).rlike(_DECIMAL), F.col(name).try_cast("double"))
        fixes = fixes.withColumn(name, degrees).where(F.abs(name) <= limit)
    return fixes


def _last_written(fixes: DataFrame) -> DataFrame:
    """One fix per terminal and second: the one with the highest seq."""
    best = F.max_by(F.struct("lon", "lat"), "seq").alias("_fix")
    return fixes.groupBy("terminal_id", "at").agg(best).select("terminal_id", F.to_date("at").alias("day"), "at", "_fix.*")


def distance_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    across, up = (F.pow(F.sin(F.radians(b - a) / 2), 2) for a, b in ((lon1, lon2), (lat1, lat2)))
    chord = up + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * across
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def trips(fixes: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Trips of every terminal, across midnight: terminal_id, trip_no, start_time, end_time, fixes, distance_km.

    fixes: as located_fixes gives them.  Each day is first cut into stretches without a pause, of which it has
    fewer than pauses fit into it; then stretches that continue one another are joined.
    """

    def paused(earlier: Column, later: Column) -> Column:
        return F.coalesce(F.timestamp_diff("SECOND", earlier, later) > pause_seconds, F.lit(True))

    def before(name: str, window) -> Column:
        return F.lag(name).over(window)

    in_day = Window.partitionBy(*_DAY).orderBy("at")
    starts, ends = F.col("_starts"), F.col("_ends")
    leg = distance_km(before("lon", in_day), before("lat", in_day), F.col("lon"), F.col("lat"))
    stretches = (
        _last_written(fixes)
        .select(
            "*",
            paused(before("at", in_day), F.col("at")).alias("_starts"),
            paused(F.col("at"), F.lead("at").over(in_day)).alias("_ends"),
            leg.alias("_leg"),
        )
        .withColumn("_stretch", F.sum(starts.cast("int")).over(in_day))
        .groupBy(*_DAY, "_stretch")
        .agg(
            F.min("at").alias("start"),
            F.max("at").alias("end"),
            F.count(F.lit(1)).alias("fixes"),
            F.coalesce(F.sum(F.when(~starts, F.col("_leg"))), F.lit(0.0)).alias("km"),
            *[F.max(F.when(starts, F.col(c))).alias(f"first_{c}") for c in ("lon", "lat")],
            *[F.max(F.when(ends, F.col(c))).alias(f"last_{c}") for c in ("lon", "lat")],
        )
    )
    in_time = Window.partitionBy("terminal_id").orderBy("start")
    link = distance_km(before("last_lon", in_time), before("last_lat", in_time), F.col("first_lon"), F.col("first_lat"))
    return (
        stretches.select("*", paused(before("end", in_time), F.col("start")).alias("_starts"), link.alias("_link"))
        .withColumn("trip_no", F.sum(starts.cast("int")).over(in_time))
        .groupBy("terminal_id", "trip_no")
        .agg(
            F.min("start").cast("string").alias("start_time"),
            F.max("end").cast("string").alias("end_time"),
            F.sum("fixes").alias("fixes"),
            F.sum(F.col("km") + F.when(starts, 0.0).otherwise(F.col("_link"))).alias("distance_km"),
        )
    )


def last_fix_before(reports: DataFrame, fixes: DataFrame) -> DataFrame:
    """Each report (report_id, terminal_id, reported_at) with its terminal's last fix at or before it.

    Adds gps_time, lon, lat and age_seconds, null when there is no such fix.  The fix may be of any age: the last
    one of earlier days is carried into each day that has reports.
    """
    found = F.struct(F.col("at").alias("fixed_at"), "lon", "lat")
    seen = _last_written(fixes).select(*_DAY, "at", found.alias("_fix"))
    asked = reports.select("report_id", "terminal_id", F.to_date("reported_at").alias("day"), F.col("reported_at").alias("at"))
    asked = asked.withColumn("_asks", F.lit(1))

    days = seen.unionByName(asked.select(*_DAY, "_asks").distinct(), allowMissingColumns=True)
    days = days.groupBy(*_DAY).agg(F.max_by("_fix", "at").alias("_fix"), F.max("_asks").alias("_asks"))
    earlier = Window.partitionBy("terminal_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("_fix", F.last("_fix", ignorenulls=True).over(earlier))
    carried = carried.where(F.col("_asks").isNotNull() & F.col("_fix").isNotNull() & F.col("day").isNotNull()).select(*_DAY, "_fix")

    # A carried fix has no time of its own in the day, so it comes first; a fix comes before a report of the same moment.
    events = asked.unionByName(seen, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    so_far = Window.partitionBy(*_DAY).orderBy(F.col("at").asc_nulls_first(), F.col("_asks").asc_nulls_first())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = events.withColumn("_fix", F.last("_fix", ignorenulls=True).over(so_far)).where(F.col("_asks").isNotNull())
    return located.select(
        "report_id",
        "terminal_id",
        F.col("_fix.fixed_at").cast("string").alias("gps_time"),
        "_fix.lon",
        "_fix.lat",
        F.timestamp_diff("SECOND", F.col("_fix.fixed_at"), F.col("at")).alias("age_seconds"),
    )
