"""Trips of the vehicles, and where they were when they reported their status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import journeys
from tessera.sources.tables import read_table


def vehicle_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every vehicle's trips, parted by more than 30 minutes of silence, with duration and distance."""
    fixes = journeys.timed_fixes(read_table(spark, folder, "gps_day_lines"))
    return journeys.trips(journeys.located_fixes(fixes))


def locate_status_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every status report with the last GPS fix that its terminal sent before it."""
    fixes = journeys.timed_fixes(read_table(spark, folder, "gps_day_lines"))
    return journeys.last_fix_before(read_table(spark, folder, "status_reports"), fixes)
