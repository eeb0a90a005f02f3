"""The stored day tables in SQL: a table function that reads only the days and row keys it is asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import enrich
from tessera.plans.writes import current_cells, load_gps_cells
from tessera.session import fresh_dir
from tessera.sources.store import CellTable
from tessera.sources.tables import read_table

CELLS_VIEW = "stored_cells"

# Latest value of every column of the rows with from_key <= row_key < to_key on the days from first_day to
# last_day; a bound left out is open.
SCAN_CELLS = f"""
CREATE OR REPLACE TEMPORARY FUNCTION scan_cells(
  first_day STRING DEFAULT NULL, last_day STRING DEFAULT NULL, from_key STRING DEFAULT NULL, to_key STRING DEFAULT NULL)
RETURNS TABLE (day STRING, row_key STRING, family STRING, qualifier STRING, value STRING, ts BIGINT)
RETURN
  SELECT day, row_key, family, qualifier, max_by(value, struct(ts, seq, call)), max(ts)
  FROM {CELLS_VIEW}
  WHERE (first_day IS NULL OR day >= first_day) AND (last_day IS NULL OR day <= last_day)
    AND (from_key IS NULL OR row_key >= from_key) AND (to_key IS NULL OR row_key < to_key)
  GROUP BY day, row_key, family, qualifier
"""

# Mean speed of each bus line by day and hour, from the fleet's latest speed readings.
LINE_SPEEDS = """
SELECT day, line_name, substr(row_key, 12, 2) AS hour, count(*) AS readings, avg(int(value)) AS mean_speed
FROM scan_cells(from_key => '3201', to_key => '3202') JOIN terminal_lines ON substr(row_key, 1, 10) = terminal_id
WHERE family = 'STATUS' AND qualifier = 'speed' AND value RLIKE '^[0-9]{1,9}\\\\z' AND length(row_key) >= 13
GROUP BY ALL
"""


def register_tables(table: CellTable) -> None:
    """Make the SQL function scan_cells read the given day tables, deletes applied."""
    current_cells(table).createOrReplaceTempView(CELLS_VIEW)
    table.spark.sql(SCAN_CELLS)


def query_speeds_in_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's mean speed by day and hour, asked in SQL."""
    register_tables(load_gps_cells(spark, folder, fresh_dir(spark, "query_speeds")))
    enrich.terminal_lines(read_table(spark, folder, "bus_info")).createOrReplaceTempView("terminal_lines")
    return spark.sql(LINE_SPEEDS)
