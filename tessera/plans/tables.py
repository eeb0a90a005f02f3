"""Day-table lifecycle, range layout and bulk loads."""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import key_text
from tessera.operators import cells as C
from tessera.operators import gps, layout
from tessera.plans.indexing import gps_to_cells
from tessera.plans.writes import DECLARED_FAMILIES, POSITIONAL_HEADERS, load_gps_cells, positional_rows, snapshot_day, stamp_cells
from tessera.session import fresh_dir, materialize
from tessera.sources.store import CellTable, PartitionedStore
from tessera.sources.tables import read_table

GPS_FAMILY = "GPSDATA"
# Day tables taken to exist before the bulk-load jobs run.
EXISTING_DAYS = [f"202405{d:02d}" for d in range(6, 13)]
RELOAD_DAY = "20240510"
SNAPSHOT_DAY = "20240510"
TRUNCATE_DAY = "20240510"
DROP_DAY = "20240511"
SAMPLED_REGIONS = 8
REGION_SPLITS = ["3201300000", "3201460912 12:00:00", "3201600000"]
FILES_PER_REGION = 4
# Regions per day in region_balance_report and resplit_day_tables.
BALANCE_REGIONS = 8
CELL_OUT = ["day", "row_key", "family", "qualifier", "value", "ts"]
TABLE_OUT = ["seq", "day", "row_key", "family", "qualifier", "ts", "value"]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gps_day_lines")


def plan_days(lines: DataFrame, region_bytes: int = layout.REGION_BYTES) -> DataFrame:
    """Layout of clean day lines, see plan_keys; the day is the file name."""
    return plan_keys(lines.select(F.col("file_name").alias("day"), key_text("line").alias("key")), region_bytes)


def plan_keys(keyed: DataFrame, region_bytes: int = layout.REGION_BYTES) -> DataFrame:
    """Per day of the rows (day, key): line_count, distinct_keys, regions and exact split_keys.

    Only days with more than one region are ranked, and only their distinct
    keys are sorted; split lists have one entry per region boundary.
    """
    sizes = keyed.groupBy("day").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_distinct("key").alias("distinct_keys")
    ).withColumn("regions", layout.region_count(F.col("line_count"), region_bytes=region_bytes))
    sizes = materialize(sizes, "day_sizes")
    multi = [r[0] for r in sizes.where(F.col("regions") > 1).select("day").collect()]
    if multi:
        keys = keyed.where(F.col("day").isin(multi) & F.col("key").isNotNull()).distinct()
        splits = layout.exact_split_keys(keys, sizes.where(F.col("day").isin(multi)))
        planned = sizes.join(splits, "day", "left")
    else:
        planned = sizes.withColumn("split_keys", F.lit(None).cast("array<string>"))
    return planned.select(
        "day", "line_count", "distinct_keys", "regions",
        F.coalesce(F.col("split_keys"), F.array().cast("array<string>")).alias("split_keys"),
    )


def create_planned(store: PartitionedStore, plan: DataFrame, families: list[str]) -> list[str]:
    """Create a table for each planned day that has none; returns the days created."""
    rows = plan.select("day", "split_keys").collect()
    return store.create([(r.day, families, list(r.split_keys)) for r in rows])


def plan_day_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Size every clean day, choose exact split keys and create its table when absent."""
    table = CellTable(spark, fresh_dir(spark, "plan_day_tables"))
    plan = materialize(plan_days(_lines(spark, folder)), "day_plan")
    create_planned(table.cells, plan, [GPS_FAMILY])
    return plan


def load_cells(
    store: PartitionedStore, cells: DataFrame, days: list[str] | None = None, files_per_region: int = 1
) -> list[str]:
    """Bulk-load the cells of `days` (by default all) into their existing tables: one task per region file, sorted by
    family, row key, qualifier and ts descending, appended as new folders."""
    days = store.own_parts() if days is None else days
    routed = layout.partition_for_load(cells, day_layout(store, days), files_per_region)
    return store.append(routed, create_missing=False)


def _load_ts() -> int:
    return int(time.time() * 1000)


def _clean_cells(spark: SparkSession, folder: str, out: str, ts: int) -> DataFrame:
    parsed = gps.parse_clean(_lines(spark, folder))
    gps.clean_quarantine(parsed).write.parquet(f"{out}/quarantine")
    fixes = gps.well_formed(parsed).withColumnRenamed("file_name", "day")
    return gps_to_cells(fixes, ts)


def bulk_load_existing_days(
    spark: SparkSession, folder: str, existing: list[str] | None = None, region_bytes: int = layout.REGION_BYTES
) -> DataFrame:
    """Bulk-load clean days whose table exists; report the days without one."""
    out = fresh_dir(spark, "bulk_load_existing")
    table, existing = CellTable(spark, out), existing or EXISTING_DAYS
    planned = plan_days(_lines(spark, folder).where(F.col("file_name").isin(existing)), region_bytes)
    create_planned(table.cells, planned, [GPS_FAMILY])
    table.cells.create([(d, [GPS_FAMILY], []) for d in existing])
    cells = _clean_cells(spark, folder, out, _load_ts())
    have = table.cells.parts()
    missing = _lines(spark, folder).select(F.col("file_name").alias("day")).distinct().where(~F.col("day").isin(have))
    missing.write.parquet(f"{out}/days_without_table")
    load_cells(table.cells, cells.where(F.col("day").isin(have)), have)
    return table.cells.read().select(*CELL_OUT)


def create_and_load(table: CellTable, lines: DataFrame, cells: DataFrame) -> list[str]:
    """Plan, create and load only days whose table is absent; a rerun does nothing."""
    have = table.cells.parts()
    absent_lines = lines.where(~F.col("file_name").isin(have))
    plan = plan_days(absent_lines)
    created = create_planned(table.cells, plan, [GPS_FAMILY])
    if created:
        load_cells(table.cells, cells.where(F.col("day").isin(created)), created)
    return created


def create_and_load_new_days(spark: SparkSession, folder: str, existing: list[str] | None = None) -> DataFrame:
    """Create and bulk-load the days whose table is absent; existing days get nothing."""
    out = fresh_dir(spark, "create_and_load")
    table = CellTable(spark, out)
    table.cells.create([(d, [GPS_FAMILY], []) for d in (existing or EXISTING_DAYS)])
    cells = _clean_cells(spark, folder, out, _load_ts())
    created = create_and_load(table, _lines(spark, folder), cells)
    return table.cells.read(created).select(*CELL_OUT)


def reload_day_table(
    spark: SparkSession, folder: str, day: str = RELOAD_DAY, region_bytes: int = layout.REGION_BYTES
) -> DataFrame:
    """Empty one day table and bulk-load its clean file again.  Families and split keys stay; a
    table without split keys gets those its file needs."""
    out = fresh_dir(spark, "reload_day")
    table = load_gps_cells(spark, folder, out)
    table.truncate(day)
    lines = _lines(spark, folder).where(F.col("file_name") == day)
    if not table.cells.entry(day).split_keys:
        for row in plan_days(lines, region_bytes).select("split_keys").collect():  # one day
            table.cells.set_split_keys(day, row.split_keys)
    parsed = gps.parse_clean(lines)
    gps.clean_quarantine(parsed).write.parquet(f"{out}/quarantine")
    cells = gps_to_cells(gps.well_formed(parsed).withColumnRenamed("file_name", "day"), _load_ts())
    load_cells(table.cells, cells, [day])
    return C.latest_versions(table.cells.read([day])).select(*C.COLUMN, "value")


def snapshot_table(spark: SparkSession, folder: str, day: str = SNAPSHOT_DAY, name: str | None = None) -> DataFrame:
    """Copy one day table under `<day>_yyyyMMddHHmmss`; later writes leave the copy as it is."""
    table = load_gps_cells(spark, folder, fresh_dir(spark, "snapshot"))
    name = name or f"{day}_{datetime.now(timezone.utc).strftime('%Y%m%d%H%M%S')}"
    snapshot_day(table, day, name)
    return table.cells.read([name]).select(*TABLE_OUT)


def truncate_day_table(spark: SparkSession, folder: str, day: str = TRUNCATE_DAY) -> DataFrame:
    """Empty one day table, keeping families and split keys; the rest of the store as it is."""
    table = load_gps_cells(spark, folder, fresh_dir(spark, "truncate"))
    table.truncate(day)
    return table.cells.read().select(*TABLE_OUT)


def drop_day_table(spark: SparkSession, folder: str, day: str = DROP_DAY) -> DataFrame:
    """Drop one day table and its layout entry; absent days are ignored."""
    table = load_gps_cells(spark, folder, fresh_dir(spark, "drop"))
    table.drop(day)
    return table.cells.read().select(*TABLE_OUT)


def resplit(table: CellTable, days: list[str], regions: int) -> None:
    """Cut stored days anew into regions of about equal bytes and rewrite their cells by region."""
    cells = table.cells.read(days)
    sizes = cells.groupBy("day", F.col("row_key").alias("key")).agg(F.sum(layout.cell_bytes()).alias("bytes"))
    for day, splits in layout.weighted_split_keys(materialize(sizes, "key_sizes"), regions).collect():  # one row per day
        table.cells.set_split_keys(day, splits)
    table.cells.replace(layout.partition_for_load(cells, day_layout(table.cells, days)), days)


def day_layout(store: PartitionedStore, days: list[str]) -> DataFrame:
    """day, split_keys and families of the given days."""
    return store.layout_frame().where(F.col("part").isin(days)).select(F.col("part").alias("day"), "split_keys", "families")


def region_sizes(table: CellTable, days: list[str]) -> DataFrame:
    """Per stored day and region: its first key, and its distinct keys, cells and bytes."""
    # One row per day.
    splits = F.broadcast(day_layout(table.cells, days).select("day", "split_keys", layout.split_blocks(F.col("split_keys"))))
    placed = table.cells.read(days).join(splits, "day")
    region = layout.region_of(F.col("row_key"), F.col("split_keys"), F.col("_blocks"))
    per_key = placed.groupBy("day", region.alias("region"), "row_key").agg(
        F.count(F.lit(1)).alias("cells"), F.sum(layout.cell_bytes()).alias("bytes")
    )
    return per_key.groupBy("day", "region").agg(
        F.min("row_key").alias("first_key"), F.count(F.lit(1)).alias("row_keys"), F.sum("cells").alias("cells"), F.sum("bytes").alias("bytes")
    )


def resplit_day_tables(spark: SparkSession, folder: str, regions: int = BALANCE_REGIONS) -> DataFrame:
    """Cut every stored day, late cells included, into regions of about equal bytes; the regions after."""
    table = load_gps_cells(spark, folder, fresh_dir(spark, "resplit_day_tables"))
    table.append_log(read_table(spark, folder, "late_cells").repartitionByRange(*C.ROW), families=DECLARED_FAMILIES)
    days = table.cells.own_parts()
    resplit(table, days, regions)
    return region_sizes(table, days)


def split_keys_sampled(spark: SparkSession, folder: str, n: int = SAMPLED_REGIONS) -> DataFrame:
    """Sampled region boundaries for each day, n regions."""
    keys = _lines(spark, folder).select(F.col("file_name").alias("day"), key_text("line").alias("key")).distinct()
    return layout.sampled_split_keys(keys, n)


def assign_region(spark: SparkSession, folder: str) -> DataFrame:
    """Region of every clean line's key under fixed split keys."""
    lines = _lines(spark, folder)
    k = key_text("line")
    return lines.select("seq", F.col("file_name").alias("day"), k.alias("row_key"), layout.region_of(k, REGION_SPLITS).alias("region"))


def assign_region_salted(spark: SparkSession, folder: str) -> DataFrame:
    """Region and salted file number (4 files per region) of every line's key."""
    lines = _lines(spark, folder)
    k = key_text("line")
    return lines.select(
        "seq",
        F.col("file_name").alias("day"),
        k.alias("row_key"),
        layout.region_of(k, REGION_SPLITS).alias("region"),
        layout.file_number(k, REGION_SPLITS, FILES_PER_REGION).alias("file_no"),
    )


def bulk_load_cells(table: CellTable, cells: DataFrame, order: list[str], families: list[str]) -> list[str]:
    """Load cells, as put_cells takes them, as sorted files.  Days without a table get one with the
    split keys they need.  Returns the days loaded."""
    rows = materialize(stamp_cells(table, cells, order), "load_cells")
    create_planned(table.cells, plan_keys(rows.select("day", F.col("row_key").alias("key"))), families)
    return load_cells(table.cells, rows, [r.day for r in rows.select("day").distinct().collect()])


def _load_new_table(spark: SparkSession, out: str, rows: DataFrame, cells: DataFrame, families: list[str], region_bytes: int) -> DataFrame:
    """Create the day tables of `rows` (day, row_key) with the split keys they need, load `cells`, read them back."""
    store = CellTable(spark, out).cells
    days = create_planned(store, plan_keys(rows.select("day", F.col("row_key").alias("key")), region_bytes), families)
    load_cells(store, cells, days)
    return store.read().select(*CELL_OUT)


def bulk_load_positional(spark: SparkSession, folder: str, region_bytes: int = layout.REGION_BYTES) -> DataFrame:
    """Bulk-load clean lines as positional rows (GPSSJ, JD, WD) into GPSDATA cells."""
    out = fresh_dir(spark, "bulk_load_positional")
    rows = positional_rows(_lines(spark, folder))
    cells = C.flatten_positional(rows, POSITIONAL_HEADERS).select(
        "day", "row_key", F.lit(GPS_FAMILY).alias("family"), "qualifier",
        F.lit(_load_ts()).cast("bigint").alias("ts"), "value", "seq",
    )
    return _load_new_table(spark, out, rows, cells, [GPS_FAMILY], region_bytes)


def _nested_cells(spark: SparkSession, folder: str, versioned: bool) -> DataFrame:
    rows = read_table(spark, folder, "put_batches")
    flat = C.flatten_nested(rows).where(F.col("family").isin(DECLARED_FAMILIES))
    ts = F.lit(_load_ts()).cast("bigint")
    flat = flat.withColumn("ts", F.coalesce(F.col("ts"), ts) if versioned else ts)
    # A repeated column (and version, when versioned) within one row keeps its last element.
    keys = ["put_id", "family", "qualifier"] + (["ts"] if versioned else [])
    last = F.max_by(F.struct("day", "row_key", "value", F.col("ts").alias("_ts")), "pos").alias("_l")
    return flat.groupBy(*keys).agg(last).select(
        "_l.day", "_l.row_key", "family", "qualifier", F.col("_l._ts").alias("ts"), "_l.value", F.col("put_id").alias("seq")
    )


def bulk_load_nested(spark: SparkSession, folder: str, region_bytes: int = layout.REGION_BYTES) -> DataFrame:
    """Bulk-load nested rows of several families; undeclared families are dropped silently."""
    out = fresh_dir(spark, "bulk_load_nested")
    cells = _nested_cells(spark, folder, versioned=False)
    return _load_new_table(spark, out, read_table(spark, folder, "put_batches"), cells, DECLARED_FAMILIES, region_bytes)


def bulk_load_versioned(spark: SparkSession, folder: str, region_bytes: int = layout.REGION_BYTES) -> DataFrame:
    """Bulk-load nested rows at explicit versions (load timestamp when absent)."""
    out = fresh_dir(spark, "bulk_load_versioned")
    cells = _nested_cells(spark, folder, versioned=True)
    return _load_new_table(spark, out, read_table(spark, folder, "put_batches"), cells, DECLARED_FAMILIES, region_bytes)


def region_balance_report(spark: SparkSession, folder: str, regions: int = BALANCE_REGIONS) -> DataFrame:
    """Per day and region under exact split keys for `regions` regions: the region's
    first key, its distinct keys and its lines (repeats included).

    Shows how evenly a day's lines spread when keys, not lines, are balanced;
    a hot terminal makes its region hold many more lines than keys suggest.
    """
    keyed = _lines(spark, folder).select(F.col("file_name").alias("day"), key_text("line").alias("key"))
    keys = keyed.distinct()
    sizes = keys.groupBy("day").agg(F.count(F.lit(1)).alias("distinct_keys")).withColumn("regions", F.lit(regions))
    splits = layout.exact_split_keys(keys, sizes)
    # splits has one row per day, holding regions - 1 keys.
    routed = keyed.join(F.broadcast(splits), "day", "left").withColumn(
        "region", layout.region_of(F.col("key"), F.coalesce(F.col("split_keys"), F.array().cast("array<string>")))
    )
    return routed.groupBy("day", "region").agg(
        F.min("key").alias("first_key"),
        F.count_distinct("key").alias("distinct_keys"),
        F.count(F.lit(1)).alias("lines"),
    )
