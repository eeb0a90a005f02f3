"""Puts, deletes, change-log replay and compaction on the stored day tables."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cells as C
from tessera.session import fresh_dir, materialize
from tessera.sources.store import CellTable
from tessera.sources.tables import read_table

# Families the day tables declare.
DECLARED_FAMILIES = ["GPSDATA", "STATUS", "NOTE"]
# Parameters of the registered deletes.
DELETE_FAMILY_SET = ["STATUS", "NOTE"]
DELETE_COLUMN_FAMILY = "GPSDATA"
DELETE_COLUMN_SET = ["JD", "WD"]
DELETE_QUALIFIER_SET = {"GPSDATA": ["JD"], "STATUS": ["speed"]}
POSITIONAL_HEADERS = ["GPSSJ", "JD", "WD"]
COMPACT_VERSIONS = 3
VERSION_OUT = ["day", "row_key", "family", "qualifier", "ts", "value"]


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    """gps_cells with one row per version (highest seq)."""
    return C.dedupe_versions(read_table(spark, folder, "gps_cells"))


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "delete_requests")


def load_gps_cells(spark: SparkSession, folder: str, root: str) -> CellTable:
    """Day tables that hold the cells of gps_cells."""
    table = CellTable(spark, root)
    table.append_log(read_table(spark, folder, "gps_cells").repartitionByRange(*C.ROW), families=DECLARED_FAMILIES)
    return table


# -- deletes -------------------------------------------------------------------
def delete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Remove rows named by requests without a family."""
    keys = _requests(spark, folder).where(F.col("family").isNull())
    return C.delete_rows(_stored(spark, folder), keys).select(*VERSION_OUT)


def delete_families(spark: SparkSession, folder: str) -> DataFrame:
    """Remove STATUS and NOTE from rows named by family-level requests."""
    r = _requests(spark, folder)
    keys = r.where(F.col("family").isNotNull() & F.col("qualifier").isNull())
    return C.delete_families(_stored(spark, folder), keys, DELETE_FAMILY_SET).select(*VERSION_OUT)


def _column_keys(spark: SparkSession, folder: str) -> DataFrame:
    r = _requests(spark, folder)
    return r.where(F.col("qualifier").isNotNull() & F.col("ts").isNull())


def delete_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all versions of GPSDATA:JD and GPSDATA:WD from rows named by column requests."""
    return C.delete_columns(_stored(spark, folder), _column_keys(spark, folder), DELETE_COLUMN_FAMILY, DELETE_COLUMN_SET).select(*VERSION_OUT)


def delete_qualifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Remove GPSDATA:JD and STATUS:speed from rows named by column requests."""
    return C.delete_qualifiers(_stored(spark, folder), _column_keys(spark, folder), DELETE_QUALIFIER_SET).select(*VERSION_OUT)


def delete_row_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each row removes its own GPSDATA qualifiers."""
    r = _column_keys(spark, folder).where(F.col("family") == DELETE_COLUMN_FAMILY)
    per_row = r.groupBy("day", "row_key").agg(F.collect_set("qualifier").alias("columns"))
    return C.delete_row_columns(_stored(spark, folder), per_row, DELETE_COLUMN_FAMILY).select(*VERSION_OUT)


def delete_row_qualifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Each row removes its own family -> qualifiers map."""
    # A pair without a family names no column.
    r = _column_keys(spark, folder).where(F.col("family").isNotNull())
    per_fam = r.groupBy("day", "row_key", "family").agg(F.collect_set("qualifier").alias("qs"))
    per_row = per_fam.groupBy("day", "row_key").agg(F.map_from_entries(F.collect_list(F.struct("family", "qs"))).alias("columns"))
    return C.delete_row_qualifiers(_stored(spark, folder), per_row).select(*VERSION_OUT)


def delete_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Remove single versions named by requests with a ts."""
    r = _requests(spark, folder).where(F.col("ts").isNotNull())
    return C.delete_versions(_stored(spark, folder), r).select(*VERSION_OUT)


def apply_delete_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all delete shapes in one job and write the new state of every touched day."""
    table = load_gps_cells(spark, folder, fresh_dir(spark, "apply_delete_requests"))
    requests = _requests(spark, folder)
    touched = [r[0] for r in requests.select("day").distinct().collect()]
    touched = [d for d in touched if table.cells.exists(d)]
    current = C.dedupe_versions(table.cells.read(touched))
    left = C.delete_by_shape(current, requests)
    table.cells.replace(left.repartitionByRange(*C.ROW), touched)
    return C.dedupe_versions(table.cells.read()).select(*VERSION_OUT)


# -- change log ----------------------------------------------------------------
def current_cells(table: CellTable, days: list[str] | None = None) -> DataFrame:
    """Cells of a table with every delete applied by seq: one row per surviving version."""
    tombs = C.merge_tombstones(table.tombstones.read(days))
    return C.dedupe_versions(C.remove_covered(table.cells.read(days), tombs))


def snapshot_day(table: CellTable, day: str, name: str) -> None:
    """Copy a day as it stands, with its deletes applied, under `name`."""
    rows = current_cells(table, [day]) if table.tombstones.exists(day) else None
    table.cells.snapshot(day, name, rows)


def append_mutations(table: CellTable, mutations: DataFrame) -> list[str]:
    """Append a batch of mutations to a table: puts as cells, deletes as tombstones.
    Returns the days written.

    Nothing is rewritten, so a batch costs its own size; reads apply the
    tombstones by seq, and compaction folds them in.
    """
    cells, deletes = (f(mutations).repartitionByRange(*C.ROW) for f in (C.puts_as_cells, C.tombstones))
    return table.append_log(cells, deletes, families=DECLARED_FAMILIES)


def compact_days(table: CellTable, days: list[str], max_versions: int | None = None) -> None:
    """Rewrite days as their current cells (deletes applied, optionally a version cap),
    key-sorted.  Tombstones stay, merged, so an older put replayed later remains hidden.
    Snapshots among `days` stay as they are."""
    seen, own = table.cells.files(days), set(table.cells.own_parts())
    days = [d for d in days if d in own]
    cur = current_cells(table, days)
    if max_versions is not None:
        cur = C.newest_versions(cur, max_versions).drop("version")
    ordered = cur.repartitionByRange("day", "row_key").sortWithinPartitions(
        "day", "row_key", "family", "qualifier", F.col("ts").desc()
    )
    table.cells.replace(ordered, days, families=DECLARED_FAMILIES, seen=seen)
    deletes = table.tombstones.files(days)
    split = [d for d, files in deletes.items() if len(files) > 1]
    merged = C.merge_tombstones(table.tombstones.read(split)).repartitionByRange(*C.ROW)
    table.tombstones.replace(merged, split, seen=deletes)


def replay_mutations(table: CellTable, mutations: DataFrame) -> list[str]:
    """Apply a batch of mutations and write the new state of every touched day."""
    touched = sorted(r[0] for r in mutations.select("table_name").distinct().collect())
    if not touched:
        return []
    append_mutations(table, mutations)
    compact_days(table, touched)
    return touched


def apply_mutations_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the whole change log onto the stored days; latest value of every column after."""
    table = load_gps_cells(spark, folder, fresh_dir(spark, "apply_mutations"))
    replay_mutations(table, read_table(spark, folder, "cell_mutations"))
    return C.latest_versions(table.cells.read()).select(*C.COLUMN, "value", "ts")


def compact_table(spark: SparkSession, folder: str, max_versions: int = COMPACT_VERSIONS) -> DataFrame:
    """Rewrite every day without shadowed duplicates and beyond `max_versions` per column,
    as key-sorted files."""
    table = load_gps_cells(spark, folder, fresh_dir(spark, "compact_table"))
    compact_days(table, table.cells.parts(), max_versions)
    return table.cells.read().select("seq", *VERSION_OUT)


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose latest value the change log added, removed or changed, against a copy of
    the day tables taken before it was applied."""
    table = load_gps_cells(spark, folder, fresh_dir(spark, "snapshot_changes"))
    before = materialize(scan_table(table).withColumnRenamed("value", "old_value"), "snapshot")
    replay_mutations(table, read_table(spark, folder, "cell_mutations"))
    old, new = F.col("old_value"), F.col("new_value")
    both = before.join(scan_table(table).withColumnRenamed("value", "new_value"), C.COLUMN, "full_outer")
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    return both.where(~old.eqNullSafe(new)).select(*C.COLUMN, change.alias("change"), "old_value", "new_value")


# -- a caller's own rows -----------------------------------------------------------
def put_cells(table: CellTable, cells: DataFrame, order: list[str]) -> None:
    """Store cells (day, row_key, family, qualifier, ts, value), from any of the flatten functions
    of operators.cells, in the day tables.

    A null ts means now, later than every other version.  Of equal versions the greatest by the
    columns `order` counts, and it replaces a stored one.  The cells follow what the change log has
    written so far, so its next delete finds them.  The stored cells are not read.
    """
    rows = stamp_cells(table, cells, order)
    newest = Observation()
    rows = rows.repartitionByRange(*C.ROW).observe(newest, F.max("ts").alias("ts"))
    table.cells.append(rows, families=DECLARED_FAMILIES)
    table.note_call(newest.get.get("ts"))


def stamp_cells(table: CellTable, cells: DataFrame, order: list[str]) -> DataFrame:
    """Cells as put_cells stores them: one per version, each with its time and write order."""
    position, newest = table.written()
    now = max(_batch_ts(cells), newest + 1)
    stamped = cells.withColumn("ts", F.coalesce("ts", F.lit(now)).cast("bigint"))
    last = C.dedupe_versions(stamped.select(*C.VERSION, "value", *order), order=F.struct(*order))
    return last.select(*C.VERSION, "value", F.lit(position).cast("bigint").alias("seq"), F.lit(time.time_ns()).alias("call"))


def delete_cells(table: CellTable, requests: DataFrame) -> None:
    """Delete rows, families, columns or versions (day, row_key, family, qualifier, ts; null from
    the level on) from the day tables.  Cells put later stay."""
    rows = C.requests_as_tombstones(requests, table.written()[0]).withColumn("call", F.lit(time.time_ns()))
    table.tombstones.append(rows.repartitionByRange(*C.ROW))


def scan_table(table: CellTable, days: list[str] | None = None) -> DataFrame:
    """Latest value of every column of the stored day tables, without what was deleted."""
    return C.latest_versions(current_cells(table, days)).select(*C.COLUMN, "value")


def edit_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Put a batch of nested rows into the stored day tables, apply a batch of deletes, scan them
    back.  Rows naming an undeclared family are rejected and reported."""
    out = fresh_dir(spark, "edit_stored_tables")
    table = load_gps_cells(spark, folder, out)
    put_cells(table, C.flatten_nested(_split_batches(spark, folder, out)), ["put_id", "pos"])
    delete_cells(table, _requests(spark, folder))
    return scan_table(table)


def write_beside_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Callers put rows into empty day tables before and after the change log writes to them; the
    latest value of every column after."""
    table = CellTable(spark, fresh_dir(spark, "write_beside_change_log"))
    put_cells(table, C.flatten_nested(read_table(spark, folder, "put_batches")), ["put_id", "pos"])
    stored = read_table(spark, folder, "gps_cells")
    puts = stored.withColumnRenamed("day", "table_name").withColumn("op", F.lit("put"))
    append_mutations(table, read_table(spark, folder, "cell_mutations").unionByName(puts))
    put_cells(table, read_table(spark, folder, "late_cells"), ["seq"])
    return scan_table(table)


# -- puts ----------------------------------------------------------------------
def _batch_ts(stored: DataFrame) -> int:
    """One batch timestamp later than every stored version."""
    newest = stored.agg(F.max("ts")).first()[0]
    return max(int(time.time() * 1000), (newest or 0) + 1)


def _split_batches(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """put_batches rows naming only declared families; the others are reported."""
    rows = read_table(spark, folder, "put_batches")
    bad = C.undeclared_rows(rows, DECLARED_FAMILIES)
    rows.where(bad).select("put_id", "day", "row_key").write.parquet(f"{out}/rejected")
    return rows.where(~bad)


def _stored_wo(stored: DataFrame) -> DataFrame:
    return stored.withColumn("_wo", F.struct(F.lit(0).alias("o"), F.col("seq").alias("a"), F.lit(0).alias("b")))


def _batch_wo(cells: DataFrame) -> DataFrame:
    return cells.withColumn(
        "_wo", F.struct(F.lit(1).alias("o"), F.col("put_id").cast("bigint").alias("a"), F.col("pos").cast("int").alias("b"))
    )


def put_nested(spark: SparkSession, folder: str, batch_ts: int | None = None) -> DataFrame:
    """Upsert nested rows at one batch timestamp; rows naming an undeclared family are rejected."""
    out = fresh_dir(spark, "put_nested")
    stored = read_table(spark, folder, "gps_cells")
    ts = batch_ts if batch_ts is not None else _batch_ts(stored)
    new = C.flatten_nested(_split_batches(spark, folder, out)).withColumn("ts", F.lit(ts).cast("bigint"))
    return C.upsert(_stored_wo(stored), _batch_wo(new)).select(*C.COLUMN, "value")


def put_versioned(spark: SparkSession, folder: str, batch_ts: int | None = None) -> DataFrame:
    """Upsert nested rows at their own versions (batch timestamp when absent); an
    element older than the stored newest version does not displace it."""
    out = fresh_dir(spark, "put_versioned")
    stored = read_table(spark, folder, "gps_cells")
    ts = batch_ts if batch_ts is not None else _batch_ts(stored)
    new = C.flatten_nested(_split_batches(spark, folder, out)).withColumn(
        "ts", F.coalesce(F.col("ts"), F.lit(ts)).cast("bigint")
    )
    return C.upsert(_stored_wo(stored), _batch_wo(new)).select(*C.COLUMN, "value", "ts")


def positional_rows(lines: DataFrame) -> DataFrame:
    """Clean day lines as positional rows: day, row_key = field 0, values = the rest."""
    f = F.split(F.col("line"), ",", -1)
    return lines.select("seq", F.col("file_name").alias("day"), F.get(f, 0).alias("row_key"), F.slice(f, F.lit(2), F.size(f)).alias("values"))


def put_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Zip clean day lines with GPSSJ, JD, WD into GPSDATA cells at one batch timestamp;
    the highest-seq line wins for one column."""
    return positional_put(positional_rows(read_table(spark, folder, "gps_day_lines")), POSITIONAL_HEADERS)


def positional_put(rows: DataFrame, headers: list[str], family: str = "GPSDATA") -> DataFrame:
    """Latest value per column after putting positional rows (day, row_key, seq, values)
    in seq order; within one row a repeated header keeps its last position."""
    cells = C.flatten_positional(rows, headers).withColumn("family", F.lit(family)).withColumn("ts", F.lit(0).cast("bigint"))
    order = F.struct(F.col("seq"), F.col("pos"))
    return C.latest_versions(cells.select(*C.COLUMN, "ts", "value", "seq", "pos"), order=order).select(*C.COLUMN, "value")


def apply_mutations_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Apply cell_mutations as a stream over the stored days, checkpointed; latest values after."""
    from tessera.streaming.changes import apply_stream_to_table, table_stream

    out = fresh_dir(spark, "apply_mutations_stream")
    table = load_gps_cells(spark, folder, out)
    stream = table_stream(spark, folder, "cell_mutations")
    apply_stream_to_table(stream, table, f"{out}/checkpoint").awaitTermination()
    return C.latest_versions(current_cells(table)).select(*C.COLUMN, "value", "ts")
