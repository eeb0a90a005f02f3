"""Building and maintaining the GPS search index."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import at_least, day_of_value, terminal_of_key
from tessera.functions.times import time_rank
from tessera.operators import enrich, gps, index
from tessera.operators.index import DOC_COLUMNS, DOC_KEY
from tessera.plans.scans import FIX_QUALIFIERS
from tessera.session import fresh_dir, materialize, run_name
from tessera.sources.store import CellTable, PartitionedStore, index_changes, index_table
from tessera.sources.tables import read_table

# Taken from the line numbers of loaded rows, so that they precede the change log.
LOADED_BEFORE = 1 << 62
# Day table written by put_day_and_sync_index.
PUT_DAY = "20240510"
GPS_FAMILY = "GPSDATA"


def _lookup(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.lookup_table(read_table(spark, folder, "bus_info"))


def refresh_line_names(store: PartitionedStore, lines: DataFrame) -> DataFrame:
    """Update the line name of the documents whose terminal has another line now.

    lines: one row per terminal (terminal_id, line_name), see enrich.lookup_table.  A terminal without a line there
    keeps its documents' name.  Only document types with such documents are rewritten.
    Returns those documents: doc_type, doc_id, terminal_id, old_line, new_line.
    """
    seen = store.files()
    stored = index.present(store.read()).withColumnRenamed("line_name", "old_line")
    known = lines.where(F.col("line_name").isNotNull()).withColumnRenamed("line_name", "new_line")
    both = enrich.join_dimension(stored, known, F.col("terminal_id"), "terminal_id")
    outdated = both.where(~F.col("old_line").eqNullSafe(F.col("new_line")))
    outdated = materialize(outdated.select(*DOC_KEY, "terminal_id", "old_line", "new_line"), "outdated_lines")
    types = [r[0] for r in outdated.select("doc_type").distinct().collect()]
    if types:
        new = store.read(types).join(outdated.select(*DOC_KEY, "new_line"), DOC_KEY, "left")
        new = new.withColumn("line_name", F.coalesce("new_line", "line_name"))
        store.replace(new.repartitionByRange(*DOC_KEY), types, seen=seen)
    return outdated


def dimension_stats(bus_info: DataFrame) -> DataFrame:
    """Per terminal: the greatest line name and how many dimension rows it has.

    Joining fixes to this instead of to every dimension row gives the same
    documents (all rows of one fix share a terminal) without multiplying
    rows, and the row count still yields the joined-row figure.
    """
    return bus_info.groupBy("terminal_id").agg(
        F.max("line_name").alias("line_name"), F.count(F.lit(1)).alias("_dim_rows")
    )


def write_documents(store: PartitionedStore, docs: DataFrame) -> list[str]:
    """Write documents (DOC_COLUMNS + seq) into the index, replacing existing ones by
    (doc_type, doc_id); only the document types present in `docs` are rewritten.

    `docs` should be materialized (it is read for the type list and the rewrite).
    """
    types = [r[0] for r in docs.select("doc_type").distinct().collect()]
    new = docs.select(*DOC_COLUMNS, F.col("seq").cast("bigint"), F.lit(False).alias("deleted"))
    if store.files(types):
        current = store.read(types)
        new = current.join(docs.select(*DOC_KEY), DOC_KEY, "left_anti").unionByName(new)
    store.replace(new.repartitionByRange(*DOC_KEY), types)
    return types


def before_changes(rows: DataFrame) -> DataFrame:
    """Rows numbered by file line, renumbered to come before every change of the log.

    Line numbers and the log's seq are separate counts; a loaded row must give way to any
    later put or delete.  The order among the rows stays.
    """
    return rows.withColumn("seq", F.col("seq") - F.lit(LOADED_BEFORE))


def batch_documents(fixes: DataFrame, bus_info: DataFrame, doc_type: str, order) -> tuple[DataFrame, DataFrame]:
    """Documents of fixes joined on the terminal (first 10 characters of the key) to the
    dimension, one per (doc_type, doc_id) from the fix with the greatest `order`, and
    the joined-row count per doc type before documents collapse."""
    f = fixes.withColumn("terminal_id", terminal_of_key("row_key")).withColumn("doc_type", F.col(doc_type))
    joined = enrich.enrich(f, dimension_stats(bus_info), F.col("terminal_id"), how="inner")
    best = F.max_by(F.struct("terminal_id", "row_key", "gps_time", "line_name", "seq"), order).alias("_d")
    per_doc = joined.groupBy("doc_type", F.col("row_key").alias("doc_id")).agg(
        best, F.sum("_dim_rows").alias("_joined")
    )
    # One pass: documents are checkpointed, and the joined-row counts (rows before
    # documents collapse) are summed from them.
    per_doc = materialize(per_doc, "index_docs")
    docs = per_doc.select("doc_type", "doc_id", "_d.terminal_id", "_d.row_key", "_d.gps_time", "_d.line_name", "_d.seq")
    counts = per_doc.groupBy("doc_type").agg(F.sum("_joined").alias("joined_rows"))
    return docs, counts


def fix_documents(fixes: DataFrame, bus_info: DataFrame) -> DataFrame:
    """Documents of fixes of which there is one per (day, row_key), joined to the dimension as in batch_documents."""
    docs = fixes.select("seq", *index.document_from_fix(F.col("row_key"), F.col("gps_time"), F.col("day")))
    return enrich.enrich(docs, enrich.terminal_lines(bus_info), F.col("terminal_id"), how="inner")


def _clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    return gps.parse_clean(read_table(spark, folder, "gps_day_lines"))


def build_gps_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index all clean days: join fixes to the bus dimension, one document per
    (day, row key) from the highest-seq fix, replacing existing documents."""
    return index_job(
        spark,
        read_table(spark, folder, "gps_day_lines"),
        read_table(spark, folder, "bus_info"),
        fresh_dir(spark, "build_gps_index"),
    )


def index_job(spark: SparkSession, day_lines: DataFrame, bus_info: DataFrame, out: str) -> DataFrame:
    """Index clean day lines (seq, file_name, line) against the bus dimension
    (line_no, bus_id, line_name, terminal_id), e.g. from sources.files, into the
    index under `out`; writes a folder per run under `out`/quarantine and
    `out`/joined_counts and returns the documents present.  Running it again on the
    same index replaces the documents of the days given."""
    parsed, run = gps.parse_clean(day_lines), run_name()
    gps.clean_quarantine(parsed).write.parquet(f"{out}/quarantine/{run}")
    fixes = gps.well_formed(parsed).withColumnRenamed("file_name", "day")
    docs, counts = batch_documents(fixes, bus_info, "day", F.col("seq"))
    counts.write.parquet(f"{out}/joined_counts/{run}")
    store = index_table(spark, out)
    write_documents(store, before_changes(docs))
    return index.present(store.read())


def raw_to_gps_index(spark: SparkSession, folder: str) -> DataFrame:
    """Raw days straight to index documents: clean, enrich, keep the fix last in clean order."""
    out = fresh_dir(spark, "raw_to_gps_index")
    parsed = gps.parse_raw(read_table(spark, folder, "gps_raw_lines"))
    gps.raw_quarantine(parsed).write.parquet(f"{out}/quarantine")
    fixes = gps.clean_fixes(parsed)
    order = F.struct(time_rank(F.col("gps_time")).alias("r"), F.col("seq").alias("s"))
    docs, counts = batch_documents(fixes, read_table(spark, folder, "bus_info"), "day", order)
    counts.write.parquet(f"{out}/joined_counts")
    store = index_table(spark, out)
    write_documents(store, before_changes(docs))
    return index.present(store.read())


def changes_from_puts(spark: SparkSession, folder: str) -> DataFrame:
    """Index upserts implied by puts of the fix time in the change log."""
    return index.changes_from_puts(read_table(spark, folder, "cell_mutations"), _lookup(spark, folder))


def changes_from_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Index removals implied by deletes in the change log."""
    return index.changes_from_deletes(read_table(spark, folder, "cell_mutations"))


def index_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """All put-derived upserts merged field by field into an empty index."""
    return index.merge_upserts(changes_from_puts(spark, folder))


def rebuild_index_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """Documents from the stored cells' latest fix time per row, covering bulk-loaded
    rows that never produced change events; replaces documents of the rebuilt types."""
    out = fresh_dir(spark, "rebuild_index")
    cells = read_table(spark, folder, "gps_cells").where(F.col("qualifier") == index.TIME_QUALIFIER)
    latest = cells.groupBy("day", "row_key").agg(F.max(F.struct("ts", "seq", "value")).alias("_l"))
    ok = latest.where(at_least("row_key", index.MIN_KEY_CHARS) & at_least(F.col("_l.value"), index.MIN_KEY_CHARS))
    docs = ok.select(
        *index.document_from_fix(F.col("row_key"), F.col("_l.value"), day_of_value(F.col("_l.value"))),
        F.struct("_l.ts", "_l.seq").alias("_o"),
        F.col("_l.seq").alias("seq"),
    )
    best = F.max_by(F.struct("terminal_id", "row_key", "gps_time", "seq"), "_o").alias("_d")
    one = docs.groupBy(*DOC_KEY).agg(best).select(*DOC_KEY, "_d.*")
    enriched = enrich.enrich(one, _lookup(spark, folder), F.col("terminal_id"), how="left")
    store = index_table(spark, out)
    write_documents(store, materialize(enriched, "index_docs"))
    return index.present(store.read())


def put_day_and_sync_index(spark: SparkSession, folder: str, day: str = PUT_DAY) -> DataFrame:
    """Write one clean day into its table by puts; each put upserts its fix's document."""
    out = fresh_dir(spark, "put_day_and_sync")
    parsed = _clean_lines(spark, folder).where(F.col("file_name") == day)
    gps.clean_quarantine(parsed).write.parquet(f"{out}/quarantine")
    fixes = gps.well_formed(parsed)
    put_ts = int(time.time() * 1000)
    cells = gps_to_cells(fixes.withColumnRenamed("file_name", "day"), put_ts)
    table = CellTable(spark, out)
    table.cells.create([(day, [GPS_FAMILY], [])])
    table.cells.append(cells, create_missing=False)
    upserts = fixes.where(at_least("row_key", index.MIN_KEY_CHARS) & at_least("gps_time", index.MIN_KEY_CHARS)).select(
        "seq", *index.document_from_fix(F.col("row_key"), F.col("gps_time"), day_of_value(F.col("gps_time")))
    )
    upserts = enrich.enrich(upserts, _lookup(spark, folder), F.col("terminal_id"), how="left")
    return sync_documents(spark, index_table(spark, out), upserts, None)


def sync_documents(spark: SparkSession, store: PartitionedStore, upserts: DataFrame, removals: DataFrame | None) -> DataFrame:
    """Apply upserts and removals to the index store in seq order; return present documents."""
    apply_to_index(spark, store, upserts, removals)
    return index.present(store.read())


def apply_to_index(spark: SparkSession, store: PartitionedStore, upserts: DataFrame, removals: DataFrame | None) -> list[str]:
    """Apply upserts and removals to the index store in seq order, rewriting only the
    touched document types; returns them."""
    if removals is None:
        removals = spark.createDataFrame([], "seq BIGINT, doc_type STRING, doc_id STRING")
    upserts = materialize(upserts, "index_upserts")
    removals = materialize(removals, "index_removals")
    keys = upserts.select("doc_type").unionByName(removals.select("doc_type")).distinct()
    types = [r[0] for r in keys.collect()]
    state = store.read(types)
    new_state = index.apply_changes(state, upserts, removals)
    merged = state.join(new_state.select(*DOC_KEY), DOC_KEY, "left_anti").unionByName(new_state)
    store.replace(merged.repartitionByRange(*DOC_KEY), types)
    return types


def gps_to_cells(fixes: DataFrame, ts: int, family: str = GPS_FAMILY, columns: dict[str, str] = FIX_QUALIFIERS) -> DataFrame:
    """Each fix (day, row_key, gps_time, lon, lat, seq) as one cell per qualifier of `columns`: GPSSJ, JD and WD."""
    qv = F.array(*[F.struct(F.lit(q).alias("q"), F.col(c).alias("v")) for q, c in columns.items()])
    return before_changes(fixes).select("day", "row_key", "seq", F.explode(qv).alias("_c")).select(
        "day",
        "row_key",
        F.lit(family).alias("family"),
        F.col("_c.q").alias("qualifier"),
        F.lit(ts).cast("bigint").alias("ts"),
        F.col("_c.v").alias("value"),
        "seq",
    )


def index_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that differ between the batch-built index (clean day files joined to
    the dimension) and the change-synced index (the change log applied in seq order),
    or that exist in only one.  status is batch_only, sync_only or differs;
    differing lists the fields that disagree."""
    fixes = gps.well_formed(_clean_lines(spark, folder)).withColumnRenamed("file_name", "day")
    batch, _ = batch_documents(fixes, read_table(spark, folder, "bus_info"), "day", F.col("seq"))
    mutations = read_table(spark, folder, "cell_mutations")
    upserts = index.changes_from_puts(mutations, _lookup(spark, folder))
    removals = index.changes_from_deletes(mutations)
    empty = spark.createDataFrame([], "doc_type STRING, doc_id STRING, terminal_id STRING, row_key STRING, gps_time STRING, line_name STRING, seq BIGINT, deleted BOOLEAN")
    synced = index.present(index.apply_changes(empty, upserts, removals))
    fields = index.DOC_FIELDS
    b = batch.select(*DOC_KEY, *[F.col(c).alias("batch_" + c) for c in fields], F.lit(True).alias("_b"))
    s = synced.select(*DOC_KEY, *[F.col(c).alias("sync_" + c) for c in fields], F.lit(True).alias("_s"))
    j = b.join(s, DOC_KEY, "full_outer")
    differing = F.filter(
        F.array(*[F.when(~F.col("batch_" + c).eqNullSafe(F.col("sync_" + c)), F.lit(c)) for c in fields]),
        lambda x: x.isNotNull(),
    )
    status = F.when(F.col("_s").isNull(), F.lit("batch_only")).when(F.col("_b").isNull(), F.lit("sync_only")).otherwise(
        F.lit("differs")
    )
    return (
        j.withColumn("status", status)
        .withColumn("differing", F.when(F.col("status") == "differs", differing).otherwise(F.array().cast("array<string>")))
        .where((F.col("status") != "differs") | (F.size("differing") > 0))
        .select(*DOC_KEY, "status", "differing", *["batch_" + c for c in fields], *["sync_" + c for c in fields])
    )


def mutation_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Change-log rows that are replayed, or that the index sync skips or files under
    another day: one row per seq with its sorted reasons."""
    m = read_table(spark, folder, "cell_mutations")
    per_seq = m.groupBy("seq").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first(F.struct("table_name", "op", "row_key", "family", "qualifier", "value"), ignorenulls=False).alias("_m"),
    )
    r = F.col("_m")
    gps_put = (r["op"] == "put") & (r["qualifier"] == index.TIME_QUALIFIER)
    value_len = F.length(r["value"])
    reasons = F.array(
        F.when(F.col("_copies") > 1, F.lit("replayed")),
        F.when(F.length(r["row_key"]) < index.MIN_KEY_CHARS, F.lit("short_key")),
        F.when(gps_put & (value_len < index.MIN_KEY_CHARS), F.lit("short_time")),
        F.when(
            gps_put & (value_len >= index.MIN_KEY_CHARS) & (day_of_value(r["value"]) != r["table_name"]),
            F.lit("other_day"),
        ),
        F.when(gps_put & ~r["family"].eqNullSafe(F.lit(GPS_FAMILY)), F.lit("other_family")),
    )
    listed = per_seq.select("seq", r["table_name"].alias("table_name"), r["op"].alias("op"), r["row_key"].alias("row_key"),
                            F.array_sort(F.filter(reasons, lambda x: x.isNotNull())).alias("reasons"))
    return listed.where(F.size("reasons") > 0)


def append_index_changes(changes: PartitionedStore, upserts: DataFrame, removals: DataFrame) -> None:
    """Append upserts and removals to an index change log, without touching documents."""
    rows = upserts.select("seq", *DOC_COLUMNS, F.lit(False).alias("removal")).unionByName(
        removals.select(
            "seq", *DOC_KEY, *[F.lit(None).cast("string").alias(c) for c in index.DOC_FIELDS], F.lit(True).alias("removal")
        )
    )
    changes.append(rows.repartitionByRange(*DOC_KEY))


def current_index(state: PartitionedStore, changes: PartitionedStore, types: list[str] | None = None) -> DataFrame:
    """Index state (documents with applied seq and tombstone flag) with the change log
    applied in seq order.  Changes already folded into the state are skipped by seq."""
    base = state.read(types)
    log = changes.read(types)
    ups = log.where(~F.col("removal")).drop("removal")
    rms = log.where(F.col("removal")).select("seq", *DOC_KEY)
    new = index.apply_changes(base, ups, rms)
    return base.join(new.select(*DOC_KEY), DOC_KEY, "left_anti").unionByName(new)


def compact_index(state: PartitionedStore, changes: PartitionedStore) -> None:
    """Fold the change log into the document state of the types it touches, then drop
    the folded changes from the log."""
    seen = changes.files()
    types = sorted(seen)
    if not types:
        return
    state.replace(materialize(current_index(state, changes, types), "index_state").repartitionByRange(*DOC_KEY), types)
    # Changes appended meanwhile stay in the log.
    changes.replace(changes.spark.createDataFrame([], changes.schema), types, seen=seen)


def sync_index_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keep an (initially empty) GPS index current from cell_mutations read as a stream."""
    from tessera.streaming.changes import sync_index_from_stream, table_stream

    out = fresh_dir(spark, "sync_index_stream")
    state, log = index_table(spark, out), index_changes(spark, out)
    stream = table_stream(spark, folder, "cell_mutations")
    q = sync_index_from_stream(
        stream, log, lambda: read_table(spark, folder, "bus_info"), f"{out}/checkpoint", state=state
    )
    q.awaitTermination()
    return index.present(current_index(state, log))


def index_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: stored rows that carry a fix time, how many of them the batch-built GPS
    index covers, how many it misses, and index documents with no stored row.

    Bulk loads write no change events, so a day loaded that way and never
    indexed shows up here with unindexed rows.
    """
    stored = (
        read_table(spark, folder, "gps_cells")
        .where(F.col("qualifier") == index.TIME_QUALIFIER)
        .select("day", "row_key")
        .distinct()
        .withColumn("_t", F.lit(True))
    )
    fixes = gps.well_formed(_clean_lines(spark, folder)).withColumnRenamed("file_name", "day")
    docs, _ = batch_documents(fixes, read_table(spark, folder, "bus_info"), "day", F.col("seq"))
    indexed = docs.select(F.col("doc_type").alias("day"), F.col("doc_id").alias("row_key"), F.lit(True).alias("_i"))
    both = stored.join(indexed, ["day", "row_key"], "full_outer")
    t, i = F.coalesce(F.col("_t"), F.lit(False)), F.coalesce(F.col("_i"), F.lit(False))
    return both.groupBy("day").agg(
        F.count(F.when(t, 1)).alias("stored_rows"),
        F.count(F.when(t & i, 1)).alias("indexed_rows"),
        F.count(F.when(t & ~i, 1)).alias("unindexed_rows"),
        F.count(F.when(~t & i, 1)).alias("index_only_docs"),
    )
