"""Apply the change log as a stream: to the day tables, and to the GPS index.

The change log arrives as Parquet files in seq order.  Each micro-batch is
appended with foreachBatch: puts as cells and deletes as tombstones to the
day tables, and document changes to the index's change log.  Nothing is
rewritten per batch, so a batch costs its own size; reads apply everything
by seq, and compaction folds it in.  The tables carry the state, so no
streaming state store or watermark is needed.  The checkpoint records which
files were processed, so a restart loses no batch.  A batch run again after a
failure is appended again, and reads count each seq once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import enrich, index
from tessera.plans.indexing import append_index_changes, compact_index
from tessera.plans.writes import append_mutations, compact_days
from tessera.sources.store import CellTable, PartitionedStore

# Epochs between automatic compactions, which keep the number of appended folders a read
# must merge bounded.
COMPACT_EVERY = 50

MUTATION_SCHEMA = (
    "seq BIGINT, table_name STRING, op STRING, row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING"
)


def mutation_stream(
    spark: SparkSession, path: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The change log under a folder as a streaming DataFrame (oldest files first)."""
    reader = spark.readStream.schema(MUTATION_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """`<folder>/<name>.parquet` as a stream of mutations, whether it is one file or a folder of them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return mutation_stream(spark, path.toString())
    return mutation_stream(spark, folder, file_glob=f"{name}.parquet")


def _start(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def apply_stream_to_table(
    stream: DataFrame,
    table: CellTable,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Append every micro-batch of mutations to the day tables it touches; every
    `compact_every` epochs the days written since are compacted."""

    grown: set[str] = set()

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            grown.update(append_mutations(table, batch))
            if compact_every and epoch_id % compact_every == compact_every - 1:
                compact_days(table, sorted(grown))
                grown.clear()
        finally:
            batch.unpersist()

    return _start(stream, handle, checkpoint, available_now, processing_time)


def sync_index_from_stream(
    stream: DataFrame,
    changes: PartitionedStore,
    load_bus_info: Callable[[], DataFrame],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    state: PartitionedStore | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep the GPS index current: puts of the fix time become upserts, any delete a
    removal, appended to the index change log.  The dimension is read again for
    every batch, as a live lookup.  With a document `state` store, every
    `compact_every` epochs the change log is folded into it."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            lookup = enrich.lookup_table(load_bus_info())
            upserts = index.changes_from_puts(batch, lookup)
            removals = index.changes_from_deletes(batch, any_delete=True).select("seq", "doc_type", "doc_id")
            append_index_changes(changes, upserts, removals)
            if state is not None and compact_every and epoch_id % compact_every == compact_every - 1:
                compact_index(state, changes)
        finally:
            batch.unpersist()

    return _start(stream, handle, checkpoint, available_now, processing_time)
