"""A feed of what happens to each index document, from the stream of table puts and deletes.

A document's last row in the feed is its state for the next batch, so a change is told together with what
it replaced, whatever the batch boundaries, and a restart goes on where the last batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import at_least, day_of_value
from tessera.operators.index import DOC_KEY, MIN_KEY_CHARS, TIME_QUALIFIER
from tessera.session import fresh_dir
from tessera.streaming.changes import table_stream

FEED_SCHEMA = "seq bigint, doc_type string, doc_id string, change string, gps_time string, old_time string, revision bigint"
# Batches between collections of the documents' last changes, which keep what a batch reads bounded.
COLLECT_EVERY = 50


def document_writes(mutations: DataFrame) -> DataFrame:
    """Each put of a fix time, and each delete, with the document it concerns: seq, doc_type, doc_id and
    gps_time, which is null for a delete."""
    is_delete = F.col("op").startswith("delete_")
    is_put = (F.col("op") == "put") & (F.col("qualifier") == TIME_QUALIFIER) & at_least("row_key", MIN_KEY_CHARS) & at_least("value", MIN_KEY_CHARS)
    doc_type = F.when(is_delete, F.col("table_name")).otherwise(day_of_value("value"))
    return mutations.where(is_delete | is_put).select(
        "seq", doc_type.alias("doc_type"), F.col("row_key").alias("doc_id"), F.when(~is_delete, F.col("value")).alias("gps_time")
    )


def document_changes(writes: DataFrame, known: DataFrame) -> DataFrame:
    """The feed rows of some writes and deletes (see document_writes), given the last earlier feed row of each document."""
    one = Window.partitionBy("doc_type", "doc_id").orderBy(F.col("last_revision").isNull(), "seq")
    before = one.rowsBetween(Window.unboundedPreceding, -1)
    is_put = F.col("gps_time").isNotNull()
    rows = writes.unionByName(known.select(*writes.columns, F.col("revision").alias("last_revision")), allowMissingColumns=True)
    # A row at or below an earlier seq is a replay.
    rows = rows.withColumn("_seen", F.max("seq").over(before)).where("_seen IS NULL OR seq > _seen")
    rows = rows.withColumn("old_time", F.lag("gps_time").over(one))
    rows = rows.withColumn("_puts", F.sum(F.when(is_put, F.coalesce("last_revision", F.lit(1))).otherwise(0)).over(one))
    rows = rows.withColumn("_gone", F.coalesce(F.max(F.when(~is_put, F.col("_puts"))).over(before), F.lit(0)))
    change = F.when(~is_put, "removed").when(F.col("old_time").isNull(), "added").otherwise("updated")
    # A delete of a document that does not exist changes nothing.
    found = rows.where(F.col("last_revision").isNull() & (is_put | F.col("old_time").isNotNull()))
    return found.select("seq", "doc_type", "doc_id", change.alias("change"), "gps_time", "old_time", (F.col("_puts") - F.col("_gone")).alias("revision"))


def last_changes(feed: DataFrame) -> DataFrame:
    """The last feed row of each document."""
    rest = [c for c in feed.columns if c not in DOC_KEY]
    return feed.groupBy(*DOC_KEY).agg(F.max_by(F.struct(*rest), "seq").alias("_l")).select(*DOC_KEY, "_l.*")


def follow_documents(
    mutations: DataFrame, path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None,
    collect_every: int = COLLECT_EVERY,
) -> StreamingQuery:
    """Write the feed of a stream of mutations, which arrives in seq order, to Parquet files under `path`.

    One row per write, and per delete of a document that exists: seq, doc_type, doc_id, change (added,
    updated or removed), gps_time after it, old_time before it, and revision, the number of writes since
    the document was added.  Each batch has a folder, which it replaces when it runs again.  Every
    `collect_every` batches the last change of every document is collected beside the checkpoint's own files.
    """
    spark = mutations.sparkSession

    def read(folders: list[str]) -> DataFrame:
        return spark.read.schema(FEED_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], FEED_SCHEMA)

    def handle(batch: DataFrame, number: int) -> None:
        start = number // collect_every * collect_every
        collected = f"{checkpoint}/documents/before={start}"
        if start and number == start:
            older = [f"{checkpoint}/documents/before={start - collect_every}"] if start > collect_every else []
            feed = read(older + [f"{path}/batch={n}" for n in range(start - collect_every, start)])
            last_changes(feed).repartitionByRange(*DOC_KEY).write.mode("overwrite").parquet(collected)
        writes = document_writes(batch)
        earlier = ([collected] if start else []) + [f"{path}/batch={n}" for n in range(start, number)]
        known = read(earlier)
        if earlier:
            known = last_changes(known.join(writes.select(*DOC_KEY).distinct(), DOC_KEY, "left_semi"))
        document_changes(writes, known).write.mode("overwrite").parquet(f"{path}/batch={number}")

    writer = mutations.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time or "0 seconds"}
    return writer.trigger(**trigger).start()


def follow_document_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The feed of all changes to index documents in the change log, read as a stream."""
    out = fresh_dir(spark, "document_changes")
    follow_documents(table_stream(spark, folder, "cell_mutations"), f"{out}/feed", f"{out}/checkpoint").awaitTermination()
    return spark.read.schema(FEED_SCHEMA).parquet(f"{out}/feed").drop("batch")
