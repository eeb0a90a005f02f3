"""The GPS search index as a table of documents keyed by (doc_type, doc_id).

Documents come from three places: a batch join of clean fixes to the bus
dimension, puts of a fix time in the change log, and a rebuild from stored
cells.  Deletes in the change log remove whole documents.  The index table
also keeps, per document, the seq of the last change applied and a
tombstone flag, so replayed or late copies of old changes are ignored and a
result does not depend on how the change log is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import at_least, day_of_value, terminal_of_key
from tessera.operators.cells import DELETE_OPS
from tessera.operators.enrich import enrich

DOC_KEY = ["doc_type", "doc_id"]
DOC_FIELDS = ["terminal_id", "row_key", "gps_time", "line_name"]
DOC_COLUMNS = DOC_KEY + DOC_FIELDS
# Qualifier holding the fix time; a put carrying it makes a document.
TIME_QUALIFIER = "GPSSJ"
MIN_KEY_CHARS = 10


def document_from_fix(row_key: Column, gps_time: Column, doc_type: Column) -> list[Column]:
    """Document columns of a fix; coordinates are not indexed."""
    return [
        doc_type.alias("doc_type"),
        row_key.alias("doc_id"),
        terminal_of_key(row_key).alias("terminal_id"),
        row_key.alias("row_key"),
        gps_time.alias("gps_time"),
    ]


def changes_from_puts(mutations: DataFrame, lookup: DataFrame) -> DataFrame:
    """One upsert per put of the fix time (any family) whose row key and value have at
    least 10 characters: seq plus the document, typed by the value's date."""
    puts = mutations.dropDuplicates(["seq"]).where(
        (F.col("op") == "put")
        & (F.col("qualifier") == TIME_QUALIFIER)
        & at_least("row_key", MIN_KEY_CHARS)
        & at_least("value", MIN_KEY_CHARS)
    )
    docs = puts.select("seq", *document_from_fix(F.col("row_key"), F.col("value"), day_of_value("value")))
    return enrich(docs, lookup, F.col("terminal_id"), how="left").select("seq", *DOC_COLUMNS)


def changes_from_deletes(mutations: DataFrame, any_delete: bool = False) -> DataFrame:
    """One document removal per delete mutation, typed by the table written.

    Any delete removes the whole document, even when the row keeps other
    cells.  With any_delete, every op starting with 'delete_' counts.
    """
    is_delete = F.col("op").startswith("delete_") if any_delete else F.col("op").isin(*DELETE_OPS)
    return (
        mutations.dropDuplicates(["seq"])
        .where(is_delete)
        .select("seq", F.col("table_name").alias("doc_type"), F.col("row_key").alias("doc_id"), "op")
    )


def _seq_if(cond: Column) -> Column:
    return F.when(cond, F.col("seq"))


def merge_upserts(upserts: DataFrame) -> DataFrame:
    """Fold upserts into one document each: every field takes the value of the
    highest-seq upsert that carried it non-null."""
    aggs = [F.max_by(c, _seq_if(F.col(c).isNotNull())).alias(c) for c in DOC_FIELDS]
    return upserts.groupBy(*DOC_KEY).agg(*aggs).select(*DOC_COLUMNS)


def apply_changes(state: DataFrame, upserts: DataFrame, removals: DataFrame) -> DataFrame:
    """Apply upserts (seq + document) and removals (seq, doc_type, doc_id) in seq order
    to an index state (documents with seq and deleted flag).

    Changes at or below a document's applied seq are copies already applied.
    After the last removal of a document only later upserts count; without a
    removal, fields an upsert does not carry (a NULL line name) keep the
    stored value.  Returns the new state of the touched documents.
    """
    changes = upserts.select("seq", *DOC_COLUMNS, F.lit(False).alias("_del")).unionByName(
        removals.select(
            "seq", *DOC_KEY, *[F.lit(None).cast("string").alias(c) for c in DOC_FIELDS], F.lit(True).alias("_del")
        )
    )
    applied = state.select(*DOC_KEY, F.col("seq").alias("_state_seq"))
    fresh = changes.join(applied, DOC_KEY, "left").where(
        F.col("_state_seq").isNull() | (F.col("seq") > F.col("_state_seq"))
    ).drop("_state_seq")
    last_del = F.max(_seq_if(F.col("_del"))).alias("_last_del")
    per_doc = fresh.groupBy(*DOC_KEY).agg(last_del, F.max("seq").alias("_last"))
    after = fresh.join(per_doc, DOC_KEY).where(
        ~F.col("_del") & (F.col("_last_del").isNull() | (F.col("seq") > F.col("_last_del")))
    )
    folded = after.groupBy(*DOC_KEY).agg(*[F.max_by(c, _seq_if(F.col(c).isNotNull())).alias(c) for c in DOC_FIELDS])
    batch = per_doc.join(folded, DOC_KEY, "left")
    old = state.select(*DOC_KEY, *[F.col(c).alias("_old_" + c) for c in DOC_FIELDS], F.col("deleted").alias("_old_del"))
    j = batch.join(old, DOC_KEY, "left")
    has_put = F.col("gps_time").isNotNull() | F.col("row_key").isNotNull()
    keep_old = F.col("_last_del").isNull() & ~F.coalesce(F.col("_old_del"), F.lit(True))
    fields = [
        F.when(has_put, F.coalesce(F.col(c), F.when(keep_old, F.col("_old_" + c))))
        .when(keep_old, F.col("_old_" + c))
        .alias(c)
        for c in DOC_FIELDS
    ]
    deleted = ~has_put & (F.col("_last_del").isNotNull() | F.coalesce(F.col("_old_del"), F.lit(True)))
    return j.select(*DOC_KEY, *fields, F.col("_last").alias("seq"), deleted.alias("deleted"))


def present(state: DataFrame) -> DataFrame:
    """Documents of an index state that are not removed."""
    return state.where(~F.col("deleted")).select(*DOC_COLUMNS)
