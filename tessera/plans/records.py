"""Search indexes filled from CSV files of the caller's choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import materialize
from tessera.sources.files import read_csv
from tessera.sources.store import PartitionedStore

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("index_name", T.StringType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
    ]
)


def record_indexes(spark: SparkSession, root: str) -> PartitionedStore:
    """Named indexes of documents with free fields; one partition per index."""
    return PartitionedStore(spark, f"{root}/records", "index_name", RECORD_SCHEMA)


def load_csv(store: PartitionedStore, path: str, fields: list[str], index_name: str, line_end: str | None = None) -> DataFrame:
    """Load a CSV file without header into the index `index_name`, and return that index.

    fields: the names of the file's fields; the first one is the document id.  The last record
    of an id replaces its whole document.
    """
    rows = read_csv(store.spark, path, fields, line_end)
    values = F.create_map(*[x for f in fields[1:] for x in (F.lit(f), F.col(f))])
    last = rows.groupBy(F.col(fields[0]).alias("doc_id")).agg(F.max_by(values, "line_no").alias("fields"))
    new = materialize(last.select(F.lit(index_name).alias("index_name"), "doc_id", "fields"), "records")
    seen = store.files([index_name])
    kept = store.read([index_name]).join(new.select("doc_id"), "doc_id", "left_anti")
    store.replace(kept.unionByName(new), [index_name], seen=seen)
    return store.read([index_name])
