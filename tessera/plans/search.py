"""Search of index documents by any field, without reading all documents.

Every field value of a document has an entry, stored with the other entries of its field and hash
range.  An entry carries the whole document, so a search reads only the ranges its values fall into.
A changed document gets new entries, and a removal for each value it lost; the last entry counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import terminal_of_key
from tessera.operators import enrich, index
from tessera.operators.index import DOC_COLUMNS, DOC_FIELDS, DOC_KEY
from tessera.plans.enrichment import HOT_TERMINAL
from tessera.plans.indexing import before_changes
from tessera.session import fresh_dir, materialize
from tessera.sources.store import INDEX_SCHEMA, PartitionedStore, index_table
from tessera.sources.tables import read_table

SEARCH_FIELDS = ["terminal_id", "gps_time", "line_name"]
# Hash ranges per field; each is one folder.
RANGES = 16
ENTRY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("place", "field", "value")]
    + [INDEX_SCHEMA[c] for c in [*DOC_COLUMNS, "seq"]]
    + [T.StructField("removed", T.BooleanType())]
)


class SearchableIndex:
    """The documents of an index, and their entries by field value."""

    def __init__(self, spark: SparkSession, root: str, ranges: int = RANGES):
        self.documents = index_table(spark, root)
        # Entries are sorted by value within a file, and Bloom filters tell files without a value.
        self.entries = PartitionedStore(spark, f"{root}/fields", "place", ENTRY_SCHEMA, **{"parquet.bloom.filter.enabled#value": "true"})
        self.ranges = ranges

    def _place(self) -> Column:
        return F.concat_ws("-", "field", F.pmod(F.xxhash64("value"), F.lit(self.ranges)))

    def apply(self, upserts: DataFrame, removals: DataFrame | None = None) -> None:
        """Apply upserts (seq and a document) and removals (seq, doc_type, doc_id) in seq order.

        Only the touched document types are rewritten; entries are appended.
        """
        spark = self.documents.spark
        if removals is None:
            removals = spark.createDataFrame([], "seq bigint, doc_type string, doc_id string")
        upserts, removals = materialize(upserts, "upserts"), materialize(removals, "removals")
        types = [r[0] for r in upserts.select("doc_type").union(removals.select("doc_type")).distinct().collect()]
        state = self.documents.read(types)
        new = materialize(index.apply_changes(state, upserts, removals), "changed_documents")
        # What the documents held before must be known before their files are replaced.
        old = materialize(index.present(state.join(new.select(*DOC_KEY), DOC_KEY, "left_semi")), "former_documents")
        self._add_entries(old, new)
        rest = state.join(new.select(*DOC_KEY), DOC_KEY, "left_anti")
        self.documents.replace(rest.unionByName(new).repartitionByRange(*DOC_KEY), types)

    def _add_entries(self, old: DataFrame, new: DataFrame) -> None:
        was = old.select(*DOC_KEY, F.struct(*SEARCH_FIELDS).alias("was"))
        both = new.join(was, DOC_KEY, "left")
        gone = F.col("deleted")
        values = []
        for f in SEARCH_FIELDS:
            now, before = F.when(~gone, F.col(f)), F.col("was")[f]
            lost = before.isNotNull() & ~before.eqNullSafe(now)
            values.append(F.struct(F.lit(f).alias("field"), now.alias("value"), F.lit(False).alias("removed")))
            values.append(F.struct(F.lit(f).alias("field"), F.when(lost, before).alias("value"), F.lit(True).alias("removed")))
        entries = both.select(*DOC_COLUMNS, "seq", F.explode(F.array(*values)).alias("_e")).select("_e.*", *DOC_COLUMNS, "seq")
        placed = entries.where(F.col("value").isNotNull()).withColumn("place", self._place())
        order = ["place", "value", *DOC_KEY]
        self.entries.append(placed.repartitionByRange(*order).sortWithinPartitions(*order))

    def search(self, searches: DataFrame) -> DataFrame:
        """The documents whose `field` equals `value`, exactly, for every search (field, value).

        Returns field, value and the document.  Equal searches are answered once.
        """
        wanted = searches.select("field", "value").distinct().withColumn("place", self._place())
        places = [r[0] for r in wanted.select("place").distinct().collect()]  # at most fields x ranges
        found = self.entries.read(places).join(wanted, ["place", "field", "value"])
        last = F.max(F.struct("seq", ~F.col("removed"), *DOC_FIELDS)).alias("_d")
        hits = found.groupBy("field", "value", *DOC_KEY).agg(last).where("_d.col2")
        return hits.select("field", "value", *DOC_KEY, *[F.col("_d")[c].alias(c) for c in DOC_FIELDS])


def documents_of(times: DataFrame, lines: DataFrame) -> DataFrame:
    """Documents of fix times (seq, day, row_key, value), typed by their day, with the terminal's line."""
    docs = times.select("seq", *index.document_from_fix(F.col("row_key"), F.col("value"), F.col("day")))
    return enrich.enrich(docs, lines, F.col("terminal_id"), how="left").select("seq", *DOC_COLUMNS)


def search_gps_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index the stored fixes, apply late fixes and deletes, then search by line, terminal and time.

    The searches are the lines of the busiest terminal, the terminals with notes, and the fix times of
    a batch of puts.
    """
    table = {n: read_table(spark, folder, n) for n in ("gps_cells", "late_cells", "delete_requests", "put_batches", "bus_info")}
    lines = enrich.terminal_lines(table["bus_info"])

    def times(cells: DataFrame) -> DataFrame:
        return cells.where((F.col("family") == "GPSDATA") & (F.col("qualifier") == index.TIME_QUALIFIER))

    store = SearchableIndex(spark, fresh_dir(spark, "search_gps_index"))
    first = times(table["gps_cells"]).groupBy("day", "row_key").agg(F.max(F.struct("ts", "seq", "value")).alias("_l"))
    store.apply(documents_of(before_changes(first.select("day", "row_key", "_l.seq", "_l.value")), lines))
    store.apply(documents_of(times(table["late_cells"]), lines))
    last = table["late_cells"].agg(F.coalesce(F.max("seq"), F.lit(0)) + 1).first()[0]
    removals = table["delete_requests"].select(F.lit(last).alias("seq"), F.col("day").alias("doc_type"), F.col("row_key").alias("doc_id"))
    none = spark.createDataFrame([], INDEX_SCHEMA).select("seq", *DOC_COLUMNS)
    store.apply(none, removals.distinct())

    put = table["put_batches"].select(F.explode("cells").alias("c")).where((F.col("c.qualifier") == index.TIME_QUALIFIER) & F.col("c.value").isNotNull())
    searches = [
        ("line_name", table["bus_info"].where(F.col("terminal_id") == HOT_TERMINAL).select("line_name")),
        ("terminal_id", table["gps_cells"].where("family = 'NOTE'").select(terminal_of_key("row_key"))),
        ("gps_time", put.select("c.value")),
    ]
    asked = [values.toDF("value").select(F.lit(field).alias("field"), "value") for field, values in searches]
    found = store.search(asked[0].union(asked[1]).union(asked[2]))
    return found.select("field", "value", F.col("doc_type").alias("day"), "row_key", "terminal_id", "gps_time", "line_name")
