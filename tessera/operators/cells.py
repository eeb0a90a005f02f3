"""Sparse, versioned cells: scans, puts and deletes as DataFrame operators.

A cell table is a long DataFrame

    day, row_key, family, qualifier, ts, value, seq

where (day, row_key) is a row of a day table, (family, qualifier) a column,
ts the version and seq the write order.  Rows with the same
(day, row_key, family, qualifier, ts) are one version: the highest seq wins,
because bulk loads append.  A row put by a caller instead of the change log also
has a number `call`: it comes after the log's row of the same seq.  The latest version of a column is its greatest
ts (then highest seq).

Every operator here aggregates or joins on keys that start with
(day, row_key).  The "latest" and de-duplicating aggregations combine
map-side before they shuffle, so a hot row reaches the reducers as one row
per column and map task rather than landing whole in one task.  Delete keys
are joined with exact equi-joins, tombstones as one record per row, and Spark
broadcasts them when their size allows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW = ["day", "row_key"]
COLUMN = ["day", "row_key", "family", "qualifier"]
VERSION = COLUMN + ["ts"]
CELL_COLUMNS = ["day", "row_key", "family", "qualifier", "ts", "value", "seq"]


# -- versions -----------------------------------------------------------------
def _write_order(columns: Sequence[str]) -> list[str]:
    """The columns that tell the write order, most important first."""
    return [c for c in ("seq", "call") if c in columns]


def dedupe_versions(cells: DataFrame, order: Column | None = None) -> DataFrame:
    """One row per version (day, row_key, family, qualifier, ts): the highest write order wins.

    `order` defaults to seq; any orderable column (e.g. a struct) may be given.
    """
    rest = [c for c in cells.columns if c not in VERSION]
    if order is None:
        # The write order leads the struct.
        first = _write_order(rest)
        fields = [F.col(c) for c in first + [c for c in rest if c not in first]]
    else:
        fields = [order.alias("_o")] + [F.col(c) for c in rest]
    best = F.max(F.struct(*fields)).alias("_b")
    return cells.groupBy(*VERSION).agg(best).select(*VERSION, *[F.col("_b")[c].alias(c) for c in rest])


def latest_versions(cells: DataFrame, order: Column | None = None) -> DataFrame:
    """One row per column with its newest version: greatest ts, then highest write order."""
    rest = [c for c in cells.columns if c not in COLUMN]
    if order is None:
        # The version and the write order lead the struct.
        first = ["ts", *_write_order(rest)]
        fields = [F.col(c) for c in first + [c for c in rest if c not in first]]
    else:
        fields = [F.col("ts"), order.alias("_o")] + [F.col(c) for c in rest if c != "ts"]
    best = F.max(F.struct(*fields)).alias("_b")
    return cells.groupBy(*COLUMN).agg(best).select(*COLUMN, *[F.col("_b")[c].alias(c) for c in rest])


def newest_versions(cells: DataFrame, max_versions: int, name: str = "version", order: Column | None = None) -> DataFrame:
    """Up to `max_versions` newest versions per column, ranked by ts descending from 1.
    Of equal versions the highest write order counts, see dedupe_versions.

    The rank filter lets Spark apply a partial per-column limit before the
    shuffle (window group limit), so deep histories are cut map-side.
    """
    w = Window.partitionBy(*COLUMN).orderBy(F.col("ts").desc())
    return dedupe_versions(cells, order).withColumn(name, F.row_number().over(w)).where(F.col(name) <= max_versions)


# -- scans --------------------------------------------------------------------
def column_predicate(columns: Iterable[tuple[str, str]]) -> Column:
    """family:qualifier pairs as a filter that reaches the Parquet scan."""
    cond = F.lit(False)
    for fam, qual in columns:
        cond = cond | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    return cond


def scan_columns(cells: DataFrame, columns: Iterable[tuple[str, str]], with_ts: bool = False) -> DataFrame:
    """Latest value of each named column; absent columns and rows without any give nothing."""
    out = latest_versions(cells.where(column_predicate(columns)))
    return out.select(*COLUMN, "value", *(["ts"] if with_ts else []))


def scan_families(cells: DataFrame, families: Sequence[str], with_ts: bool = False) -> DataFrame:
    """Every column of the named families with its latest value (newest version always)."""
    out = latest_versions(cells.where(F.col("family").isin(list(families))))
    return out.select(*COLUMN, "value", *(["ts"] if with_ts else []))


def scan_raw(cells: DataFrame, max_versions: int = 1) -> DataFrame:
    """Each row's current cells, undecoded, numbered by cell_pos in stored cell order:
    family, qualifier (bytes), ts descending."""
    if max_versions == 1:
        cur = latest_versions(cells)
    else:
        cur = newest_versions(cells, max_versions).drop("version")
    w = Window.partitionBy(*ROW).orderBy("family", "qualifier", F.col("ts").desc())
    return cur.withColumn("cell_pos", F.row_number().over(w)).select(
        *ROW, "cell_pos", "family", "qualifier", "ts", "value"
    )


def scan_cells_where(cells: DataFrame, predicate: Column) -> DataFrame:
    """Latest version of each column, kept when it satisfies a cell predicate.

    An older version that matches does not stand in for a latest one that does not.
    """
    return latest_versions(cells).where(predicate).select(*COLUMN, "ts", "value")


def scan_rows_where(cells: DataFrame, family: str, qualifier: str, value_predicate: Column) -> DataFrame:
    """Whole rows (latest version of every column) whose latest family:qualifier matches."""
    cur = latest_versions(cells)
    hit = F.max(F.when((F.col("family") == family) & (F.col("qualifier") == qualifier), value_predicate)).over(
        Window.partitionBy(*ROW)
    )
    return cur.withColumn("_hit", hit).where(F.col("_hit")).select(*COLUMN, "ts", "value")


def scan_range(
    cells: DataFrame,
    start: str | None = None,
    stop: str | None = None,
    prefix: str | None = None,
    min_ts: int | None = None,
    max_ts: int | None = None,
) -> DataFrame:
    """Latest versions within a row-key range [start, stop), a key prefix and a
    version window [min_ts, max_ts).  Versions outside the window never shadow visible ones."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= start)
    if stop is not None:
        cond = cond & (F.col("row_key") < stop)
    if prefix is not None:
        cond = cond & F.col("row_key").startswith(prefix)
    if min_ts is not None:
        cond = cond & (F.col("ts") >= min_ts)
    if max_ts is not None:
        cond = cond & (F.col("ts") < max_ts)
    return latest_versions(cells.where(cond)).select(*COLUMN, "ts", "value")


# -- deletes ------------------------------------------------------------------
def _anti(cells: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    return cells.join(keys.select(*on).dropDuplicates(on), on, "left_anti")


def delete_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove whole rows (day, row_key): all families and versions."""
    return _anti(cells, keys, ROW)


def delete_families(cells: DataFrame, keys: DataFrame, families: Sequence[str]) -> DataFrame:
    """Remove the named families from each listed row.  An empty family set is an error,
    since it would otherwise read as a whole-row delete."""
    if not families:
        raise ValueError("delete_families needs at least one family")
    targets = keys.select(*ROW).withColumn("family", F.explode(F.array(*[F.lit(f) for f in families])))
    return _anti(cells, targets, ROW + ["family"])


def delete_columns(cells: DataFrame, keys: DataFrame, family: str, columns: Sequence[str]) -> DataFrame:
    """Remove all versions of a fixed column set in one family; an empty set changes nothing."""
    return delete_qualifiers(cells, keys, {family: list(columns)})


def delete_qualifiers(cells: DataFrame, keys: DataFrame, columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Remove all versions of fixed family:qualifier columns from each listed row."""
    pairs = [(f, q) for f, qs in columns.items() for q in qs]
    if not pairs:
        return cells
    lit_pairs = F.array(*[F.struct(F.lit(f).alias("family"), F.lit(q).alias("qualifier")) for f, q in pairs])
    targets = keys.select(*ROW, F.explode(lit_pairs).alias("_c")).select(*ROW, "_c.family", "_c.qualifier")
    return _anti(cells, targets, COLUMN)


def delete_row_columns(cells: DataFrame, requests: DataFrame, family: str, columns_col: str = "columns") -> DataFrame:
    """Each row brings its own array of qualifiers to remove within one family."""
    targets = requests.select(*ROW, F.explode(columns_col).alias("qualifier")).withColumn("family", F.lit(family))
    return _anti(cells, targets, COLUMN)


def delete_row_qualifiers(cells: DataFrame, requests: DataFrame, columns_col: str = "columns") -> DataFrame:
    """Each row brings its own map of family -> array of qualifiers to remove."""
    fam = requests.select(*ROW, F.explode(columns_col).alias("family", "_qs"))
    targets = fam.select(*ROW, "family", F.explode("_qs").alias("qualifier"))
    return _anti(cells, targets, COLUMN)


def delete_versions(cells: DataFrame, versions: DataFrame) -> DataFrame:
    """Remove single versions (day, row_key, family, qualifier, ts); the next older one shows."""
    return _anti(cells, versions, VERSION)


def delete_by_shape(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply mixed delete requests (day, row_key, family, qualifier, ts) by shape:
    family NULL removes the row, qualifier NULL the family, ts NULL the column,
    otherwise the one version.  Misses and repeats change nothing."""
    return remove_covered(cells, requests_as_tombstones(requests, AFTER_ALL))


def covering_request(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Add req_id: the lowest among the delete requests that cover a cell, NULL when none does.

    requests: req_id, day, row_key, family, qualifier, ts; what follows the first NULL of the last three is
    ignored.  They collapse to one record per row, so the cells are joined once.
    """
    fam, qual = F.col("family"), F.col("qualifier")
    no_text, no_ts = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    qualifier = F.when(fam.isNotNull(), qual)
    level = [fam, qualifier.alias("qualifier"), F.when(qualifier.isNotNull(), F.col("ts")).alias("ts")]
    lowest = requests.select("req_id", *ROW, F.struct(*level).alias("key")).groupBy(*ROW, "key").agg(F.min("req_id").alias("value"))
    rows = lowest.groupBy(*ROW).agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("_requests"))
    levels = [(no_text, no_text, no_ts), (fam, no_text, no_ts), (fam, qual, no_ts), (fam, qual, F.col("ts"))]
    keys = [F.struct(f.alias("family"), q.alias("qualifier"), t.alias("ts")) for f, q, t in levels]
    req_id = F.least(*[F.try_element_at("_requests", k) for k in keys])
    return cells.join(rows, ROW, "left").select(*cells.columns, req_id.alias("req_id"))


# -- ordered mutations ----------------------------------------------------------
DELETE_OPS = ("delete_row", "delete_family", "delete_column", "delete_version")
# A write order later than that of every cell.
AFTER_ALL = (1 << 63) - 1


def tombstones(mutations: DataFrame, day_col: str = "table_name") -> DataFrame:
    """Delete mutations as tombstones (op, day, row_key, family, qualifier, ts, seq), one per
    level key with its highest seq.  Key parts a level does not use are NULL, so all
    four levels come from one scan and one aggregation."""
    op = F.col("op")
    keyed = mutations.where(op.isin(*DELETE_OPS)).select(
        "op",
        F.col(day_col).alias("day"),
        "row_key",
        F.when(op != "delete_row", F.col("family")).alias("family"),
        F.when(op.isin("delete_column", "delete_version"), F.col("qualifier")).alias("qualifier"),
        F.when(op == "delete_version", F.col("ts")).alias("ts"),
        "seq",
    )
    return merge_tombstones(keyed)


def merge_tombstones(tombs: DataFrame) -> DataFrame:
    """Collapse tombstones to one per (op, level key), the last written."""
    order = _write_order(tombs.columns)
    last = tombs.groupBy("op", *VERSION).agg(F.max(F.struct(*order)).alias("_o"))
    return last.select("op", *VERSION, *[F.col("_o")[c].alias(c) for c in order])


def requests_as_tombstones(requests: DataFrame, seq: int) -> DataFrame:
    """Delete requests (day, row_key, family, qualifier, ts) as tombstones written at `seq`.
    The first NULL of family, qualifier and ts sets the level; what follows it is ignored."""
    fam, qual, ts = F.col("family"), F.col("qualifier"), F.col("ts")
    op = F.when(fam.isNull(), "delete_row").when(qual.isNull(), "delete_family").when(ts.isNull(), "delete_column")
    shaped = requests.select(
        op.otherwise("delete_version").alias("op"), "day", "row_key", "family", "qualifier", "ts", F.lit(seq).cast("bigint").alias("seq")
    )
    return tombstones(shaped, day_col="day")


def remove_covered(cells: DataFrame, tombs: DataFrame) -> DataFrame:
    """Drop each cell covered by a tombstone written later.

    tombs: one per (op, level key), as merge_tombstones gives them.  They collapse to one record per
    row, bounded by the columns and versions deleted in it, so cells are joined
    once on (day, row_key), a partitioning that later steps per column reuse.
    """
    op, fam, qual, ts = (F.col(c) for c in ("op", "family", "qualifier", "ts"))
    # A delete below row level needs every part of its key.
    named = fam.isNotNull() & ((op == "delete_family") | qual.isNotNull() & ((op == "delete_column") | ts.isNotNull()))


    def written(columns: Sequence[str]) -> Column:
        call = F.col("call") if "call" in columns else F.lit(None).cast("bigint")
        return F.struct(F.col("seq").alias("seq"), call.alias("call"))

    at = written(tombs.columns)
    part = F.struct(F.struct("family", "qualifier", "ts").alias("key"), at.alias("value"))
    rows = tombs.groupBy(*ROW).agg(
        F.max(F.when(op == "delete_row", at)).alias("_row"),
        F.map_from_entries(F.collect_list(F.when((op != "delete_row") & named, part))).alias("_parts"),
    )
    no_qual, no_ts = F.lit(None).cast("string").alias("qualifier"), F.lit(None).cast("bigint").alias("ts")
    levels = [F.struct(fam, no_qual, no_ts), F.struct(fam, qual, no_ts), F.struct(fam, qual, ts)]
    deleted = F.greatest(F.col("_row"), *[F.try_element_at("_parts", k) for k in levels])
    kept = cells.join(rows, ROW, "left").where(~F.coalesce(deleted > written(cells.columns), F.lit(False)))
    return kept.select(*cells.columns)


def puts_as_cells(mutations: DataFrame, day_col: str = "table_name") -> DataFrame:
    """Put mutations with a family, qualifier and value as cells (day = the table written)."""
    return mutations.where(
        (F.col("op") == "put") & F.col("family").isNotNull() & F.col("qualifier").isNotNull() & F.col("value").isNotNull()
    ).select(F.col(day_col).alias("day"), "row_key", "family", "qualifier", "ts", "value", "seq")


def apply_mutations(cells: DataFrame, mutations: DataFrame, prior_tombstones: DataFrame | None = None):
    """Replay puts and deletes in seq order onto cells.

    A put adds a version (the higher seq wins for one version); a delete
    removes only cells with a lower seq, so a later put survives even when
    back-dated.  Replayed mutations repeat their seq and apply once.
    Returns (surviving cells, tombstones) so a later batch can still hide an
    older replayed put.
    """
    # Replays are identical rows and every step keeps a maximum by seq, so copies
    # need no separate de-duplication.
    new_tombs = tombstones(mutations)
    tombs = new_tombs if prior_tombstones is None else merge_tombstones(prior_tombstones.unionByName(new_tombs))
    merged = cells.select(*CELL_COLUMNS).unionByName(puts_as_cells(mutations))
    return dedupe_versions(remove_covered(merged, tombs)), tombs


# -- puts -----------------------------------------------------------------------
def flatten_nested(rows: DataFrame, cells_col: str = "cells", order_col: str = "put_id") -> DataFrame:
    """Nested put rows (day, row_key, cells ARRAY<STRUCT<family, qualifier, value, ts>>) as
    cells with their position: day, row_key, family, qualifier, value, ts, put_id, pos.
    NULL elements and elements without family, qualifier or value write nothing."""
    ex = rows.select("day", "row_key", order_col, F.posexplode(cells_col).alias("pos", "_c"))
    return ex.where(
        F.col("_c").isNotNull()
        & F.col("_c.family").isNotNull()
        & F.col("_c.qualifier").isNotNull()
        & F.col("_c.value").isNotNull()
    ).select("day", "row_key", "_c.family", "_c.qualifier", "_c.value", "_c.ts", order_col, "pos")


def flatten_map(rows: DataFrame, family: str, data_col: str = "data") -> DataFrame:
    """One-family rows (day, row_key, data MAP<qualifier, A>) as cells of `family`:
    day, row_key, family, qualifier, value (and ts when A is a STRUCT<value, ts>)."""
    ex = rows.select(*[c for c in rows.columns if c != data_col], F.explode(data_col).alias("qualifier", "_v"))
    return _split_versioned(ex.withColumn("family", F.lit(family)))


def flatten_nested_map(rows: DataFrame, data_col: str = "data") -> DataFrame:
    """Nested rows (day, row_key, data MAP<family, MAP<qualifier, A>>) as cells."""
    fam = rows.select(*[c for c in rows.columns if c != data_col], F.explode(data_col).alias("family", "_q"))
    ex = fam.select(*[c for c in fam.columns if c != "_q"], F.explode("_q").alias("qualifier", "_v"))
    return _split_versioned(ex)


def _split_versioned(ex: DataFrame) -> DataFrame:
    """Unpack `_v` into value (and ts for versioned values); a NULL value writes no cell."""
    if isinstance(ex.schema["_v"].dataType, T.StructType):
        out = ex.withColumn("value", F.col("_v.value")).withColumn("ts", F.col("_v.ts"))
    else:
        out = ex.withColumnRenamed("_v", "value")
    return out.drop("_v").where(F.col("value").isNotNull())


def undeclared_rows(rows: DataFrame, declared: Sequence[str], cells_col: str = "cells") -> Column:
    """True for a nested row naming a family outside `declared`."""
    decl = F.array(*[F.lit(f) for f in declared])
    return F.exists(
        F.coalesce(F.col(cells_col), F.array()),
        lambda c: c.isNotNull() & c["family"].isNotNull() & ~F.array_contains(decl, c["family"]),
    )


def flatten_positional(rows: DataFrame, headers: Sequence[str], values_col: str = "values") -> DataFrame:
    """Positional rows (day, row_key, values ARRAY) zipped with headers, cut to the shorter
    list: day, row_key, qualifier, value, pos.  A NULL value writes no cell."""
    hdr = F.array(*[F.lit(h) for h in headers])
    ex = rows.select(*[c for c in rows.columns if c != values_col], F.posexplode(values_col).alias("pos", "value"))
    return ex.where((F.col("pos") < len(headers)) & F.col("value").isNotNull()).withColumn(
        "qualifier", F.get(hdr, F.col("pos"))
    )


def upsert(stored: DataFrame, written: DataFrame) -> DataFrame:
    """Latest value of every column after writing `written` over `stored`.

    Both carry day, row_key, family, qualifier, ts, value and a comparable
    write-order column `_wo`; for one version the greater `_wo` wins, and the
    newest version of a column is its greatest ts, so an older write never
    displaces a newer stored value.  Columns the write does not name keep
    their stored value.
    """
    cols = COLUMN + ["ts", "value", "_wo"]
    return latest_versions(stored.select(*cols).unionByName(written.select(*cols)), order=F.col("_wo"))
