"""Day tables and search indexes as plain Parquet, one folder per day or document type.

    <root>/data/day=20240510/part-*.parquet     the rows
    <root>/tables/20240510.json                 families and split keys of that day

Any Spark reader can open `<root>/data`.  An append adds files.  A rewrite replaces the folders of
the days it names through Spark's dynamic partition overwrite: the new files are complete before
the old ones go, so a job may read what it replaces.  Writers take turns; a frame read before a
rewrite must be read again after it.
"""

from __future__ import annotations

import functools
import json
import time
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The folder in which Spark puts rows whose partition value is empty.
EMPTY_VALUE = "__HIVE_DEFAULT_PARTITION__"


# -- small files -----------------------------------------------------------------
@functools.lru_cache(maxsize=1)
def _classes(spark: SparkSession):
    """Hadoop's configuration and the JVM classes for paths, looked up once per session."""
    jvm = spark.sparkContext._jvm
    escaping = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return spark.sparkContext._jsc.hadoopConfiguration(), jvm.org.apache.hadoop.fs.Path, jvm.org.apache.hadoop.fs.FileUtil, escaping


def _path(spark: SparkSession, path: str):
    conf, path_class, _, _ = _classes(spark)
    p = path_class(path)
    return p.getFileSystem(conf), p


def read_note(spark: SparkSession, path: str) -> dict:
    """The JSON object in a small file; empty when there is no such file."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return {}
    stream = fs.open(p)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    fs, p = _path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(json.dumps(note, ensure_ascii=False).encode("utf-8")))
    finally:
        out.close()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none when it is absent."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    paths = _classes(spark)[2].stat2Paths(fs.listStatus(p))
    return sorted(f.toString().rpartition("/")[2] for f in paths)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of a dataset's partition folders."""
    return [name for name in names_in(spark, path) if "=" in name and name[0] not in "._"]


# -- tables ----------------------------------------------------------------------
def overwrite_partitions(rows: DataFrame, path: str, part_col: str, parts: Iterable[str], format: str = "parquet", **options: str) -> None:
    """Make `rows` the whole content of the given partitions of a dataset; the others stay.

    A listed partition without rows ends up without files.
    """
    spark, parts = rows.sparkSession, set(parts)
    before = _files(spark, path, part_col, parts)
    _partitioned(rows, part_col, options, "dynamic").mode("overwrite").format(format).save(path)
    after = _files(spark, path, part_col)
    # Where no row came for a folder, Spark left it alone: overwrite it with no files at all.
    stale = [part for part in before if set(before[part]) & set(after.get(part, ()))]
    nothing = spark.createDataFrame([], "value string, part string")
    emptied = [path] if stale and len(stale) == len(after) else [f"{path}/{_folder(spark, part_col, p)}" for p in stale]
    for folder in emptied:
        _partitioned(nothing, "part", {}, "static").mode("overwrite").format(format).save(folder)


def read_partitions(spark: SparkSession, path: str, part_col: str, schema: T.StructType, parts: Iterable[str]) -> DataFrame:
    """Rows of the given partitions of a dataset.  Only their folders are listed and read."""
    have = {_folder(spark, part_col, p) for p in parts} & set(folders(spark, path))
    if not have:
        return spark.createDataFrame([], schema)
    return _read_partitions(spark, path, part_col, schema, [f"{path}/{name}" for name in sorted(have)])


def _read_partitions(spark: SparkSession, path: str, part_col: str, schema: T.StructType, paths: list[str]) -> DataFrame:
    rows = spark.read.schema(schema).option("basePath", path).parquet(*paths)
    # Spark reads an empty partition value as null.
    part = F.coalesce(F.col(part_col), F.lit("")).alias(part_col)
    return rows.select(*[part if f == part_col else F.col(f) for f in schema.fieldNames()])


def _partitioned(rows: DataFrame, part_col: str, options: dict[str, str], overwrite: str) -> DataFrameWriter:
    settings = {"partitionOverwriteMode": overwrite, "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    return rows.write.options(**settings, **options).partitionBy(part_col)


def _folder(spark: SparkSession, part_col: str, part: str) -> str:
    return f"{part_col}={_classes(spark)[3].escapePathName(part) if part else EMPTY_VALUE}"


def _files(spark: SparkSession, path: str, part_col: str, parts: Iterable[str] | None = None) -> dict[str, list[str]]:
    """The data files of each partition that has any."""
    out, parts = {}, None if parts is None else set(parts)
    for name in folders(spark, path):
        value = name.partition("=")[2]
        part = "" if value == EMPTY_VALUE else _classes(spark)[3].unescapePathName(value)
        if parts is None or part in parts:
            files = [f"{path}/{name}/{f}" for f in names_in(spark, f"{path}/{name}") if f[0] not in "._"]
            if files:
                out[part] = files
    return out


@dataclass
class Partition:
    """What is known of a day table or document type besides its rows."""

    part: str
    families: list[str] = field(default_factory=list)
    split_keys: list[str] = field(default_factory=list)
    created_ms: int = 0
    # A snapshot names the partition it was copied from.
    source: str | None = None
    dropped: bool = False


class PartitionedStore:
    """A table of `schema`, partitioned by the string column `part_col`, rooted at `root`."""

    def __init__(self, spark: SparkSession, root: str, part_col: str, schema: T.StructType, **options: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data = f"{self.root}/data"
        self.part_col = part_col
        self.schema = schema
        # Options of the Parquet writer.
        self.options = {"compression": "zstd"} | options

    # -- what is known of each partition ------------------------------------------
    def _note(self, part: str) -> str:
        return f"{self.root}/tables/{quote(part, safe='')}.json"

    def _write_entry(self, entry: Partition) -> None:
        write_note(self.spark, self._note(entry.part), asdict(entry))

    def entry(self, part: str) -> Partition | None:
        note = read_note(self.spark, self._note(part))
        return Partition(**note) if note and not note["dropped"] else None

    def layout(self) -> dict[str, Partition]:
        """Every partition that exists, with its families and split keys."""
        names = names_in(self.spark, f"{self.root}/tables")
        found = (self.entry(unquote(n.removesuffix(".json"))) for n in names if n.endswith(".json"))
        return {e.part: e for e in found if e}

    def layout_frame(self) -> DataFrame:
        """The layout as a DataFrame (part, families, split_keys, created_ms)."""
        rows = [(e.part, e.families, e.split_keys, e.created_ms) for e in self.layout().values()]
        return self.spark.createDataFrame(rows, "part string, families array<string>, split_keys array<string>, created_ms bigint")

    def parts(self) -> list[str]:
        return sorted(self.layout())

    def own_parts(self) -> list[str]:
        """The partitions that make up the table: all but snapshots."""
        return sorted(p for p, e in self.layout().items() if e.source is None)

    def exists(self, part: str) -> bool:
        return self.entry(part) is not None

    def files(self, parts: Iterable[str] | None = None) -> dict[str, list[str]]:
        """The data files of each partition that has any."""
        return _files(self.spark, self.data, self.part_col, parts)

    # -- lifecycle ---------------------------------------------------------------
    def create(self, specs: Iterable[tuple[str, list[str], list[str]]]) -> list[str]:
        """Create partitions (part, families, split_keys) that do not exist; returns those created."""
        now, created = int(time.time() * 1000), []
        noted = set(names_in(self.spark, f"{self.root}/tables"))
        for part, families, splits in specs:
            if self._note(part).rpartition("/")[2] not in noted or not self.exists(part):
                self._write_entry(Partition(part, list(families), list(splits), now))
                created.append(part)
        return created

    def ensure(self, part: str, families: list[str], split_keys: list[str] | None = None) -> bool:
        """Create a partition when absent (True); when present, require every family
        in `families` (ValueError otherwise) and leave it unchanged (False)."""
        if self.create([(part, families, list(split_keys or []))]):
            return True
        missing = [f for f in families if f not in self.entry(part).families]
        if missing:
            raise ValueError(f"table {part!r} exists without families {missing}")
        return False

    def set_split_keys(self, part: str, split_keys: list[str]) -> bool:
        """Give a partition the split keys for its next load. False if absent."""
        entry = self.entry(part)
        if entry:
            entry.split_keys = list(split_keys)
            self._write_entry(entry)
        return entry is not None

    def truncate(self, part: str, keep_splits: bool = True) -> bool:
        """Empty a partition, keeping its families (and split keys unless asked). False if absent."""
        entry = self.entry(part)
        if entry:
            self.replace(self._none(), [part])
            if not keep_splits:
                self.set_split_keys(part, [])
        return entry is not None

    def drop(self, part: str) -> bool:
        """Remove a partition's rows and what is known of it. False if absent."""
        entry = self.entry(part)
        if entry:
            if entry.source is None:
                overwrite_partitions(self._none(), self.data, self.part_col, [part])
            entry.dropped = True
            self._write_entry(entry)
        return entry is not None

    def snapshot(self, part: str, name: str, rows: DataFrame | None = None) -> Partition:
        """Copy a partition's rows (or `rows`, its current state) under `name`.

        The copy keeps its rows' partition column and is no part of the whole table: it is
        read by its name only, and no later write to the source changes it.
        """
        entry = self.entry(part)
        if entry is None:
            raise ValueError(f"no table {part!r}")
        if self.exists(name):
            raise ValueError(f"table {name!r} exists")
        rows = self.read([part]) if rows is None else rows
        created = int(time.time() * 1000)
        rows.select(*self.schema.fieldNames()).write.parquet(self._copy(name, created))
        copy = Partition(name, entry.families, entry.split_keys, created, part)
        self._write_entry(copy)
        return copy

    def _copy(self, name: str, created_ms: int) -> str:
        return f"{self.root}/snapshots/{quote(name, safe='')}-{created_ms}"

    # -- rows ----------------------------------------------------------------------
    def _none(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def _open(self, paths: list[str]) -> DataFrame:
        return _read_partitions(self.spark, self.data, self.part_col, self.schema, paths)

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Rows of the given partitions or snapshots (when None, of the whole table without snapshots).

        Only the folders of those partitions are listed and read.
        """
        if parts is None:
            return self._open([self.data]) if folders(self.spark, self.data) else self._none()
        parts = set(parts)
        rows = read_partitions(self.spark, self.data, self.part_col, self.schema, parts)
        entries = (self.entry(p) for p in sorted(parts - set(self.files(parts))))
        copies = [self._copy(e.part, e.created_ms) for e in entries if e and e.source is not None]
        return rows.unionByName(self.spark.read.schema(self.schema).parquet(*copies)) if copies else rows

    def _shaped(self, df: DataFrame) -> DataFrame:
        """df with exactly the columns of the table; one that it lacks is null."""
        have = set(df.columns)
        return df.select(*[F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema])

    def append(self, df: DataFrame, create_missing: bool = True, families: list[str] | None = None) -> list[str]:
        """Append rows; returns the partitions written.  Partitions that do not exist are created
        with `families` when `create_missing`, else their rows are left out."""
        rows = self._shaped(df)
        if not create_missing:
            rows = rows.where(F.col(self.part_col).isin(self.own_parts()))
        before = self.files()
        _partitioned(rows, self.part_col, self.options, "dynamic").mode("append").parquet(self.data)
        written = sorted(p for p, names in self.files().items() if names != before.get(p))
        self.create((p, families or [], []) for p in written)
        return written

    def replace(
        self,
        df: DataFrame,
        parts: Iterable[str],
        families: list[str] | None = None,
        seen: dict[str, list[str]] | None = None,
    ) -> None:
        """Make `df` the whole content of `parts`; a listed part without rows becomes empty.

        df may be computed from the current content of those partitions.  With `seen`, the files
        (see files()) that df was computed from, rows of files added since stay too.
        """
        parts = sorted(set(parts))
        if not parts:
            return
        rows = self._shaped(df).where(F.col(self.part_col).isin(parts))
        if seen is not None:
            added = [f for p, names in self.files(parts).items() for f in names if f not in seen.get(p, ())]
            rows = rows.unionByName(self._open(added)) if added else rows
        overwrite_partitions(rows, self.data, self.part_col, parts, **self.options)
        self.create((p, families or [], []) for p in parts)


def _fields(columns: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


TEXT, NUMBER = T.StringType(), T.LongType()


def cell_schema(value_type: T.DataType = TEXT) -> T.StructType:
    """Stored cells.  seq is the position in the change log; a cell put by a caller carries the
    position it follows and in `call` a number of its own, which is null for the log's cells."""
    key = dict.fromkeys(["day", "row_key", "family", "qualifier"], TEXT)
    return _fields(key | {"ts": NUMBER, "value": value_type, "seq": NUMBER, "call": NUMBER})


TOMBSTONE_SCHEMA = _fields(
    dict.fromkeys(["op", "day", "row_key", "family", "qualifier"], TEXT) | dict.fromkeys(["ts", "seq", "call"], NUMBER)
)
_DOCUMENT = dict.fromkeys(["doc_type", "doc_id", "terminal_id", "row_key", "gps_time", "line_name"], TEXT)
INDEX_SCHEMA = _fields(_DOCUMENT | {"seq": NUMBER, "deleted": T.BooleanType()})
INDEX_CHANGE_SCHEMA = _fields({"seq": NUMBER} | _DOCUMENT | {"removal": T.BooleanType()})

# Bloom filters let a search for single row keys skip files; they grow with the keys of a file.
KEY_FILTERS = {"parquet.bloom.filter.enabled#row_key": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


class CellTable:
    """Day tables of cells with their tombstones; one partition per day."""

    def __init__(self, spark: SparkSession, root: str, value_type: T.DataType = TEXT):
        self.spark = spark
        self.root = root
        self.cells = PartitionedStore(spark, f"{root}/cells", "day", cell_schema(value_type), **KEY_FILTERS)
        self.tombstones = PartitionedStore(spark, f"{root}/tombstones", "day", TOMBSTONE_SCHEMA)

    def truncate(self, day: str, keep_splits: bool = True) -> bool:
        """Empty a day with its deletes, so that they don't hide rows loaded later. False if absent."""
        self.tombstones.drop(day)
        return self.cells.truncate(day, keep_splits)

    def drop(self, day: str) -> bool:
        """Remove a day with its deletes, families and split keys. False if absent."""
        self.tombstones.drop(day)
        return self.cells.drop(day)

    # -- how far the table has been written --------------------------------------------
    def written(self) -> tuple[int, int]:
        """The change log's last position in the table, and the newest version any writer stored."""
        log, calls = (read_note(self.spark, f"{self.root}/written/{w}.json") for w in ("log", "calls"))
        return log.get("seq", -1), max(log.get("ts", 0), calls.get("ts", 0))

    def append_log(self, cells: DataFrame, tombstones: DataFrame | None = None, families: list[str] | None = None) -> list[str]:
        """Append what the change log wrote, and note how far the log has come; returns the days written."""
        counts = []
        for store, rows in ((self.cells, cells), (self.tombstones, tombstones)):
            if rows is not None:
                seen = Observation()
                days = store.append(rows.observe(seen, F.max("seq").alias("seq"), F.max("ts").alias("ts")), families=families)
                counts.append((seen.get, days))
        for seen, _ in counts:
            self.note_log(seen.get("seq"), seen.get("ts"))
        return sorted({d for _, days in counts for d in days})

    def note_log(self, seq: int | None, ts: int | None) -> None:
        """Record that the change log has been applied up to `seq`, with versions up to `ts`."""
        path = f"{self.root}/written/log.json"
        old = read_note(self.spark, path)
        write_note(self.spark, path, {"seq": max(old.get("seq", -1), -1 if seq is None else seq), "ts": max(old.get("ts", 0), ts or 0)})

    def note_call(self, ts: int | None) -> None:
        """Record the newest version that callers have put."""
        path = f"{self.root}/written/calls.json"
        write_note(self.spark, path, {"ts": max(read_note(self.spark, path).get("ts", 0), ts or 0)})


def index_changes(spark: SparkSession, root: str) -> PartitionedStore:
    """Appended index changes (upserts and removals with their seq); one partition per doc_type."""
    return PartitionedStore(spark, f"{root}/index_changes", "doc_type", INDEX_CHANGE_SCHEMA)


def index_table(spark: SparkSession, root: str) -> PartitionedStore:
    """GPS index documents with applied seq and tombstone flag; one partition per doc_type."""
    return PartitionedStore(spark, f"{root}/index", "doc_type", INDEX_SCHEMA)
