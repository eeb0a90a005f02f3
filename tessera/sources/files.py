"""GPS day logs and dimension files as text on a file system.

Raw logs live in one directory per day named `gps_raw_log_yyyyMMdd`; clean
logs in one file (or folder of ordered parts) per day named `yyyyMMdd`.
Both are read in one pass over a glob, the day taken from each line's file
path, so a root with thousands of days is still one scan.  Dimension files
are quote-aware CSV read with a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import materialize

BUS_INFO_SCHEMA = T.StructType(
    [
        T.StructField("bus_id", T.StringType()),
        T.StructField("line_name", T.StringType()),
        T.StructField("terminal_id", T.StringType()),
    ]
)
BUS_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.StringType()),
        T.StructField("line_name", T.StringType()),
        T.StructField("route_up", T.StringType()),
        T.StructField("route_down", T.StringType()),
    ]
)


def _numbered_lines(spark: SparkSession, pattern: str, nested: bool = False) -> DataFrame:
    """Lines of every file matching `pattern` with the file path and a seq that
    follows file path, then position in the file.

    Line numbers come from monotonically_increasing_id within each file split,
    so the numbered lines are written once to the shared folder: a recomputed
    split would otherwise number its lines differently.
    """
    lines = spark.read.option("recursiveFileLookup", str(nested).lower()).text(pattern).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    lines = materialize(lines, "numbered_lines")
    from tessera.operators.ordering import with_position

    return with_position(lines, [], [F.col("path"), F.col("block"), F.col("_id")], name="seq").drop("block", "_id")


def read_raw_days(spark: SparkSession, root: str, prefix: str = "gps_raw_log_") -> DataFrame:
    """Raw day directories under `root` as (seq, dir_name, line)."""
    lines = _numbered_lines(spark, f"{root.rstrip('/')}/{prefix}*/*")
    name = F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1)
    return lines.select("seq", name.alias("dir_name"), "line")


def read_clean_days(spark: SparkSession, root: str) -> DataFrame:
    """Clean day files (or folders of ordered part files) under `root` as (seq, file_name, line).

    `root` may also be the `days` folder of the cleaning job.
    """
    lines = _numbered_lines(spark, root.rstrip("/"), nested=True)
    # A day file's whole name is its day; part files of a day folder take the folder's name.
    leaf = F.regexp_extract("path", r"/([^/]+)$", 1)
    parent = F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1)
    file_day = F.when(leaf.startswith("part-"), parent).otherwise(leaf)
    return lines.select("seq", F.regexp_replace(file_day, "^day=", "").alias("file_name"), "line")


def read_csv(spark: SparkSession, path: str, fields: list[str], line_end: str | None = None) -> DataFrame:
    """A CSV file without header, whose quoted values may hold line breaks, with its line numbers.

    line_end: what ends a record; by default the first line break in the file tells.
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    options = {"multiLine": "true"} | ({"lineSep": line_end} if line_end else {})
    return _numbered_csv(spark, path, schema, options)


def read_bus_info_csv(spark: SparkSession, path: str) -> DataFrame:
    """The bus dimension file (bus_id, line_name, terminal_id) with its line numbers."""
    return _numbered_csv(spark, path, BUS_INFO_SCHEMA)


def read_bus_line_csv(spark: SparkSession, path: str) -> DataFrame:
    """The bus line file (line_id, line_name, route_up, route_down) with its line numbers."""
    return _numbered_csv(spark, path, BUS_LINE_SCHEMA)


def _numbered_csv(
    spark: SparkSession, path: str, schema: T.StructType, options: dict[str, str] | None = None
) -> DataFrame:
    """Quote-aware CSV without a header; values are kept as written (no trimming), an empty
    field stays an empty string, and line_no orders the file so a later line can correct
    an earlier one."""
    rows = (
        spark.read.schema(schema)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .options(**(options or {}))
        .csv(path)
        .select(
            *schema.fieldNames(),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    rows = materialize(rows, "numbered_csv")
    from tessera.operators.ordering import with_position

    numbered = with_position(rows, [], [F.col("path"), F.col("block"), F.col("_id")], name="line_no")
    # A field the line leaves empty is an empty string.
    return numbered.select("line_no", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in schema.fieldNames()])
