"""Enrichment of GPS fixes from the bus dimension.

The dimension reduces to one line name per terminal before any join, so the
side that is joined is bounded by the number of terminals, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Line name given to fixes of unknown terminals by the default join.
NOT_FOUND = "NotFound"


def terminal_lines(bus_info: DataFrame) -> DataFrame:
    """One line name per terminal: the greatest by UTF-8 bytes among all its rows."""
    return bus_info.groupBy("terminal_id").agg(F.max("line_name").alias("line_name"))


def bus_info_documents(bus_info: DataFrame) -> DataFrame:
    """The bus_info index: per bus_id its last line (highest line_no) replaces earlier ones."""
    best = F.max_by(F.struct("line_name", "terminal_id"), "line_no").alias("_d")
    return bus_info.groupBy("bus_id").agg(best).select("bus_id", "_d.line_name", "_d.terminal_id")


def bus_line_documents(bus_line: DataFrame) -> DataFrame:
    """The bus_line index: per line_id its last line (highest line_no)."""
    best = F.max_by(F.struct("line_name", "route_up", "route_down"), "line_no").alias("_d")
    return bus_line.groupBy("line_id").agg(best).select("line_id", "_d.line_name", "_d.route_up", "_d.route_down")


def lookup_table(bus_info: DataFrame) -> DataFrame:
    """What a term query on the bus_info index returns per terminal: the greatest line name
    among the index documents of that terminal (exact match, no trimming)."""
    return terminal_lines(bus_info_documents(bus_info))


def line_conflicts(bus_info: DataFrame) -> DataFrame:
    """Terminals with several distinct line names in the bus_info index."""
    g = bus_info_documents(bus_info).groupBy("terminal_id").agg(F.collect_set("line_name").alias("_names"))
    return g.where(F.size("_names") >= 2).select(
        "terminal_id",
        F.size("_names").cast("bigint").alias("n_lines"),
        F.array_sort("_names").alias("line_names"),
        F.array_max("_names").alias("chosen"),
    )


def term_lookup(bus_info: DataFrame, terms: DataFrame, term_col: str = "term") -> DataFrame:
    """Answer term queries: per term, the line name of the first hit or NULL."""
    return join_dimension(terms, lookup_table(bus_info), terms[term_col], "terminal_id", how="left").select(
        term_col, "line_name"
    )


def join_dimension(facts: DataFrame, dim: DataFrame, fact_key: Column, dim_key: str, how: str = "inner") -> DataFrame:
    """Equi-join facts to a dimension with at most one row per key, whose key column is dropped.

    Spark broadcasts the dimension while it is small, and otherwise splits the partition of a busy key.
    """
    d = dim.withColumnRenamed(dim_key, "_dim_key")
    return facts.join(d, fact_key == F.col("_dim_key"), how).select(*facts.columns, *[c for c in dim.columns if c != dim_key])


def enrich(
    fixes: DataFrame,
    lines: DataFrame,
    terminal: Column,
    how: str = "inner",
    default: str | None = None,
) -> DataFrame:
    """Attach line_name from a one-row-per-terminal table.

    how='inner' drops unknown terminals; how='left' keeps them with NULL, or
    with `default` when given.
    """
    out = join_dimension(fixes, lines, terminal, "terminal_id", how)
    if default is not None:
        out = out.withColumn("line_name", F.coalesce(F.col("line_name"), F.lit(default)))
    return out
