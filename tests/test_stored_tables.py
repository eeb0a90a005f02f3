"""Stored day tables: a caller's puts, deletes and scans, large days in several files, few files per write."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tessera.operators import cells as C
from tessera.plans import tables
from tessera.plans.writes import append_mutations, compact_days, current_cells, delete_cells, put_cells, scan_table
from tessera.sources.store import CellTable
from tessera.streaming.changes import MUTATION_SCHEMA

REQUEST = "day string, row_key string, family string, qualifier string, ts bigint"


def values(df):
    return {(r.row_key, r.family, r.qualifier): r.value for r in df.collect()}


def test_put_delete_and_scan_map_rows(spark, tmp_path):
    table = CellTable(spark, str(tmp_path))
    rows = spark.createDataFrame(
        [(1, "d1", "a", {"GPSDATA": {"JD": "1", "WD": "2"}, "NOTE": {"n": None}}), (2, "d1", "b", {"NOTE": {"n": "x"}})],
        "id int, day string, row_key string, data map<string, map<string, string>>",
    )
    no_ts = F.lit(None).cast("bigint")
    put_cells(table, C.flatten_nested_map(rows).withColumn("ts", no_ts), ["id"])
    assert values(scan_table(table)) == {("a", "GPSDATA", "JD"): "1", ("a", "GPSDATA", "WD"): "2", ("b", "NOTE", "n"): "x"}
    gone = [("d1", "a", "GPSDATA", "JD", None), ("d1", "b", None, None, None), ("d1", "nobody", None, None, None)]
    delete_cells(table, spark.createDataFrame(gone, REQUEST))
    assert values(scan_table(table)) == {("a", "GPSDATA", "WD"): "2"}
    again = spark.createDataFrame([(1, "d1", "b", {"n": "y"})], "id int, day string, row_key string, data map<string, string>")
    put_cells(table, C.flatten_map(again, "NOTE").withColumn("ts", no_ts), ["id"])
    assert values(scan_table(table, ["d1"])) == {("a", "GPSDATA", "WD"): "2", ("b", "NOTE", "n"): "y"}


@pytest.mark.parametrize("load", [tables.bulk_load_positional, tables.bulk_load_existing_days])
def test_a_large_day_loads_into_files_that_do_not_overlap(spark, data_dir, load):
    loaded = load(spark, f"{data_dir}/sf0.001", region_bytes=128 * 10)
    files = loaded.groupBy("day", F.col("_metadata.file_path").alias("file")).agg(F.min("row_key").alias("a"), F.max("row_key").alias("b"))
    by_day = {}
    for r in files.collect():
        by_day.setdefault(r.day, []).append((r.a, r.b))
    assert max(map(len, by_day.values())) > 2
    for ranges in by_day.values():
        ranges.sort()
        assert all(left[1] < right[0] for left, right in zip(ranges, ranges[1:], strict=False))


def test_folders_of_deletes_merge_and_one_day_opens_its_own_files(spark, tmp_path):
    table = CellTable(spark, str(tmp_path))
    for i in range(1, 4):
        rows = [(10 * i + d, f"d{d}", "put", f"k{i}", "GPSDATA", "JD", i, "v") for d in range(3)]
        rows.append((10 * i + 5, "d0", "delete_row", f"k{i}", None, None, i, None))
        append_mutations(table, spark.createDataFrame(rows, MUTATION_SCHEMA))
    assert len(table.tombstones.files()["d0"]) == 3
    compact_days(table, table.cells.parts())
    assert len(table.tombstones.files()["d0"]) == len(table.cells.files()["d1"]) == 1
    assert current_cells(table, ["d0"]).count() == 0 and current_cells(table, ["d1"]).count() == 3
    opened = table.cells.read(["d1"]).inputFiles()
    assert opened and all(Path(f).parent.name == "day=d1" for f in opened)


def test_replay_shuffles_the_cells_once(spark, tmp_path):
    cells = spark.range(100).selectExpr(
        "'d' day", "string(id) row_key", "'f' family", "'q' qualifier", "id ts", "'v' value", "id seq"
    )
    cells.write.parquet(str(tmp_path / "cells"))
    tombs = C.requests_as_tombstones(spark.createDataFrame([("d", "5", None, None, None)], REQUEST), 1000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = C.latest_versions(C.dedupe_versions(C.remove_covered(spark.read.parquet(str(tmp_path / "cells")), tombs)))
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") - plan.count("Exchange hashpartitioning(op") == 2  # cells, and deletes by row
        assert left.count() == 99
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
