"""Plans keep filters at the scan, broadcast only the reduced dimension, cut version
histories before the shuffle, and write ordered files."""


import pyarrow.parquet as pq

from tessera.operators import gps
from tessera.operators.layout import route_to_files
from tessera.plans import enrichment, scans
from tessera.plans.cleaning import clean_days, write_day_files
from tessera.sources.store import CellTable


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_prefix_and_range_reach_the_scan(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert "StringStartsWith(row_key,3201460912 )" in plan(scans.scan_key_prefix(spark, folder))
    p = plan(scans.scan_key_range(spark, folder))
    assert "GreaterThanOrEqual(row_key,3201400000)" in p and "LessThan(row_key,3201500000)" in p
    assert "PushedFilters: [IsNotNull(family), EqualTo(family,GPSDATA)" in plan(scans.export_day_fixes(spark, folder))


def test_dimension_is_reduced_then_broadcast(spark, data_dir):
    p = plan(enrichment.enrich_lookup(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_version_limit_before_shuffle(spark, data_dir):
    assert "WindowGroupLimit" in plan(scans.scan_versions(spark, f"{data_dir}/sf0.001")) and "Partial" in plan(
        scans.scan_versions(spark, f"{data_dir}/sf0.001")
    )


def test_day_files_one_per_day_in_order(spark, data_dir, tmp_path):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/gps_raw_lines.parquet")
    fixes = gps.clean_fixes(gps.parse_raw(raw)).select("seq", "day", "row_key", "gps_time", "lon", "lat")
    clean = clean_days(fixes)
    write_day_files(clean, str(tmp_path / "days"))
    expected = {}
    for r in clean.orderBy("day", "pos").collect():
        expected.setdefault(r.day, []).append(r.line)
    for day, lines in expected.items():
        files = [p for p in (tmp_path / "days" / f"day={day}").iterdir() if p.name.startswith("part-")]
        assert len(files) == 1
        assert files[0].read_text(encoding="utf-8").splitlines() == lines


def test_bulk_load_files_hold_one_sorted_region(spark, data_dir, tmp_path):
    cells = spark.read.parquet(f"{data_dir}/sf0.001/gps_cells.parquet").select(
        "day", "row_key", "family", "qualifier", "ts", "value", "seq"
    )
    splits = ["3201300000", "3201600000"]
    t = CellTable(spark, str(tmp_path / "t")).cells
    days = [r[0] for r in cells.select("day").distinct().collect()]
    t.create([(d, ["GPSDATA", "STATUS", "NOTE"], splits) for d in days])
    from tessera.plans.tables import load_cells

    load_cells(t, cells, files_per_region=2)
    seen = 0
    for files in t.files().values():
        for f in files:
            rows = pq.read_table(f).to_pylist()
            if not rows:
                continue
            seen += len(rows)
            regions = {sum(s.encode() <= r["row_key"].encode() for s in splits) for r in rows}
            assert len(regions) == 1 and len({r["day"] for r in rows}) == 1 and len({r["family"] for r in rows}) == 1
            keys = [(r["family"].encode(), r["row_key"].encode(), r["qualifier"].encode(), -r["ts"]) for r in rows]
            assert keys == sorted(keys)
    assert seen == cells.count()


def test_hot_row_combines_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from tessera.operators import cells as C

    # One row key holds most of the cells, as a hot terminal second would.
    hot = spark.range(0, 30000).select(
        F.lit("d").alias("day"),
        F.when(F.col("id") % 10 < 9, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))).alias("row_key"),
        F.lit("F").alias("family"),
        F.lit("q").alias("qualifier"),
        (F.col("id") % 97).alias("ts"),
        F.col("id").cast("string").alias("value"),
        F.col("id").alias("seq"),
    ).repartition(8)
    latest = C.latest_versions(hot)
    p = plan(latest)
    assert "partial_max" in p and p.index("partial_max") > p.index("Exchange hashpartitioning")
    row = latest.where(F.col("row_key") == "hot").first()
    best = max((i % 97, i) for i in range(30000) if i % 10 < 9)
    assert (row.ts, row.seq) == best


def test_rows_routed_to_files_group_without_another_shuffle(spark):
    layout = spark.createDataFrame([("d", ["m"], ["F"]), ("e", [], ["F"])], "day string, split_keys array<string>, families array<string>")
    rows = spark.createDataFrame([("e", "a", "F"), ("d", "z", "F"), ("d", "a", "F"), ("d", "a", "F")], "day string, row_key string, family string")
    counts = route_to_files(rows, layout).groupBy("_task", "day", "row_key").count()
    assert plan(counts).count("REPARTITION_BY_NUM") == 1 and "hashpartitioning(_task" not in plan(counts)
    assert sorted(map(tuple, counts.collect())) == [(0, "d", "a", 2), (1, "d", "z", 1), (2, "e", "a", 1)]
