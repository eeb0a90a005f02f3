"""The partitioned store: appends, rewrites, truncate, drop and snapshots."""

from pyspark.sql import functions as F

from tessera.sources.store import CellTable

CELLS = "day STRING, row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING, seq BIGINT"


def make(spark, rows):
    return spark.createDataFrame(rows, CELLS)


def test_lifecycle(spark, tmp_path):
    t = CellTable(spark, str(tmp_path / "t")).cells
    assert t.create([("d1", ["F"], ["k5"]), ("d2", ["F"], [])]) == ["d1", "d2"]
    assert t.create([("d1", ["F"], [])]) == []
    t.append(make(spark, [("d1", "k1", "F", "q", 1, "a", 1), ("d2", "k2", "F", "q", 1, "b", 2)]))
    snap = t.snapshot("d1", "d1_copy")
    assert snap.split_keys == ["k5"]
    t.append(make(spark, [("d1", "k3", "F", "q", 1, "c", 3)]))
    assert sorted(r.row_key for r in t.read(["d1"]).collect()) == ["k1", "k3"]
    # The snapshot keeps the rows it had, with their day unchanged.
    assert [(r.day, r.row_key) for r in t.read(["d1_copy"]).collect()] == [("d1", "k1")]
    # A rewrite computed from the partition's own rows.
    t.replace(t.read(["d1"]).where(F.col("row_key") != "k1"), ["d1"])
    assert [r.row_key for r in t.read(["d1"]).collect()] == ["k3"]
    assert t.truncate("d1") and t.read(["d1"]).count() == 0 and t.layout()["d1"].split_keys == ["k5"]
    assert t.truncate("d1", keep_splits=False) and t.layout()["d1"].split_keys == []
    assert not t.truncate("absent")
    assert t.drop("d2") and not t.exists("d2") and not t.drop("d2")
    assert t.read(["d2"]).count() == 0
    # A fresh object sees the same layout.
    again = CellTable(spark, str(tmp_path / "t")).cells
    assert sorted(again.parts()) == ["d1", "d1_copy"]


def test_replace_listed_partition_without_rows_becomes_empty(spark, tmp_path):
    t = CellTable(spark, str(tmp_path / "t")).cells
    t.append(make(spark, [("d1", "k1", "F", "q", 1, "a", 1), ("d2", "k2", "F", "q", 1, "b", 2)]))
    t.replace(t.read(["d1", "d2"]).where(F.col("day") == "d2"), ["d1", "d2"])
    assert [r.day for r in t.read().collect()] == ["d2"]


def test_replay_writes_new_state_of_touched_days_only(spark, data_dir, tmp_path):
    from tessera.plans.writes import load_gps_cells, replay_mutations

    folder = f"{data_dir}/sf0.001"
    table = load_gps_cells(spark, folder, str(tmp_path / "t"))
    before = table.cells.files()
    muts = spark.read.parquet(f"{folder}/cell_mutations.parquet")
    one_day = sorted(before)[0]
    touched = replay_mutations(table, muts.where(F.col("table_name") == one_day))
    assert touched == [one_day]
    after = table.cells.files()
    assert not set(after[one_day]) & set(before[one_day])
    for day in before:
        if day != one_day:
            assert after[day] == before[day]
