"""Jobs run twice, several writers and streams on one table, and copies that later writes leave alone."""

from pyspark.sql import functions as F

from tessera.operators import typed
from tessera.plans.cleaning import clean_job
from tessera.plans.indexing import append_index_changes, current_index, index_job
from tessera.plans.writes import append_mutations, compact_days, current_cells, snapshot_day
from tessera.sources import files
from tessera.sources.store import CellTable, index_changes, index_table
from tessera.streaming.changes import MUTATION_SCHEMA, apply_stream_to_table, mutation_stream, table_stream

CELLS = "day STRING, row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING, seq BIGINT"


def put(seq, key, day="20240510"):
    return (seq, day, "put", key, "GPSDATA", "GPSSJ", seq, "2024-05-10 10:00:00")


def keys(df):
    return sorted(r.row_key for r in df.collect())


def test_stream_reads_a_folder_or_a_file_and_new_checkpoints_lose_nothing(spark, tmp_path):
    log = spark.createDataFrame([put(i, f"k{i}") for i in range(6)], MUTATION_SCHEMA)
    log.repartition(3).write.parquet(str(tmp_path / "in" / "cell_mutations.parquet"))
    table = CellTable(spark, str(tmp_path / "t"))
    stream = table_stream(spark, str(tmp_path / "in"), "cell_mutations")
    apply_stream_to_table(stream, table, str(tmp_path / "ck1")).awaitTermination()
    assert keys(current_cells(table)) == [f"k{i}" for i in range(6)]
    spark.createDataFrame([put(9, "other")], MUTATION_SCHEMA).write.parquet(str(tmp_path / "more"))
    apply_stream_to_table(mutation_stream(spark, str(tmp_path / "more")), table, str(tmp_path / "ck2")).awaitTermination()
    assert "other" in keys(current_cells(table))


def test_two_writers_lose_nothing(spark, tmp_path):
    first, second = (CellTable(spark, str(tmp_path / "t")) for _ in range(2))
    first.cells.parts(), second.cells.parts()
    for i, table in enumerate((first, second, first)):
        append_mutations(table, spark.createDataFrame([put(i, f"k{i}", f"d{i % 2}")], MUTATION_SCHEMA))
    assert keys(current_cells(first)) == keys(current_cells(second)) == ["k0", "k1", "k2"]


def test_rows_appended_during_a_compaction_stay(spark, tmp_path):
    table = CellTable(spark, str(tmp_path / "t"))
    append_mutations(table, spark.createDataFrame([put(1, "a")], MUTATION_SCHEMA))
    seen, rows = table.cells.files(), table.cells.read()
    append_mutations(table, spark.createDataFrame([put(2, "b")], MUTATION_SCHEMA))
    table.cells.replace(rows, ["20240510"], seen=seen)
    assert keys(table.cells.read()) == ["a", "b"]


def test_snapshots_stay_and_dropped_deletes_go(spark, tmp_path):
    table = CellTable(spark, str(tmp_path / "t"))
    append_mutations(table, spark.createDataFrame([put(1, "a"), put(2, "b"), put(3, "c")], MUTATION_SCHEMA))
    delete = (5, "20240510", "delete_row", "a", None, None, 5, None)
    append_mutations(table, spark.createDataFrame([delete], MUTATION_SCHEMA))
    snapshot_day(table, "20240510", "copy")
    compact_days(table, table.cells.parts())
    assert keys(table.cells.read(["copy"])) == ["b", "c"]
    table.truncate("20240510")
    assert table.cells.read().count() == 0 and keys(table.cells.read(["copy"])) == ["b", "c"]
    table.drop("20240510")
    table.cells.create([("20240510", ["GPSDATA"], [])])
    table.cells.append(spark.createDataFrame([("20240510", "a", "GPSDATA", "JD", 1, "x", 1)], CELLS))
    assert keys(current_cells(table, ["20240510"])) == ["a"]


def test_clean_and_index_twice_in_the_same_folders(spark, tmp_path):
    bus = spark.createDataFrame([(1, "b1", "12", "3201000001")], "line_no bigint, bus_id string, line_name string, terminal_id string")
    counts = []
    for hour in ("10", "11"):
        lines = [(i, "gps_raw_log_20240510", f"{i},3201000001,2024-05-10 {hour}:00:0{i},118.1,32.1") for i in range(3)]
        raw = spark.createDataFrame([*lines, (7, "gps_raw_log_20240510", "junk")], "seq bigint, dir_name string, line string")
        clean = clean_job(spark, raw, str(tmp_path / "clean"))
        days = files.read_clean_days(spark, str(tmp_path / "clean" / "days"))
        assert {r.file_name for r in days.collect()} == {"20240510"}
        assert sorted(r.line for r in days.collect()) == sorted(r.line for r in clean.collect())
        counts.append(index_job(spark, days, bus, str(tmp_path / "index")).where(F.col("doc_id").contains(f" {hour}:")).count())
    assert counts == [3, 3]
    # Changes numbered from 1 apply to loaded documents.
    state, log = index_table(spark, str(tmp_path / "index")), index_changes(spark, str(tmp_path / "index"))
    gone = spark.createDataFrame([(1, "20240510", "3201000001 11:00:00")], "seq bigint, doc_type string, doc_id string")
    none = spark.createDataFrame([], "seq bigint, doc_type string, doc_id string, terminal_id string, row_key string, gps_time string, line_name string")
    append_index_changes(log, none, gone)
    left = current_index(state, log).where(~F.col("deleted") & F.col("doc_id").contains(" 11:"))
    assert left.count() == 2


def test_json_is_judged_whole(spark):
    spark.conf.set(typed.REPEATED_KEYS, "true")
    texts = {'{"a":1} garbage': False, '{"a":1,"a":2}': True, "1, 2": False, "1] [2": False, "": False, " ": False, "null": True,
             ' {"a" : [1, "b c"]} ': True, '"x': False, '"' + "y " * 100_000 + '"': True, '1} {"b":2': False, "{'a':1}": False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ok for r in df.select("t", typed.valid_json(F.col("t")).alias("ok")).collect()}
    assert got == texts
    long = max(texts, key=len)
    assert df.where(F.length("t") > 1000).select(typed.compact_json(F.col("t")).alias("c")).first().c == long
