"""Day tables and indexes that several writers change: deletes hit what came before, days are replaced as a
whole, and searches, feeds and summaries follow.  All rows are made up for the tests."""

from pyspark.sql import functions as F

from tessera.plans import summaries
from tessera.plans.ingest import ingest_job, move_late_fixes, stored_fixes
from tessera.plans.search import SearchableIndex
from tessera.plans.tables import region_sizes, resplit
from tessera.plans.writes import append_mutations, delete_cells, put_cells, scan_table
from tessera.sources.files import read_clean_days
from tessera.sources.store import CellTable, index_table
from tessera.streaming.changes import MUTATION_SCHEMA, mutation_stream
from tessera.streaming.documents import follow_documents

REQUEST = "day string, row_key string, family string, qualifier string, ts bigint"
PUT = "n int, day string, row_key string, family string, qualifier string, ts bigint, value string"
BUS = "line_no bigint, bus_id string, line_name string, terminal_id string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def rows_read(df):
    """How many rows the files of a plan gave, after whole row groups were skipped."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    while plan.children().size():
        plan = plan.children().apply(0)
    return plan.metrics().apply("numOutputRows").value()


def test_deletes_of_log_and_callers_hit_what_was_written_before(spark, tmp_path):
    table = CellTable(spark, str(tmp_path))

    def log(*mutations):
        append_mutations(table, spark.createDataFrame([(s, "d", op, key, f, q, ts, v) for s, op, key, f, q, ts, v in mutations], MUTATION_SCHEMA))

    def put(*cells):
        put_cells(table, spark.createDataFrame([(i, "d", k, "F", "q", None, v) for i, (k, v) in enumerate(cells)], PUT), ["n"])

    def values():
        return {r.row_key: r.value for r in scan_table(table).collect()}

    log((1, "put", "a", "F", "q", 5, "log"))
    for v in ("one", "two", "three"):
        put(("a", v), ("b", v))
    assert values() == {"a": "three", "b": "three"}
    log((2, "delete_row", "a", None, None, 9, None))
    assert values() == {"b": "three"}
    put(("a", "four"))
    delete_cells(table, spark.createDataFrame([("d", "b", None, None, None)], REQUEST))
    assert values() == {"a": "four"}
    put(("b", "five"))
    log((2, "delete_row", "a", None, None, 9, None))  # a replay deletes nothing new
    assert values() == {"a": "four", "b": "five"}
    log((3, "delete_family", "b", "F", None, 9, None))
    assert values() == {"a": "four"}


def test_small_put_opens_no_stored_file(spark, tmp_path):
    table = CellTable(spark, str(tmp_path))
    put_cells(table, spark.createDataFrame([(1, "d", "a", "F", "q", 9_999_999_999_999, "x")], PUT), ["n"])
    for path in (tmp_path / "cells" / "data" / "day=d").glob("part-*"):
        path.write_bytes(b"not a Parquet file")
    put_cells(table, spark.createDataFrame([(1, "e", "a", "F", "q", None, "y")], PUT), ["n"])
    assert table.cells.read(["e"]).first().ts == 10_000_000_000_000


def test_files_without_a_row_key_are_skipped(spark, tmp_path):
    table = CellTable(spark, str(tmp_path))
    cells = spark.range(20_000).selectExpr("'d' day", "sha(string(id)) row_key", "'F' family", "'q' qualifier", "id ts", "'v' value", "id seq")
    table.cells.append(cells.repartition(5))
    key = cells.where("ts = 77").first().row_key
    found = table.cells.read(["d"]).where(F.col("row_key") == key)
    assert found.count() == 1 and rows_read(found) <= 4_000


def test_corrected_delivery_replaces_its_days(spark, tmp_path):
    bus, out = spark.createDataFrame([(1, "b", "K7", "3201000001")], BUS), str(tmp_path)

    def deliver(*lines):
        raw = [(i, f"gps_raw_log_{day}", x) for i, (day, x) in enumerate(lines)]
        ingest_job(spark, spark.createDataFrame(raw, "seq bigint, dir_name string, line string"), bus, out)
        files = rows(read_clean_days(spark, f"{out}/days").select("file_name", "line"))
        return files, rows(CellTable(spark, out).cells.read().select("day", "row_key").distinct()), rows(index_table(spark, out).read().select("doc_type", "doc_id"))

    def fix(day, hour):
        return day, f"1,3201000001,2024-05-{day[6:]} {hour}:00:00,1,2"

    key = "3201000001 08:00:00"
    both = deliver(fix("20240510", "08"), fix("20240510", "09"), fix("20240511", "08"))
    assert [len(x) for x in both] == [3, 3, 3]
    again = deliver(fix("20240510", "08"), ("20240511", "only junk is left"))
    assert again == ([("20240510", f"{key},2024-05-10 08:00:00,1,2")], [("20240510", key)], [("20240510", key)])
    assert not list((tmp_path / "days" / "day=20240511").glob("part-*"))
    assert {r.line for r in spark.read.parquet(f"{out}/quarantine").collect()} == {"only junk is left"}


def test_late_fixes_move_once(spark, tmp_path):
    bus, out = spark.createDataFrame([(1, "b", "K7", "3201000001")], BUS), str(tmp_path)
    lines = [(1, "gps_raw_log_20240511", "1,3201000001,2024-05-10 08:00:00,1,2"), (2, "gps_raw_log_20240512", "1,3201000001,2024-05-12 08:00:00,3,4")]
    ingest_job(spark, spark.createDataFrame(lines, "seq bigint, dir_name string, line string"), bus, out)
    assert move_late_fixes(spark, bus, out) == ["20240510", "20240511"]
    after = rows(stored_fixes(spark, out))
    assert [(r[0], r[5]) for r in after] == [("20240510", "K7"), ("20240512", "K7")]
    assert move_late_fixes(spark, bus, out) == [] and rows(stored_fixes(spark, out)) == after


def test_search_follows_changes_and_reads_only_its_ranges(spark, tmp_path):
    store = SearchableIndex(spark, str(tmp_path), ranges=64)

    def docs(*values):
        return spark.createDataFrame(
            [(seq, "d", k, "t" + k, k, time, line) for seq, k, time, line in values],
            "seq bigint, doc_type string, doc_id string, terminal_id string, row_key string, gps_time string, line_name string",
        )

    def search(field, *values):
        asked = spark.createDataFrame([(field, v) for v in values], "field string, value string")
        return sorted((r.value, r.doc_id, r.gps_time) for r in store.search(asked).collect())

    store.apply(docs((1, "a", "08", "K7"), (2, "b", "08", "K7"), (3, "c", "09", None)))
    assert search("line_name", "K7", "K7", "k7") == [("K7", "a", "08"), ("K7", "b", "08")]
    gone = spark.createDataFrame([(6, "d", "b")], "seq bigint, doc_type string, doc_id string")
    store.apply(docs((4, "a", "10", "K7"), (5, "c", "08", "K9")), gone)
    assert search("line_name", "K7", "K9") == [("K7", "a", "10"), ("K9", "c", "08")]
    assert search("gps_time", "08", "09", "10") == [("08", "c", "08"), ("10", "a", "10")]
    assert search("terminal_id", "tb", "tc") == [("tc", "c", "08")]
    (place,) = {r.place for r in store.entries.read().where("value = 'K9'").collect()}
    for path in (tmp_path / "fields" / "data").glob("place=*/part-*"):
        if path.parent.name != f"place={place}":
            path.write_bytes(b"not a Parquet file")
    assert search("line_name", "K9") == [("K9", "c", "08")]


def test_document_feed_does_not_depend_on_batches_or_restarts(spark, tmp_path):
    def put(seq, time, key="3201000001 08"):
        return (seq, "20240510", "put", key, "GPSDATA", "GPSSJ", seq, time)

    def delete(seq, key="3201000001 08"):
        return (seq, "20240510", "delete_column", key, "F", "q", seq, None)

    log = [put(1, "2024-05-10 a"), put(2, "2024-05-10 b"), delete(3), delete(4), put(2, "2024-05-10 b"), put(5, "2024-05-10 b"), put(6, "2024-05-10 b"), delete(7, "x")]
    feeds = []
    for cuts in ([8], [1, 2, 3, 5, 8], [4, 8]):
        base = tmp_path / f"cuts{len(cuts)}-{cuts[0]}"
        start = 0
        for stop in cuts:
            spark.createDataFrame(log[start:stop], MUTATION_SCHEMA).coalesce(1).write.mode("append").parquet(str(base / "log"))
            start = stop
            follow_documents(mutation_stream(spark, str(base / "log")), str(base / "feed"), str(base / "checkpoint")).awaitTermination()
        feeds.append([(r.seq, r.change, r.old_time and r.old_time[-1], r.revision) for r in spark.read.parquet(str(base / "feed")).orderBy("seq").collect()])
    assert feeds[0] == [(1, "added", None, 1), (2, "updated", "a", 2), (3, "removed", "b", 2), (5, "added", None, 1), (6, "updated", "b", 2)]
    assert feeds[1] == feeds[2] == feeds[0]


def test_document_feed_reads_few_earlier_batches(spark, tmp_path):
    log, feed = tmp_path / "log", tmp_path / "feed"
    for seq in range(1, 8):
        row = (seq, "20240510", "delete_row" if seq == 3 else "put", "3201000001 08", "GPSDATA", "GPSSJ", seq, f"2024-05-10 {seq}")
        spark.createDataFrame([row], MUTATION_SCHEMA).coalesce(1).write.mode("append").parquet(str(log))
        follow_documents(mutation_stream(spark, str(log)), str(feed), str(tmp_path / "checkpoint"), collect_every=2).awaitTermination()
        assert [(r.seq, r.revision) for r in spark.read.parquet(str(feed / f"batch={seq - 1}")).collect()] == [(seq, [1, 2, 2, 1, 2, 3, 4][seq - 1])]
        for path in feed.glob(f"batch={seq - 4}/part-*"):
            path.write_bytes(b"not a Parquet file")


def test_busy_terminal_gets_regions_of_equal_bytes(spark, tmp_path):
    table = CellTable(spark, str(tmp_path))
    cells = spark.range(3000).selectExpr("'d' day", "lpad(string(id % 1000), 4, '0') row_key", "'F' family", "'q' qualifier", "id ts", "repeat('x', if(id % 1000 < 100, 90, 1)) value", "id seq")
    table.cells.append(cells, families=["F"])
    resplit(table, ["d"], 4)
    found = region_sizes(table, ["d"]).collect()
    total, largest = sum(r.bytes for r in found), 3 * (4 + 1 + 1 + 90 + 8)
    assert len(found) == 4 and all(r.bytes <= total / 4 + largest for r in found) and sum(r.cells for r in found) == 3000
    assert table.cells.read().count() == 3000


def test_summaries_count_new_cells_only(spark, tmp_path):
    table, sizes = CellTable(spark, str(tmp_path)), summaries.day_summaries(spark, str(tmp_path))

    def cells(start, stop):
        return spark.range(start, stop).selectExpr("if(id % 2 = 0, 'd', 'e') day", "lpad(string(id % 9000), 12, '0') row_key", "'F' family", "'q' qualifier", "id ts", "'v' value", "id seq")

    summaries.append_cells(table, sizes, cells(0, 8000))
    for path in (tmp_path / "cells" / "data").glob("day=*/part-*"):
        path.write_bytes(b"not a Parquet file")
    summaries.append_cells(table, sizes, cells(7000, 12_000))
    got = {r.day: r for r in summaries.day_sizes(sizes).collect()}
    assert {d: r.cells for d, r in got.items()} == {"d": 6500, "e": 6500, "all": 13_000}
    for day, keys, terminals in (("d", 4500, 90), ("e", 4500, 90), ("all", 9000, 90)):
        assert abs(got[day].row_keys - keys) <= 0.03 * keys and abs(got[day].terminals - terminals) <= 0.03 * terminals
