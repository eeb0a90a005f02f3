"""Jobs that run every night: ingest, region compaction, line names, status reports and CSV files."""

import struct
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import cells as C
from tessera.operators.typed import STATUS_TYPES
from tessera.plans import ingest, records, typed
from tessera.plans.indexing import refresh_line_names
from tessera.plans.regions import RegionTable
from tessera.plans.tables import bulk_load_cells
from tessera.plans.writes import scan_table
from tessera.sources.files import read_clean_days
from tessera.sources.store import CellTable, cell_schema, index_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ingest_twice_changes_nothing(spark, tmp_path):
    lines = [
        "1,3201000001,2024-05-10 08:00:00,1,2", "2,3201000001,2024-05-10 08:00:00,3,4,,", "3,3201000002,2024-05-10 09:00:00,5,6",
        "4,9901000002,2024-05-10 09:00:00,5,6", "junk",
    ]
    raw = spark.createDataFrame([(i, "gps_raw_log_20240510", x) for i, x in enumerate(lines)], "seq bigint, dir_name string, line string")
    bus = spark.createDataFrame([(1, "b1", "K7", "3201000001")], "line_no bigint, bus_id string, line_name string, terminal_id string")
    out = str(tmp_path)
    expected = [
        ("20240510", "3201000001 08:00:00", "2024-05-10 08:00:00", "3", "4", "K7"),
        ("20240510", "3201000002 09:00:00", "2024-05-10 09:00:00", "5", "6", None),
    ]
    assert rows(ingest.ingest_job(spark, raw, bus, out)) == expected
    states = []
    for _ in range(2):
        files = read_clean_days(spark, f"{out}/days").select("file_name", "line")
        states.append([rows(files), rows(CellTable(spark, out).cells.read()), rows(index_table(spark, out).read())])
        assert rows(ingest.ingest_job(spark, raw, bus, out)) == expected
    assert states[0] == states[1] and [len(x) for x in states[0]] == [3, 9, 1]
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert {r.line for r in quarantined.collect()} == {"junk"}


def test_nightly_run_stores_fixes_in_little_space(spark, tmp_path):
    # Made-up fixes of 200 vehicles.
    digits = "lpad(string(pmod(xxhash64(id, {}), 1000000)), 6, '0')"
    time = "date_format(timestamp_seconds(1715300000 + id * 3), 'yyyy-MM-dd HH:mm:ss')"
    line = f"concat_ws(',', id, 3201000000 + id % 200, {time}, '112.' || {digits.format(1)}, '28.' || {digits.format(2)})"
    raw = spark.range(20_000).selectExpr("id seq", "'gps_raw_log_20240510' dir_name", f"{line} line")
    bus = spark.range(200).selectExpr("id line_no", "string(id) bus_id", "'K' || id % 9 line_name", "string(3201000000 + id) terminal_id")
    assert ingest.ingest_job(spark, raw, bus, str(tmp_path)).count() == 20_000
    text = sum(len(r.line) + 1 for r in read_clean_days(spark, f"{tmp_path}/days").collect())
    stored = sum(f.stat().st_size for f in tmp_path.rglob("part-*"))
    assert stored < 2 * text


def test_compaction_leaves_other_regions_alone(spark, tmp_path):
    def cells(*values):
        return spark.createDataFrame([("d", k, "f", "q", ts, v, seq, None) for k, ts, v, seq in values], cell_schema())

    table = RegionTable(spark, str(tmp_path), ["m"])
    table.append(cells(("a", 1, "old", 9), ("z", 1, "z", 1)))
    assert table.compact() == ["d/0", "d/1"]
    before = table.compacted.files()
    table.append(cells(("a", 1, "new", 2), ("a", 2, "x", 3), ("a", 3, "y", 4)))
    assert table.compact(max_versions=2) == ["d/0"]
    after = table.compacted.files()
    assert after["d/1"] == before["d/1"] and after["d/0"] != before["d/0"]
    assert rows(table.compacted.read().select("row_key", "ts", "value")) == [("a", 2, "x"), ("a", 3, "y"), ("z", 1, "z")]
    table.append(cells(("a", 3, "late", 0)))
    table.compact()
    assert ("a", 3, "late") in rows(table.compacted.read().select("row_key", "ts", "value"))
    state = table.compacted.files()
    assert table.compact() == [] and table.compacted.files() == state


def test_only_outdated_line_names_are_updated(spark, tmp_path):
    store = index_table(spark, str(tmp_path))
    docs = [("d1", "a", "t1", "a", "g", "old", 1, False), ("d1", "b", "t2", "b", "g", "same", 2, False),
            ("d1", "c", "t3", "c", "g", "lost", 3, False), ("d2", "b", "t2", "b", "g", "same", 4, False), ("d3", "e", "t1", "e", "g", None, 5, False)]
    store.append(spark.createDataFrame(docs, store.schema))
    lines = spark.createDataFrame([("t1", "new"), ("t2", "same"), ("t3", None)], "terminal_id string, line_name string")
    before = store.files()
    assert rows(refresh_line_names(store, lines)) == [("d1", "a", "t1", "old", "new"), ("d3", "e", "t1", None, "new")]
    assert rows(store.read()) == sorted((d[:5] + ("new",) + d[6:] if d[2] == "t1" else d for d in docs), key=repr)
    state = store.files()
    assert state["d2"] == before["d2"]
    assert rows(refresh_line_names(store, lines)) == [] and store.files() == state


def test_status_maps_put_and_loaded_scan_alike(spark, tmp_path):
    at = datetime(2024, 3, 31, 2, 30, 0, 5)  # an hour that clocks in many places skip
    none = dict.fromkeys(["heading", "odometer", "passengers", "fuel", "door_open", "driver_note", "extra", "raw_frame"])
    reports = [
        {"report_id": 1, "terminal_id": "3201000001", "reported_at": at, **none, "speed": float("nan"), "extra": "{not json", "heading": -1},
        {"report_id": 2, "terminal_id": "3201000001", "reported_at": at, **none, "speed": 1.5, "door_open": True, "driver_note": " "},
        {"report_id": 3, "terminal_id": "3201000002", "reported_at": at, **none, "speed": None},
    ]
    kinds = {"report_id": "bigint", "terminal_id": "string", "reported_at": "timestamp_ntz", **STATUS_TYPES}
    frame = spark.createDataFrame([tuple(r[c] for c in kinds) for r in reports], ", ".join(f"{c} {t}" for c, t in kinds.items()))
    frame.write.parquet(str(tmp_path / "status_reports.parquet"))
    key = "20240331", "3201000001 02:30:00"
    expected = {"speed": struct.pack(">d", 1.5), "extra": b"{not json", "heading": b"\xff\xff", "door_open": b"\xff", "driver_note": b" "}
    stored = typed.store_status_reports(spark, str(tmp_path))
    assert stored.columns == ["day", "row_key", "qualifier", "value"]
    assert {tuple(r[:3]): bytes(r[3]) for r in stored.collect()} == {(*key, q): v for q, v in expected.items()}
    table = CellTable(spark, str(tmp_path / "loaded"), T.BinaryType())
    cells = C.flatten_map(typed.status_rows(frame), "STATUS").withColumn("ts", F.lit(None).cast("bigint"))
    assert bulk_load_cells(table, cells, ["reported_at", "report_id"], ["STATUS"]) == ["20240331"]
    assert rows(scan_table(table).drop("family")) == rows(stored)


def test_csv_files_load_into_named_indexes(spark, tmp_path):
    store = records.record_indexes(spark, str(tmp_path))
    (tmp_path / "a.csv").write_bytes(b'1, x ,"a ""b"", c"\n2,"two\r\nlines",\\\n1,last,""\n')
    (tmp_path / "b.csv").write_bytes(b"2,new,y\n3,z,\n")
    first = records.load_csv(store, str(tmp_path / "a.csv"), ["id", "name", "note"], "buses", line_end="\n")
    assert rows(first.select("doc_id", "fields")) == [("1", {"name": "last", "note": ""}), ("2", {"name": "two\r\nlines", "note": "\\"})]
    records.load_csv(store, str(tmp_path / "b.csv"), ["id", "name", "note"], "others")
    both = records.load_csv(store, str(tmp_path / "b.csv"), ["id", "name", "note"], "buses")
    assert {r.doc_id: r.fields["name"] for r in both.collect()} == {"1": "last", "2": "new", "3": "z"}
    assert store.read(["others"]).count() == 2
