"""Trips, positions of reports, and deletes that can be undone.  All rows are made up for the tests."""

from datetime import datetime

from tessera.operators import journeys
from tessera.plans.archive import ArchivedTable
from tessera.session import materialize

CELL = "seq bigint, day string, row_key string, family string, qualifier string, ts bigint, value string"
REQUEST = "req_id bigint, day string, row_key string, family string, qualifier string, ts bigint"


def lines(spark, *fixes):
    rows = [(i, f"{key},{time},{lon},{lat}") for i, (key, time, lon, lat) in enumerate(fixes)]
    return journeys.timed_fixes(spark.createDataFrame(rows, "seq bigint, line string"))


def test_trips_cross_midnight_and_end_with_silence(spark):
    a = "3201000001 x"
    fixes = lines(
        spark, (a, "2024-05-10 23:50:00", "9", "9"), (a, "2024-05-10 23:50:00", "0", "0"), (a, "2024-05-11 00:20:00", "1", "0"),
        (a, "2024-05-11 00:30:00", "1", "1e3"), (a, "2024-05-11 00:50:01", "2", "0"), (a, "2024-02-30 01:00:00", "2", "0"), (a, "2024-05-11 00:21:00", "181", "0"),
    )
    got = [tuple(r)[1:5] + (round(r.distance_km, 1),) for r in journeys.trips(journeys.located_fixes(fixes)).orderBy("trip_no").collect()]
    assert got == [(1, "2024-05-10 23:50:00", "2024-05-11 00:20:00", 2, 111.2), (2, "2024-05-11 00:50:01", "2024-05-11 00:50:01", 1, 0)]
    assert journeys.trips(journeys.located_fixes(fixes.limit(0))).count() == 0


def test_reports_find_the_last_fix_of_any_age(spark):
    fixes = lines(spark, ("3201000001 x", "2024-05-01 10:00:00", "", "old"), ("3201000001 x", "2024-05-10 10:00:00", "1", "2"))
    asked = [
        (1, "3201000001", datetime(2024, 5, 1, 9, 59, 59)), (2, "3201000001", datetime(2024, 5, 10, 9, 0, 0)), (3, "3201000001", datetime(2024, 5, 10, 10, 0, 0)),
        (4, "3201000001", datetime(2024, 5, 10, 10, 0, 1, 999_999)), (5, None, datetime(2024, 5, 10)), (6, "3201000001", None), (6, "3201000001", None),
    ]
    reports = spark.createDataFrame(asked, "report_id bigint, terminal_id string, reported_at timestamp_ntz")
    got = sorted((r.report_id, r.lon, r.lat, r.age_seconds) for r in journeys.last_fix_before(reports, fixes).collect())
    none = (None, None, None)
    assert got == [(1, *none), (2, "", "old", 9 * 86_400 - 3600), (3, "1", "2", 0), (4, "1", "2", 1), (5, *none), (6, *none), (6, *none)]


def test_archived_deletes_leave_other_files_and_can_be_undone(spark, tmp_path):
    table = ArchivedTable(spark, str(tmp_path), ["k5"], 2)
    cells = [(i, "d", f"k{i % 10}", "F", "q" if i < 20 else "p", i % 3, str(i)) for i in range(40)]
    table.add(spark.createDataFrame([*cells, (99, "e", "k1", "F", "q", 1, "x")], CELL))

    def stored():
        return sorted(tuple(r) for r in table.cells.read().select("seq", "day", "row_key", "family", "qualifier", "ts", "value").collect())

    before, files = stored(), table.cells.files()
    assert len(before) == 41 and all(len(names) == 1 for names in files.values())
    requests = [(7, "d", "k1", "F", "q", None), (3, "d", "k1", "F", "q", 1), (9, "d", "k1", None, "p", 5), (1, "d", "none", None, None, None), (2, "e", "k1", "F", "z", None)]
    archive = table.delete(spark.createDataFrame(requests, REQUEST))
    assert {r.seq: r.req_id for r in archive.collect()} == {1: 3, 11: 7, 21: 9, 31: 9}
    assert stored() == [c for c in before if c[0] not in (1, 11, 21, 31)]
    after = table.cells.files()
    assert len([p for p in files if after.get(p) != files[p]]) == 1
    for _ in range(2):
        table.restore(materialize(archive))
        assert stored() == before
