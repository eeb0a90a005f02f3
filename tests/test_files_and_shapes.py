"""Text and CSV readers, map-shaped puts, table existence checks and codec hooks."""

import csv

import pytest
from pyspark.sql import functions as F

from tessera.operators import cells as C
from tessera.operators import typed
from tessera.plans.cleaning import clean_days, write_day_files
from tessera.operators import gps
from tessera.sources import files
from tessera.sources.store import CellTable


def test_clean_day_files_round_trip(spark, data_dir, tmp_path):
    raw = spark.read.parquet(f"{data_dir}/odd/gps_raw_lines.parquet")
    clean = clean_days(gps.clean_fixes(gps.parse_raw(raw)).select("seq", "day", "row_key", "gps_time", "lon", "lat"))
    root = tmp_path / "days"
    write_day_files(clean, str(root))
    # Day folders are named like the day files they hold.
    for d in root.iterdir():
        if d.name.startswith("day="):
            d.rename(root / d.name[4:])
    back = files.read_clean_days(spark, str(root))
    got = [(r.file_name, r.line) for r in back.orderBy("seq").collect()]
    want = [(r.day, r.line) for r in clean.orderBy("day", "pos").collect()]
    assert got == want


def test_raw_day_directories(spark, tmp_path):
    # Made-up device lines for the test.
    lines = {
        "gps_raw_log_20240506": ["1,3201000001,2024-05-06 08:00:00.000,1,2", "2,3201000001,2024-05-06 08:00:00.000,1,2"],
        "gps_raw_log_20240507": ["", "3,3201000002,2024-05-07 09:00:00,1,2,,"],
    }
    for d, ls in lines.items():
        (tmp_path / d).mkdir()
        (tmp_path / d / "part-0").write_text("\n".join(ls) + "\n", encoding="utf-8")
    got = files.read_raw_days(spark, str(tmp_path)).orderBy("seq").collect()
    assert [(r.dir_name, r.line) for r in got] == [(d, x) for d in sorted(lines) for x in lines[d]]
    assert [r.seq for r in got] == [1, 2, 3, 4]


def test_bus_csv_keeps_text_as_written(spark, tmp_path):
    # Made-up dimension rows for the test: quotes, commas, spaces and an empty name.
    rows = [["1", "33路", "3201100064"], ["2", 'K7, "night"', " 3201100065"], ["3", "", "3201100066"], ["1", "12路 ", "3201100064"]]
    path = tmp_path / "businfo.csv"
    with open(path, "w", newline="", encoding="utf-8") as fh:
        csv.writer(fh).writerows(rows)
    got = files.read_bus_info_csv(spark, str(path)).orderBy("line_no").collect()
    assert [(r.line_no, r.bus_id, r.line_name, r.terminal_id) for r in got] == [
        (i + 1, *row) for i, row in enumerate(rows)
    ]


def test_map_shaped_puts(spark):
    one = spark.createDataFrame([("d", "k", {"JD": "1", "WD": None})], "day STRING, row_key STRING, data MAP<STRING, STRING>")
    assert sorted((r.family, r.qualifier, r.value) for r in C.flatten_map(one, "GPSDATA").collect()) == [("GPSDATA", "JD", "1")]
    nested = spark.createDataFrame(
        [("d", "k", {"GPSDATA": {"JD": ("1", 5)}, "NOTE": {"remark_0": ("x", 6)}})],
        "day STRING, row_key STRING, data MAP<STRING, MAP<STRING, STRUCT<value: STRING, ts: BIGINT>>>",
    )
    got = sorted((r.family, r.qualifier, r.value, r.ts) for r in C.flatten_nested_map(nested).collect())
    assert got == [("GPSDATA", "JD", "1", 5), ("NOTE", "remark_0", "x", 6)]


def test_ensure_table(spark, tmp_path):
    t = CellTable(spark, str(tmp_path / "t")).cells
    assert t.ensure("d", ["GPSDATA"], ["k"])
    assert not t.ensure("d", ["GPSDATA"])
    with pytest.raises(ValueError):
        t.ensure("d", ["GPSDATA", "STATUS"])


def test_codec_hooks(spark):
    df = spark.createDataFrame([(1, "abc")], "report_id BIGINT, note STRING")
    enc = typed.encode_cells(
        df, F.col("report_id").cast("string"), F.lit(0).cast("bigint"), columns={"note": "note"},
        encoders={"note": lambda c: F.encode(F.upper(c), "UTF-8")},
    ).withColumn("seq", F.lit(1).cast("bigint"))
    dec = typed.decode_cells(enc, types={"note": "string"}, decoders={"note": lambda b: F.lower(b.cast("string"))})
    assert [(r.row_key, r.note) for r in dec.collect()] == [("1", "abc")]


def test_clean_job_from_text_directories(spark, data_dir, tmp_path):
    from tessera.plans.cleaning import clean_job, clean_raw_days

    folder = f"{data_dir}/odd"
    raw = spark.read.parquet(f"{folder}/gps_raw_lines.parquet").orderBy("seq").collect()
    root = tmp_path / "raw"
    root.mkdir()
    by_dir = {}
    for r in raw:
        by_dir.setdefault(r.dir_name, []).append(r.line)
    for d, lines in by_dir.items():
        (root / d).mkdir()
        (root / d / "part-0").write_text("".join(x + "\n" for x in lines), encoding="utf-8")
    from_files = clean_job(spark, files.read_raw_days(spark, str(root)), str(tmp_path / "out"))
    from_table = clean_raw_days(spark, folder)
    cols = ["day", "pos", "line"]
    assert sorted(from_files.select(*cols).collect()) == sorted(from_table.select(*cols).collect())


def test_day_files_split_in_order(spark, data_dir, tmp_path):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/gps_raw_lines.parquet")
    clean = clean_days(gps.clean_fixes(gps.parse_raw(raw)).select("seq", "day", "row_key", "gps_time", "lon", "lat"))
    write_day_files(clean, str(tmp_path / "days"), files_per_day=3)
    for r in clean.select("day").distinct().collect():
        folder = tmp_path / "days" / f"day={r.day}"
        text = [x for p in sorted(folder.glob("part-*")) for x in p.read_text(encoding="utf-8").splitlines()]
        want = [x.line for x in clean.where(F.col("day") == r.day).orderBy("pos").collect()]
        assert text == want


def test_clean_day_single_files(spark, tmp_path):
    # Made-up clean lines for the test, one file per day named by the day.
    (tmp_path / "20240506").write_text("k1 08:00:00,2024-05-06 08:00:00,1,2\nk2 09:00:00,2024-05-06 09:00:00,1,2\n", encoding="utf-8")
    (tmp_path / "20240507").write_text("k3 10:00:00,2024-05-07 10:00:00,1,2\n", encoding="utf-8")
    got = [(r.seq, r.file_name, r.line[:11]) for r in files.read_clean_days(spark, str(tmp_path)).orderBy("seq").collect()]
    assert got == [(1, "20240506", "k1 08:00:00"), (2, "20240506", "k2 09:00:00"), (3, "20240507", "k3 10:00:00")]
