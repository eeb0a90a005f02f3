"""Binary cell codecs against a brute-force Python version, and decode(encode(x)) == x."""

import json
import math
import struct
from datetime import datetime, timedelta

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera.operators import typed

FMT = {"speed": ">d", "fuel": ">f", "odometer": ">q", "passengers": ">i", "heading": ">h"}


def py_encode(col, v):
    if v is None:
        return None
    if col == "speed" and isinstance(v, float) and math.isnan(v):
        return bytes.fromhex("7FF8000000000000")
    if col in FMT:
        return struct.pack(FMT[col], v)
    if col == "door_open":
        return b"\xff" if v else b"\x00"
    if col == "driver_note":
        return v.encode("utf-8")
    if col == "extra":
        try:
            return json.dumps(json.loads(v), separators=(",", ":"), ensure_ascii=False).encode("utf-8")
        except ValueError:
            return None
    return bytes(v)


def test_encode_matches_brute_force(spark, data_dir):
    folder = f"{data_dir}/odd"
    reports = pq.read_table(f"{folder}/status_reports.parquet").to_pylist()
    expected = {}
    for r in reports:
        ms = (r["reported_at"] - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
        for col in typed.STATUS_TYPES:
            b = py_encode(col, r[col])
            if b is not None:
                expected[(str(r["report_id"]), col)] = (ms, b)
    df = typed.status_cells_from_reports(spark.read.parquet(f"{folder}/status_reports.parquet"))
    got = {(x.row_key, x.qualifier): (x.ts, bytes(x.value)) for x in df.collect()}
    assert {x.family for x in df.select("family").distinct().collect()} == {"STATUS"}
    assert got == expected


def py_decode(q, b):
    if q in FMT:
        w = struct.calcsize(FMT[q])
        return struct.unpack(FMT[q], b)[0] if len(b) == w else None
    if q == "door_open":
        return (b != b"\x00") if len(b) == 1 else None
    if q in ("driver_note", "extra"):
        try:
            s = b.decode("utf-8")
        except UnicodeDecodeError:
            return None
        if q == "extra":
            try:
                json.loads(s)
            except ValueError:
                return None
        return s
    return b


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_decode_matches_brute_force(spark, data_dir):
    folder = f"{data_dir}/odd"
    cells = pq.read_table(f"{folder}/status_cells.parquet").to_pylist()
    latest = {}
    for c in cells:
        if c["qualifier"] not in typed.STATUS_TYPES:
            continue
        k = (c["row_key"], c["qualifier"])
        if k not in latest or (c["ts"], c["seq"]) > (latest[k]["ts"], latest[k]["seq"]):
            latest[k] = c
    expected = {}
    for (rk, q), c in latest.items():
        expected.setdefault(rk, {})[q] = py_decode(q, c["value"])
    got = {r.row_key: r.asDict() for r in typed.decode_cells(spark.read.parquet(f"{folder}/status_cells.parquet")).collect()}
    assert set(got) == set(expected)
    for rk, vals in expected.items():
        for q in typed.STATUS_TYPES:
            g = got[rk][q]
            g = bytes(g) if isinstance(g, (bytearray, memoryview)) else g
            assert same(g, vals.get(q)), (rk, q, g, vals.get(q))


def test_round_trip(spark, data_dir):
    reports = spark.read.parquet(f"{data_dir}/sf0.001/status_reports.parquet")
    enc = typed.status_cells_from_reports(reports).withColumn("seq", F.lit(1).cast("bigint"))
    dec = {r.row_key: r for r in typed.decode_cells(enc).collect()}
    for r in reports.collect():
        d = dec.get(str(r.report_id))
        for q in ["speed", "heading", "odometer", "passengers", "fuel", "door_open", "driver_note", "raw_frame"]:
            want = getattr(r, q)
            have = getattr(d, q) if d else None
            if isinstance(want, (bytearray, bytes)):
                want, have = bytes(want), bytes(have) if have is not None else None
            assert same(have, want), (r.report_id, q, have, want)
