"""Bulk loads, versioned puts and sampled splits, checked against brute-force Python versions."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tessera.plans import tables, writes

DECLARED = {"GPSDATA", "STATUS", "NOTE"}


def strip_commas(line):
    return line.rstrip(",")


def clean_cells(folder, days=None):
    out = []
    for r in pq.read_table(f"{folder}/gps_day_lines.parquet").to_pylist():
        f = strip_commas(r["line"]).split(",")
        if len(f) == 4 and (days is None or r["file_name"] in days):
            for q, v in zip(["GPSSJ", "JD", "WD"], f[1:]):
                out.append((r["file_name"], f[0], "GPSDATA", q, v))
    return Counter(out)


def without_ts(df):
    rows = df.collect()
    assert len({r.ts for r in rows}) <= 1, "one load timestamp per run"
    return Counter((r.day, r.row_key, r.family, r.qualifier, r.value) for r in rows)


def test_bulk_load_existing_days(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = tables.bulk_load_existing_days(spark, folder)
    assert without_ts(got) == clean_cells(folder, set(tables.EXISTING_DAYS))


def test_create_and_load_new_days(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = tables.create_and_load_new_days(spark, folder)
    every = {r["file_name"] for r in pq.read_table(f"{folder}/gps_day_lines.parquet").to_pylist()}
    assert without_ts(got) == clean_cells(folder, every - set(tables.EXISTING_DAYS))


def test_rerun_creates_and_loads_nothing(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from tessera.operators import gps
    from tessera.plans.indexing import gps_to_cells
    from tessera.sources.store import CellTable

    folder = f"{data_dir}/sf0.001"
    table = CellTable(spark, str(tmp_path / "t"))
    lines = spark.read.parquet(f"{folder}/gps_day_lines.parquet")
    cells = gps_to_cells(gps.well_formed(gps.parse_clean(lines)).withColumnRenamed("file_name", "day"), 1)
    first = tables.create_and_load(table, lines, cells)
    n = table.cells.read().count()
    assert first and n > 0
    assert tables.create_and_load(table, lines, cells) == []
    assert table.cells.read().count() == n
    assert table.cells.read().where(F.col("ts") != 1).count() == 0


def test_bulk_load_positional(spark, data_dir):
    folder = f"{data_dir}/odd"
    want = Counter()
    for r in pq.read_table(f"{folder}/gps_day_lines.parquet").to_pylist():
        f = r["line"].split(",")
        for q, v in zip(["GPSSJ", "JD", "WD"], f[1:]):
            want[(r["file_name"], f[0], "GPSDATA", q, v)] += 1
    assert without_ts(tables.bulk_load_positional(spark, folder)) == want


def nested_elements(folder):
    for r in pq.read_table(f"{folder}/put_batches.parquet").to_pylist():
        for pos, c in enumerate(r["cells"] or []):
            if c and c["family"] is not None and c["qualifier"] is not None and c["value"] is not None:
                yield r, pos, c


def test_bulk_load_nested(spark, data_dir):
    folder = f"{data_dir}/odd"
    last = {}
    for r, pos, c in nested_elements(folder):
        if c["family"] in DECLARED:
            last[(r["put_id"], c["family"], c["qualifier"])] = (r["day"], r["row_key"], c["family"], c["qualifier"], c["value"])
    assert without_ts(tables.bulk_load_nested(spark, folder)) == Counter(last.values())


def test_bulk_load_versioned(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = tables.bulk_load_versioned(spark, folder).collect()
    load_ts = {r.ts for r in got}
    explicit, implicit = {}, {}
    for r, pos, c in nested_elements(folder):
        if c["family"] not in DECLARED:
            continue
        row = (r["day"], r["row_key"], c["family"], c["qualifier"], c["value"])
        if c["ts"] is None:
            implicit[(r["put_id"], c["family"], c["qualifier"])] = row
        else:
            explicit[(r["put_id"], c["family"], c["qualifier"], c["ts"])] = row + (c["ts"],)
    with_ts = Counter((r.day, r.row_key, r.family, r.qualifier, r.value, r.ts) for r in got)
    fixed = Counter(explicit.values())
    assert all(with_ts[k] >= n for k, n in fixed.items())
    rest = with_ts - fixed
    assert len({k[5] for k in rest}) <= 1 and load_ts
    assert Counter(k[:5] for k in rest) == Counter(implicit.values())


def test_put_versioned(spark, data_dir):
    folder = f"{data_dir}/odd"
    stored = {}
    for c in pq.read_table(f"{folder}/gps_cells.parquet").to_pylist():
        k = (c["day"], c["row_key"], c["family"], c["qualifier"], c["ts"])
        if k not in stored or c["seq"] > stored[k][0]:
            stored[k] = (c["seq"], c["value"])
    batch_ts = max(k[4] for k in stored) + 1000
    got = writes.put_versioned(spark, folder, batch_ts=batch_ts).collect()
    bad_rows = set()
    for r in pq.read_table(f"{folder}/put_batches.parquet").to_pylist():
        if any(c and c["family"] is not None and c["family"] not in DECLARED for c in (r["cells"] or [])):
            bad_rows.add(r["put_id"])
    versions = {k: (0, s, 0, v) for k, (s, v) in stored.items()}
    for r, pos, c in nested_elements(folder):
        if r["put_id"] in bad_rows:
            continue
        ts = c["ts"] if c["ts"] is not None else batch_ts
        k = (r["day"], r["row_key"], c["family"], c["qualifier"], ts)
        order = (1, r["put_id"], pos, c["value"])
        if k not in versions or order > versions[k]:
            versions[k] = order
    latest = {}
    for (d, rk, f, q, ts), o in versions.items():
        col = (d, rk, f, q)
        if col not in latest or ts > latest[col][1]:
            latest[col] = (o[3], ts)
    assert {(r.day, r.row_key, r.family, r.qualifier): (r.value, r.ts) for r in got} == latest


def test_split_keys_sampled_properties(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    keys = defaultdict(set)
    for r in pq.read_table(f"{folder}/gps_day_lines.parquet").to_pylist():
        keys[r["file_name"]].add(r["line"].split(",")[0])
    splits = defaultdict(list)
    for r in tables.split_keys_sampled(spark, folder).collect():
        splits[r.day].append((r.split_pos, r.split_key))
    n = tables.SAMPLED_REGIONS
    for day, ks in keys.items():
        got = [k for _, k in sorted(splits[day])]
        assert [p for p, _ in sorted(splits[day])] == list(range(1, len(got) + 1))
        enc = [k.encode() for k in got]
        assert enc == sorted(enc) and len(set(enc)) == len(enc)
        assert set(got) <= ks
        m = len(ks)
        assert len(got) == min(n, m) - 1
        bounds = [b"" ] + enc
        ordered = sorted(k.encode() for k in ks)
        sizes = [sum(1 for k in ordered if lo <= k and (i + 1 == len(bounds) or k < bounds[i + 1])) for i, lo in enumerate(bounds)]
        if m >= 100 * n:
            assert all(0.5 * m / n <= s <= 1.5 * m / n for s in sizes), sizes
        else:
            assert all(s >= 1 for s in sizes)
