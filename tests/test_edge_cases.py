"""Edge cases of parsing, ordering, layout, versions, deletes and the index, on small built rows."""

import pytest
from pyspark.sql import functions as F

from tessera.operators import cells as C
from tessera.operators import enrich, gps, index, layout
from tessera.operators.ordering import with_position
from tessera.plans.writes import positional_put

CELLS = "day STRING, row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING, seq BIGINT"
MUT = "seq BIGINT, table_name STRING, op STRING, row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING"


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_raw_lines_malformed_and_padded(spark):
    raw = spark.createDataFrame(
        [
            (1, "gps_raw_log_20240506", "1,3201000001,2024-05-06 08:15:30.000,118.1,32.1"),
            (2, "gps_raw_log_20240506", "2,3201000001,2024-05-06 08:15:30.000,118.1"),
            (3, "gps_raw_log_20240506", "3,3201000001,2024-05-06 08:15:3,118.1,32.1"),
            (4, "gps_raw_log_20240506", "4,3201000001,2024-05-06 08:15:30.000,118.1,"),
            (5, "gps_raw_log_20240506", "5,3201000001,2024-05-06 09:00:00,118.1,32.1,,"),
            (6, "gps_raw_log_20240506", ""),
            (7, "gps_raw_log_20240506", "7,3101000001,2024-05-06 09:00:00,118.1,32.1,7,8"),
        ],
        "seq BIGINT, dir_name STRING, line STRING",
    )
    parsed = gps.parse_raw(raw)
    assert rows(gps.raw_quarantine(parsed), "seq", "reason") == [
        (2, "too_few_fields"), (3, "short_time"), (4, "too_few_fields"), (6, "too_few_fields")
    ]
    kept = gps.clean_fixes(parsed)
    assert rows(kept, "seq", "row_key", "gps_time", "lat") == [
        (1, "3201000001 08:15:30", "2024-05-06 08:15:30", "32.1"),
        (5, "3201000001 09:00:00", "2024-05-06 09:00:00", "32.1"),
    ]


def test_clean_line_trailing_commas(spark):
    lines = spark.createDataFrame([(1, "d", "k,t,1,2,,"), (2, "d", "k,t,1,2,3"), (3, "d", "")], "seq BIGINT, file_name STRING, line STRING")
    p = gps.parse_clean(lines)
    assert rows(p, "seq", "n_fields", "lat") == [(1, 4, "2"), (2, 5, None), (3, 1, None)]


def test_clean_order_dates_and_unparsable_last(spark):
    fixes = spark.createDataFrame(
        [
            (1, "d", "k 12:30:00", "2024-05-07 12:30:00"),
            (2, "d", "k 12:30:00", "2024-05-06 12:30:00"),
            (3, "d", "k 12:30:00", "2024-13-06 12:30:00"),
            (4, "d", "k 12:30:00", "0000-00-00 12:30:00"),
            (5, "d", "k 12:30:00", "2024-05-06 12:30:00"),
        ],
        "seq BIGINT, day STRING, row_key STRING, gps_time STRING",
    )
    ranked = with_position(fixes, ["day"], gps.clean_order(), name="pos")
    # Valid times ascending (ties by seq), then unparsable ones in seq order.
    assert [r.seq for r in ranked.orderBy("pos").collect()] == [2, 5, 1, 3, 4]
    dup = gps.duplicate_keys(fixes)
    assert dup.first().gps_times == [
        "2024-05-06 12:30:00", "2024-05-06 12:30:00", "2024-05-07 12:30:00", "2024-13-06 12:30:00", "0000-00-00 12:30:00"
    ]


def test_positions_span_partitions(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 3).cast("string").alias("g"), (F.col("id") * 7919 % 5000).alias("v")
    )
    ranked = with_position(df, ["g"], [F.col("v").asc()], name="pos", num_partitions=7)
    for g in ["0", "1", "2"]:
        got = [r.v for r in ranked.where(F.col("g") == g).orderBy("pos").collect()]
        pos = [r.pos for r in ranked.where(F.col("g") == g).orderBy("pos").collect()]
        assert got == sorted(got) and pos == list(range(1, len(got) + 1))


def test_dimension_choice(spark):
    bus = spark.createDataFrame(
        [(1, "1", "L1", "3201100064"), (2, "2", "L2", "3201100064"), (3, "3", "L9", " 3201100064")],
        "line_no BIGINT, bus_id STRING, line_name STRING, terminal_id STRING",
    )
    fixes = spark.createDataFrame([(1, "3201100064 08:00:00")], "seq BIGINT, row_key STRING").withColumn(
        "terminal_id", F.substring("row_key", 1, 10)
    )
    assert rows(enrich.terminal_lines(bus), "terminal_id", "line_name") == [(" 3201100064", "L9"), ("3201100064", "L2")]
    looked = enrich.enrich(fixes, enrich.lookup_table(bus), F.col("terminal_id"), how="left")
    assert looked.first().line_name == "L2"


def test_dimension_join_is_the_same_with_and_without_broadcast(spark):
    facts = spark.range(0, 2000).select(F.col("id").alias("seq"), F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 17).cast("string")).alias("k"))
    dim = spark.createDataFrame([(str(i), f"L{i}") for i in range(10)] + [("hot", "H")], "terminal_id STRING, line_name STRING")
    joined = []
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for size in (limit, "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
        joined.append(rows(enrich.join_dimension(facts, dim, F.col("k"), "terminal_id", how="left"), "seq", "line_name"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert joined[0] == joined[1] and len(joined[0]) == 2000


@pytest.mark.parametrize("n,expected", [(0, 1), (2_097_152, 1), (4_194_303, 1), (4_194_304, 2)])
def test_region_count(spark, n, expected):
    got = spark.range(1).select(layout.region_count(F.lit(n).cast("bigint")).alias("r")).first().r
    assert got == expected


def test_exact_split_keys(spark):
    keys = spark.createDataFrame([("d", k) for k in "abcdef"], "day STRING, key STRING")
    regions = spark.createDataFrame([("d", 3, 6)], "day STRING, regions INT, distinct_keys BIGINT")
    assert layout.exact_split_keys(keys, regions).first().split_keys == ["c", "e"]
    region = spark.range(1).select(layout.region_of(F.lit("c"), ["c", "e"]).alias("r")).first().r
    assert region == 1
    empty = spark.createDataFrame([], "day STRING, key STRING")
    assert layout.exact_split_keys(empty, regions).count() == 0


def test_salt_bounds_and_stability(spark):
    with pytest.raises(ValueError):
        layout.salt_of(F.col("k"), 0)
    with pytest.raises(ValueError):
        layout.salt_of(F.col("k"), 33)
    df = spark.createDataFrame([("3201460912 08:00:00",), ("3201460912 08:00:00",)], "k STRING")
    vals = {r.f for r in df.select(layout.file_number(F.col("k"), ["3201300000"], 4).alias("f")).collect()}
    assert len(vals) == 1


def test_versions_and_version_delete(spark):
    cells = spark.createDataFrame(
        [("d", "k", "F", "q", 1, "one", 1), ("d", "k", "F", "q", 2, "two", 2), ("d", "k", "F", "q", 2, "two-again", 3)], CELLS
    )
    assert C.latest_versions(cells).first().value == "two-again"
    gone = C.delete_versions(C.dedupe_versions(cells), spark.createDataFrame([("d", "k", "F", "q", 2)], "day STRING, row_key STRING, family STRING, qualifier STRING, ts BIGINT"))
    assert C.latest_versions(gone).first().value == "one"


def test_repeated_headers_last_position_wins(spark):
    r = spark.createDataFrame([("d", "k", 1, ["1", "2", "3", "4"]), ("d", "k2", 2, ["1"])], "day STRING, row_key STRING, seq BIGINT, values ARRAY<STRING>")
    out = positional_put(r, ["a", "b", "a"])
    assert rows(out, "row_key", "qualifier", "value") == [("k", "a", "3"), ("k", "b", "2"), ("k2", "a", "1")]


def test_undeclared_family_rows(spark):
    rows_df = spark.createDataFrame(
        [(1, "d", "k", [("GPSDATA", "JD", "1", None)]), (2, "d", "k", [("TMP", "x", "1", None)]), (3, "d", "k", [])],
        "put_id BIGINT, day STRING, row_key STRING, cells ARRAY<STRUCT<family: STRING, qualifier: STRING, value: STRING, ts: BIGINT>>",
    )
    bad = rows_df.where(C.undeclared_rows(rows_df, ["GPSDATA"]))
    assert [r.put_id for r in bad.collect()] == [2]


def test_empty_family_set_and_column_set(spark):
    cells = spark.createDataFrame([("d", "k", "F", "q", 1, "v", 1)], CELLS)
    keys = spark.createDataFrame([("d", "k")], "day STRING, row_key STRING")
    with pytest.raises(ValueError):
        C.delete_families(cells, keys, [])
    assert C.delete_columns(cells, keys, "F", []).count() == 1


def test_ordered_deletes_and_back_dated_put(spark):
    cells = spark.createDataFrame([("d", "k", "F", "q", 5, "old", 1)], CELLS)
    muts = spark.createDataFrame(
        [
            (10, "d", "delete_row", "k", None, None, 100, None),
            (11, "d", "put", "k", "F", "q", 1, "back-dated"),
            (12, "d", "put", "k", "F", "r", 1, "x"),
            (13, "d", "delete_column", "k", "F", "r", 200, None),
            (12, "d", "put", "k", "F", "r", 1, "x"),
        ],
        MUT,
    )
    out, _ = C.apply_mutations(cells, muts)
    assert rows(out, "qualifier", "value") == [("q", "back-dated")]


def test_column_delete_removes_document_but_not_row(spark):
    muts = spark.createDataFrame(
        [(1, "20160601", "put", "3201100064 08:00:00", "GPSDATA", "GPSSJ", 1, "2016-06-01 08:00:00"),
         (2, "20160601", "delete_column", "3201100064 08:00:00", "GPSDATA", "JD", 9, None)], MUT)
    cells = spark.createDataFrame([], CELLS)
    table, _ = C.apply_mutations(cells, muts)
    assert table.count() == 1
    lookup = spark.createDataFrame([], "terminal_id STRING, line_name STRING")
    state = index.apply_changes(_empty_index(spark), index.changes_from_puts(muts, lookup), index.changes_from_deletes(muts))
    assert index.present(state).count() == 0


def _empty_index(spark):
    return spark.createDataFrame([], "doc_type STRING, doc_id STRING, terminal_id STRING, row_key STRING, gps_time STRING, line_name STRING, seq BIGINT, deleted BOOLEAN")


def test_document_typed_by_value_date_survives_table_delete(spark):
    muts = spark.createDataFrame(
        [(1, "20160601", "put", "3201100064 08:00:00", "GPSDATA", "GPSSJ", 1, "2016-06-02 08:00:00"),
         (2, "20160601", "delete_row", "3201100064 08:00:00", None, None, 9, None)], MUT)
    lookup = spark.createDataFrame([], "terminal_id STRING, line_name STRING")
    state = index.apply_changes(_empty_index(spark), index.changes_from_puts(muts, lookup), index.changes_from_deletes(muts))
    assert rows(index.present(state), "doc_type", "doc_id") == [("20160602", "3201100064 08:00:00")]


def test_missed_lookup_keeps_line_unless_deleted_between(spark):
    def doc(seq, line):
        return (seq, "20160601", "k0000000001", "k000000000", "k0000000001", "2016-06-01 08:00:00", line)

    schema = "seq BIGINT, doc_type STRING, doc_id STRING, terminal_id STRING, row_key STRING, gps_time STRING, line_name STRING"
    no_removals = spark.createDataFrame([], "seq BIGINT, doc_type STRING, doc_id STRING")
    ups = spark.createDataFrame([doc(1, "L1"), doc(2, None)], schema)
    # Applied in one batch or in two, the stored name stays.
    one = index.apply_changes(_empty_index(spark), ups, no_removals)
    first = index.apply_changes(_empty_index(spark), ups.where("seq = 1"), no_removals)
    two = index.apply_changes(first, ups.where("seq = 2"), no_removals)
    assert index.present(one).first().line_name == "L1"
    assert index.present(two).first().line_name == "L1"
    removal = spark.createDataFrame([(1, "20160601", "k0000000001")], "seq BIGINT, doc_type STRING, doc_id STRING")
    ups3 = spark.createDataFrame([doc(0, "L1"), doc(2, None)], schema)
    three = index.apply_changes(_empty_index(spark), ups3, removal)
    assert index.present(three).first().line_name is None


def test_replayed_old_put_after_delete_stays_removed(spark):
    schema = "seq BIGINT, doc_type STRING, doc_id STRING, terminal_id STRING, row_key STRING, gps_time STRING, line_name STRING"
    up = spark.createDataFrame([(5, "t", "k", "k", "k", "g", "L")], schema)
    rm = spark.createDataFrame([(7, "t", "k")], "seq BIGINT, doc_type STRING, doc_id STRING")
    s1 = index.apply_changes(_empty_index(spark), up, rm)
    s2 = index.apply_changes(s1, up, rm.limit(0))
    assert index.present(s2).count() == 0


def test_byte_order_of_keys(spark):
    df = spark.createDataFrame([("😀",), ("z",), ("～",), ("中",)], "k STRING")
    assert [r.k for r in df.orderBy("k").collect()] == ["z", "中", "～", "😀"]


def test_term_lookup_exact(spark):
    bus = spark.createDataFrame([(1, "1", "33路", "3201100064")], "line_no BIGINT, bus_id STRING, line_name STRING, terminal_id STRING")
    terms = spark.createDataFrame([("3201100064",), ("32011",)], "term STRING")
    assert rows(enrich.term_lookup(bus, terms), "term", "line_name") == [("32011", None), ("3201100064", "33路")]


def test_two_level_region_search_matches_linear(spark):
    import random

    rnd = random.Random(7)
    splits = sorted({f"3201{rnd.randrange(10**6):06d}" for _ in range(700)})
    keys = [f"3201{rnd.randrange(10**6):06d} 08:00:00" for _ in range(400)] + splits[:5] + ["", "~"]
    df = spark.createDataFrame([(k,) for k in keys], "k STRING").withColumn(
        "splits", F.array(*[F.lit(s) for s in splits])
    )
    got = df.select(
        "k",
        layout.region_of(F.col("k"), F.col("splits"), layout.split_blocks(F.col("splits"), 32), 32).alias("r2"),
        layout.region_of(F.col("k"), splits).alias("r_lit"),
    ).collect()
    for r in got:
        want = sum(s.encode() <= r.k.encode() for s in splits)
        assert r.r2 == want and r.r_lit == want
