"""Random put and delete sequences give what applying them one by one gives."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import cells as C

CELLS = "day STRING, row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING, seq BIGINT"
MUT = "seq BIGINT, table_name STRING, op STRING, row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING"

keys = st.sampled_from(["k1", "k2"])
fams = st.sampled_from(["F", "G"])
quals = st.sampled_from(["a", "b"])
tss = st.integers(1, 3)
ops = st.sampled_from(["put", "put", "put", "delete_row", "delete_family", "delete_column", "delete_version"])
event = st.tuples(ops, keys, fams, quals, tss, st.sampled_from(["x", "y", "z"]))


def model(stored, events):
    """Apply stored cells and mutations one by one in seq order."""
    state = {}
    for seq, kind, k, f, q, ts, v in sorted(stored + events):
        if kind == "put":
            state[(k, f, q, ts)] = (seq, v)
        else:
            def hit(key):
                kk, ff, qq, tt = key
                if kind == "delete_row":
                    return kk == k
                if kind == "delete_family":
                    return kk == k and ff == f
                if kind == "delete_column":
                    return kk == k and ff == f and qq == q
                return kk == k and ff == f and qq == q and tt == ts
            state = {key: val for key, val in state.items() if not hit(key)}
    latest = {}
    for (k, f, q, ts), (seq, v) in state.items():
        if (k, f, q) not in latest or (ts, seq) > latest[(k, f, q)][:2]:
            latest[(k, f, q)] = (ts, seq, v)
    return {key: (ts, v) for key, (ts, _, v) in latest.items()}


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, max_size=6), st.lists(event, min_size=1, max_size=10), st.randoms(use_true_random=False))
def test_replay_matches_sequential_model(spark, stored_events, events, rnd):
    # Stored cells and mutations share one seq order; stored cells are puts at their seq.
    seqs = rnd.sample(range(1, 1000), len(stored_events) + len(events))
    stored = [(seqs[i], "put", k, f, q, ts, v) for i, (_, k, f, q, ts, v) in enumerate(stored_events)]
    muts = [(seqs[len(stored) + i],) + e for i, e in enumerate(events)]
    cells = spark.createDataFrame([("d", k, f, q, ts, v, s) for s, _, k, f, q, ts, v in stored], CELLS)
    rows = []
    for s, kind, k, f, q, ts, v in muts:
        put = kind == "put"
        row = (s, "d", kind, k, f if kind != "delete_row" else None,
               q if kind not in ("delete_row", "delete_family") else None, ts, v if put else None)
        rows.append(row)
    # A replayed mutation repeats its whole row.
    rows = rows + rows[:1]
    out, _ = C.apply_mutations(cells, spark.createDataFrame(rows, MUT))
    got = {(r.row_key, r.family, r.qualifier): (r.ts, r.value) for r in C.latest_versions(out).collect()}
    assert got == model(stored, muts)


DOC = "seq BIGINT, doc_type STRING, doc_id STRING, terminal_id STRING, row_key STRING, gps_time STRING, line_name STRING"
STATE = DOC.replace("seq BIGINT, ", "") + ", seq BIGINT, deleted BOOLEAN"
change = st.tuples(st.booleans(), st.sampled_from(["a", "b"]), st.sampled_from(["t1", "t2", "t3"]), st.sampled_from(["L1", "L2", None]))


def index_model(changes):
    docs = {}
    for seq, is_removal, doc, t, line in sorted(changes):
        if is_removal:
            docs.pop(doc, None)
        else:
            old = docs.get(doc)
            docs[doc] = (t, line if line is not None else (old[1] if old else None))
    return docs


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(change, min_size=1, max_size=12), st.integers(1, 3), st.randoms(use_true_random=False))
def test_index_changes_independent_of_batches(spark, raw_changes, cuts, rnd):
    from tessera.operators import index

    seqs = sorted(rnd.sample(range(1, 500), len(raw_changes)))
    changes = [(s,) + c for s, c in zip(seqs, raw_changes)]
    bounds = sorted(rnd.sample(range(1, len(changes) + 1), min(cuts, len(changes))))
    state = spark.createDataFrame([], STATE)
    start = 0
    for end in bounds + [len(changes)]:
        part = changes[start:end]
        start = end
        ups = spark.createDataFrame([(s, "d", doc, doc, doc, t, line) for s, rm, doc, t, line in part if not rm], DOC)
        rms = spark.createDataFrame([(s, "d", doc) for s, rm, doc, t, line in part if rm], "seq BIGINT, doc_type STRING, doc_id STRING")
        new = index.apply_changes(state, ups, rms)
        state = state.join(new.select("doc_type", "doc_id"), ["doc_type", "doc_id"], "left_anti").unionByName(new)
        state = spark.createDataFrame(state.collect(), STATE)
    # A replay of everything changes nothing.
    ups = spark.createDataFrame([(s, "d", doc, doc, doc, t, line) for s, rm, doc, t, line in changes if not rm], DOC)
    rms = spark.createDataFrame([(s, "d", doc) for s, rm, doc, t, line in changes if rm], "seq BIGINT, doc_type STRING, doc_id STRING")
    new = index.apply_changes(state, ups, rms)
    state = state.join(new.select("doc_type", "doc_id"), ["doc_type", "doc_id"], "left_anti").unionByName(new)
    got = {r.doc_id: (r.gps_time, r.line_name) for r in index.present(state).collect()}
    assert got == index_model(changes)
