"""Clusters, fingerprints and ranked search against plain versions on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm import clustering, fingerprints, ranking


# -- clusters ----------------------------------------------------------------------
def plain_clusters(rows, clusters, rounds):
    points = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    key = {i: hashlib.sha256(f"1:{i}".encode()).hexdigest() for i, _ in points}
    centroids = [v for _, v in sorted(points, key=lambda p: (p[0] is None, key[p[0]], p[1]))[:clusters]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in points:
            groups.setdefault(near(v)[1], []).append(v)
        for k, g in groups.items():
            centroids[k] = [sum(c) // len(g) for c in zip(*g, strict=True)]
    placed = [(i, *near(v)[::-1]) for i, v in points]
    inertia = Counter()
    for _, k, d in placed:
        inertia[k] += d
    return [
        (i, k, d, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
        for i, k, d in placed
    ]


def test_clusters_match_a_plain_version(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(i % 3, 0.3) for _ in range(64)]) for i in range(60)]
    rows += [(None, rows[0][1]), rows[5], rows[5], (100, [0.5] * 63), (101, None), (102, [0.1] * 63 + [None]), (103, [float("nan")] * 64)]
    rows += [(104, [float("inf")] + [0.0] * 63), (105, [0.0] * 64), (106, [0.0] * 64)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<double>, cluster string")
    for clusters in (5, 100):
        got = clustering.cluster_vectors(frame, clusters, 2).collect()
        assert sorted(map(tuple, got), key=repr) == sorted(plain_clusters(rows, clusters, 2), key=repr)
    assert clustering.cluster_vectors(frame.limit(0)).collect() == []


# -- fingerprints --------------------------------------------------------------------
def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sketches_estimate_what_texts_share(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(4000)]
    rows = []
    for n in (0, 3, 5, 60, 3000):
        a = rng.choices(words, k=n)
        rows += [(" ".join(a), " ".join(a[: n * 3 // 4] + rng.choices(words, k=n // 4))), (" ".join(a), " ".join(a[: n // 3]))]
    frame = spark.createDataFrame(rows, "a string, b string")
    both = fingerprints.with_sketch(fingerprints.with_sketch(frame, "a", "x"), "b", "y")
    x, y = F.col("x"), F.col("y")
    got = both.select(
        "a", "b", fingerprints.resemblance(x, y).alias("near"), fingerprints.containment(y, x).alias("within"),
        fingerprints.distinct_shingles(x).alias("count"), (fingerprints.merge(x, y) == fingerprints.merge(y, x)).alias("merges"),
    ).collect()
    for r in got:
        a, b = shingles(r.a), shingles(r.b)
        assert abs(r.near - (len(a & b) / len(a | b) if a | b else 1)) < 0.15
        assert abs(r.within - (len(a & b) / len(b) if b else 1)) < 0.3 and abs(r["count"] - len(a)) <= 0.25 * len(a) and r.merges


def test_parts_merge_into_the_sketch_of_the_whole(spark):
    words = [f"w{i}" for i in range(900)]
    parts = [" ".join(words), " ".join(words[:504]), " ".join(words[500:])]
    frame = fingerprints.with_sketch(spark.createDataFrame([(p,) for p in parts], "t string"), "t", "s")
    whole, one, two = [r.s for r in frame.collect()]
    merged = spark.createDataFrame([(one, two)], "a array<bigint>, b array<bigint>").select(fingerprints.merge(F.col("a"), F.col("b")))
    assert merged.first()[0] == whole


def test_fingerprints_of_edited_texts(spark, odd_docs):
    got = fingerprints.compare_with_edits(odd_docs).collect()
    docs = sorted(((r.doc_id, r.text or "") for r in odd_docs.collect()), key=lambda d: (d[0] is None, d[0] or 0, d[1]))
    expected = []
    for i, (doc_id, text) in enumerate(docs):
        after = docs[(i + 1) % len(docs)][1]
        moved = len(text) // 4
        edited = text[: len(text) - moved] + after[:moved]
        expected.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r[:3])) for r in got)
    texts = {r.edited_sha256: r.edited_fingerprint for r in got}
    for doc_id, text in docs:
        own = next(r for r in got if r.doc_id == doc_id and r.n_chars == len(text))
        assert texts.get(hashlib.sha256(text.encode()).hexdigest(), own.fingerprint) == own.fingerprint
        assert 0 <= own.near_edited <= 1 and 0 <= own.near_next <= 1
    assert fingerprints.compare_with_edits(odd_docs.limit(0)).count() == 0
    assert fingerprints.compare_with_edits(odd_docs.where("doc_id is null")).count() == 2


# -- ranked search ---------------------------------------------------------------------
def plain_ranking(docs, items, top):
    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    lengths = [sum(c.values()) for _, c in counts]
    n_docs, n_words, found_in = sum(n > 0 for n in lengths), sum(lengths), Counter(t for _, c in counts for t in c)
    rows = []
    for item, wanted in items.items():
        scored = []
        for (doc_id, c), n in zip(counts, lengths, strict=True):
            m = 10 + 90 * n * n_docs // n_words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found_in[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in {t for text in wanted for t in terms(text)} if c[t]
            )
            if score > 0:
                scored.append((-score, -1 if doc_id is None else doc_id))
        rows += [(item, i + 1, None if d < 0 else d, -s) for i, (s, d) in enumerate(sorted(scored)[:top])]
    return rows


def test_ranking_matches_a_plain_version(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(ranking, "LEAF_DOCUMENTS", 2)
    monkeypatch.setattr(ranking, "TREE_DOCUMENTS", 16)
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    texts = [t for _, t in docs if t]
    items = {1: [texts[0]], 2: ["É é KA ka-to", None], 3: [""], 4: ["nowhere"], None: [texts[7], "ri mu"], 6: [texts[-2]]}
    rows = [(i, t) for i, several in items.items() for t in several] + [(1, texts[0])]
    queries = spark.createDataFrame(rows, "item_id bigint, text string")
    expected = sorted(plain_ranking(docs, {k: [t for t in v if t] for k, v in items.items()}, 10), key=repr)
    assert sorted(map(tuple, ranking.rank_documents(odd_docs, queries).collect()), key=repr) == expected
    monkeypatch.setattr(ranking, "query_blocks", lambda q, blocks=ranking.query_blocks: blocks(q, 5))
    assert sorted(map(tuple, ranking.rank_documents(odd_docs, queries).collect()), key=repr) == expected
    assert ranking.rank_documents(odd_docs.limit(0), queries).count() == ranking.rank_documents(odd_docs, queries.limit(0)).count() == 0
