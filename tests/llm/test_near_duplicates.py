import itertools
import random

import xxhash

from tessera.llm import simhash
from tessera.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, links):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_every_close_pair_shares_a_mask():
    masks = simhash.covering_masks(2)
    for pair in itertools.combinations(range(64), 2):
        assert any(all(not m >> i & 1 for i in pair) for m in masks)


def test_fingerprints_and_groups_agree_with_all_pairs(spark, odd_docs):
    got = simhash.near_duplicates(odd_docs).collect()
    want = [(r.doc_id, plain_fingerprint(r.text)) for r in odd_docs.collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.fingerprint % (1 << 64)) for r in got), key=key) == sorted(want, key=key)
    prints = {f for _, f in want}
    near = groups(prints, [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 2])
    first = {}
    for i, f in want:
        if i is not None:
            first[near[f]] = min(i, first.get(near[f], i))
    assert all(r.component_id == first.get(near[r.fingerprint % (1 << 64)]) for r in got)


def test_similar_fingerprints_connect_chains(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(63) for _ in range(40)}
    for f in list(prints)[:10]:
        for _ in range(6):  # chains in which neighbours differ in two bits
            f ^= 1 << rng.randrange(63) | 1 << rng.randrange(63)
            prints.add(f)
    df = spark.createDataFrame([(f,) for f in prints], "fingerprint bigint")
    got = groups(prints, [(r.a, r.b) for r in simhash.similar_fingerprints(df).collect()])
    assert got == groups(prints, [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 2])


def test_components_of_a_path_a_loop_and_nothing(spark):
    edges = [(i, i + 1) for i in range(20)] + [(50, 50), (60, 61), (61, 60), (None, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(21)} | {60: 60, 61: 60}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_one_of_each_group_stays_with_its_columns(spark, odd_docs):
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {0, 1, 3} <= set(ids) and not {35, 36} & set(ids) and ids.count(3) == 2
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0
