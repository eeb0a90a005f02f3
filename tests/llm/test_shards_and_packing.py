import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import packing, sharding


def test_shards_are_contiguous_and_balanced(spark, odd_docs):
    rows = sharding.balanced_shards(odd_docs, shards=4).collect()
    texts = [r.text or "" for r in odd_docs.collect()]
    assert sorted(r.size for r in rows) == sorted(len(t.encode()) + 16 for t in texts)
    assert sorted(r.text_crc32 for r in rows) == sorted(zlib.crc32(t.encode()) for t in texts)
    rows.sort(key=lambda r: (r.shard, r.slot))
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    total, largest = sum(r.size for r in rows), max(r.size for r in rows)
    for shard in {r.shard for r in rows}:
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - total / 4) <= largest
    assert sharding.balanced_shards(odd_docs.limit(0)).count() == 0


def test_round_robin_fills_every_window():
    rng = random.Random(2)
    for _ in range(300):
        totals = [rng.choice([0, rng.randint(1, 40), rng.randint(1, 900)]) for _ in range(rng.randint(1, 6))]
        weights = [rng.randint(0, 9) for _ in totals]
        if any(0 < w * 32 < sum(weights) for w in weights):
            continue
        phases, seen = packing.plan_phases(totals, weights, 32), []
        for queue, total in enumerate(totals):
            at = 0
            while at < total:
                n = min(total - at, rng.randint(1, 70))
                seen += [(w, o + i) for w, o, size in packing.cut(phases, queue, at, n) for i in range(size)]
                at += n
        assert sorted(seen) == [divmod(i, 32) for i in range(sum(totals))]


def test_mixture_holds_in_every_window_until_a_source_ends():
    phases = packing.plan_phases([10_000, 5_000, 999], [5, 3, 0], 100)
    for window in range(100):
        taken = [phases[0].taken(q, window + 1) - phases[0].taken(q, window) for q in (0, 1)]
        assert abs(taken[0] - 62.5) <= 1 and sum(taken) == 100
    with pytest.raises(ValueError):
        packing.plan_phases([10, 10], [1000, 1], 100)


@pytest.mark.parametrize("mixture", [None, {"s1": 3, "": 1}, {"absent": 1}])
def test_packed_tokens_make_up_the_documents(spark, odd_docs, mixture):
    vocabulary = packing.read_vocabulary()
    plain = Tokenizer.from_str(vocabulary)
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = packing.pack(docs, vocabulary, mixture, window_tokens=64).collect()
    pieces, windows = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        pieces.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for d in docs.collect():
        assert pieces[d.doc_id] == [*plain.encode(d.text or "", add_special_tokens=False).ids, 1]
    for i, parts in windows.items():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) == 64 or i == max(windows)


def test_many_small_sources_keep_their_shares(spark):
    rng = random.Random(9)
    # Made-up texts: one source holds a third of them, 100 others share the rest.
    rows = [(i, "a b c " * rng.randint(20, 60), f"s{rng.randrange(100)}" if i % 3 else "big") for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(5)
    pieces = packing.pack(docs, packing.read_vocabulary(), window_tokens=256, with_ids=False).toPandas()
    shares = pieces.groupby("source").length.sum() / pieces.length.sum()
    for first in range(0, int(pieces.sequence_id.max()) - 50, 50):
        part = pieces[(pieces.sequence_id >= first) & (pieces.sequence_id < first + 50)]
        got = part.groupby("source").length.sum() / part.length.sum()
        assert len(got) == 101 and (abs(got / shares - 1) < 0.2).all()


def test_turns_place_every_token_once():
    rng = random.Random(10)
    for _ in range(200):
        sources = sorted(rng.choice([1, 2, rng.randint(1, 50), rng.randint(1, 5000)]) for _ in range(rng.randint(1, 60)))
        bits, seen, before = {}, [], 0
        for own in sources:
            bits[own.bit_length()] = bits.get(own.bit_length(), 0) + own
        turns = packing.Turns.plan(bits, 64)
        for own in sources:
            at = 0
            while at < own:
                n = min(own - at, rng.randint(1, 70))
                seen += [start + i for start, size in turns.places(before, own, at, n) for i in range(size)]
                at += n
            before += own
        assert sorted(seen) == list(range(sum(sources)))


def test_packing_nothing(spark, odd_docs):
    assert packing.pack(odd_docs.limit(0), packing.read_vocabulary()).count() == 0


def test_words_are_encoded_as_the_tokenizer_does():
    vocabulary = packing.read_vocabulary()
    plain = Tokenizer.from_str(vocabulary)
    encode, kind = packing._encoder(vocabulary)
    texts = [
        "İstanbul İ. don't dogs' 's it's. <|endoftext|> <|ENDOFTEXT|>. x² ½. «ab».. ... !!'s c-d 12.5, ß",
        "ΣΑΣ. 漢字。 \x85z \x1c q ́. ﻿y. 😀!!", "", "a" * 3000,
    ]
    got = [np.frombuffer(ids, kind).tolist() for ids in encode([t.encode() for t in texts])]
    assert got == [[*plain.encode(t, add_special_tokens=False).ids, 1] for t in texts]
