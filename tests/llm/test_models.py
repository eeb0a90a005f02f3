import math
import random
from collections import Counter

import numpy as np
import pytest

from tessera.llm import decontamination, language, lm_scoring

WORDS = {"xx": "ka kato rimu sen lopa".split(), "yy": "the thing other than breath".split()}


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented texts in two made-up languages."""
    rng = random.Random(4)
    rows = []
    for i in range(200):
        lang = "xx" if i % 3 else "yy"
        rows.append((i, " ".join(rng.choices(WORDS[lang], k=rng.randint(5, 40))), lang))
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


def test_languages_of_held_out_documents(spark, corpus):
    filters = language.learn_filters(corpus.where(~language.held_out()))
    assert filters.languages == ["xx", "yy"]
    found = language.identify(corpus.where(language.held_out()), filters).join(corpus, "doc_id").collect()
    assert len(found) > 40 and all(r.lang == r.lang_pred and r.score > 0.9 for r in found)
    odd = [(1, None), (2, "12 !!"), (3, "q"), (4, "жуки " * 9), (None, "kato rimu"), (6, "Kato, RIMU! " * 50_000)]
    got = {r.doc_id: (r.lang_pred, round(r.score, 1)) for r in language.identify(spark.createDataFrame(odd, "doc_id bigint, text string"), filters).collect()}
    assert got == {1: ("und", 0), 2: ("und", 0), 3: ("xx", 0), 4: ("xx", 0), None: ("xx", 1), 6: ("xx", 1)}


def test_every_gram_of_the_learned_texts_counts(spark):
    rows = [("yy", "lo mi na " * 3000), ("yy", "qvzzk"), ("xx", "ta ke ri " * 3000), ("xx", None), (None, "wxqqj")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    filters = language.learn_filters(docs)
    asked = spark.createDataFrame([(1, "qvzzk"), (2, "wxqqj"), (3, "ta ke"), (3, "ta ke")], "doc_id bigint, text string")
    got = {(r.doc_id, r.lang_pred, round(r.score, 2)) for r in language.identify(asked, filters).collect()}
    assert {(1, "yy", 1.0), (3, "xx", 1.0)} < got and all(score == 0 for i, _, score in got if i == 2)
    # Of many texts a bounded number is learned from.
    many = spark.createDataFrame([("xx", f"word{chr(97 + i % 26)}{chr(97 + i // 26)}") for i in range(300)], "lang string, text string")
    few, all_of_them = (np.unpackbits(language.learn_filters(many, n).masks).sum() for n in (10, 300))
    assert few < all_of_them


def test_unknown_languages_go(spark, corpus):
    more = spark.createDataFrame([(900, "жуки " * 9, None), (901, None, None), (None, "kato rimu sen", "xx")], corpus.schema)
    kept = language.keep_identified(corpus.union(more))
    assert kept.count() == 201 and kept.columns == corpus.columns
    nothing = language.identify(corpus, language.learn_filters(corpus.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_search_returns_all_entries_above_the_threshold():
    rng = random.Random(9)
    letters = [c + d for c in "abcdefghij" for d in "klmnopqrst"]
    index = decontamination.build_index([" ".join(rng.choices(letters, k=rng.randint(3, 90))) for _ in range(200)])
    for _ in range(200):
        terms, least = rng.sample(range(len(index.terms)), rng.randint(1, 50)), rng.choice([0.2, 0.3, 0.5])
        scores = {}
        for t in terms:
            for p in range(index.first[t], index.first[t + 1]):
                scores[index.entries[p]] = scores.get(index.entries[p], 0) + index.impacts[p]
        found = set(index.search(terms, least))
        assert {e for e, s in scores.items() if s > least + 1e-9} <= found <= {e for e, s in scores.items() if s > least - 1e-9}


def test_planted_items_are_found_and_others_not(spark):
    rng = random.Random(10)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [text(rng.choice([6, 20, 50, 300])) for _ in range(40)]
    rows = [(i, " ".join(text(rng.randint(0, 400)))) for i in range(60)]
    rows += [(100 + k, " ".join([*text(rng.randint(0, 200)), *item, *text(50)]).upper()) for k, item in enumerate(items)]
    rows += [(200, " ".join(items[2][: len(items[2]) // 2])), (201, None), (None, " ".join(items[0]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*((k, " ".join(x)) for k, x in enumerate(items)), (0, " ".join(items[0])), (77, None), (78, "")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(100 + k, k) for k in range(40)} | {(None, 0)}
    assert decontamination.drop_leaks(docs, benchmark).count() == 62
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("joint, first", [(" ", None), ("", 0x4E00)])
def test_items_with_a_changed_word_are_found(spark, joint, first):
    rng = random.Random(12)
    word = lambda: chr(first + rng.randrange(3000)) if first else f"w{rng.randrange(3000)}"
    text = lambda n: [word() for _ in range(n)]
    items = [text(rng.choice([12, 20, 40, 59, 200])) for _ in range(60)]
    rows = []
    for k, item in enumerate(items):
        for at in (rng.randrange(len(item) // 2), len(item) - 1 - rng.randrange(8)):
            rows.append((k, joint.join([*text(rng.randint(0, 200)), *item[:at], word(), *item[at + 1 :], *text(50)])))
        # The question with another answer is no leak.
        rows.append((1000 + k, joint.join([*item[: -max(10, len(item) // 4)], *text(30)])))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(k, joint.join(x)) for k, x in enumerate(items)], "item_id bigint, text string")
    found = [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()]
    assert all(d == i for d, i in found) and len(found) >= 0.9 * 2 * len(items)


def test_words_in_order_agree_with_trying_every_stretch():
    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
        return row[-1]

    rng = random.Random(13)
    for _ in range(60):
        part, text = (np.array(rng.choices(range(5), k=rng.randint(1, 9)), np.uint64) for _ in range(2))
        least = min(edits(part, text[i:j]) for i in range(len(text) + 1) for j in range(i, len(text) + 1))
        assert decontamination._in_order(part, text) == pytest.approx(1 - least / len(part))


def test_scores_tell_held_out_target_texts(spark, corpus):
    target = corpus.where("lang = 'xx' and doc_id < 100").select("doc_id")
    scored = lm_scoring.score(corpus.select("doc_id", "text", "lang"), target).join(corpus, "doc_id").where("doc_id >= 100").collect()
    assert max(r.score for r in scored if r.lang == "xx") < min(r.score for r in scored if r.lang == "yy")


@pytest.mark.parametrize("chunk_bytes", [1 << 14, 1 << 22])
def test_scores_count_every_word_and_pair(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(lm_scoring, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(lm_scoring, "PART_BYTES", chunk_bytes * 4)
    rng = random.Random(11)
    # So many words that one seen twice makes up under 1e-5 of them.
    texts = [[f"w{int(rng.paretovariate(0.5)) % 10**6}" for _ in range(3000)] for _ in range(100)] + [["w1"], ["rare", "pair"], ["rare", "pair"]]
    scored = lm_scoring.score(
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string").repartition(3),
        spark.createDataFrame([(i,) for i in [*range(30), 101]], "doc_id bigint"),
    )
    got = {r.doc_id: (r.target_loss, r.background_loss) for r in scored.collect()}
    target = {*range(30), 101}
    counts = [Counter(), Counter()]
    for i, t in enumerate(texts):
        counts[i not in target].update([*t, *zip(t, t[1:])])
    sizes = [sum(len(t) for i, t in enumerate(texts) if (i not in target) == k) for k in (0, 1)]
    n_words = len({w for t in texts for w in t})
    for i in (0, 50, 100, 101, 102):
        text, own = texts[i], Counter([*texts[i], *zip(texts[i], texts[i][1:])])
        for k in (0, 1):
            mine, scale = (i not in target) == k, min(sizes) / sizes[k]
            c = lambda x: (counts[k][x] - own[x] * mine) * scale
            loss = 0
            for before, word in zip([None, *text], text):
                p = (c(word) + 0.5) / ((sizes[k] - len(text) * mine) * scale + 0.5 * n_words)
                if before and c(before):
                    p = 0.6 * min(c((before, word)) / c(before), 1) + 0.4 * p
                loss -= math.log(p)
            assert got[i][k] == pytest.approx(loss / len(text))


def test_scores_of_odd_rows(spark, odd_docs):
    ids = spark.createDataFrame([(1,), (1,), (None,), (999,)], "doc_id bigint")
    for target in (ids, ids.limit(0)):
        rows = lm_scoring.score(odd_docs, target).collect()
        assert len(rows) == odd_docs.count()
        assert all((r.score is None) == (r.n_tokens == 0) for r in rows)
    assert lm_scoring.score(odd_docs.limit(0), ids).count() == 0
