import random
import re

import numpy as np
import pytest

from tessera.llm import page_text, personal_data, quality, repeated_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, (name, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in re.sub("[^0-9]", "", m[0])]
            if name == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if name == "phone" and not 10 <= len(digits) <= 15:
                continue
            if name == "card":
                doubled = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
                if not 14 <= len(digits) <= 19 or doubled % 10:
                    continue
            found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_personal_data_agrees_with_plain_patterns():
    # Invented numbers and addresses.
    parts = ["1", "2", "34", "255", "256", ".", "@", "a", "b-", "+1", " ", "-", "(", ")", "x.y", "@q.r", "é", "4111111111111111"]
    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 30)))
        assert personal_data.base_spans(text) == plain_spans(text), text


@pytest.fixture(scope="module")
def letters(spark):
    """Invented letters: one address always comes with the same rare name, among varying words."""
    rng = random.Random(6)
    words = lambda n: " ".join(rng.choice("ka to ri mu sen lo pa vi".split()) for _ in range(n))
    rows = [(i, f"{words(12)} Zorbella zor@example.com {words(12)}", 1) for i in range(5)]
    rows += [(i, words(30), 1) for i in range(5, 60)] + [(60, None, None), (None, "call +1 (555) 555-0100", 2), (0, rows[0][1], 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int")


def test_words_that_reveal_an_address_are_masked_too(letters):
    masked = personal_data.mask_personal_data(letters)
    assert masked.columns == letters.columns and masked.count() == letters.count()
    texts = [r.text for r in masked.collect() if r.text]
    assert not any("Zorbella" in t or "@" in t or "0100" in t for t in texts)
    assert sum("[TERM] [EMAIL]" in t for t in texts) == 6
    assert all("[" not in r.text for r in masked.where("doc_id between 5 and 59").collect())


def test_a_name_is_masked_wherever_it_stands(spark):
    """Invented texts: a rare name far from the address in some, alone in others; near copies prove nothing."""
    rng = random.Random(11)
    words = lambda n: " ".join("".join(rng.choices("ka to ri mu sen lo pa vi".split(), k=3)) for _ in range(n))
    rows = [f"Zorbella {words(50)} zor@example.com" for _ in range(6)] + [f"{words(20)} «Zorbella» {words(9)}"]
    copy = words(60).split()
    for i in range(20):
        changed = [*copy[:i], words(1), *copy[i + 1 :]]
        rows.append(" ".join(changed) + " copied@example.com")
    rows += [words(40) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    masked = [r.text for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert not any("Zorbella" in t or "@" in t for t in masked) and "«[TERM]»" not in masked[0]
    assert sum("[TERM]" in t for t in masked) == 7 and all("[TERM]" in t for t in masked[:7])
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_repeats_agree_with_all_windows(spark):
    rng = random.Random(7)
    base = "".join(rng.choices("abcdefgh é", k=900))
    texts = [base[rng.randrange(500) :][: rng.randint(0, 400)] + rng.choice(["", "x", "a" * 150]) for _ in range(40)]
    texts += [None, "", "ab" * 300, base, base, "tail " + base[100:250]]
    rows = [(i * 3 % 47, t) for i, t in enumerate(texts)] + [(3, texts[1])]
    seen, want = set(), {}
    for doc, text in sorted({(d, t or "") for d, t in rows}):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        want[doc] = len(data), np.frombuffer(data, np.uint8)[~gone].tobytes()
    got = repeated_text.find_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_bytes, bytes(r.kept)) == want[r.doc_id]
        assert sum(s.length for s in r.spans) == r.n_bytes - len(r.kept)
    assert repeated_text.find_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_quality_counts_agree_with_plain_python(odd_docs):
    texts = {r.doc_id: r.text or "" for r in odd_docs.where("doc_id is not null").collect()}
    for r in quality.judge(odd_docs.where("doc_id is not null")).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = {}
        for i in range(len(words) - 7):
            runs.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_dup_lines, r.n_symbols) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_quality_limits_follow_the_source(spark):
    rng = random.Random(8)
    plain = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows = [(i, " ".join(plain(50)), "xx", "prose") for i in range(150)]
    rows += [(i, " | ".join(plain(50)), "xx", "tables") for i in range(150, 300)]
    rows += [(300, " | ".join(plain(50)), "xx", "prose"), (301, None, "xx", "prose"), (302, " ".join(plain(50)), None, None)]
    kept = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()}
    assert all(kept[i] for i in range(300)) and not kept[300] and not kept[301] and kept[302]


@pytest.mark.parametrize("junk", [20, 40])
def test_quality_limits_hold_in_a_dirty_source(spark, junk):
    rng = random.Random(12)
    text = lambda joint: joint.join(f"w{rng.randrange(10**6)}" for _ in range(50))
    # Deliberately spoilt texts make up `junk` percent of one source.
    rows = [(i, text(" #|#|# " if i % 100 < junk else " "), "xx", "dirty") for i in range(300)]
    rows += [(i, text(" "), "xx", "clean") for i in range(300, 900)]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()
    assert {r.doc_id for r in judged if not r.kept} == {i for i in range(300) if i % 100 < junk}


PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var t="</p>";</script></head><body class="nav">
<nav><ul><li><a href="/a">Menu, one.</a></li></ul></nav><!-- <p>no</p> --><div class='ad'>Buy now, buy more.</div>
<article><h1>A &amp; B</h1><p><b>First  line,<br>and more &lt;here&gt;.<p>Second, longer paragraph of the text.</p>
<div class="reader-comments"><p>Great post, really!</p></div></article><aside>Aside.</aside><form>Name: <input></form>
<footer>&copy; Someone, somewhere.</footer></body></html>"""


def test_page_text():
    assert page_text.main_text(PAGE) == "A & B\nFirst line, and more <here>.\nSecond, longer paragraph of the text."
    assert page_text.main_text(PAGE[: PAGE.index("longer") + 3]).endswith("\nSecond, lon")
    assert page_text.main_text("just text") == "just text"
    assert page_text.main_text("") == page_text.main_text("<p>") == page_text.main_text("<script>x") == ""


def test_short_blocks_of_an_article_stay():
    long = "A long, well punctuated paragraph; it goes on, and on, and on. " * 6
    parts = ["<div><h1>Title</h1></div>", f"<p>{long}</p>", "<ul><li>One item</li><li>Two</li></ul>", "<table><tr><td>Cell</td><td>7</td></tr></table>"]
    want = ["Title", long.strip(), "One item", "Two", "Cell", "7"]
    menu = "<div><ul><li>Home</li><li>News</li></ul></div>"
    assert page_text.main_text(f"<body>{menu}<article>{''.join(parts)}</article>").split("\n") == want
    parts[1] = f"<section><div>{parts[1]}</div></section>"
    assert page_text.main_text(f"<body>{menu}<main>{''.join(parts)}</main>").split("\n") == want


def test_pages_with_nulls_keep_their_rows(spark):
    rows = [(1, "u", PAGE), (2, None, None), (None, None, ""), (1, "u", PAGE)]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert sorted((r.n_chars, len(r.text)) for r in got) == [(0, 0), (0, 0), (72, 72), (72, 72)]
