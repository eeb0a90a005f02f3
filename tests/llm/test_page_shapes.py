"""Made-up pages of common shapes: the article stays whole, what surrounds it goes."""

import time

import pytest

from tessera.llm import page_text

ARTICLE = [f"Paragraph {i} of the made-up article, with some words in it, and a few more to fill it." for i in range(4)]
BODY = "".join(f"<p>{p}</p>" for p in ARTICLE)
OPINION = "<p>" + "I hold this to be wrong, says a made-up reader. " * 9 + "</p>"
COMMENTS = f"<ol><li>{OPINION}</li><li>{OPINION}</li></ol>"
SHAPES = {
    "wrapper with a telling class": f'<div class="site has-sidebar"><div><h1>Title</h1>{BODY}</div><div class="sidebar">{OPINION}</div></div>',
    "form around the page": f'<form action="x"><div><h1>Title</h1>{BODY}</div><input></form>',
    "header in the article": f'<article><header class="entry-header"><h1>Title</h1></header>{BODY}</article>',
    "header in a post": f'<div class="post"><header class="entry-header"><h1>Title</h1></header>{BODY}</div>',
    "comment list": f'<article><h1>Title</h1>{BODY}</article><div class="commentlist">{COMMENTS}</div>',
    "replies": f'<div><h1>Title</h1>{BODY}<div class="replies">{COMMENTS}</div></div>',
    "comment service": f'<div><h1>Title</h1>{BODY}</div><div id="disqus_thread">{COMMENTS}</div>',
    "comments without a name": f"<div><h1>Title</h1>{BODY}</div><div><p>{OPINION[:300]}</p></div>",
    "comments below an article": f"<article><h1>Title</h1>{BODY}</article><div>{COMMENTS}</div>",
    "comments as articles": f'<main><h1>Title</h1>{BODY}<section id="comments"><article class="comment">{OPINION}</article></section></main>',
}


@pytest.mark.parametrize("shape", SHAPES)
def test_article_stays_whole_and_alone(shape):
    page = f"<html><body><nav><a>Home</a></nav>{SHAPES[shape]}<footer>Imprint</footer></body></html>"
    assert page_text.main_text(page).split("\n") == ["Title", *ARTICLE]


def test_deep_pages_take_no_time():
    start = time.process_time()
    assert page_text.main_text("<div>" * 5000 + ARTICLE[0]) == page_text.main_text("<div>" * 5000 + ARTICLE[0] + "</div>" * 5000) == ARTICLE[0]
    assert time.process_time() - start < 2


def plain_score_blocks(blocks):
    """Which blocks stay, by their paths as tuples of tags, without a tree."""
    ratios = {}
    for path in {p for p, _ in blocks}:
        own = [t for p, t in blocks if p == path]
        ratios[path] = sum(map(len, own)) / len(own), sum(1 + 0 * len(t) for t in own[:1]) / len(own) + sum(t.count(".") + t.count(",") for t in own) / len(own)
    best = {p: [0.0, 0.0] for path in ratios for p in (path[:i] for i in range(len(path)))}
    for p, own in ratios.items():
        for above in {p[:-1], *(p[: i + 1] for i, t in enumerate(p[:-1]) if t in ("article", "main"))}:
            best[above] = [max(x) for x in zip(best[above], own, strict=True)]
    scores = {}
    for p, own in ratios.items():
        handed = [max(best[p[:i]][k] for i in range(len(p))) for k in (0, 1)]
        scores[p] = max(own[0], handed[0] / 2) * max(own[1], handed[1] / 2)
    return [t for p, t in blocks if scores[p] >= 0.15 * max(scores.values())]


def test_scores_match_a_plain_version():
    import random

    rng = random.Random(8)
    for _ in range(200):
        blocks, html = [], ""
        for _ in range(rng.randint(1, 12)):
            tags = rng.choices(["div", "section", "article", "main"], k=rng.randint(0, 3))
            text = ". ".join("x" * rng.choice([1, 9, 90]) for _ in range(rng.choice([1, 1, 2, 9])))
            blocks.append((("article", *tags, "h2"), text))
            html += "".join(f"<{t}>" for t in tags) + f"<h2>{text}</h2>" + "".join(f"</{t}>" for t in reversed(tags))
        html = f"<article>{html}</article>"
        if len(page_text.main_text(html)) and sum(len(t) for _, t in blocks) >= page_text.MIN_ARTICLE:
            assert page_text.main_text(html).split("\n") == plain_score_blocks(blocks)


def test_empty_and_odd_rows(spark):
    rows = [(1, "u", None, "x"), (1, "u", None, "x"), (2, None, "", "x"), (None, "v", "<p>a  b &amp; c", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = sorted((tuple(r) for r in page_text.extract_text(pages).collect()), key=repr)
    assert got == sorted([(1, "u", "", 0), (1, "u", "", 0), (2, None, "", 0), (None, "v", "a b & c", 7)], key=repr)
    assert page_text.extract_text(pages.limit(0)).count() == 0
