"""Main text of web pages by tag-path ratios.

All text under one root-to-leaf tag path is judged together: how long and how punctuated its
blocks are.  Both ratios are smoothed over neighbouring paths and multiplied; paths
far below the best one are boilerplate.  What an element is called counts against it only if it
doesn't hold most of the page.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.batches import text_slices
from tessera.sources.tables import read_table

MIN_SHARE = 0.15
SMOOTHING = 0.5
# How much the score of text outside the element that holds the article counts.
OUTSIDE = 0.002
# That element holds at least so many characters besides the title, and such a share of the page: less is
# asked of an article or main element than of one that just holds the title.
MIN_ARTICLE = 200
MIN_TAGGED_SHARE, MIN_TITLED_SHARE = 0.25, 0.5

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|<[A-Za-z][^>]*(?:>|\Z)", re.S)
_LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?、。，]")
#: Elements whose content is not markup, and is never text of the page.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements inside a line of text; they neither end a block nor belong to its path.
_INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
_CONTENT_TAGS = {"article", "main"}
#: Elements that never hold an article.
_BOILERPLATE_TAGS = {"head", "nav", "footer", "menu", "dialog", "button", "select"}
#: Words in class, id or role that name what surrounds an article, and readers' comments.
_BOILERPLATE_LABELS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer "
    "form header login menu modal nav navbar navigation newsletter notice popup promo related search share sharing "
    "sidebar social sponsor sponsored subscribe widget".split()
)
_COMMENT_LABEL = re.compile(r"\b(?:comments?(?:list|s|box|form|area|body|text)?|repl(?:y|ies)|disqus|respond)(?![a-z])", re.I)
#: Words that name a part of the article itself, such as its header.
_ARTICLE_LABELS = {"article", "entry", "post", "story"}
#: An open element of the first kind ends where one of the second begins.
_ENDED_BY = {
    "p": set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "option": {"option"},
}


# How an element is marked: as part of the page, as what surrounds an article unless it holds the title
# and most of the page's text, as readers' comments unless it holds the title, or as never part of an article.
PLAIN, AROUND, COMMENTS, NEVER = range(4)


def _mark(tag: str, attributes: str, in_content: bool) -> int:
    if tag in _BOILERPLATE_TAGS:
        return NEVER
    if tag in ("html", "body"):
        return PLAIN
    labels = " ".join(a or b or c for a, b, c in _LABEL.findall(attributes)).lower() if attributes else ""
    if labels and _COMMENT_LABEL.search(labels.replace("_", " ")):
        return COMMENTS
    words = set(re.split(r"[^a-z]+", labels))
    if tag in ("form", "aside") or tag == "header" and not in_content and words.isdisjoint(_ARTICLE_LABELS):
        return AROUND
    named = words & _BOILERPLATE_LABELS
    if named == {"header"} and (in_content or words & _ARTICLE_LABELS) or tag in _CONTENT_TAGS:
        return PLAIN
    return AROUND if named else PLAIN


class Page:
    """The elements of a page in order, each with its parent, and the text blocks between their tags.

    Elements with the same tags from the root down share one tag path.
    """

    def __init__(self, page: str):
        self.parents, self.marks, self.paths, self.tags = [-1], [PLAIN], [0], [""]
        self.path_parents, self.path_tags = [-1], [""]
        self.blocks: list[tuple[int, str]] = []
        known: dict[tuple[int, str], int] = {}
        opened: dict[str, int] = defaultdict(int)
        pieces, element, at = [], 0, 0

        def flush() -> None:
            text = " ".join("".join(pieces).split())
            pieces.clear()
            if text:
                self.blocks.append((element, text))

        def close() -> str:
            nonlocal element
            tag = self.tags[element]
            opened[tag] -= 1
            element = self.parents[element]
            return tag

        while at < len(page):
            tag = _TAG.search(page, at)
            pieces.append(html.unescape(page[at : tag.start() if tag else len(page)]))
            if not tag:
                break
            at, name = tag.end(), (tag[2] or "").lower()
            if name in ("br", "hr", "wbr"):
                pieces.append(" ")
            if not name or name in _INLINE:
                continue
            if tag[1]:
                if opened[name]:
                    flush()
                    while close() != name:
                        pass
                continue
            if name in _RAW:
                end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
                at = end.end() if end else len(page)
                continue
            flush()
            while element and name in _ENDED_BY.get(self.tags[element], ()):
                close()
            if name not in _VOID:
                key = self.paths[element], name
                if key not in known:
                    known[key] = len(self.path_tags)
                    self.path_parents.append(key[0])
                    self.path_tags.append(name)
                self.parents.append(element)
                self.marks.append(_mark(name, tag[3] or "", bool(opened["article"] or opened["main"])))
                self.paths.append(known[key])
                self.tags.append(name)
                element = len(self.tags) - 1
                opened[name] += 1
        flush()

    def _held(self, own: list[int], without: int | None = None) -> list[int]:
        """What each element holds with all elements below it, but for those with the mark `without`."""
        held = list(own)
        for i in range(len(held) - 1, 0, -1):
            if self.marks[i] != without:
                held[self.parents[i]] += held[i]
        return held

    def article_blocks(self) -> list[tuple[int, str, bool]]:
        """Path and text of every block outside boilerplate, in page order, and whether it stands in
        the element that holds the article, as far as tags tell."""
        own, titles = [0] * len(self.tags), [int(t in ("h1", "main")) for t in self.tags]
        for i, text in self.blocks:
            own[i] += len(text)
        texts, titled = self._held(own, COMMENTS), self._held(titles)
        hidden = [False] * len(self.tags)
        for i in range(1, len(hidden)):
            mark = self.marks[i]
            title = titled[i] or not titled[0]
            apart = mark == NEVER or mark == AROUND and not (title and 2 * texts[i] > texts[0]) or mark == COMMENTS and not titled[i]
            hidden[i] = hidden[self.parents[i]] or apart
        shown = self._held([0 if h else n for n, h in zip(own, hidden, strict=True)])
        holders = {i for i, t in enumerate(self.tags) if t in _CONTENT_TAGS and shown[i] >= MIN_ARTICLE}
        if sum(shown[i] for i in holders) < max(MIN_TAGGED_SHARE * shown[0], 1):
            # The smallest element around the title that holds more than the title.
            title = next((i for i, t in enumerate(self.tags) if t == "h1" and not hidden[i]), 0)
            around = title
            while around and shown[around] < max(shown[title] + MIN_ARTICLE, MIN_TITLED_SHARE * shown[0]):
                around = self.parents[around]
            holders = {around}
        within = [False] * len(self.tags)
        for i in range(len(within)):
            within[i] = i in holders or i > 0 and within[self.parents[i]]
        return [(self.paths[i], text, within[i]) for i, text in self.blocks if not hidden[i]]


def _larger(a: tuple[float, float], b: tuple[float, float]) -> tuple[float, float]:
    return max(a[0], b[0]), max(a[1], b[1])


def main_text(page: str) -> str:
    """The blocks of a page's content paths, joined by line feeds; empty if there are none."""
    tree = Page(page)
    blocks = tree.article_blocks()
    sums: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    for path, text, _ in blocks:
        own = sums[path]
        own[0] += len(text)
        own[1] += len(_PUNCTUATION.findall(text))
        own[2] += 1
    parents, none = tree.path_parents, (0.0, 0.0)
    ratios = [(sums[p][0] / sums[p][2], (1 + sums[p][1]) / sums[p][2]) if p in sums else none for p in range(len(parents))]
    # An element stands for the best of the paths right below it, an article or main for all below
    # it, and hands a part of that to every path below it: lists, tables and wrapped titles are short.
    below, best = list(ratios), [none] * len(parents)
    for p in range(len(parents) - 1, 0, -1):
        above = parents[p]
        best[above] = _larger(best[above], below[p] if tree.path_tags[above] in _CONTENT_TAGS else ratios[p])
        below[above] = _larger(below[above], below[p])
    best[0] = _larger(best[0], ratios[0])
    handed = [best[0]] * len(parents)
    for p in range(1, len(parents)):
        handed[p] = _larger(handed[parents[p]], best[parents[p]])
    scores = [math.prod(max(a, SMOOTHING * b) for a, b in zip(ratios[p], handed[p], strict=True)) for p in range(len(parents))]
    weighed = [(scores[path] * (1 if within else OUTSIDE), text) for path, text, within in blocks]
    least = MIN_SHARE * max((score for score, _ in weighed), default=0)
    return "\n".join(text for score, text in weighed if score >= least)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page's main text.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments and scripts are left out.
    White space within a block becomes one space.  A null, empty or textless page has
    an empty text; a page that breaks off gives what it holds.  A repeated row gives a row each time, an
    empty table none; other columns are ignored.
    """
    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            texts = [main_text(h or "") for h in part.column("html").to_pylist()]
            columns = [*part.select(["page_id", "url"]).columns, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.record_batch(columns, names=["page_id", "url", "text", "n_chars"])

    schema = ", ".join([*(f"{c} {k}" for c, k in kinds.items()), "text string", "n_chars bigint"])
    return pages.select("page_id", "url", "html").mapInArrow(run, schema)


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of the pages table."""
    return extract_text(read_table(spark, folder, "pages"))
