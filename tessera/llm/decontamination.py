"""Benchmark items that leaked into documents, found by BM25 with block-max WAND.

The benchmark is an inverted index.  Every passage of every document is a query; items that
reach a share of their own best score are candidates, and a candidate counts as a leak when
the document holds both its question and its answer.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import text_slices, word_hashes
from tessera.sources.tables import read_table

ENTRY_WORDS = 64
PASSAGE_WORDS = 2 * ENTRY_WORDS
MIN_SCORE = 0.6
COMMON_SHARE = 0.15
MIN_OVERLAP = 0.8
SHINGLE_WORDS = 5
ANSWER_WORDS = 10
POSTING_BLOCK = 32
ITEMS_PER_INDEX = 20_000
K1, B = 1.2, 0.75
MAX_CELLS = 1 << 20
_SHINGLE = np.random.default_rng(5).integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


# Lao, Thai, Burmese, Khmer, Japanese and Chinese put no spaces between words: each of their characters counts as one.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
# Punctuation outside ASCII: dashes and quotes, and the full-width forms.
_MARKS = re.compile("[\u2000-\u206f\u3000-\u303f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


def _plain_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    folded = [(t or "").lower() for t in texts]
    spaced = [t if t.isascii() else _UNSPACED.sub(r" \1 ", _MARKS.sub(" ", t)) for t in folded]
    return word_hashes([t.encode() for t in spaced], letters_only=True)


def _shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of SHINGLE_WORDS words; fewer words are one run."""
    k = min(SHINGLE_WORDS, len(words))
    return sum((words[i : len(words) - k + 1 + i] * _SHINGLE[i] for i in range(k)), np.zeros(1, np.uint64))


def _in_order(part: np.ndarray, text: np.ndarray) -> float:
    """Share of the words of `part` that needn't be changed, removed or parted to get a stretch of `text`."""
    place = np.arange(len(text) + 1)
    edits = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(part, 1):
        changed = np.minimum(edits[1:] + 1, edits[:-1] + (text != word))
        edits = np.minimum.accumulate(np.concatenate([[i], changed]) - place) + place
    return 1 - float(edits.min()) / max(len(part), 1)


@dataclass(frozen=True)
class Index:
    """Postings of all terms in one array; term t has those from first[t] to first[t + 1].

    An entry is up to ENTRY_WORDS words of an item.  Impacts are BM25 weights as shares of the
    entry's score for its own text, so that one threshold fits all entries.
    """

    terms: np.ndarray
    first: list[int]
    entries: list[int]
    impacts: list[float]
    block_max: list[float]
    term_max: np.ndarray
    #: All but the most frequent terms, which together give no entry more than COMMON_SHARE.
    rare: np.ndarray
    item_of: list[int]
    #: The words of every item's question and answer.
    parts: list[tuple[np.ndarray, np.ndarray]]

    def search(self, terms: list[int], least: float = MIN_SCORE) -> dict[int, float]:
        """All entries whose score for a passage with these distinct terms is at least `least`."""
        entries, found = self.entries, {}
        lists = [[entries[self.first[t]], self.first[t], self.first[t + 1], float(self.term_max[t])] for t in terms]

        def advance(x: list, entry: int) -> None:
            x[1] = bisect_left(entries, entry, x[1], x[2])
            x[0] = entries[x[1]] if x[1] < x[2] else None

        while lists:
            lists.sort(key=lambda x: x[0])
            bound, pivot = 0.0, -1
            for i, x in enumerate(lists):
                bound += x[3]
                if bound >= least:
                    pivot = i
                    break
            if pivot < 0:
                break
            entry = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == entry:
                pivot += 1
            ahead = lists[: pivot + 1]
            for x in ahead:
                if x[0] < entry:
                    advance(x, entry)
            here = [x for x in ahead if x[0] is not None]
            if sum(self.block_max[x[1]] for x in here) >= least:
                score = sum(self.impacts[x[1]] for x in here if x[0] == entry)
                if score >= least:
                    found[entry] = score
                following = entry + 1
            else:  # nothing before the first end of these blocks, or the next list, can reach it
                ends = [entries[self._block_end(x[1], x[2])] for x in here]
                following = min([e + 1 for e in ends] + [x[0] for x in lists[pivot + 1 : pivot + 2]])
            for x in here:
                if x[0] < following:
                    advance(x, following)
            lists = [x for x in lists if x[0] is not None]
        return found

    @staticmethod
    def _block_end(at: int, stop: int) -> int:
        return min(at - at % POSTING_BLOCK + POSTING_BLOCK, stop) - 1


def build_index(texts: list[str]) -> Index:
    """Index items by their words; the last quarter of an item, at least ANSWER_WORDS words, is its answer."""
    codes, counts = _plain_words(texts)
    entry_terms, item_of, parts_of = [], [], []
    for i, words in enumerate(np.split(codes, np.cumsum(counts)[:-1])):
        cut = max(0, len(words) - max(ANSWER_WORDS, len(words) // 4))
        parts_of.append((words[:cut], words[cut:]) if cut >= SHINGLE_WORDS else (words, words))
        parts = -(-len(words) // ENTRY_WORDS)
        for part in np.array_split(words, parts) if parts else []:
            entry_terms.append(np.unique(part, return_counts=True))
            item_of.append(i)
    terms, frequency = np.unique(np.concatenate([t for t, _ in entry_terms] or [codes]), return_counts=True)
    n = len(entry_terms)
    rarity = np.log(1 + (n - frequency + 0.5) / (frequency + 0.5))
    mean = sum(int(c.sum()) for _, c in entry_terms) / max(n, 1)
    postings = defaultdict(list)
    for entry, (own, c) in enumerate(entry_terms):
        at = np.searchsorted(terms, own)
        weight = rarity[at] * c * (K1 + 1) / (c + K1 * (1 - B + B * c.sum() / mean))
        for t, share in zip(at.tolist(), (weight / weight.sum()).tolist(), strict=True):
            postings[t].append((entry, share))
    first, entries, impacts = [0], [], []
    for t in range(len(terms)):
        entries += [e for e, _ in postings[t]]
        impacts += [s for _, s in postings[t]]
        first.append(len(entries))
    shares = np.array(impacts)
    term_max = np.maximum.reduceat(shares, first[:-1]) if len(terms) else shares
    edges = np.unique([*first[:-1], *range(0, len(entries), POSTING_BLOCK)]).astype(np.int64)
    block_max = np.repeat(np.maximum.reduceat(shares, edges), np.diff([*edges, len(entries)])) if len(terms) else shares
    rare, given = np.ones(len(terms), bool), np.zeros(n)
    for t in np.argsort(-frequency, kind="stable").tolist():
        own = slice(first[t], first[t + 1])
        given[entries[own]] += shares[own]
        if given[entries[own]].max() > COMMON_SHARE:
            break
        rare[t] = False
    return Index(terms, first, entries, impacts, block_max.tolist(), term_max, rare, item_of, parts_of)


def _promising(index: Index, terms: np.ndarray, chunk: np.ndarray, chunks: int) -> np.ndarray:
    """Whether a chunk and the next one hold enough rare terms of one entry for it to reach MIN_SCORE.

    terms: the rare terms of a text in order, and chunk the number of the chunk each lies in.
    """
    chunk, terms = np.divmod(np.unique(chunk * len(index.terms) + terms), len(index.terms))
    first, entries, impacts = (np.asarray(x) for x in (index.first, index.entries, index.impacts))
    out, width = np.zeros(chunks, bool), len(index.item_of)
    step = max(1, MAX_CELLS // width)
    for start in range(0, chunks, step):
        low, high = np.searchsorted(chunk, [start, start + step + 1])
        own = terms[low:high]
        sizes = first[own + 1] - first[own]
        at = np.repeat(first[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        cell = np.repeat(chunk[low:high] - start, sizes) * width + entries[at]
        scores = np.bincount(cell, impacts[at], (step + 1) * width).reshape(-1, width)
        enough = (scores[:-1] + scores[1:]).max(axis=1) >= MIN_SCORE - COMMON_SHARE
        out[start : start + step] = enough[: chunks - start]
    return out


def _find(index: Index, texts: list[str | None]) -> Iterator[tuple[int, int, float, float, float]]:
    """Text number, item number, best score, question and answer overlap of every leak.

    Passages are two neighbouring chunks of ENTRY_WORDS words, so one of them holds any
    entry whole.
    """
    codes, counts = _plain_words(texts)
    if not len(index.terms) or not len(codes):
        return
    at = np.minimum(np.searchsorted(index.terms, codes), len(index.terms) - 1)
    known = index.terms[at] == codes
    ends = np.cumsum(counts)
    starts = ends - counts
    per_text = -(-counts // ENTRY_WORDS) + 1  # the last one stays empty: no passage crosses texts
    first_chunk = np.cumsum(per_text) - per_text
    text_of = np.repeat(np.arange(len(texts)), counts)
    chunk = first_chunk[text_of] + (np.arange(len(codes)) - starts[text_of]) // ENTRY_WORDS
    rare = known & index.rare[at]
    best: dict[tuple[int, int], float] = {}
    near: dict[tuple[int, int], list[list[int]]] = defaultdict(list)
    for c in np.flatnonzero(_promising(index, at[rare], chunk[rare], int(per_text.sum()))).tolist():
        text = int(np.searchsorted(first_chunk, c, side="right")) - 1
        a = int(starts[text]) + (c - int(first_chunk[text])) * ENTRY_WORDS
        b = min(a + PASSAGE_WORDS, int(ends[text]))
        for entry, score in index.search(np.unique(at[a:b][known[a:b]]).tolist()).items():
            key = text, index.item_of[entry]
            best[key] = max(score, best.get(key, 0.0))
            length = sum(map(len, index.parts[key[1]]))
            low, high = max(a - length, int(starts[text])), min(b + length, int(ends[text]))
            if near[key] and low <= near[key][-1][1]:
                near[key][-1][1] = high
            else:
                near[key].append([low, high])
    runs: tuple[int, np.ndarray] = (-1, codes[:0])
    for (text, item), score in best.items():
        if runs[0] != text:
            runs = text, _shingles(codes[starts[text] : ends[text]])
        overlaps = []
        for part in index.parts[item]:
            overlap = float(np.isin(_shingles(part), runs[1]).mean())
            if overlap < MIN_OVERLAP:
                overlap = max(overlap, *(_in_order(part, codes[low:high]) for low, high in near[text, item]))
            overlaps.append(overlap)
            if overlap < MIN_OVERLAP:
                break
        else:
            yield text, item, score, *overlaps


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document that holds a benchmark item, with the item.

    Returns doc_id, item_id, score (share of the item's best BM25 score), question_overlap and
    answer_overlap (each at least 0.8).  An overlap is the share of five-word runs that the document holds or, near
    the passages found, of words in order, which a changed word in a short answer can't sink.
    Case and punctuation don't count, and where a script has no spaces each character is a word.
    Null texts and items without words match nothing; repeated items count once, repeated documents
    each.  An index holds about ITEMS_PER_INDEX items; a larger benchmark is searched in several,
    each against all documents.
    """
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    blocks = -(-items.count() // ITEMS_PER_INDEX) or 1
    kinds = [f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", f"item_id {benchmark.schema['item_id'].dataType.simpleString()}"]
    schema = ", ".join([*kinds, "score double", "question_overlap double", "answer_overlap double"])
    item_kind = pa.string() if "string" in kinds[1] else pa.int64() if "bigint" in kinds[1] else pa.int32()
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part.sort(key=lambda r: (str(r["item_id"]), r["text"]))
        shared = docs.sparkSession.sparkContext.broadcast(([r["item_id"] for r in part], build_index([r["text"] for r in part])))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, index = shared.value
            for batch in text_slices(batches):
                rows = list(_find(index, batch.column("text").to_pylist()))
                if rows:
                    text, item, *figures = zip(*rows, strict=True)
                    doc_id = batch.column("doc_id").take(pa.array(text))
                    item_id = pa.array([ids[i] for i in item], item_kind)
                    yield pa.record_batch(
                        [doc_id, item_id, *(pa.array(f, pa.float64()) for f in figures)],
                        names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                    )

        leaks = docs.select("doc_id", "text").mapInArrow(run, schema)
        found = leaks if found is None else found.union(leaks)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaked = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_leaked_id")).distinct()
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["_leaked_id"]), "left_anti")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the documents table that hold items of the benchmark table."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
