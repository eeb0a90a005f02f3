"""Ranked search: the documents that score highest for each query, exact at every size.

A document is a sparse vector of term scores, a query a vector of term weights, and the score their
product.  Each task keeps its documents in ball trees: a ball of documents has a centre and a radius,
which bound the score of every document within, so most balls are never opened.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import text_bytes, text_slices
from tessera.session import materialize
from tessera.sources.tables import read_table

TOP = 10
# Queries are searched in blocks of about this many different terms, which bounds what each task holds.
BLOCK_TERMS = 20_000
TREE_DOCUMENTS = 8192
LEAF_DOCUMENTS = 64
# Term scores: saturation by 10 ** 9 * tf div (1000 * tf + 8 * m), m from 10 for an empty document.
BASE_LENGTH, LENGTH_SHARE = 10, 90
# Far above the rounding errors of sums of doubles, far below any difference that matters.
SLACK = 1e-11
NO_ID = -(1 << 63)

_TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def terms_of(text: bytes) -> list[bytes]:
    """Runs of letters and digits, A-Z in lower case; every character beyond ASCII counts as a letter."""
    return text.translate(_TERM_BYTES).split()


# -- documents as vectors ------------------------------------------------------------
def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, length (all terms of the text) and how often it has each term of the vocabulary."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            lengths, terms, counts = [], [], []
            for text in text_bytes(batch):
                words = terms_of(text)
                known = Counter(map(vocabulary.get, words))
                known.pop(None, None)
                lengths.append(len(words))
                terms.append(list(known))
                counts.append(list(known.values()))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                ["doc_id", "length", "terms", "counts"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, length bigint, terms array<int>, counts array<int>")


class BallTree:
    """Documents as rows (ptr, terms, values) of a sparse matrix, ordered so that each ball is a run of rows."""

    def __init__(self, ids: np.ndarray, ptr: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int):
        self.n_terms = n_terms
        order, self.balls = np.arange(len(ids)), []  # a ball: first row, end, left child or -1, right child
        centres, radii = [], []
        squares = np.add.reduceat(values.astype(float) ** 2, ptr[:-1])
        stack = [(0, len(ids), -1, 0)]
        while stack:
            start, stop, parent, side = stack.pop()
            if parent >= 0:
                self.balls[parent][2 + side] = len(self.balls)
            rows = order[start:stop]
            at = _positions(ptr, rows)
            t, v = terms[at], values[at].astype(float)
            first = np.cumsum(np.diff(ptr)[rows]) - np.diff(ptr)[rows]
            centre = np.bincount(t, v, n_terms) / len(rows)
            centre_square = centre @ centre
            apart = squares[rows] - 2 * np.add.reduceat(v * centre[t], first) + centre_square
            # The margin covers what rounding may have taken from the difference of large squares.
            radius = math.sqrt(max(apart.max(), 0) + SLACK * (squares[rows].max() + centre_square))
            self.balls.append([start, stop, -1, -1])
            centres.append(centre)
            radii.append(radius)
            if len(rows) <= LEAF_DOCUMENTS or apart.max() <= SLACK * squares[rows].max():
                continue

            def along(row: int) -> np.ndarray:
                line = np.zeros(n_terms)
                line[terms[ptr[row] : ptr[row + 1]]] = values[ptr[row] : ptr[row + 1]]
                return np.add.reduceat(v * line[t], first)

            # Halves along the line between two documents that lie far apart.
            one = rows[apart.argmax()]
            to_one = along(one)
            other = rows[(squares[rows] - 2 * to_one).argmax()]
            order[start:stop] = rows[np.argsort(to_one - along(other), kind="stable")]
            middle = (start + stop) // 2
            stack += [(start, middle, len(self.balls) - 1, 0), (middle, stop, len(self.balls) - 1, 1)]
        at = _positions(ptr, order)
        self.ids, self.terms, self.values = ids[order], terms[at], values[at]
        self.ptr = np.concatenate([[0], np.cumsum(np.diff(ptr)[order])])
        self.centres, self.radii = np.array(centres).T.copy(), np.array(radii)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], top: int) -> list[tuple[int, int]]:
        """`best`, a list of (-score, doc_id), with this tree's documents that belong there."""
        bounds = weights @ self.centres[terms] + math.sqrt(float(weights @ weights)) * self.radii
        bounds = bounds * (1 + SLACK) + 1
        line = np.zeros(self.n_terms, np.int64)
        line[terms] = weights
        open_balls = [(-bounds[0], 0)]
        while open_balls:
            bound, ball = heapq.heappop(open_balls)
            if len(best) == top and bound > best[-1][0]:
                break  # no ball left can hold a document as good as the last
            start, stop, left, right = self.balls[ball]
            if left >= 0:
                heapq.heappush(open_balls, (-bounds[left], left))
                heapq.heappush(open_balls, (-bounds[right], right))
                continue
            first, last = self.ptr[start], self.ptr[stop]
            scores = np.add.reduceat(self.values[first:last] * line[self.terms[first:last]], self.ptr[start:stop] - first)
            worthy = np.flatnonzero(scores >= (-best[-1][0] if len(best) == top else 1))
            if len(worthy):
                found = worthy[np.lexsort((self.ids[start:stop][worthy], -scores[worthy]))][:top]
                best = sorted(best + [(-int(scores[i]), int(self.ids[start + i])) for i in found])[:top]
        return best


def _positions(ptr: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where the entries of the given rows lie."""
    sizes = np.diff(ptr)[rows]
    return np.repeat(ptr[rows] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


# -- search --------------------------------------------------------------------------
def query_blocks(queries: DataFrame, max_terms: int = BLOCK_TERMS) -> Iterator[dict]:
    """Queries (item_id, text) as item_id -> set of terms, in blocks of about max_terms different terms.

    An item listed with several texts has the terms of all of them.
    """
    block, terms = {}, set()
    for row in queries.groupBy("item_id").agg(F.collect_set("text").alias("texts")).toLocalIterator():
        own = {t for text in row.texts for t in terms_of(text.encode())}
        if block and len(terms | own) > max_terms:
            yield block
            block, terms = {}, set()
        block[row.item_id] = own
        terms |= own
    if block:
        yield block


def _rank_block(docs: DataFrame, block: dict, id_type: T.DataType, top: int) -> DataFrame:
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*block.values())))}
    vectors = materialize(count_terms(docs, vocabulary), "term_counts")
    n_docs, n_words = vectors.where("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
    found_in = np.zeros(len(vocabulary), np.int64)
    # At most one row per term of the block.
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        found_in[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in found_in], np.int64)
    queries = {item: np.array(sorted(vocabulary[t] for t in own), np.int64) for item, own in block.items() if own}
    schema = T.StructType([T.StructField("item_id", id_type), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: [] for item in queries}
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_DOCUMENTS):
                part = batch.slice(start, TREE_DOCUMENTS)
                lists, counts = part.column("terms"), part.column("counts").flatten().to_numpy().astype(np.int64)
                sizes = np.diff(lists.offsets.to_numpy().astype(np.int64))
                lengths = part.column("length").to_numpy().tolist()
                m = np.array([BASE_LENGTH + LENGTH_SHARE * n * n_docs // n_words for n in lengths], np.int64)
                values = 10**9 * counts // (1000 * counts + 8 * np.repeat(m, sizes))
                ids = part.column("doc_id").fill_null(NO_ID).to_numpy()
                some = sizes > 0
                if some.any():
                    ptr = np.concatenate([[0], np.cumsum(sizes[some])])
                    tree = BallTree(ids[some], ptr, lists.flatten().to_numpy(), values, len(vocabulary))
                    for item, own in queries.items():
                        best[item] = tree.search(own, weights[own], best[item], top)
        rows = [
            {"item_id": item, "doc_id": None if doc == NO_ID else doc, "score": -score}
            for item, found in best.items()
            for score, doc in found
        ]
        yield from pa.Table.from_pylist(rows, arrow_schema).to_batches()

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(schema)
    return vectors.mapInArrow(search, schema)


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` documents (doc_id, text) with the highest scores above 0 for every query (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores rank by ascending doc_id, a null id
    first.  Rare terms and short documents count more.  A null text has no terms; a repeated row counts as
    a document of its own; without documents or queries there are no rows.  Other columns are ignored.

    Every task searches its documents for all queries of a block and hands on at most `top` per query.
    """
    id_type = queries.schema["item_id"].dataType
    found = None
    for block in query_blocks(queries):
        part = _rank_block(docs, block, id_type, top)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = queries.select("item_id", F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score")).where(F.lit(False))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id"))
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= top)


def rank_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that resemble each benchmark item most."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
