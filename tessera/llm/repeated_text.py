"""Removal of long byte strings that occur earlier in the corpus, by prefix-free parsing.

A rolling hash picks a trigger in every window of LENGTH bytes: the least hash of GRAM bytes in it.
Neighbouring windows with one trigger make a phrase, so equal text is cut into equal phrases
wherever it stands.  The corpus becomes a dictionary of distinct phrases and a parse, which says
where each occurs.  Phrases overlap by a whole window, so two windows can only be equal
inside equal phrases or inside different phrases with the same trigger.  The first kind is settled in
the parse; only the suffixes of the second kind, a small part of the dictionary, are sorted.
Both are sorted by their content and then by place in the corpus, and all but the first of
equals are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import powers, text_bytes, text_slices
from tessera.session import materialize
from tessera.sources.tables import read_table

LENGTH = 100
GRAM = 24
CHUNK_ROWS = 1 << 20
_ROOT = 0xD1342543DE82EF95
_INVERSE = pow(_ROOT, -1, 1 << 64)
_VALUES = np.random.default_rng(4).integers(1, 1 << 63, 256, np.uint64)
_NO_ID = -(1 << 63)

#: What a phrase or window is sent as: key (of the trigger), content, place and number of windows.
_COLUMNS = (("key", "<u4"), ("content", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("n", "u1"), ("state", "u1"))
ALONE, OPEN, MARKER, REPEAT = range(4)
Rows = dict[str, np.ndarray]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Hashes:
    """Hashes of any byte range of joined texts, from prefix sums."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"".join(texts), np.uint8)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers(_ROOT, len(data)), out=self.sums[1:])
        self.inverse = powers(_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return _mixed((self.sums[starts + length] - self.sums[starts]) * self.inverse[starts])


def _select(rows: Rows, at: np.ndarray) -> Rows:
    return {c: x[at] for c, x in rows.items()}


def _phrases(doc_ids: np.ndarray, texts: list[bytes]) -> Rows:
    """The phrases of every text: runs of windows that share a trigger."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    windows = np.maximum(sizes - LENGTH + 1, 0)
    if not windows.any():
        return {c: np.zeros(0, k) for c, k in _COLUMNS}
    hashes = _Hashes(texts)
    places = np.arange(sizes.sum() - GRAM + 1)
    least = (hashes.of(places, GRAM) & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    span, width = LENGTH - GRAM + 1, 1
    while width < span:  # the least of `width` neighbours, doubled until it spans a window
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    doc = np.repeat(np.arange(len(texts)), windows)
    first = np.cumsum(sizes) - sizes
    starts = np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows) + first[doc]
    trigger = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (doc[1:] != doc[:-1])]))
    n = np.diff([*new, len(doc)])
    begin, trigger, doc = starts[new], trigger[new], doc[new]
    return {
        "key": (hashes.of(trigger, GRAM) & np.uint64(0xFFFFFFFF)).astype("<u4"),
        "content": hashes.of(begin, n + LENGTH - 1) + (trigger - begin).astype(np.uint64),
        "doc": doc_ids[doc],
        "start": (begin - first[doc]).astype("<i4"),
        "n": n.astype("u1"),
        "state": np.zeros(len(n), "u1"),
    }


def _windows(doc_ids: np.ndarray, texts: list[bytes], runs: list[list[dict]]) -> Rows:
    """All windows of the given runs of each text, one by one."""
    hashes = _Hashes(texts)
    first = np.cumsum([0, *map(len, texts)])
    places = [(d, r["start"], r["n"]) for d, own in enumerate(runs) for r in own if r["start"] + r["n"] + LENGTH - 1 <= len(texts[d])]
    doc, start, n = np.array(places, np.int64).reshape(-1, 3).T
    inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    doc, start = np.repeat(doc, n), np.repeat(start, n) + inside
    content = hashes.of(first[doc] + start, LENGTH)
    return {
        "key": np.zeros(len(doc), "<u4"), "content": content, "doc": doc_ids[doc], "start": start.astype("<i4"),
        "n": np.ones(len(doc), "u1"), "state": np.full(len(doc), OPEN, "u1"),
    }


def _later(rows: Rows) -> np.ndarray:
    """Whether equal content stands earlier in the corpus; the same place twice counts once."""
    order = np.lexsort((rows["start"], rows["doc"], rows["content"]))
    content, doc, start = (rows[c][order] for c in ("content", "doc", "start"))
    out = np.zeros(len(order), bool)
    new = np.ones(len(order), bool)
    new[1:] = content[1:] != content[:-1]
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(new) else order
    out[order] = (doc != doc[first]) | (start != start[first])
    return out


def _shared_keys(keys: np.ndarray) -> np.ndarray:
    _, at, n = np.unique(keys, return_inverse=True, return_counts=True)
    return n[at] > 1


def _send(rows: Rows, parts: int) -> Iterator[tuple[int, bytes]]:
    """Settle what one chunk can, and pack the rest by where it has to meet its equals.

    Repeats within the chunk only report their place.  A phrase that shares its trigger with another
    goes by its content, and one marker tells the trigger's part that it is shared.  So
    a part gets at most a row for each chunk and trigger or content, however frequent.
    """
    later = _later(rows)
    rows["state"][later] = REPEAT
    alone = np.flatnonzero(rows["state"] == ALONE)
    shared = alone[_shared_keys(rows["key"][alone])]
    rows["state"][shared] = OPEN
    _, one = np.unique(rows["key"][shared], return_index=True)
    markers = _select(rows, shared[one])
    markers["state"][:] = MARKER
    rows = {c: np.concatenate([rows[c], markers[c]]) for c in rows}
    by_key = (rows["state"] == ALONE) | (rows["state"] == MARKER)
    part = np.where(by_key, rows["key"].astype(np.uint64), rows["content"] >> np.uint64(20)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    for i in np.flatnonzero(np.diff(edges)).tolist():
        own = _select(rows, order[edges[i] : edges[i + 1]])
        yield i, b"".join(own[c].astype(k).tobytes() for c, k in _COLUMNS)


def _unpack(packed: bytes) -> Rows:
    n, at, rows = len(packed) // sum(np.dtype(k).itemsize for _, k in _COLUMNS), 0, {}
    for c, k in _COLUMNS:
        rows[c] = np.frombuffer(packed, k, n, at)
        at += n * np.dtype(k).itemsize
    return rows


def _joined_runs(rows: Rows) -> Rows:
    """Neighbouring windows of one state in one document as single runs, of any length."""
    order = np.lexsort((rows["start"], rows["doc"], rows["state"]))
    doc, state, start = (rows[c][order] for c in ("doc", "state", "start"))
    n = rows["n"][order].astype(np.int64)
    new = np.ones(len(order), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (state[1:] != state[:-1]) | (start[1:] > start[:-1] + n[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(order)) - 1
    return {"doc": doc[first], "start": start[first], "n": start[last] + n[last] - start[first], "state": state[first]}


def _first_places(packed: DataFrame, parts: int) -> DataFrame:
    """Meet equals: doc_id, start, n and state (REPEAT or OPEN) of all runs that aren't unique."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs = [_unpack(b) for batch in batches for b in batch.column("rows").to_pylist()]
        if not blobs:
            return
        rows = {c: np.concatenate([b[c] for b in blobs]) for c, _ in _COLUMNS}
        compared = np.flatnonzero((rows["state"] == ALONE) | (rows["state"] == OPEN))
        later = _later(_select(rows, compared))
        rows["state"][compared[later]] = REPEAT
        by_key = np.flatnonzero((rows["state"] == ALONE) | (rows["state"] == MARKER))
        shared = by_key[_shared_keys(rows["key"][by_key])]
        rows["state"][shared[rows["state"][shared] == ALONE]] = OPEN
        found = _joined_runs(_select(rows, np.flatnonzero((rows["state"] == OPEN) | (rows["state"] == REPEAT))))
        kinds = {"doc": pa.int64(), "start": pa.int64(), "n": pa.int64(), "state": pa.int32()}
        yield pa.record_batch([pa.array(found[c].astype(np.int64)).cast(k) for c, k in kinds.items()], names=["doc", "start", "n", "state"])

    met = packed.repartitionById(parts, F.col("part")).select("rows")
    return met.mapInArrow(run, "doc bigint, start bigint, n bigint, state int")


def _packed(docs: DataFrame, parts: int, windows: bool) -> DataFrame:
    """Phrases of doc and text, or windows of their `runs`, packed for _first_places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Rows] = []

        def sent() -> pa.RecordBatch:
            part, rows = zip(*_send({c: np.concatenate([h[c] for h in held]) for c, _ in _COLUMNS}, parts), strict=True)
            return pa.record_batch([pa.array(part, pa.int32()), pa.array(rows, pa.binary())], names=["part", "rows"])

        for batch in text_slices(batches):
            ids = batch.column("doc").to_numpy()
            texts = text_bytes(batch)
            held.append(_windows(ids, texts, batch.column("runs").to_pylist()) if windows else _phrases(ids, texts))
            if sum(len(h["doc"]) for h in held) >= CHUNK_ROWS:
                yield sent()
                held = []
        if sum(len(h["doc"]) for h in held):
            yield sent()

    return docs.mapInArrow(run, "part int, rows binary")


def find_repeats(docs: DataFrame) -> DataFrame:
    """Which bytes of every whole text also stand earlier, as part of an equal string of LENGTH bytes.

    Earlier is a smaller doc_id, or a smaller start in the same document.  Returns doc_id, n_bytes,
    spans (start and length of maximal removed runs, in order) and kept (the other bytes, joined).
    A null text is empty.  A null doc_id comes before all others.  Rows with one doc_id count as one
    document at one place: repeated rows get equal results and don't remove each other.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc"), "text")
    found = materialize(_first_places(_packed(texts, parts, windows=False), parts), "phrases")

    def by_document(runs: DataFrame) -> DataFrame:
        # Runs don't overlap, so a document has fewer of them than bytes.
        return runs.groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("runs"))

    undecided = texts.join(by_document(found.where(F.col("state") == OPEN)), "doc")
    settled = _first_places(_packed(undecided, parts, windows=True), parts)
    repeats = found.union(settled).where(F.col("state") == REPEAT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        for batch in text_slices(batches):
            spans, kept = [], []
            contents = text_bytes(batch)
            for text, runs in zip(contents, batch.column("runs").to_pylist(), strict=True):
                edges = np.zeros(len(text) + 2, np.int64)
                for r in runs or ():
                    edges[min(r["start"], len(text))] += 1
                    edges[min(r["start"] + r["n"] + LENGTH - 1, len(text))] -= 1
                gone = np.concatenate([[False], np.cumsum(edges[: len(text)]) > 0, [False]])
                turns = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
                spans.append([{"start": a, "length": b - a} for a, b in zip(turns[::2], turns[1::2], strict=True)])
                kept.append(np.frombuffer(text, np.uint8)[~gone[1:-1]].tobytes() if turns else text)
            columns = [batch.column("doc"), pa.array(map(len, contents), pa.int64()), pa.array(spans, span_type), pa.array(kept, pa.binary())]
            yield pa.record_batch(columns, names=["doc", "n_bytes", "spans", "kept"])

    marked = texts.join(by_document(repeats), "doc", "left").mapInArrow(
        run, "doc bigint, n_bytes bigint, spans array<struct<start: bigint, length: bigint>>, kept binary"
    )
    return marked.select(F.nullif("doc", F.lit(_NO_ID)).alias("doc_id"), "n_bytes", "spans", "kept")


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a checksum of the rest."""
    found = find_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["length"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
