"""Packing of tokenized documents into full windows with a controlled mixture of sources.

Every source is a queue of tokens.  A deficit round-robin gives each queue, window
after window, its share of the window; what rounding takes from a queue in one window
it gets in the next.  The running shares have a closed form, so a document
finds its windows from its place in its queue alone, and partitions need nothing from
each other but the token totals before them.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.batches import text_bytes, text_slices
from tessera.operators.ordering import with_running_total
from tessera.session import materialize
from tessera.sources.tables import read_table

WINDOW_TOKENS = 2048
END_ID = 1
# Sources with a smaller share take turns in one queue, in rounds of some windows.
MIN_QUEUE_SHARE = 1 / 64
ROUND_WINDOWS = 4
CACHED_WORDS = 1_000_000
WORDS_AT_ONCE = 500
WORD_END = "</w>"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
VOCABULARY = "word_bpe_49k.json"


@dataclass(frozen=True)
class Phase:
    """Windows in which the same queues are served at the same rates.

    bounds[i] to bounds[i + 1] is queue i's part of bounds[-1] equal parts of a window.
    """

    window: int
    windows: int
    starts: tuple[int, ...]
    bounds: tuple[int, ...]
    size: int

    def taken(self, queue: int, windows: int) -> int:
        """Tokens that a queue has given in the first `windows` windows of the phase."""
        total = self.size * windows
        return total * self.bounds[queue + 1] // self.bounds[-1] - total * self.bounds[queue] // self.bounds[-1]

    def window_of(self, queue: int, token: int) -> int:
        """The window that takes a token of a queue, counted from the phase's first."""
        part = self.bounds[queue + 1] - self.bounds[queue]
        n = min(token * self.bounds[-1] // (part * self.size), self.windows - 1)
        while self.taken(queue, n) > token:
            n -= 1
        while self.taken(queue, n + 1) <= token:
            n += 1
        return n


def plan_phases(totals: list[int], weights: list[int], size: int = WINDOW_TOKENS) -> list[Phase]:
    """Serve queues in proportion to integer weights until all are empty.

    A phase lasts until a queue can't fill its part.  The window in which that happens takes
    what is left there and fills up from the others, largest weight first; then the
    others share the windows.  At most two phases for each queue; only the last window may
    be short.  A served queue must get a token from every window, but for the first one.
    """
    if any(0 < w * size < sum(weights) for w in weights[1:]):
        raise ValueError("a weight gives less than one token a window")
    left, done, phases, window = list(totals), [0] * len(totals), [], 0
    while sum(left):
        rates = [w if n else 0 for w, n in zip(weights, left, strict=True)]
        if not sum(rates):
            rates = left
        bounds = (0, *accumulate(rates))
        phase = Phase(window, 0, tuple(done), bounds, size)
        low, high = 0, sum(left) // size
        while low < high:  # the last number of windows that every queue can fill
            mid = (low + high + 1) // 2
            if all(phase.taken(i, mid) <= n for i, n in enumerate(left)):
                low = mid
            else:
                high = mid - 1
        if low:
            takes = [phase.taken(i, low) for i in range(len(left))]
            phases.append(Phase(window, low, tuple(done), bounds, size))
        else:
            takes = [min(phase.taken(i, 1), n) for i, n in enumerate(left)]
            for i in sorted(range(len(left)), key=lambda i: -weights[i]):
                takes[i] += min(left[i] - takes[i], size - sum(takes))
            phases.append(Phase(window, 1, tuple(done), (0, *accumulate(takes)), sum(takes)))
        window += phases[-1].windows
        left = [n - t for n, t in zip(left, takes, strict=True)]
        done = [n + t for n, t in zip(done, takes, strict=True)]
    return phases


def cut(phases: list[Phase], queue: int, start: int, length: int) -> Iterator[tuple[int, int, int]]:
    """Window, offset in it and length of each piece of a queue's tokens start to start + length."""
    at, end = start, start + length
    k = bisect_right(phases, at, key=lambda p: p.starts[queue]) - 1
    while at < end:
        phase = phases[k]
        inside = at - phase.starts[queue]
        if inside >= phase.taken(queue, phase.windows):
            k += 1
            continue
        n, held = phase.window_of(queue, inside), phase.taken(queue, phase.windows)
        while at < end and inside < held:
            first, last = phase.taken(queue, n), phase.taken(queue, n + 1)
            if last == inside:  # a small queue isn't served in every window
                n = phase.window_of(queue, inside)
                continue
            size = min(end - at, last - inside)
            before = [phase.size * m * phase.bounds[queue] // phase.bounds[-1] for m in (n, n + 1)]
            yield phase.window + n, before[1] - before[0] + inside - first, size
            at, inside, n = at + size, inside + size, n + 1


@lru_cache(maxsize=1 << 12)
def plan_rounds(before: int, own: int, total: int, size: int) -> list[Phase]:
    """When a source of `own` tokens is served in a queue that it shares with others.

    The queue's `total` tokens are dealt in rounds of `size`, of which each source gets its share; `before`
    is what the sources before this one hold.  All sources but the first must get a token from every round.
    """
    rounds, rest = divmod(total, size)
    phases = [Phase(0, rounds, (0,), (before, before + own, total), size)] if rounds else []
    if rest:
        served = phases[0].taken(0, rounds) if rounds else 0
        start = before - rounds * size * before // total
        phases.append(Phase(rounds, 1, (served,), (start, start + own - served, rest), rest))
    return phases


@dataclass(frozen=True)
class Turns:
    """How many small sources share one queue.

    Sources of similar size take turns in rounds, long enough for each to be served in every one.  All
    smaller sources together count as one more source there, and take turns among themselves.
    levels: lowest bit length of the sizes, tokens of these and all smaller sources, tokens of a round.
    """

    levels: tuple[tuple[int, int, int], ...]

    @classmethod
    def plan(cls, tokens: Mapping[int, int], round_size: int) -> Turns:
        """tokens: by the bit length of a source's size, what all such sources hold."""
        levels, left = [], dict(tokens)
        while left:
            lowest, total = max(1, max(left) - 3), sum(left.values())
            levels.append((lowest, total, max(round_size, -(-total >> (lowest - 1)))))
            left = {bits: n for bits, n in left.items() if bits < lowest}
        return cls(tuple(levels))

    def places(self, before: int, own: int, at: int, n: int) -> Iterator[tuple[int, int]]:
        """Start and length in the shared queue of n tokens of a source of `own` tokens, from its token `at`.

        before: tokens of all smaller sources.
        """
        yield from self._places(next(i for i, x in enumerate(self.levels) if own.bit_length() >= x[0]), before, own, at, n)

    def _places(self, level: int, before: int, own: int, at: int, n: int) -> Iterator[tuple[int, int]]:
        _, total, size = self.levels[level]
        for turn, offset, length in cut(plan_rounds(before, own, total, size), 0, at, n):
            start = turn * size + offset
            if level:
                yield from self._places(level - 1, 0, total, start, length)
            else:
                yield start, length


@lru_cache(maxsize=1)
def _encoder(vocabulary: str):
    """Token ids of texts as packed unsigned numbers, and their type, from a bounded cache of words.

    A Python worker keeps it from task to task, so it encodes a word once and not once a task.

    The vocabulary ignores case, never joins tokens over white space, and splits a letter from
    punctuation.  So words are encoded once, without the punctuation at their end, and words of
    letters alone together, where the token that ends each of them tells them apart.
    """
    tokenizer = Tokenizer.from_str(vocabulary)
    kind = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
    ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
    ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
    known: dict[bytes, bytes] = {}

    def encode_alone(words: list[bytes]) -> None:
        encoded = tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        known.update((w, np.array(e.ids, kind).tobytes()) for w, e in zip(words, encoded, strict=True))

    def encode_together(words: list[bytes]) -> None:
        ids = np.array(tokenizer.encode(b" ".join(words).decode(), add_special_tokens=False).ids, kind)
        ends = ((np.flatnonzero(ends_word[ids]) + 1) * kind.itemsize).tolist()
        if len(ends) != len(words):  # a letter whose lower case isn't one letter
            return encode_alone(words)
        packed = ids.tobytes()
        known.update((w, packed[a:b]) for w, a, b in zip(words, [0, *ends], ends, strict=False))

    def learn(new: set[bytes]) -> None:
        cores, needed = {}, set()
        for word in new:
            core = word.rstrip(PUNCTUATION)
            if len(core) < len(word) and b"<|" not in word and core.decode()[-1:].lower().isalpha():
                cores[word] = core, word[len(core) :]
                needed.update(cores[word])
            else:
                needed.add(word)
        needed.difference_update(known.keys() & needed)
        letters = [w for w in needed if w.decode().isalpha()]
        others = list(needed.difference(letters))
        for i in range(0, len(letters), WORDS_AT_ONCE):
            encode_together(letters[i : i + WORDS_AT_ONCE])
        for i in range(0, len(others), WORDS_AT_ONCE):
            encode_alone(others[i : i + WORDS_AT_ONCE])
        known.update((word, known[core] + known[tail]) for word, (core, tail) in cores.items())

    def encode(texts: list[bytes]) -> list[bytes]:
        # Special tokens keep their case: only as written do they stand for themselves.
        words = [(t if b"<|" in t else t.lower()).split() for t in texts]
        if len(known) > CACHED_WORDS:
            known.clear()
        learn(set().union(*words).difference(known))
        end = np.array([END_ID], kind).tobytes()
        return [b"".join(map(known.__getitem__, ws)) + end for ws in words]

    return encode, kind


def tokenize(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every whole text and its place among its source's tokens in its chunk.

    vocabulary: the JSON text of a tokenizer that ignores case and white space.  Returns
    doc_id, source (null: empty), chunk, before (tokens of this source earlier in the chunk),
    doc_tokens (with the end id) and ids (packed little-endian numbers).
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # the file of one vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, kind = _encoder(shared.value)
        chunk, used = TaskContext.get().partitionId(), defaultdict(int)
        for part in text_slices(batches):
            ids = encode(text_bytes(part))
            lengths = [len(x) // kind.itemsize for x in ids]
            before = []
            for source, n in zip(part.column("source").to_pylist(), lengths, strict=True):
                before.append(used[source])
                used[source] += n
            columns = [
                part.column("doc_id"), part.column("source"), pa.array([chunk] * len(ids), pa.int32()),
                pa.array(before, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()),
            ]
            yield pa.record_batch(columns, names=["doc_id", "source", "chunk", "before", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, source string, chunk int, before bigint, doc_tokens bigint, ids binary"
    rows = docs.select("doc_id", "text", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
    return rows.mapInArrow(run, schema)


def pack(
    docs: DataFrame,
    vocabulary: str,
    mixture: Mapping[str, int] | None = None,
    window_tokens: int = WINDOW_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """Pack all documents into windows of window_tokens tokens, mixed by source.

    mixture: whole-number weights of sources, the others following at the end; by default their
    shares of all tokens, so that all end together.  A source with under 1/64 of the tokens gets its
    share over some windows, four or more, instead of in each, so that its documents aren't cut to shreds.
    With a mixture, the sources that it lacks take turns like that at the end.
    Returns a row per piece: doc_id, source, start (its document's tokens before it), length,
    ids (little-endian unsigned 32-bit; null without with_ids), ids_crc32, doc_tokens, sequence_id and
    offset.  Every token is in one piece, windows are full except the last, and offsets
    have no gaps.  A null text is empty and still has its end token; a repeated row is packed each
    time; an empty table gives no rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    tokens = materialize(tokenize(docs, vocabulary), "tokens")
    sums = tokens.groupBy("source", "chunk").agg(F.sum("doc_tokens").alias("n"))
    by_source = sums.groupBy("source").agg(F.sum("n").alias("n"))
    if mixture is None:
        all_tokens = by_source.agg(F.sum("n")).first()[0] or 0
        own = by_source.where(F.col("n") >= all_tokens * MIN_QUEUE_SHARE)  # at most 64 sources
    else:
        own = by_source.where(F.col("source").isin(list(mixture)))
    names = [r["source"] for r in own.orderBy("n", "source").collect()]
    position = F.array_position(F.array(F.lit(None).cast("string"), *map(F.lit, names)), F.col("source")) - 1
    sums = sums.withColumn("queue", F.when(position > 0, position).otherwise(0).cast("int"))
    found = {r["queue"]: r["n"] for r in sums.groupBy("queue").agg(F.sum("n").alias("n")).collect()}
    totals = [found.get(i, 0) for i in range(len(names) + 1)]
    weights = totals if mixture is None else [0, *(mixture[s] for s in names)]
    phases = plan_phases(totals, weights, window_tokens)

    # Where each source stands among those that take turns, and each chunk in its source.
    sharing = by_source.where(~F.col("source").isin(names)) if names else by_source
    sizes = sharing.groupBy(F.length(F.bin("n")).alias("bits")).agg(F.sum("n")).collect()  # at most 63 rows
    turns = Turns.plan(dict(map(tuple, sizes)), ROUND_WINDOWS * window_tokens)
    sharing = with_running_total(sharing, [], ["n", "source"], "n", "smaller").withColumnRenamed("n", "own")
    earlier = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "chunk", "queue", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    placed = tokens.join(starts.join(sharing, "source", "left"), ["source", "chunk"]).select(
        "doc_id", "source", "queue", (F.col("first") + F.col("before")).alias("at"), "doc_tokens", "ids", "smaller", "own"
    )

    def pieces(queue: int, at: int, n: int, smaller: int, own: int) -> Iterator[tuple[int, int, int]]:
        for start, size in [(at, n)] if queue else turns.places(smaller, own, at, n):
            yield from cut(phases, queue, start, size)

    names_out = ["doc_id", "source", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "ids"):
            rows, places = [], []
            columns = [part.column(c).to_pylist() for c in ("queue", "at", "doc_tokens", "smaller", "own", "ids")]
            for row, (*place, packed) in enumerate(zip(*columns, strict=True)):
                n = place[2]
                ids = memoryview(np.frombuffer(packed, f"<u{len(packed) // n}").astype("<u4").tobytes())
                start = 0
                for window, offset, size in pieces(*place):
                    piece = ids[4 * start : 4 * (start + size)]
                    rows.append((start, size, bytes(piece) if with_ids else None, zlib.crc32(piece), n, window, offset))
                    places.append(row)
                    start += size
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            made = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            same = part.select(["doc_id", "source"]).take(pa.array(places))
            yield pa.record_batch([*same.columns, *made], names=names_out)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(
        run,
        f"doc_id {kind}, source string, start bigint, length bigint, ids binary, ids_crc32 bigint, "
        "doc_tokens bigint, sequence_id bigint, offset bigint",
    )


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The JSON text of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of the documents table packed into windows of 2048 tokens."""
    return pack(read_table(spark, folder, "documents"), read_vocabulary(), with_ids=False).drop("ids")
