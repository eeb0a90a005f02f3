"""Arrow batches cut to a bounded amount of text, for operators that work on arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_TEXT_BYTES = 1 << 20


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = MAX_TEXT_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about max_bytes of text; a longer text comes alone, whole."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """Every text as UTF-8 bytes, a null as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


WHITE_SPACE = b" \t\n\r\x0b\x0c"
_ROOT = 0x9E3779B97F4A7C15 | 1
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
_IS_BREAK = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_FOLDED = _VALUES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def powers(root: int, n: int) -> np.ndarray:
    """root ** 0 to root ** (n - 1) modulo 2 ** 64, kept for the next call."""
    if len(_powers.get(root, ())) < n:
        factors = np.full(max(n, MAX_TEXT_BYTES + (1 << 16)), root, np.uint64)
        factors[0] = 1
        _powers[root] = np.multiply.accumulate(factors)
    return _powers[root][:n]


def word_hashes(
    texts: list[bytes], fold_case: bool = True, letters_only: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of words of each text.

    Words are what white space (space and 0x09-0x0D) separates; with letters_only, every ASCII
    character but letters and digits separates them.  fold_case: A-Z count as a-z.
    The hash is a polynomial over the bytes, taken from prefix sums, and is the same on
    every machine.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    space = (_IS_BREAK if letters_only else _IS_SPACE)[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _VALUES)[data] * powers(_ROOT, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers(pow(_ROOT, -1, 1 << 64), len(data))[starts]
    hashes ^= hashes >> np.uint64(31)
    limits = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return hashes, np.diff(np.searchsorted(starts, limits))
