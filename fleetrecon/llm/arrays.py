"""Text columns as numpy arrays: bounded slices, rolling hashes, words and word shingles.

The hashes are polynomials modulo 2**64 over random byte values, so the hash of any stretch of
text is one subtraction and one product of prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Text worked on at once; a slice takes some tens of bytes of memory for each byte.
SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))
#: Bytes of a word: letters, digits, and everything outside ASCII.
_IS_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def short_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of fewer rows than usual, as Spark and Python both hold a whole batch."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its n + 1 offsets; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        _, ends = text_bytes(batch[column])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        made = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            made.append(np.multiply.accumulate(p))
        _powers = tuple(made)
    return _powers[0][:n], _powers[1][:n]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums whose differences give the hash of any stretch of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(len(data))[0], out=sums[1:])
    return sums


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each text, and the n + 1 offsets of the texts in them."""
    data, ends = text_bytes(pc.utf8_lower(pc.fill_null(column, "")))
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _IS_WORD[data]
    edge = np.flatnonzero(np.diff(inside, prepend=False))
    cuts = ends[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    edge = np.sort(np.concatenate([edge, cuts, cuts]))
    start, stop = edge[::2], edge[1::2]
    sums = prefix_hash(data)
    return (mix((sums[stop] - sums[start]) * powers(len(data) + 1)[1][start] + (stop - start).astype(np.uint64)),
            np.searchsorted(start, ends))


def shingles(column: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``width`` words of each text in order, and the texts' n + 1 offsets.

    A text of fewer words, but at least one, is a single shingle.
    """
    hashes, ends = words(column)
    n = np.diff(ends)
    count = np.where(n >= width, n - width + 1, (n > 0).astype(n.dtype))
    out_ends = np.concatenate([[0], np.cumsum(count)])
    first = np.repeat(ends[:-1] - out_ends[:-1], count) + np.arange(out_ends[-1])
    length = np.repeat(np.minimum(n, width), count)
    hashes = np.append(hashes, np.zeros(width, np.uint64))
    total = np.zeros(len(first), np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + np.where(k < length, hashes[first + k], np.uint64(0))
    return mix(total), out_ends


def distinct(hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's hashes and drop repeats; returns hashes and offsets."""
    hashes = hashes.copy()
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        hashes[a:b].sort()
    keep = np.ones(len(hashes) + 1, bool)
    keep[1:-1] = hashes[1:] != hashes[:-1]
    keep[ends] = True
    kept = np.concatenate([[0], np.cumsum(keep[:-1])])
    return hashes[keep[:-1]], kept[ends]


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows with equal keys together, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)
