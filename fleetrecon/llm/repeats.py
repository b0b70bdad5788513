"""Removal of text that an earlier document already has, by suffix arrays with prefix intervals.

Two equal strings of ``least`` bytes have the same smallest hash of a short gram within them.  Texts
are therefore cut into overlapping fragments, one for each stretch whose windows agree on that
smallest gram, and fragments meet in the bucket of the gram: every repeat lies whole in one bucket.

Within a bucket the repeated suffixes are sorted and their common-prefix intervals found by one scan
with a stack.  An interval whose members are preceded by different bytes is a maximal repeat; it is
reported with all its occurrences.

The fragments of a gram that very many documents have would be too much for one task.  Their windows
are dealt out one by one, by hash, and of equal windows in a slice of text only those of its smallest
document travel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.llm.arrays import SLICE_BYTES, groups, mix, powers, prefix_hash, short_batches, slices, text_bytes
from fleetrecon.sources.tables import table_path

MIN_BYTES = 50
GRAM = 12
#: Windows of a fragment at most, and bytes of text for each bucket.
WINDOWS = 64
BUCKET_BYTES = 8 << 20
#: Bytes of text whose suffixes are sorted at once; the fragments of one gram are never parted.
SORT_BYTES = 1 << 18
#: A gram is common if it has this many fragments, judged by one in ``SAMPLE`` documents.
COMMON = (1 << 20) // (WINDOWS + MIN_BYTES)
#: Bytes of text whose fragments are compared and compressed together.
CUT_BYTES = 2 << 20
#: Bytes of text cut into fragments at once, which takes about sixty times as much memory.
HASH_BYTES = 1 << 18
SAMPLE = 64
#: What a row holds: stretches known to be repeated, fragments with their text, or hashes of windows.
KNOWN, FRAGMENTS, HASHES = range(3)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of many stretches, one stretch after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def stretch_hash(sums: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    return mix((sums[starts + sizes] - sums[starts]) * powers(len(sums))[1][starts])


def fragments(data: np.ndarray, ends: np.ndarray, least: int, gram: int = GRAM
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, start, size, smallest gram) of fragments that hold each window of ``least`` bytes once."""
    n = len(data) - least + 1
    size = np.diff(ends)
    if n < 1 or size.max(initial=0) < least:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    sums = prefix_hash(data)
    low = stretch_hash(sums, np.arange(len(data) - gram + 1), gram)
    reach, width = 1, least - gram + 1
    while reach * 2 <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[:n], low[width - reach:width - reach + n])
    text = np.flatnonzero(size >= least)
    at = ranges(ends[text], size[text] - least + 1)
    owner, low = np.repeat(text, size[text] - least + 1), low[at]
    new = np.ones(len(at), bool)
    new[1:] = (low[1:] != low[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    run = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
    first = np.flatnonzero(run % WINDOWS == 0)
    return owner[first], at[first], np.diff(np.append(first, len(at))) + least - 1, low[first]


def gram_places(sums: np.ndarray, at: np.ndarray, grams: np.ndarray, least: int) -> np.ndarray:
    """How far into each fragment its smallest gram lies; a place takes less room than the gram's hash."""
    own = stretch_hash(sums, np.arange(len(sums) - GRAM), GRAM)
    return (np.lib.stride_tricks.sliding_window_view(own, least - GRAM + 1)[at] == grams[:, None]).argmax(axis=1)


def packed(docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, places: np.ndarray, text: np.ndarray) -> bytes:
    """Fragments in compressed form; numbers are stored by byte place, so that high bytes vanish."""
    numbers = [x.view(np.uint8).reshape(len(x), 8).T.tobytes() for x in (np.diff(docs, prepend=0), starts, sizes, places)]
    return zstandard.compress(b"".join([len(docs).to_bytes(8, "little"), *numbers, text.tobytes()]), 6)


def unpacked(body: bytes) -> list[np.ndarray]:
    """What was packed, but the smallest gram of each fragment in place of where it lies."""
    data = np.frombuffer(zstandard.decompress(body), np.uint8)
    n = int(data[:8].view(np.int64)[0])
    docs, starts, sizes, places = (
        data[8 + 8 * n * k:8 + 8 * n * (k + 1)].reshape(8, n).T.copy().view(np.int64).ravel() for k in range(4))
    text = data[8 + 32 * n:]
    grams = (stretch_hash(prefix_hash(text), np.cumsum(sizes) - sizes + places, GRAM) if len(text)
             else np.zeros(n, np.uint64))
    return [np.cumsum(docs), starts, sizes, grams, text]


def earlier(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item the smallest document among the items with its key, and the number of those items."""
    order = np.lexsort((docs, keys))
    first = np.flatnonzero(np.diff(keys[order], prepend=keys[order][:1] ^ np.uint64(1)))
    n = np.diff(np.append(first, len(keys)))
    low, count = np.empty(len(keys), docs.dtype), np.empty(len(keys), np.int64)
    low[order], count[order] = np.repeat(docs[order][first], n), np.repeat(n, n)
    return low, count


def repeat_groups(data: np.ndarray, at: np.ndarray, left: np.ndarray, docs: np.ndarray, least: int, begin: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
    """(length, members, smallest document) of every maximal repeat of ``least`` bytes or more.

    at: positions of the suffixes in ``data``; left: how many bytes each has; begin: whether a suffix
    opens its stretch of text, so that what precedes it is unknown.
    """
    depth = int(left.max(initial=0))
    text = np.append(data, np.zeros(depth, np.uint8))
    rows = np.lib.stride_tricks.sliding_window_view(text, depth)[at]
    rows[np.arange(depth, dtype=np.uint8 if depth < 256 else np.int64) >= left[:, None]] = 0
    order = np.argsort(rows.view(f"S{depth}").ravel(), kind="stable")
    rows, left = rows[order], left[order]
    differs = rows[1:] != rows[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), depth)
    common = np.minimum(common, np.minimum(left[1:], left[:-1]))
    before = np.where(begin[order], -1 - np.arange(len(order)), data[at[order] - 1].astype(np.int64))
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])]).tolist()
    doc = docs[order].tolist()
    stack: list[list[int]] = []  # common prefix, first member, smallest document
    for i, height in enumerate([*common.tolist(), 0], 1):
        first, low = i - 1, doc[i - 1]
        while stack and stack[-1][0] > height:
            size, first, known = stack.pop()
            low = min(low, known)
            if changes[i - 1] != changes[first]:
                yield size, order[first:i], low
        if height >= least:
            if stack and stack[-1][0] == height:
                stack[-1][2] = min(stack[-1][2], low)
            else:
                stack.append([height, first, low])


def bucket_repeats(docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, grams: np.ndarray, data: np.ndarray,
                   least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, start, stop) of stretches in the fragments of a bucket that a smaller document has."""
    _, shared = earlier(grams, docs)
    offsets = np.cumsum(sizes) - sizes
    keep = np.flatnonzero(shared > 1)
    keep = keep[np.argsort(grams[keep], kind="stable")]
    new = np.concatenate([[0], np.flatnonzero(np.diff(grams[keep])) + 1, [len(keep)]])
    before = np.concatenate([[0], np.cumsum(sizes[keep])])[new]
    cuts = new[np.flatnonzero(np.diff(before // SORT_BYTES, prepend=-1))].tolist()
    found = [(docs[:0], starts[:0], starts[:0])]
    for a, b in zip(cuts, [*cuts[1:], len(keep)], strict=True):
        some = keep[a:b]
        text = data[ranges(offsets[some], sizes[some])]
        found += fragment_repeats(docs[some], starts[some], sizes[some], text, least)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def fragment_repeats(docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, data: np.ndarray, least: int
                     ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The same for fragments whose text lies in ``data``, one after the other."""
    offsets, sums = np.cumsum(sizes) - sizes, prefix_hash(data)
    first, _ = earlier(stretch_hash(sums, offsets, sizes) + sizes.astype(np.uint64), docs)
    whole = first < docs  # a smaller document has the whole fragment
    found = [(docs[whole], starts[whole], starts[whole] + sizes[whole])]
    docs, starts, sizes, offsets = docs[~whole], starts[~whole], sizes[~whole], offsets[~whole]
    windows = sizes - least + 1
    at, owner = ranges(offsets, windows), np.repeat(np.arange(len(docs)), windows)
    first, _ = earlier(keys := stretch_hash(sums, at, least), docs[owner])
    repeated = np.isin(keys, keys[first < docs[owner]])
    at, owner = at[repeated], owner[repeated]
    if len(at):
        ends = offsets + sizes
        for size, members, low in repeat_groups(data, at, ends[owner] - at, docs[owner], least, at == offsets[owner]):
            own = owner[members]
            later = docs[own] > low
            begin = (starts[own] + at[members] - offsets[own])[later]
            found.append((docs[own][later], begin, begin + size))
    return found


def window_repeats(docs: np.ndarray, starts: np.ndarray, keys: np.ndarray, least: int
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, start, stop) of the windows whose hash a smaller document has."""
    first, _ = earlier(keys, docs)
    later = first < docs
    return docs[later], starts[later], starts[later] + least


def common_grams(rows: DataFrame, least: int) -> np.ndarray:
    """The smallest grams of so many fragments of ``rows`` (id, text) that one task should not get them all."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            grams, n = np.unique(fragments(*text_bytes(b["text"]), least)[3], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], names=["gram", "n"])

    found = (rows.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLE)) == 0).mapInArrow(count, "gram bigint, n bigint")
             .groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") * SAMPLE >= COMMON))
    return found.select("gram").toArrow()["gram"].to_numpy().view(np.uint64)


def merged(docs: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join stretches of one document that overlap or touch."""
    order = np.lexsort((starts, docs))
    docs, starts, stops = docs[order], starts[order], stops[order]
    if not len(docs):
        return docs, starts, stops
    new_doc = np.concatenate([[True], docs[1:] != docs[:-1]])
    shift = (np.cumsum(new_doc) - 1) * (int(stops.max()) + 1)
    reach = np.maximum.accumulate(stops + shift)
    new = new_doc.copy()
    new[1:] |= (starts + shift)[1:] > reach[:-1]
    first = np.flatnonzero(new)
    return docs[first], starts[first], reach[np.append(first[1:] - 1, len(docs) - 1)] - shift[first]


def cut_texts(b: pa.RecordBatch, least: int, common: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Fragments (document, start, place in the text of ``b``, size, gram, place of the gram, hash), then the windows
    (document, start, hash) of common grams that no smaller document has, and the stretches of those that one has."""
    offset = 0
    for part in slices(iter([b]), limit=HASH_BYTES):
        data, ends = text_bytes(part["text"])
        owner, at, size, grams = fragments(data, ends, least)
        doc, start, sums = part["id"].to_numpy()[owner], at - ends[owner], prefix_hash(data)
        hashes = stretch_hash(sums, at, size) + size.astype(np.uint64)
        # what a smaller document has need not travel
        whole = earlier(hashes, doc)[0] < doc
        many = np.isin(grams, common) & ~whole
        windows = size[many] - least + 1
        keys = stretch_hash(sums, ranges(at[many], windows), least)
        docs, starts = np.repeat(doc[many], windows), ranges(start[many], windows)
        left = earlier(keys, docs)[0] == docs
        places = gram_places(sums, at, grams, least) if len(at) else at
        yield (doc, start, at + offset, size, grams, places, hashes, docs[left], starts[left], keys[left],
               *window_repeats(docs, starts, keys, least))
        offset += len(data)


def repeated_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       least: int = MIN_BYTES) -> DataFrame:
    """(id, start, stop): bytes of a document covered by strings of ``least`` bytes of smaller documents.

    Stretches may overlap.  Null texts and null ids have none.
    """
    if least < GRAM * 2:
        raise ValueError(f"repeats of fewer than {GRAM * 2} bytes are not supported")
    rows = docs.where(F.col(id_col).isNotNull() & (F.octet_length(text_col) >= least)).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(docs.sparkSession.sparkContext.defaultParallelism, -(-total // BUCKET_BYTES))

    common = common_grams(rows, least)

    def row(bucket: int, kind: int, *parts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([bucket]), pa.array([kind], pa.int32()), pa.array([packed(*parts)], pa.binary())],
                                          names=["bucket", "kind", "body"])

    def dealt(hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        bucket = (mix(hashes) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1)).tolist()
        for a, z in zip(cuts[:-1], cuts[1:], strict=True):
            yield int(bucket[order[a]]), order[a:z]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, limit=CUT_BYTES):
            data, _ = text_bytes(b["text"])
            doc, start, at, size, grams, places, hashes, docs, starts, keys, *known = map(
                np.concatenate, zip(*cut_texts(b, least, common), strict=True))
            if not len(doc):
                continue
            whole = earlier(hashes, doc)[0] < doc
            found = [known, (doc[whole], start[whole], start[whole] + size[whole]), window_repeats(docs, starts, keys, least)]
            left = earlier(keys, docs)[0] == docs
            docs, starts, keys = docs[left], starts[left], keys[left]
            for bucket, some in dealt(keys):
                yield row(bucket, HASHES, docs[some], starts[some], keys[some], np.zeros(len(some), np.int64), data[:0])
            left = ~whole & ~np.isin(grams, common)
            doc, start, at, size, grams, places = (x[left] for x in (doc, start, at, size, grams, places))
            d, s, e = merged(*map(np.concatenate, zip(*found, strict=True)))
            if len(d):
                yield row(int(d[0] % buckets), KNOWN, d, s, e - s, s, data[:0])
            for bucket, some in dealt(grams):
                yield row(bucket, FRAGMENTS, doc[some], start[some], size[some], places[some], data[ranges(at[some], size[some])])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in groups(batches, ["bucket"]):
            kinds = t["kind"].to_numpy()
            parts = [[np.concatenate(x) for x in zip(*(unpacked(x.as_py()) for x in t["body"].filter(pa.array(kinds == kind))), strict=True)]
                     or [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64), np.zeros(0, np.uint8)]
                     for kind in (KNOWN, FRAGMENTS, HASHES)]
            docs, starts, sizes = parts[KNOWN][:3]
            hashed, at, keys = parts[HASHES][:3]
            found = [(docs, starts, starts + sizes), bucket_repeats(*parts[FRAGMENTS], least),
                     window_repeats(hashed, at, keys.view(np.uint64), least)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged(*map(np.concatenate, zip(*found, strict=True)))],
                                             names=["id", "start", "stop"])

    return (rows.mapInArrow(cut, "bucket bigint, kind int, body binary").repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(search, "id bigint, start bigint, stop bigint"))


def free_prefix(columns: list[str]) -> str:
    """So many underscores that no column begins with them."""
    return "_" * (1 + max((len(c) - len(c.lstrip("_")) for c in columns), default=0))


def whole_characters(text: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to characters whose bytes are all kept."""
    number = np.cumsum((text & 0xC0) != 0x80)
    broken = np.zeros(len(text) + 1, bool)
    broken[number[~kept]] = True
    return ~broken[number]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = MIN_BYTES,
                   prefix: str = "_", characters: bool = False) -> DataFrame:
    """``docs`` with the columns _kept (binary), _removed and _spans: what is left of each text's bytes.

    ``prefix`` stands before their names, which no column of ``docs`` may have.  With ``characters``
    a character of which any byte goes is left out of _kept whole; _removed and _spans count bytes.

    A byte goes if a string of ``least`` bytes that covers it also starts in a document with a smaller
    id; strings are judged on the input.  Null text counts as empty; a row with a null id stays whole.
    Ids must tell documents apart: rows with one id do not take text from each other.
    """
    own_id, starts_col, stops_col = (free_prefix(docs.columns) + n for n in ("id", "starts", "stops"))
    added = [prefix + n for n in ("kept", "removed", "spans")]
    found = (repeated_stretches(docs, id_col, text_col, least).groupBy("id")
             .agg(F.collect_list("start").alias(starts_col), F.collect_list("stop").alias(stops_col))
             .withColumnRenamed("id", own_id))

    def with_texts(b: pa.RecordBatch, change: Callable[[bytes], bytes], kind: pa.DataType) -> pa.RecordBatch:
        texts = pa.array([None if x is None else change(x) for x in b[text_col].cast(pa.binary()).to_pylist()], pa.binary())
        return b.set_column(b.schema.get_field_index(text_col), text_col, texts.cast(kind))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts move to their stretches in a form that takes a third less room than Spark's own."""
        for b in slices(batches, text_col):
            yield with_texts(b, lambda x: zstandard.compress(x, 1), pa.binary())

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, text_col, SLICE_BYTES // 4):
            yield with_texts(b, zstandard.decompress, pa.string())

    moved = docs.mapInArrow(pack, docs.withColumn(text_col, F.col(text_col).cast("binary")).schema)
    rows = moved.join(found, F.col(id_col).cast("bigint") == F.col(own_id), "left").drop(own_id)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(unpack(batches), text_col):
            data, ends = text_bytes(b[text_col])
            kept, removed, spans = [], [], []
            for a, z, starts, stops in zip(ends[:-1].tolist(), ends[1:].tolist(), b[starts_col], b[stops_col], strict=True):
                text = data[a:z]
                if starts.is_valid:
                    starts, stops = starts.values.to_numpy(), stops.values.to_numpy()
                    _, starts, stops = merged(np.zeros(len(starts), np.int64), starts, stops)
                    edges = np.zeros(z - a + 1, np.int64)
                    np.add.at(edges, np.minimum(starts, z - a), 1)
                    np.add.at(edges, np.minimum(stops, z - a), -1)
                    left = np.cumsum(edges[:-1]) == 0
                    removed.append(len(text) - int(left.sum()))
                    text = text[whole_characters(text, left) if characters else left]
                    spans.append(len(starts))
                else:
                    removed.append(0)
                    spans.append(0)
                kept.append(text.tobytes())
            names = [c for c in b.schema.names if c not in (starts_col, stops_col)]
            yield pa.RecordBatch.from_arrays([*(b[c] for c in names), pa.array(kept, pa.binary()), pa.array(removed), pa.array(spans)],
                                             names=[*names, *added])

    schema = docs.select("*", F.lit(b"").alias(added[0]), *[F.lit(0).cast("bigint").alias(c) for c in added[1:]]).schema
    return rows.mapInArrow(remove, schema)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document when text of earlier documents is removed."""
    short_batches(spark)
    docs = spark.read.parquet(table_path(base, "documents")).select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
        F.col("_removed").alias("n_removed"), F.col("_spans").alias("n_spans"), F.sha2("_kept", 256).alias("kept_sha256"))
