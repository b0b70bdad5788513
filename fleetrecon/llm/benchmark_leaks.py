"""Benchmark items inside documents, by size-partitioned MinHash containment.

Items fall into classes of similar size.  A class has one sketch size: so many of an item's
smallest shingle hashes that a document holding the asked share of the item must hold at least one
of them.  The sketch therefore loses no item, however long the document.  Documents that hold a
sketched shingle are verified by the exact share of the item's shingles that they contain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.llm.arrays import distinct, mix, shingles, slices
from fleetrecon.session import materialize
from fleetrecon.sources.tables import table_path

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Shingles of benchmark items that are sent to every task at once; more items go in further passes.
BLOCK_SHINGLES = 2_000_000


def sketch_size(shingle_count: int, least: float) -> int:
    """Hashes kept for an item: one more than the largest item of its size class may miss."""
    largest = 2 ** math.ceil(math.log2(max(shingle_count, 1)))
    return min(shingle_count, math.floor((1 - least) * largest + 1e-9) + 1)


class ItemIndex:
    """The sketches of a bounded block of items, and their full shingle sets."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], least: float):
        self.ids, self.sets, self.least = ids, sets, least
        kept = [x[np.argsort(mix(x))[:sketch_size(len(x), least)]] for x in sets]
        keys, items = np.concatenate(kept), np.repeat(np.arange(len(ids)), [len(x) for x in kept])
        order = np.argsort(keys, kind="stable")
        self.keys, self.items = keys[order], items[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.keys >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, float]]:
        """(text number, item id, share of the item's shingles) for each item found."""
        at = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        low, high = (np.searchsorted(self.keys, hashes[at], side) for side in ("left", "right"))
        at, low, high = at[high > low], low[high > low], high[high > low]
        text = np.repeat(np.searchsorted(ends, at, "right") - 1, high - low)
        item = self.items[np.concatenate([np.arange(a, b) for a, b in zip(low, high, strict=True)] or [low])]
        found, last, own = [], -1, hashes[:0]
        for t, i in sorted(set(zip(text.tolist(), item.tolist(), strict=True))):
            if t != last:
                last, own = t, np.unique(hashes[ends[t]:ends[t + 1]])
            share = np.isin(self.sets[i], own, assume_unique=True).mean()
            if share >= self.least - 1e-9:
                found.append((t, self.ids[i], float(share)))
        return found


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id: str = "item_id", item_text: str = "text", least: float = MIN_CONTAINMENT,
               width: int = SHINGLE_WORDS, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """(id, item id, containment): every document that holds ``least`` or more of an item's shingles.

    Words are lower-cased runs of letters and digits.  Items and texts that are null or have no
    word match nothing; an item shorter than a shingle matches only a text of the same words.
    Repeated rows give one result row; rows with a null id on either side are left out.
    """
    spark = docs.sparkSession

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            hashes, ends = distinct(*shingles(b["text"], width))
            yield pa.RecordBatch.from_arrays(
                [b["id"], pa.array(np.diff(ends)), pa.array([hashes[x:y].tobytes() for x, y in
                                                             zip(ends[:-1], ends[1:], strict=True)], pa.binary())],
                names=["id", "n", "body"])

    wanted = materialize(
        items.where(F.col(item_id).isNotNull())
        .select(F.col(item_id).cast("bigint").alias("id"), F.col(item_text).alias("text"))
        .mapInArrow(sets, "id bigint, n bigint, body binary").where("n > 0").distinct(), "benchmark-items")
    total = wanted.agg(F.sum("n")).first()[0] or 0
    blocks = math.ceil(total / block_shingles)
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    schema = "id bigint, item bigint, containment double"
    found = spark.createDataFrame([], schema)
    for k in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).toArrow()
        if not rows.num_rows:
            continue
        index = spark.sparkContext.broadcast(ItemIndex(
            rows["id"].to_pylist(), [np.frombuffer(x, np.uint64) for x in rows["body"].to_pylist()], least))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for b in slices(batches):
                hits = index.value.find(*shingles(b["text"], width))
                text, item, share = zip(*hits, strict=True) if hits else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [b["id"].take(pa.array(text, pa.int64())), pa.array(item, pa.int64()),
                     pa.array(share, pa.float64())], names=["id", "item", "containment"])

        found = found.union(texts.mapInArrow(search, schema))
    return (found.groupBy("id", "item").agg(F.max("containment").alias("containment"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_id), "containment"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share it contains."""
    return find_leaks(spark.read.parquet(table_path(base, "documents")),
                      spark.read.parquet(table_path(base, "benchmark")))
