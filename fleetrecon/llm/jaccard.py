"""Jaccard join of documents on word shingles by chosen paths.

Every document is the set of its word shingles.  It picks a few of them at random, in a way that
similar sets pick the same ones, and joins the bucket of each; all runs of the method happen at
once, as each picked shingle belongs to one run.  Buckets that are too large are split again on
shingles picked anew below that path, which parts documents that share only a passage.  Buckets
that are small enough, or that stay together after the last split, are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.llm.arrays import distinct, mix, shingles, slices
from fleetrecon.llm.linking import first_of_class, link_counts, link_summary, overlaps
from fleetrecon.session import materialize
from fleetrecon.sources.tables import table_path

SHINGLE_WORDS = 5
MIN_JACCARD = 0.8
#: Runs of the path choice.  A pair at the threshold shares a bucket with 1 - exp(-RUNS).
RUNS = 12
#: Shingles by which a document is represented when buckets are split, on average.
SAMPLE = 24
SPLIT_ABOVE = 512
SPLITS = 3
_SIGNATURE = "id bigint, version bigint, same string, sample array<bigint>, first int"


def _signatures(width: int, least: float, runs: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, ends = distinct(*shingles(batch["text"], width))
            size = np.diff(ends)
            spread = mix(hashes ^ np.uint64(0xA5A5A5A5))
            order = spread >> np.uint64(1)  # the rank of a shingle, the same in all documents
            share = order / 2.0**63 * np.repeat(size, size)
            picked = share < SAMPLE
            same, samples, first = [], [], []
            for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
                key = f"{int(hashes[a:b].sum()):x} {int(spread[a:b].sum()):x} {b - a}"
                same.append(key if b > a else f"none {batch['id'][i]}")
                ranks = np.sort(order[a:b][picked[a:b]]).astype(np.int64)
                samples.append(ranks)
                first.append(int(np.searchsorted(ranks, runs / least / max(b - a, 1) * 2.0**63)))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["version"], pa.array(same), pa.array(samples, pa.list_(pa.int64())),
                 pa.array(first, pa.int32())], names=["id", "version", "same", "sample", "first"])
    return sign


def chosen_buckets(signatures: DataFrame, least: float = MIN_JACCARD) -> DataFrame:
    """(bucket, id): the buckets at the ends of the paths that each document chooses."""
    paths = signatures.select(F.explode(F.slice("sample", F.lit(1), F.col("first"))).alias("bucket"), "id")
    done = None
    for level in range(SPLITS + 1):
        paths = materialize(paths, "paths")
        # a table, so that the joins with it deal both sides out anew and large buckets are split
        sizes = materialize(paths.groupBy("bucket").count().where("count > 1"), "bucket-sizes")
        small = paths.join(sizes if level == SPLITS else sizes.where(F.col("count") <= SPLIT_ABOVE), "bucket")
        done = small.select("bucket", "id") if done is None else done.union(small.select("bucket", "id"))
        if level < SPLITS:
            def picked(token):
                return F.pmod(F.xxhash64("bucket", token), F.lit(1 << 40)) * F.size("sample") * least < 1 << 40
            paths = (paths.join(sizes.where(F.col("count") > SPLIT_ABOVE), "bucket")
                     .join(signatures.select("id", "sample"), "id")
                     .select("bucket", "id", F.explode(F.filter("sample", picked)).alias("token"))
                     .select(F.xxhash64("token", "bucket").alias("bucket"), "id"))
    return done


def packed_set(hashes: np.ndarray) -> bytes:
    """The upper 48 bits of each hash, which tell the shingles of two documents apart."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked_set(body: bytes) -> np.ndarray:
    out = np.zeros((len(body) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(body, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


def jaccard_links(one: list[bytes], two: list[bytes], least: float = MIN_JACCARD) -> np.ndarray:
    a, b = ([unpacked_set(x) for x in side] for side in (one, two))
    common = overlaps(a, b).astype(np.float64)
    total = np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b])[None, :] - common
    return common >= least * total - 1e-9


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      least: float = MIN_JACCARD, width: int = SHINGLE_WORDS, runs: int = RUNS) -> DataFrame:
    """(id, n_links, class_id) for every distinct id of ``docs``.

    n_links counts the other documents found whose shingle sets have a Jaccard similarity of
    ``least`` or more; class_id is the smallest id reachable by links, the id itself included.
    Words are lower-cased runs of letters and digits.  A text of one to four words is one shingle;
    a null text or one without a word links with nothing.  Of rows that repeat an id only one
    counts (the text with the smallest hash).  Null ids are left out, and so is any other column.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"),
        F.xxhash64(text_col).alias("version"))
    signed = rows.mapInArrow(_signatures(width, least, runs), _SIGNATURE)
    signed = materialize(signed.groupBy("id").agg(F.min_by(F.struct("version", "same", "sample", "first"), "version")
                                                  .alias("s")).select("id", "s.*"), "signatures")
    classes = first_of_class(signed, "same", "id", "text-classes")
    firsts = classes.where(~F.col("same").startswith("none")).select(
        F.col("first_id").alias("id"), F.col("copies").alias("weight"))
    own = materialize(signed.join(firsts, "id").select("id", "version", "weight", "sample", "first"), "class-firsts")

    def pack(texts: pa.Array) -> list[bytes]:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        parts = (distinct(*shingles(part["text"], width)) for part in slices(iter([batch])))
        return [packed_set(h[a:b]) for h, ends in parts for a, b in zip(ends[:-1], ends[1:], strict=True)]

    counts = link_counts(chosen_buckets(own, least).distinct(),
                         rows.join(own.select("id", "version", "weight"), ["id", "version"])
                         .select("id", "weight", F.col("text").alias("content")),
                         pack, lambda one, two: jaccard_links(one, two, least))
    summary = link_summary(classes.select("first_id", "copies"), counts)
    return (signed.select("id", "same").join(classes, "same").join(summary, "first_id")
            .select(F.col("id").alias(id_col), "n_links", F.col("component_id").alias("class_id")))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Class and number of links of every document."""
    return similar_documents(spark.read.parquet(table_path(base, "documents")))
