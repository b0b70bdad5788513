"""Links and classes of similar items from candidate buckets.

Items that may be similar share a bucket.  Every bucket is compared by exact matrix products, in
blocks of bounded size, and no pair leaves its task: an item gets the number of its links and one
link to the smallest item that it reaches within the block, so that all links of the block count for
the classes.  Two items that meet in several buckets count once, in the first they share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetrecon.llm.arrays import groups
from fleetrecon.session import materialize, remove_table, write_table

BLOCK_ROWS = 1024
_PARTNERS = "id bigint, links bigint, partner bigint"


def first_of_class(df: DataFrame, key: str, id_col: str, name: str) -> DataFrame:
    """Per distinct ``key``: its smallest id (``first_id``) and its number of rows (``copies``).

    Written as a table, so that a join with it deals both sides out anew and a hot key is split.
    """
    return materialize(df.groupBy(key).agg(F.min(id_col).alias("first_id"),
                                           F.count(F.lit(1)).alias("copies")), name)


def useful_buckets(members: DataFrame) -> DataFrame:
    """(bucket, n): buckets of two or more items, and of buckets with the same items only one."""
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"),
                                          F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("same"))
    return (sizes.where("n > 1").groupBy("n", "same").agg(F.min("bucket").alias("bucket"))
            .select("bucket", "n"))


def overlaps(lists: list[np.ndarray], other: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values each list has in common with each other list; a list repeats no value."""
    both = lists + other
    found = np.zeros((len(lists), len(other)), np.float32)
    values, at, n = np.unique(np.concatenate(both), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(both)), [len(x) for x in both])[n[at] > 1]
    column = (np.cumsum(n > 1) - 1)[at][n[at] > 1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int((n > 1).sum()), columns):
        a, b = np.searchsorted(column, [low, low + columns])
        marks = np.zeros((len(both), int(column[b - 1]) - low + 1), np.float32)
        marks[row[a:b], column[a:b] - low] = 1
        found += marks[:len(lists)] @ marks[len(lists):].T
    return found


def smallest_reached(linked: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the ids of the rows and of the columns of a link matrix, the smallest id reached by links.

    An id without a link reaches itself.
    """
    lows = one.copy(), two.copy()
    waiting = linked.any(axis=1)
    while waiting.any():
        new = np.array([waiting.argmax()])
        rows, columns = np.zeros(len(one), bool), np.zeros(len(two), bool)
        while len(new):
            rows[new] = True
            found = np.flatnonzero(linked[new].any(axis=0) & ~columns)
            columns[found] = True
            new = np.flatnonzero(linked[:, found].any(axis=1) & ~rows)
        lows[0][rows] = lows[1][columns] = min(one[rows].min(), two[columns].min())
        waiting &= ~rows
    return lows


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [x.values.to_numpy() for x in column]


def link_counts(members: DataFrame, items: DataFrame, pack: Callable[[pa.Array], list[bytes]],
                similar: Callable[[list[bytes], list[bytes]], np.ndarray]) -> DataFrame:
    """(id, links, partner): number of similar items, by weight, and the smallest id reached by links.

    members: (bucket bigint, id bigint), distinct.  items: (id bigint, weight bigint, content).
    pack: makes what is compared from a column of contents.
    similar: for two lists of packed contents, a boolean matrix of which are linked.
    Items without a link have no row; an item with links may have one row for each block of a bucket.
    The partners join the same classes as all links do; an item can be its own partner.
    """
    members = materialize(members, "bucket-candidates")
    members = materialize(members.join(materialize(useful_buckets(members), "useful-buckets"), "bucket"), "bucket-members")
    own = members.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("bucket", "n"))).alias("own"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                b = whole.slice(at, 256)
                yield pa.RecordBatch.from_arrays(
                    [b["id"], b["weight"], pa.array(pack(b["content"]), pa.binary()), b["own"]],
                    names=["id", "weight", "body", "own"])

    rows = (items.join(own, "id").dropDuplicates(["id"]).select("id", "weight", "content", "own")
            .mapInArrow(packed, "id bigint, weight bigint, body binary, own array<struct<bucket:bigint,n:bigint>>")
            .select("id", "weight", "body", F.col("own.bucket").alias("buckets"), F.explode("own").alias("b"))
            .withColumn("blocks", F.ceil(F.col("b.n") / F.lit(BLOCK_ROWS)))
            .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
            .select(F.col("b.bucket").alias("bucket"), F.least("block", "other").alias("low"),
                    F.greatest("block", "other").alias("high"), "block", "id", "weight", "body",
                    F.filter("buckets", lambda x: x < F.col("b.bucket")).alias("before")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in groups(batches, ["bucket", "low", "high"]):
            ids, weight = t["id"].to_numpy(), t["weight"].to_numpy()
            block, low, high = t["block"].to_numpy(), t["low"][0].as_py(), t["high"][0].as_py()
            one = np.flatnonzero(block == low)
            two = one if low == high else np.flatnonzero(block == high)
            if not len(one) or not len(two) or len(ids) < 2:
                continue
            bodies, before = t["body"].to_pylist(), _lists(t["before"])
            linked = similar([bodies[i] for i in one], [bodies[i] for i in two])
            if low == high:
                np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            a, b = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
            linked[np.ix_(a, b)] &= overlaps([before[i] for i in one[a]], [before[i] for i in two[b]]) == 0
            if not linked.any():
                continue
            lows = smallest_reached(linked, ids[one], ids[two])
            sides = [(one, two, linked, lows[0])] + ([] if low == high else [(two, one, linked.T, lows[1])])
            for a, b, hit, partner in sides:
                some = hit.any(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[a][some]), pa.array(hit[some] @ weight[b]), pa.array(partner[some])],
                    names=["id", "links", "partner"])

    return (rows.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
            .mapInArrow(compare, _PARTNERS))


def components(links: DataFrame) -> DataFrame:
    """(id, component_id): the smallest id reachable from each id of the links (id, partner).

    Each round hands every id the smallest label beside it, then the label of its label, so long
    chains shorten by half.  Rounds are written as tables in the shared folder.
    """
    spark = links.sparkSession
    pairs = links.select("id", "partner")
    edges = materialize(pairs.union(pairs.select("partner", "id")).distinct(), "links")
    labels = edges.groupBy("id").agg(F.min("partner").alias("near")).select(
        "id", F.least("id", "near").alias("label"))
    previous, changed = None, 1
    while changed:
        if previous is None:
            labels = materialize(labels, "labels")
        near = (edges.join(labels.select(F.col("id").alias("partner"), "label"), "partner")
                .groupBy("id").agg(F.min("label").alias("near")))
        step = labels.join(near, "id").select("id", "label", F.least("label", "near").alias("step"))
        jump = labels.select(F.col("id").alias("step"), F.col("label").alias("jump"))
        seen = Observation()
        path = write_table(step.join(jump, "step").select("id", "label", F.least("step", "jump").alias("new"))
                           .observe(seen, F.count_if(F.col("new") < F.col("label")).alias("changed"))
                           .select("id", F.col("new").alias("label")), "labels")
        changed = seen.get["changed"]
        if previous:
            remove_table(spark, previous)
        previous, labels = path, spark.read.parquet(path)
    return labels.select("id", F.col("label").alias("component_id"))


def link_summary(all_ids: DataFrame, counts: DataFrame) -> DataFrame:
    """(first_id, n_links, component_id) for every class of ``all_ids`` (first_id, copies).

    counts: what ``link_counts`` gives for the classes.  Copies in one class are linked with each other.
    """
    counts = materialize(counts, "link-counts")
    total = counts.groupBy("id").agg(F.sum("links").alias("links"))
    found = total.join(components(counts), "id").withColumnRenamed("id", "first_id")
    return all_ids.join(found, "first_id", "left").select(
        "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "first_id").alias("component_id"))
