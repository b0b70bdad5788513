"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction made of one random unit code word for each half of the vector, so k code
words a half give k * k directions.  Each vector is decoded to the list of all directions whose
inner product with it exceeds a bound (the cap around that direction); vectors close to each other
fall into common caps.  Vectors of one cap are compared by exact cosine in double precision.

The more vectors there are, the smaller are the caps and the fewer of them two similar vectors share.
Each code therefore turns the space in its own way, which makes its finds independent of those of
the others, and there are as many codes as a pair at the threshold needs to be found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.llm.linking import first_of_class, link_counts, link_summary
from fleetrecon.session import materialize
from fleetrecon.sources.tables import table_path

MIN_COSINE = 0.9
#: Chance that a pair at the threshold shares a cap, whatever the size of the table.
RECALL = 0.999
CAPS_PER_CODE = 4
VECTORS_PER_CAP = 256
#: Shorter vectors are filled up with zeros, so that each half has room for different directions.
LEAST_LENGTH = 4
SEED = 11


@lru_cache(maxsize=64)
def code_words(dim: int, words: int, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The code words of both halves of the space after a random turn, one a column."""
    random = np.random.default_rng((SEED, number, dim))
    turn = np.linalg.qr(random.standard_normal((dim, dim)))[0]
    halves = []
    for part in (turn[:, :dim // 2], turn[:, dim // 2:]):
        code = random.standard_normal((part.shape[1], words))
        halves.append(part @ (code / np.linalg.norm(code, axis=0)) / np.sqrt(2))
    return halves[0], halves[1]


def caps(vectors: np.ndarray, words: int, bound: float, number: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """List-decode unit vectors: (row, filter number) of every filter of a code above ``bound``."""
    scores = [vectors @ half for half in code_words(vectors.shape[1], words, number)]
    order = np.argsort(-scores[1], axis=1)
    second = np.take_along_axis(scores[1], order, axis=1)
    row, first = np.nonzero(scores[0] + second[:, :1] >= bound)
    rest = bound - scores[0][row, first]
    rows, filters = [], []
    for depth in range(words):  # one more code word of the second half at a time, best first
        left = second[row, depth] >= rest
        row, first, rest = row[left], first[left], rest[left]
        if not len(row):
            break
        rows.append(row)
        filters.append(first.astype(np.int64) * words + order[row, depth])
    return (np.concatenate(rows), np.concatenate(filters)) if rows else (np.zeros(0, np.int64),) * 2


def cap_bound(dim: int, share: float, least: float) -> tuple[float, float]:
    """Bound of the caps that hold ``share`` of the sphere, at most ``least``, and the share it gives."""
    angle = np.linspace(0, np.pi, 200_001)
    within = np.cumsum(np.sin(angle) ** (dim - 2))
    within /= within[-1]
    bound = min(float(np.cos(np.interp(share, within, angle))), least)
    return bound, float(np.interp(np.arccos(bound), angle, within))


def choose_codes(n: int, dim: int, least: float, recall: float = RECALL) -> tuple[int, float, int]:
    """(code words a half, bound, number of codes) for ``n`` vectors.

    How often a code finds a pair at the threshold is measured on random pairs.  As every code turns
    the space at random, the same holds for any pair.
    """
    if n <= VECTORS_PER_CAP:
        return 1, -2.0, 1  # one cap holds all
    bound, share = cap_bound(dim, VECTORS_PER_CAP / n, least)
    words = int(np.ceil(np.sqrt(CAPS_PER_CODE / share)))
    one, other = np.random.default_rng((SEED, dim)).standard_normal((2, 1000, dim))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other *= np.sqrt(1 - least**2) / np.linalg.norm(other, axis=1, keepdims=True)
    missed, codes = 1.0, 0
    while missed > 1 - recall:
        found = 0
        for at in range(0, len(one), 250):
            x = one[at:at + 250]
            a, b = (row * words**2 + cap for row, cap in
                    (caps(v, words, bound, codes) for v in (x, least * x + other[at:at + 250])))
            found += len(np.unique(np.intersect1d(a, b) // words**2))
        missed *= 1 - found / len(one)
        codes += 1
    return words, bound, codes


def cosine_links(one: list[bytes], two: list[bytes], least: float = MIN_COSINE) -> np.ndarray:
    sides = [np.frombuffer(b"".join(x), np.float64).reshape(len(x), -1) for x in (one, two)]
    sides = [x / np.abs(x).max(axis=1, keepdims=True) for x in sides]
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in sides)
    return a @ b.T >= least


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 least: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    n_links counts the other vectors found with a cosine of ``least`` or more; component_id is the
    smallest id reachable by links.  A vector that is null, empty or zero, or that holds a null or
    a non-finite component, links with nothing.  Vectors of different lengths do not link.  Equal
    vectors are compared once.  Rows with a null id are left out, and so is any other column.
    A pair with a cosine of ``least`` is found with a chance of ``recall``, a closer one more often.
    """
    v = F.col(vector_col).cast("array<double>")
    fine = ((F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(v, lambda x: x != 0))
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.when(fine, v).alias("v"))
    rows = rows.withColumn("same", F.when(F.col("v").isNotNull(), F.sha2(F.to_json(F.struct("v")), 256))
                           .otherwise(F.concat(F.lit("none "), F.col("id").cast("string"))))
    rows = materialize(rows, "vectors")
    classes = first_of_class(rows.select("same", "id"), "same", "id", "vector-classes")
    first = rows.where("v is not null").join(
        classes.select(F.col("first_id").alias("id"), F.col("copies").alias("weight")), "id")
    first = materialize(first.select("id", "weight", "v"), "vector-firsts")
    lengths = first.groupBy(F.size("v").alias("dim")).count().collect()
    codes = {r["dim"]: choose_codes(r["count"], max(r["dim"], LEAST_LENGTH), least, recall) for r in lengths}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                sizes = batch["v"].value_lengths().to_numpy()
                ids = batch["id"].to_numpy()
                for dim in np.unique(sizes).tolist():
                    of = np.flatnonzero(sizes == dim)
                    v = batch["v"].take(pa.array(of)).flatten().to_numpy().reshape(-1, dim)
                    v = v / np.abs(v).max(axis=1, keepdims=True)
                    v = v / np.linalg.norm(v, axis=1, keepdims=True)
                    v = np.pad(v, ((0, 0), (0, max(0, LEAST_LENGTH - dim))))
                    words, bound, numbers = codes[dim]
                    for number in range(numbers):
                        row, cap = caps(v, words, bound, number)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array((number * words**2 + cap) * 65536 + dim % 65536), pa.array(ids[of][row])],
                            names=["bucket", "id"])

    counts = link_counts(first.select("id", "v").mapInArrow(decode, "bucket bigint, id bigint"),
                         first.withColumnRenamed("v", "content"),
                         lambda v: [x.values.to_numpy().tobytes() for x in v],
                         lambda one, two: cosine_links(one, two, least))
    summary = link_summary(classes.select("first_id", "copies"), counts)
    return (rows.select("id", "same").join(classes, "same").join(summary, "first_id")
            .select(F.col("id").alias(id_col), "n_links", "component_id",
                    (F.col("id") == F.col("component_id")).alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links, class and keep mark of every row of the embeddings table."""
    return near_vectors(spark.read.parquet(table_path(base, "embeddings")))
