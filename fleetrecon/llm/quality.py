"""Document quality by histogram gradient-boosted trees over document statistics.

The trees are flattened into arrays, so that a batch of documents walks down all of them with a
few numpy lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.llm.arrays import distinct, shingles, slices, text_bytes, words
from fleetrecon.session import materialize
from fleetrecon.sources.tables import table_path

#: Labelled documents that the trees are fitted to, at most (about).
TRAIN_ROWS = 20_000
KEEP_FROM = 0.3
TREES, DEPTH, BINS, RATE, SMOOTH = 60, 4, 32, 0.2, 1.0
#: Byte classes whose share of a text is a statistic.
_CLASSES = [np.array([test(chr(b)) for b in range(128)] + [high] * 128) for test, high in (
    (str.isupper, False), (str.islower, False), (str.isdigit, False), (str.isspace, False),
    (lambda c: c == "\n", False), (lambda c: c in ".,;:!?'\"()-", False),
    (lambda c: c.isprintable() and not c.isalnum() and c not in " .,;:!?'\"()-", False),
    (lambda c: False, True))]


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text: length, byte classes, word length, repetition."""
    data, ends = text_bytes(texts)
    size = np.maximum(np.diff(ends), 1)
    columns = [np.log1p(np.diff(ends))]
    for of in _CLASSES:
        columns.append(np.diff(np.concatenate([[0], np.cumsum(of[data])])[ends]) / size)
    columns.append(columns[1] / np.maximum(columns[1] + columns[2], 1e-9))
    hashes, at = words(texts)
    count = np.maximum(np.diff(at), 1)
    columns.append(size / count)
    columns.append(np.diff(distinct(hashes, at)[1]) / count)
    runs, at = shingles(texts)
    columns.append(np.diff(distinct(runs, at)[1]) / np.maximum(np.diff(at), 1))
    return np.stack(columns, axis=1).astype(np.float64)


class Trees:
    """Boosted trees of one depth: node i has the children 2i + 1 and 2i + 2."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        rate = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
        self.start = float(np.log(rate / (1 - rate)))
        inner = 2**DEPTH - 1
        self.feature = np.zeros((TREES, inner), np.int64)
        self.cut = np.full((TREES, inner), np.inf)
        self.leaf = np.zeros((TREES, inner + 1))
        if not len(y) or y.min() == y.max():
            return
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(cuts, x.T, strict=True)], axis=1)
        score = np.full(len(y), self.start)
        for t in range(TREES):
            p = 1 / (1 + np.exp(-score))
            slope, bend = y - p, p * (1 - p)
            node = np.zeros(len(y), np.int64)
            for level in range(DEPTH):
                first, n = 2**level - 1, 2**level
                best = np.full(n, 1e-6)
                for f, edges in enumerate(cuts):
                    cell = (node - first) * BINS + binned[:, f]
                    g, h = (np.bincount(cell, w, n * BINS).reshape(n, BINS).cumsum(axis=1) for w in (slope, bend))
                    left, right = g[:, :-1], g[:, -1:] - g[:, :-1]
                    gain = (left**2 / (h[:, :-1] + SMOOTH) + right**2 / (h[:, -1:] - h[:, :-1] + SMOOTH)
                            - g[:, -1:]**2 / (h[:, -1:] + SMOOTH))[:, :len(edges)]
                    if gain.shape[1]:
                        at = gain.argmax(axis=1)
                        better = np.flatnonzero(gain[np.arange(n), at] > best)
                        best[better] = gain[better, at[better]]
                        self.feature[t, first + better], self.cut[t, first + better] = f, edges[at[better]]
                node = 2 * node + 1 + (x[np.arange(len(y)), self.feature[t, node]] > self.cut[t, node])
            g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, bend))
            self.leaf[t] = RATE * g / (h + SMOOTH)
            score += self.leaf[t, node - inner]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, x): the statistics of every whole text; null counts as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            x = statistics(b["text"])
            yield pa.RecordBatch.from_arrays([b["id"], pa.array(list(x), pa.list_(pa.float64()))], names=["id", "x"])
    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        measure, "id bigint, x array<double>")


def fit_quality(measured: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> Trees:
    """Fit trees to (id, x) and (id, label), on about ``train_rows`` labelled rows chosen by a hash of the id.

    Null labels do not count.  Without labels of both kinds the score is the share of label 1, or 0.5.
    """
    labels = labels.where("id is not null and label is not null").select("id", F.col("label").cast("double"))
    share = min(1.0, train_rows / max(labels.count(), 1))
    picked = labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = measured.join(picked, "id").orderBy("id", "label").toPandas()
    return Trees(np.stack(rows["x"]) if len(rows) else np.zeros((0, 1)), rows["label"].to_numpy(float))


def fold(id_col: str, folds: int) -> F.Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))


def training_labels(labels: DataFrame) -> DataFrame:
    """(id, label) of the labelled documents outside the held-out fold."""
    return labels.where(fold("doc_id", 5) != 0).select(
        F.col("doc_id").cast("bigint").alias("id"), F.col("quality").alias("label"))


def keep_good_documents(docs: DataFrame, trees: Trees, text_col: str = "text",
                        least: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, text_col):
            yield b.filter(pa.array(trees.score(statistics(b[text_col])) >= least))
    return docs.mapInArrow(keep, docs.schema)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out of the fit."""
    measured = materialize(document_statistics(spark.read.parquet(table_path(base, "documents"))), "statistics")
    trees = fit_quality(measured, training_labels(spark.read.parquet(table_path(base, "labels"))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = b["x"].flatten().to_numpy().reshape(b.num_rows, -1)
            yield pa.RecordBatch.from_arrays([b["id"], pa.array(trees.score(x))], names=["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id bigint, score double").select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
