"""Ranked search of short items in a corpus, by scanning the texts for the items' terms.

There is no index of the documents.  All terms of the items, each guarded by a space on
either side, form one Aho-Corasick automaton that every task holds; a single pass over a
text gives the frequency of each.  The first scan counts documents, terms and the
documents that hold each term, the second scores every document and keeps the best of
each item.  Scores are BM25-like and made of whole numbers, so every run and every
partitioning gives the same.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetrecon.llm.arrays import slices
from fleetrecon.llm.plain_terms import spaced_terms
from fleetrecon.session import materialize
from fleetrecon.sources.tables import table_path

#: Terms of items that are sent to every task at once; more items go in further passes over the texts.
BLOCK_TERMS = 500_000
#: Bytes of text that the automaton reads at a time, to the end of a term.
PIECE_BYTES = 1 << 22
#: Scores of a slice of texts held at once: texts times items.
_CELLS = 1 << 21


class TermScanner:
    """The automaton of a bounded block of items, and which items hold each term."""

    def __init__(self, items: list[list[bytes]]):
        self.n_items = len(items)
        self.terms = sorted({t for terms in items for t in terms})
        number = {t: i for i, t in enumerate(self.terms)}
        pairs = np.array(sorted({(number[t], i) for i, terms in enumerate(items) for t in terms}), np.int64).reshape(-1, 2)
        self.items = pairs[:, 1]
        self.starts = np.searchsorted(pairs[:, 0], np.arange(len(self.terms) + 1))
        self.automaton = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"automaton": None}  # each worker builds its own, once

    def count(self, text: str | None) -> tuple[int, dict[int, int]]:
        """The number of terms in a text, and how often each of the items' terms occurs."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for i, term in enumerate(self.terms):
                self.automaton.add_word(f" {term.decode('latin-1')} ", i)
            self.automaton.make_automaton()
        plain, found, at = spaced_terms(text), Counter(), 0
        while at < len(plain) - 1:
            to = plain.find(b" ", min(at + PIECE_BYTES, len(plain) - 1))
            found.update(map(itemgetter(1), self.automaton.iter(plain[at:to + 1].decode("latin-1"))))
            at = to  # this space also stands before the next term
        return plain.count(b" ") - 1, found


def term_weight(n_docs: int, holding: int) -> int:
    """How much a term tells that ``holding`` of ``n_docs`` documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))


def best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores of each item; of equal ones those of the lowest ids."""
    order = np.lexsort((doc, -score, item))
    first = np.searchsorted(item[order], item[order], "left")
    return order[np.arange(len(order)) - first < top]


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_id: str = "item_id", item_text: str = "text", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item id, rank, id, score): the ``top`` best documents of each item, fewer if fewer hold a term of it.

    Terms are runs of digits, letters and characters outside ASCII; only A-Z are lower-cased.
    Equal scores follow the id.  Null and empty texts hold no term and are not counted; items
    without a term find nothing; items that share an id are one item with the terms of both.
    Rows with a null id are left out on either side, but such documents count in the statistics.
    Repeated documents are ranked each.  Further columns are ignored.
    """
    spark = docs.sparkSession
    schema = f"`{item_id}` bigint, rank int, `{id_col}` bigint, score bigint"

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            terms = [sorted(set(spaced_terms(t.as_py()).split())) for t in b["text"]]
            yield pa.RecordBatch.from_arrays(
                [b["id"].take(pa.array(np.repeat(np.arange(len(terms)), [len(t) for t in terms]))),
                 pa.array([t for ts in terms for t in ts], pa.binary())], names=["id", "term"])

    wanted = materialize(
        items.where(F.col(item_id).isNotNull()).select(F.col(item_id).cast("bigint").alias("id"), F.col(item_text).alias("text"))
        .mapInArrow(split, "id bigint, term binary").distinct(), "search-terms")
    blocks = math.ceil(wanted.count() / block_terms)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    found = spark.createDataFrame([], schema)
    for k in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).toPandas()
        if rows.empty:
            continue
        by_item = rows.groupby("id")["term"].apply(lambda terms: [bytes(t) for t in terms])
        found = found.union(_search_block(texts, by_item.index.to_numpy(np.int64), by_item.tolist(), top)
                            .select("item", "rank", "id", "score").toDF(*found.columns))
    return found


def _search_block(texts: DataFrame, ids: np.ndarray, terms: list[list[bytes]], top: int) -> DataFrame:
    """The best documents of a block of items."""
    spark = texts.sparkSession
    scanner = spark.sparkContext.broadcast(TermScanner(terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents that hold each term, by its number; -1 counts all documents with a term, -2 all their terms."""
        holding = Counter()
        for b in slices(batches):
            for text in b["text"]:
                n, found = scanner.value.count(text.as_py())
                holding.update(found.keys())
                holding.update({-1: n > 0, -2: n})
        yield pa.RecordBatch.from_arrays([pa.array(list(holding), pa.int64()), pa.array(list(holding.values()), pa.int64())],
                                         names=["term", "n"])

    totals = {r.term: r.n for r in texts.mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(
        F.sum("n").alias("n")).collect()}  # a row for each term of the block
    n_docs, all_terms = totals.get(-1, 0), totals.get(-2, 0)
    weights = np.array([term_weight(n_docs, totals.get(i, 0)) for i in range(len({t for ts in terms for t in ts}))], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = scanner.value
        kept = [np.zeros(0, np.int64)] * 3  # item, document, score
        least = np.ones(scan.n_items, np.int64)  # a score below this is not among the best
        rows = max(1, _CELLS // scan.n_items)
        for big in slices(batches):
            for a in range(0, big.num_rows, rows):
                b = big.slice(a, rows)
                own, term, tf, m = [], [], [], []
                for i, text in enumerate(b["text"]):
                    n, found = scan.count(text.as_py())
                    own += [i] * len(found)
                    term += found.keys()
                    tf += found.values()
                    m.append(10 + 90 * n * n_docs // max(all_terms, 1))
                own, term, tf = (np.array(x, np.int64) for x in (own, term, tf))
                gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * np.array(m, np.int64)[own]))
                low, width = scan.starts[term], np.diff(scan.starts)[term]
                item = scan.items[np.repeat(low - np.cumsum(width) + width, width) + np.arange(width.sum())]
                table = np.zeros(b.num_rows * scan.n_items, np.int64)
                np.add.at(table, np.repeat(own, width) * scan.n_items + item, np.repeat(gain, width))
                table = table.reshape(b.num_rows, scan.n_items)
                valid = np.asarray(b["id"].is_valid())
                row, item = np.nonzero((table >= least) & valid[:, None])
                doc = b["id"].fill_null(0).to_numpy()[row]
                kept = [np.concatenate(x) for x in zip(kept, (item, doc, table[row, item]), strict=True)]
                places = best(*kept, top)
                kept = [x[places] for x in kept]
                full = np.flatnonzero(np.bincount(kept[0], minlength=scan.n_items) == top)
                lowest = np.full(scan.n_items, np.iinfo(np.int64).max)
                np.minimum.at(lowest, kept[0], kept[2])
                least[full] = lowest[full]
        yield pa.RecordBatch.from_arrays([pa.array(ids[kept[0]]), pa.array(kept[1]), pa.array(kept[2])],
                                         names=["item", "id", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return (texts.mapInArrow(score, "item bigint, id bigint, score bigint")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten best documents of every benchmark item."""
    return rank_documents(spark.read.parquet(table_path(base, "documents")),
                          spark.read.parquet(table_path(base, "benchmark")))
