"""Training-corpus pipeline: from raw documents to piece ids, one written table after the other.

Low-quality documents go, one document of each group of near duplicates stays, text that an earlier
document already has is cut out, documents that hold benchmark items go, and the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.llm.arrays import short_batches
from fleetrecon.llm.benchmark_leaks import find_leaks
from fleetrecon.llm.jaccard import similar_documents
from fleetrecon.llm.pieces import encode_and_decode
from fleetrecon.llm.quality import document_statistics, fit_quality, keep_good_documents, training_labels
from fleetrecon.llm.repeats import free_prefix, remove_repeats
from fleetrecon.session import materialize
from fleetrecon.sources.tables import table_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted to the labelled ones, does not reject.

    A null text is judged as an empty one.
    """
    short_batches(spark)
    labels = training_labels(spark.read.parquet(table_path(sf_dir, "labels")))
    labelled = docs.join(labels.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    return keep_good_documents(docs, fit_quality(document_statistics(labelled), labels))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Null texts, texts without a word and rows with a null id stay; rows that repeat an id share its fate.
    """
    short_batches(spark)
    dropped = similar_documents(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without the text that an earlier one has; a character cut in half goes whole.

    Null and empty texts stay as they are, and so do rows with a null id.
    """
    short_batches(spark)
    prefix = free_prefix(docs.columns)
    text = F.when(F.col(f"{prefix}removed") > 0, F.col(f"{prefix}kept").cast("string")).otherwise(F.col("text"))
    return remove_repeats(docs, prefix=prefix, characters=True).withColumns(
        {"text": text, "n_chars": F.coalesce(F.length(text).cast("bigint"), "n_chars")}).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item; null and empty texts contain none."""
    short_batches(spark)
    leaks = find_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, with the text decoded from them; a null text becomes an empty one."""
    short_batches(spark)
    return encode_and_decode(docs)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("repeated_text", without_repeated_text),
    ("benchmark_items", without_benchmark_items),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage reads the table the last one wrote."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
