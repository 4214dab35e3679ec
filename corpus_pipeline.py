"""Prepares a table of documents for training, stage by stage.

``run(spark, data_dir)`` takes ``documents`` in ``data_dir`` through all
``STAGES``. Each stage's result is written as Parquet to the session's shared
folder and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.benchmark_passages import find_benchmark_passages
from clientele.llm.identifiers import mask_identifiers
from clientele.llm.near_duplicates import drop_near_duplicates
from clientele.llm.packing import pack_documents
from clientele.llm.queries import table
from clientele.llm.spans import replace_spans
from clientele.llm.toxicity import ToxicityModel, score_toxicity, training_rows
from clientele.runtime import new_run_dir


def _counted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``n_chars`` follows the text where a stage has changed it."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model trained on ``labels`` does not find toxic."""
    rows = training_rows(docs, table(spark, data_dir, "labels"), F.lit(True))
    model = ToxicityModel.train(rows["text"].tolist(), rows["toxic"].tolist())
    return score_toxicity(docs, model).where("predicted = 0").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that they share with ``benchmark``; those with no other words go."""
    found = find_benchmark_passages(docs, table(spark, data_dir, "benchmark")).where("n_hit = 0 OR n_hit < n_words")
    return _counted(found.withColumn("text", replace_spans(F.col("text"), F.col("spans"))), docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by a mark."""
    return _counted(mask_identifiers(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("benchmark_passages", cut_benchmarks),
    ("personal_data", mask_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stage's result over all ``documents``."""
    folder, docs = new_run_dir(spark, "corpus"), table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
