"""The operators over a folder of tables, with production settings.

Each function takes (spark, data_dir) and reads whole tables: ``documents``
(doc_id, text, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.benchmark_passages import find_benchmark_passages
from clientele.llm.fingerprints import fingerprint_groups
from clientele.llm.identifiers import BASE_KINDS, find_identifiers
from clientele.llm.line_frequency import judge_quality
from clientele.llm.near_duplicates import near_duplicates
from clientele.llm.packing import pack_documents
from clientele.llm.page_text import extract_main_text
from clientele.llm.shards import even_shards, text_order
from clientele.llm.toxicity import ToxicityModel, score_toxicity, training_rows
from clientele.llm.url_filter import judge_urls

SHARDS = 16
# Verdict, host and path.
URL_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    found = extract_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the base entities, and all spans."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_identifiers(table(spark, data_dir, "documents")).select(
        "doc_id", *(count(kind) for kind in BASE_KINDS), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        text_order(F.col("text"), F.col("doc_id")).alias("place"))
    return even_shards(rows, F.col("place"), F.col("size"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def held_out() -> Column:
    """The quarter of all documents whose labels are never learned from."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labels of those not held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    rows = training_rows(docs, table(spark, data_dir, "labels"), ~held_out())
    model = ToxicityModel.train(rows["text"].tolist(), rows["toxic"].tolist())
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and the rule that decided."""
    return judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "risk")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of every document that lie inside benchmark passages, and a digest of the items found."""
    found = find_benchmark_passages(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and which document of each stays."""
    found = near_duplicates(table(spark, data_dir, "documents"), shingle_words=2, similarity=0.8)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def fingerprint_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document, and the group of documents with close fingerprints."""
    return fingerprint_groups(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return judge_quality(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "boilerplate_words")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of sequences of at most 2,048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"))
