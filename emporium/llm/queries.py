"""Corpus jobs over a folder of tables: each takes ``(spark, root)`` and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.benchmarks import find_items
from emporium.llm.html import extract_text
from emporium.llm.jaccard import near_duplicates
from emporium.llm.language import detect_language
from emporium.llm.mixing import plan_mix, with_copies, word_count
from emporium.llm.quality import score_quality
from emporium.llm.rules import judge
from emporium.llm.shards import place
from emporium.llm.substrings import repeat_digest
from emporium.llm.tokens import count_tokens
from emporium.llm.urls import filter_urls

#: Weights of the sources in code point order, repeated as often as needed.
SOURCE_WEIGHTS = [1.0, 2.0, 3.0]
#: Sites that are known to be wanted or not.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
SHARDS = 24


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int, held_out: int) -> Column:
    """Whether a document is kept from training, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang").withColumn("held_out", _fold(4, 2))
    found = detect_language(docs.select("doc_id", "held_out", "text"), docs.where("not held_out").select("text", "lang"))
    return found.drop("text")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near-duplicates."""
    return near_duplicates(_table(spark, root, "documents"))


def leaked_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return find_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document; its source is its host."""
    return judge(_table(spark, root, "documents"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL of every page is wanted."""
    return filter_urls(_table(spark, root, "pages"), URL_RULES)


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(_table(spark, root, "pages"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "source")
    mixed = with_copies(docs, plan_mix(docs, SOURCE_WEIGHTS)).withColumn("size", word_count())
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the number of its words that repeat earlier text, and a digest of the rest."""
    return repeat_digest(_table(spark, root, "documents"))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    labels = _table(spark, root, "labels").select("doc_id", "quality").where(~_fold(3, 1))
    return score_quality(docs, labels).withColumn("held_out", _fold(3, 1)).select("doc_id", "held_out", "score", "predicted")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard of every document, and its place there; shards have near-equal sizes."""
    return (place(_table(spark, root, "documents"), SHARDS).withColumn("law", F.lit("bytes"))
            .withColumn("grown_shard", F.lit(None).cast("int")))


def document_tokens(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Tokens of every document by a SentencePiece model, by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return count_tokens(_table(spark, root, "documents"), file.read())
