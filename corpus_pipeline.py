"""From raw documents to sharded training text.

Each stage takes ``(spark, docs, root)``, where ``docs`` is what the stage before has kept and ``root`` holds the side
tables, and returns documents with their columns. The last one adds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.benchmarks import find_items
from emporium.llm.jaccard import near_duplicates
from emporium.llm.language import UNKNOWN, detect_language
from emporium.llm.mixing import plan_mix, with_copies
from emporium.llm.queries import SHARDS, SOURCE_WEIGHTS
from emporium.llm.scratch import stored
from emporium.llm.shards import first_map, record_size, slot_of, slot_totals, with_shard


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in which no language can be told: those without text or letters."""
    others = F.struct(*(c for c in docs.columns if c != "text"))
    found = detect_language(docs.select("text", others.alias("row")), docs.select("text", "lang"))
    return found.where(F.col("lang_pred") != UNKNOWN).select("text", "row.*").select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near-duplicates, and all documents without an id."""
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    rows = docs.select("doc_id", F.xxhash64("text").alias("copy"), F.struct("*").alias("row"))
    named = rows.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "copy"])
    return named.unionByName(rows.where("doc_id is null")).select("row.*")


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_items(docs, spark.read.parquet(f"{root}/benchmark.parquet")).select(F.col("doc_id").alias("leak")).distinct()
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return rows.join(leaks, F.col("doc_id").eqNullSafe(F.col("leak")), "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of the words."""
    mixed = with_copies(docs.select("doc_id", "source", F.struct("*").alias("row")), plan_mix(docs, SOURCE_WEIGHTS))
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the shard of every document."""
    totals = slot_totals(docs.select(slot_of().alias("virtual_slot"), record_size().alias("size")))
    return with_shard(docs, first_map([size for size, _ in totals], SHARDS))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_class),
    ("benchmarks", drop_leaked_benchmarks),
    ("mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``; each one's result is written to the shared folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
