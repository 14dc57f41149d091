"""Quality rules for documents: counts within a text, and lines that many documents of one host have in common.

Everything is a Spark SQL expression. Lines are normalised and hashed; a document counts once per line, and copies of a
text count as one document, so that a text is not thrown away for having been copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
_GAP = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """Words of a text; none for null."""
    body = F.btrim(text, F.lit(SPACES))
    return F.when(body != "", F.split(body, _GAP)).otherwise(F.array().cast("array<string>"))


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case and white space."""
    return F.xxhash64(F.lower(F.regexp_replace(F.btrim(line, F.lit(SPACES)), _GAP, " ")))


def text_rules(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``."""
    has_word = lambda line: F.btrim(line, F.lit(SPACES)) != ""
    docs = docs.withColumn("words", words_of(F.col("text")))
    docs = docs.withColumn("lines", F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), has_word))
    runs = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    docs = docs.withColumn("runs", F.slice(runs, F.lit(1), F.greatest(F.lit(0), F.size("words") - 2)))
    # Only texts that repeat a run need to know where.
    places = F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(F.transform("runs", lambda x, i: F.struct(x.alias("run"), i.alias("at")))))
    docs = docs.withColumn("places", places)
    twice = F.filter("places", lambda x, i: (x.run == F.get("places", i + 1).run) | ((i > 0) & (x.run == F.get("places", F.greatest(i - 1, F.lit(0))).run)))
    covered = F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x.at, x.at + 1, x.at + 2)))))
    count = lambda c: c.cast("long")
    return (docs.withColumn("n_words", count(F.size("words")))
            .withColumn("word_chars", count(F.length(F.array_join("words", ""))))
            .withColumn("n_symbols", count(F.coalesce(F.regexp_count("text", F.lit("[#*$%&|<>]")), F.lit(0))))
            .withColumn("n_dup_lines", count(F.size("lines") - F.size(F.array_distinct("lines"))))
            .withColumn("n_repeat_words", count(F.when(F.col("places").isNull(), 0).otherwise(covered)))
            .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
            .drop("words", "lines", "runs", "places"))


def common_lines(docs: DataFrame, many: int, percent: float, few: int = 3) -> DataFrame:
    """Lines of a host that stand in ``many`` different texts, or in ``few`` if these are ``percent`` % of the host's texts.

    The number decides for large hosts and the share for small ones, so a notice is found in a host of any size.
    """
    texts = docs.select(F.col("source").alias("host"), F.xxhash64("text").alias("copy"), "text")
    lines = texts.select("host", "copy", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_key))).alias("line"))
    counts = lines.distinct().groupBy("host", "line").agg(F.count("*").alias("texts")).where(F.col("texts") >= min(few, many))
    hosts = texts.groupBy("host").agg(F.approx_count_distinct("copy").alias("all_texts"))
    same = F.col("host").eqNullSafe(F.col("h"))
    return (counts.join(F.broadcast(hosts.withColumnRenamed("host", "h")), same)
            .where((F.col("texts") >= many) | (100 * F.col("texts") >= percent * F.col("all_texts")))
            .select("host", "line"))


def judge(docs: DataFrame, many: int = 20, percent: float = 10, remain: float = 0.3) -> DataFrame:
    """Verdict of the quality rules on every document of ``docs(doc_id, text, source)``.

    Returns ``doc_id``, the counts of ``text_rules``, ``n_words_left`` without the common lines of the document's host,
    and ``kept``: false if ``base_failed`` or if less than ``remain`` of the words are left. A null text has no words;
    documents without a host are a host of their own. Every row gives one row, repeated rows too; other columns are
    ignored.
    """
    docs = docs.select("doc_id", "text", "source")
    common = common_lines(docs, many, percent).select(F.struct("host", "line").alias("name"))
    found = text_rules(docs.withColumn("key", F.xxhash64("doc_id", "text", "source")))
    lines = (docs.select(F.xxhash64("doc_id", "text", "source").alias("key"), F.col("source").alias("host"), F.posexplode(F.split("text", "\n")).alias("at", "body"))
             .select("key", "at", F.struct("host", line_key(F.col("body")).alias("line")).alias("name"), F.size(words_of(F.col("body"))).alias("size")))
    lost = (lines.where("size > 0").join(common, "name", "left_semi").dropDuplicates(["key", "at"])
            .groupBy("key").agg(F.sum("size").alias("lost")))
    return (found.drop("text", "source").join(lost, "key", "left")
            .withColumn("n_words_left", F.col("n_words") - F.coalesce("lost", F.lit(0)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("n_words_left") >= remain * F.col("n_words"))).drop("key", "lost"))
