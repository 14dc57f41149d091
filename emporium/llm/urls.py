"""URL filter: an explicit list first, and a logistic regression on pieces of host and path for the rest.

The regression learns from a small table of URLs that the list decides. All steps are DataFrame operations; the model
is Spark's own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits a host, or a subdomain of it, and the beginning of a path; else null."""
    def fits(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")

    order = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in order), F.lit(None).cast("string"))


def pieces_of(host: Column, path: Column) -> Column:
    """Runs of three to five characters of host and path, each told apart by where it stands."""
    def runs(text: Column, mark: str, n: int) -> Column:
        text = F.concat(F.lit("^"), text, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text) - n + 1))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))

    return F.concat(*(runs(text, mark, n) for text, mark in ((host, "h"), (path, "p")) for n in (3, 4, 5)))


def filter_urls(pages: DataFrame, rules: dict[str, str], table_rows: int = 4000, slots: int = 1 << 14) -> DataFrame:
    """Verdict on the URL of every row of ``pages(page_id, url)`` under ``rules``, from ``host/path`` to allow or block.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null where none fits), ``verdict`` and ``block_score``. The model
    learns from at most ``table_rows`` different URLs that a rule decides, those with the smallest hashes, half of them
    for each verdict, and decides the others. If the rules decide no URL, or give all the same verdict, there is nothing
    to learn and the others are allowed. A null URL has an empty host and path. Other columns are ignored.
    """
    found = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    found = found.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    ruled = F.create_map(*(F.lit(x) for item in rules.items() for x in item))[F.col("rule")] if rules else F.lit(None).cast("string")
    found = found.withColumn("ruled", ruled).withColumn("pieces", pieces_of(F.col("host"), F.col("path")))
    hashing = HashingTF(binary=True, numFeatures=slots, inputCol="pieces", outputCol="features")
    decided = found.where("ruled is not null").select("host", "path", "ruled", "pieces").dropDuplicates(["host", "path"])
    table = reduce(DataFrame.unionByName, (decided.where(F.col("ruled") == verdict).orderBy(F.xxhash64("host", "path"), "host", "path").limit(table_rows // 2)
                                           for verdict in ("allow", "block")))
    table = hashing.transform(table.withColumn("label", (F.col("ruled") == "block").cast("double"))).select("label", "features").coalesce(1).cache()
    kinds = table.select("label").distinct().count()
    if kinds == 2:
        model = LogisticRegression(maxIter=25, regParam=0.01, probabilityCol="chances").fit(table)
        found = model.transform(hashing.transform(found)).withColumn("block_score", vector_to_array("chances")[1])
    else:
        found = found.withColumn("block_score", F.lit(0.0))
    table.unpersist()
    verdict = F.coalesce("ruled", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
    return found.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_score")
