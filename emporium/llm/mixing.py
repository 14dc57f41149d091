"""Mix sources to target weights: whole copies first, the rest by Pareto order sampling.

A source whose target is 2.4 times its size gives every document twice and draws the rest. Documents of the draw are
ranked by random odds over the odds of their inclusion, and the first of them are taken until the source's words are
used up. The cut is found from sums per range of ranks, refined a few times, so no source is ever sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from emporium.llm.scratch import stored

_BITS, _ROUNDS = 12, 4
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: list[float], most: float = 3.0) -> DataFrame:
    """Target of each source of ``sizes(source, source_size)``: its weight's share of all, ``most`` times its size at most.

    Weights repeat over the sources in code point order, null last. What a source cannot take goes to the others by
    weight. The sources that reach their limit are the first in order of size over weight, which gives all targets from
    running sums over the sources.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    full = ranked.withColumn("level", level).withColumn("free", F.col("level") * F.col("weight") <= F.col("limit"))
    shared = F.max(F.when(F.col("free"), F.col("level"))).over(Window.partitionBy())  # that of the first free source
    return (full.withColumn("shared", shared)
            .select("source", "source_size", F.least("limit", F.coalesce(F.col("shared") * F.col("weight"), "limit")).alias("target")))


def plan_mix(docs: DataFrame, weights: list[float], most: float = 3.0, seed: int = 7) -> DataFrame:
    """One row per source of ``docs(doc_id, text, source)``: ``source_size``, ``target``, ``whole`` copies and ``cut``."""
    sized = docs.select("doc_id", "source", word_count().alias("size"))
    sized = stored(sized.select("source", "size", _draw(seed).alias("draw")))
    sources = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = stored(sources.withColumn("whole", F.floor(ratio + 1e-9).cast("int"))
                     .withColumn("chance", F.greatest(F.lit(0.0), ratio - F.col("whole"))))
    same = F.col("source").eqNullSafe(F.col("named"))
    rest = sources.select(F.col("source").alias("named"), "chance", F.lit(0).cast("long").alias("prefix"),
                          (F.col("target") - F.col("whole") * F.col("source_size")).alias("left"))
    for i in range(_ROUNDS):
        step = 1 << _BITS * (_ROUNDS - 1 - i)
        rank = _rank(F.col("draw"), F.col("chance"))
        sums = (sized.join(F.broadcast(rest), same).withColumn("digit", F.floor(rank / step).cast("long"))
                .where(F.floor(F.col("digit") / (1 << _BITS)) == F.col("prefix"))
                .groupBy("named", "chance", "left", "digit").agg(F.sum("size").alias("size")))
        upto = F.sum("size").over(Window.partitionBy("named").orderBy("digit"))
        sums = sums.withColumn("upto", upto)
        over = sums.where("upto > left").groupBy("named").agg(F.min(F.struct("digit", "upto", "size")).alias("x"))
        rest = stored(rest.withColumnRenamed("named", "n").join(over, F.col("n").eqNullSafe(F.col("named")), "left").select(
            F.col("n").alias("named"), "chance", F.coalesce("x.digit", F.lit(1 << _BITS * (i + 1))).alias("prefix"),
            F.coalesce(F.col("left") - F.col("x.upto") + F.col("x.size"), F.lit(0.0)).alias("left"), F.col("x.size").alias("last")))
        last = rest
        rest = rest.drop("last")
    cut = last.select("named", F.when(F.col("last") - F.col("left") < F.col("left"), F.col("prefix") + 1).otherwise(F.col("prefix")).alias("cut"))
    return stored(sources.join(cut, same).drop("named"))


def _draw(seed: int) -> Column:
    """A number between 0 and 1 that depends on the document's id and the seed alone."""
    return (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def _rank(draw: Column, chance: Column) -> Column:
    """Pareto rank: random odds over inclusion odds, q, as an integer that grows with q / (1 + q)."""
    chance = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), chance))
    odds = draw / (1 - draw) / (chance / (1 - chance))
    return F.least(F.floor(odds / (1 + odds) * float(1 << _BITS * _ROUNDS)), F.lit((1 << _BITS * _ROUNDS) - 1)).cast("long")


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 7) -> DataFrame:
    """``docs`` with ``copies``, how often the mix takes each, and the ``source_size`` and ``target`` of its source.

    Depends on the document's id, the plan and the seed only. Documents without an id, and rows that repeat one, share
    their draw. The plan has a row per source and is joined without moving the texts.
    """
    drawn = _rank(F.col("draw"), F.col("chance")) < F.col("cut")
    rows = docs.drop("copies", "source_size", "target").select(F.struct("*").alias("row"), _draw(seed).alias("draw"), F.col("source").alias("own"))
    return (rows.join(plan, F.col("own").eqNullSafe(F.col("source")), "left")
            .select("row.*", "source_size", "target", (F.col("whole") + drawn.cast("int")).alias("copies")))
