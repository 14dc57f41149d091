"""Reports of many days at once, each day with the rows that ``reports`` gives for it.

A report on the last 30 days that is computed day by day reads every row up to thirty times. Here a row is read once: sums
are taken per day before they are added up, and a visitor or buyer counts from the day they enter a report's window until the
day they leave it. Every result has its report day as ``dt``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.columns import lit_date
from . import reports as R
from .snapshots import held_on
from .summaries import CATEGORY_PATH


def _per_horizon(rows: DataFrame, horizons: Sequence[int]) -> DataFrame:
    return rows.withColumn("recent_days", F.explode(F.array(*[F.lit(h) for h in horizons])))


def _read_by(daily: DataFrame, first: str, last: str) -> DataFrame:
    """Daily rows that a report of [first, last] takes in, their own day as ``day``."""
    return daily.where(F.col("dt").between(F.date_sub(lit_date(first), max(C.HORIZONS) - 1), lit_date(last))).withColumnRenamed("dt", "day")


def _present(rows: DataFrame, group: list[str], member: str, first: str, last: str, horizons: Sequence[int]) -> DataFrame:
    """Per report day, horizon and group: members with at least one, ``once``, and at least two, ``repeat``, of what ``n`` counts."""
    daily = rows.groupBy(*group, member, "day").agg(F.sum("n").alias("n")).repartition(*group, member)
    moves = _per_horizon(daily, horizons).select(*group, member, "recent_days", F.inline(F.array(
        F.struct(F.col("day").alias("since"), F.col("n").alias("change")),
        F.struct(F.date_add("day", F.col("recent_days")).alias("since"), (-F.col("n")).alias("change")))))
    moves = moves.groupBy(*group, member, "recent_days", "since").agg(F.sum("change").alias("change"))
    now = F.sum("change").over(Window.partitionBy(*group, member, "recent_days").orderBy("since"))
    reached = {"once": 1, "repeat": 2}
    steps = moves.withColumn("now", now).groupBy(*group, "recent_days", "since").agg(
        *[F.sum((F.col("now") >= least).cast("int") - (F.col("now") - F.col("change") >= least).cast("int")).alias(name)
          for name, least in reached.items()])
    sofar = Window.partitionBy(*group, "recent_days").orderBy("since")
    counts = steps.select(*group, "recent_days", "since", F.lead("since").over(sofar).alias("next"),
                          *[F.sum(name).over(sofar).alias(name) for name in reached])
    return held_on(counts, "since", F.date_sub("next", 1), first, last).drop("since", "next")


def _joined(sums: DataFrame, members: DataFrame, group: list[str]) -> DataFrame:
    """Both counts of each report day, horizon and group that ``sums`` names."""
    measures = [c for c in sums.columns if c not in ("dt", "recent_days", *group)]
    both = sums.withColumn("named", F.lit(1)).unionByName(members, allowMissingColumns=True)
    return both.groupBy("dt", "recent_days", *group).agg(
        F.count("named").alias("named"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*measures, "once")]).where("named > 0")


def traffic_stats_by_channel(sessions: DataFrame, first: str, last: str) -> DataFrame:
    rows = _read_by(sessions, first, last)
    daily = rows.groupBy("channel", "day").agg(*R.session_sums())
    sums = held_on(_per_horizon(daily, C.HORIZONS), "day", F.date_add("day", F.col("recent_days") - 1), first, last).drop("day")
    devices = _present(rows.where("mid_id is not null").withColumn("n", F.lit(1)), ["channel"], "mid_id", first, last, C.HORIZONS)
    return _joined(sums, devices, ["channel"]).withColumnRenamed("once", "uv_count").select("dt", *R.session_rates())


def _order_stats(orders: DataFrame, keys: list[str], first: str, last: str) -> DataFrame:
    """Groups that sold within 30 days have a row for 7 days too, if with zeros."""
    rows = _read_by(orders, first, last).withColumn("n", F.col("order_count_1d"))
    daily = rows.groupBy(*keys, "day").agg(F.sum("n").alias("n"))
    held = _per_horizon(held_on(daily, "day", F.date_add("day", max(C.HORIZONS) - 1), first, last), C.HORIZONS)
    inside = F.datediff("dt", "day") < F.col("recent_days")
    sums = held.where(inside | (F.col("recent_days") > 1)).select("dt", "recent_days", *keys, F.when(inside, F.col("n")).otherwise(0).alias("order_count"))
    buyers = _present(rows.where("user_id is not null"), keys, "user_id", first, last, C.HORIZONS)
    return _joined(sums, buyers, keys).select("dt", "recent_days", *keys, "order_count", F.col("once").alias("order_user_count"))


def order_stats_by_tm(orders: DataFrame, first: str, last: str) -> DataFrame:
    return _order_stats(orders, ["tm_id", "tm_name"], first, last)


def order_stats_by_cate(orders: DataFrame, first: str, last: str) -> DataFrame:
    return _order_stats(orders, CATEGORY_PATH, first, last)


def repeat_purchase_by_tm(orders: DataFrame, first: str, last: str) -> DataFrame:
    rows = _read_by(orders, first, last).withColumn("n", F.col("order_count_1d"))
    buyers = _present(rows, ["tm_id", "tm_name"], "user_id", first, last, [30])
    return buyers.where("once > 0").select("dt", "recent_days", "tm_id", "tm_name", R.ratio_half_up(F.col("repeat"), F.col("once")).alias("order_repeat_rate"))
