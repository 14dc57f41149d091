"""State of every day in a range at once: each row is repeated for the days on which it holds.

The daily run carries state from one day to the next; a history that is built as a whole gets the same rows from these
functions with one job a table, not one a day. Every result has its day as ``dt``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.columns import lit_date
from . import facts as FT
from . import summaries as S


def held_on(rows: DataFrame, since: str | Column, until: str | Column, first: str, last: str) -> DataFrame:
    """Every row once for each day of [first, last] from ``since`` to ``until``; a null end is open."""
    since = F.greatest(F.col(since) if isinstance(since, str) else since, lit_date(first))
    until = F.least(F.col(until) if isinstance(until, str) else until, lit_date(last))
    return rows.where(since <= until).withColumn("dt", F.explode(F.sequence(since, until)))


def open_user_versions(history: DataFrame, first: str, last: str) -> DataFrame:
    """The version of every user that was open on each day."""
    return held_on(history, "start_date", "end_date", first, last).withColumn("end_date", lit_date(C.OPEN_END))


def open_orders(flow: DataFrame, first: str, last: str) -> DataFrame:
    """Orders not finished on each day, with their payment once it was made."""
    days = held_on(flow.drop("dt"), "order_date_id", F.date_sub("finish_date_id", 1), first, last)
    paid = F.col("payment_date_id") <= F.col("dt")
    payment = ("payment_date_id", "payment_time", "payment_amount")
    unfinished = days.withColumns({c: F.lit(None).cast(flow.schema[c].dataType) for c in ("finish_date_id", "finish_time")})
    return unfinished.withColumn("paid", paid).withColumns({c: F.when(F.col("paid"), F.col(c)) for c in payment}).select(*FT.TRADE_FLOW_COLUMNS, "dt")


def _totals(daily: DataFrame, sums: list[tuple], names: tuple[str, str], first: str, last: str) -> DataFrame:
    """Running totals of rows per user and day, on every day from the user's first on. A user has a row a day at most."""
    sofar = Window.partitionBy("user_id").orderBy("dt")
    known = daily.where(F.col("user_id").isNotNull()).select(
        "user_id", F.min("dt").over(sofar).alias(names[0]), F.col("dt").alias(names[1]), F.lead("dt").over(sofar).alias("next"),
        *(F.coalesce(F.sum(source).over(sofar), F.lit(0)).cast(kind).alias(name) for source, name, kind in sums))
    return held_on(known, names[1], F.date_sub("next", 1), first, last).drop("next")


def user_order_totals(daily: DataFrame, first: str, last: str) -> DataFrame:
    """Lifetime order totals of every user as of each day, from the one-day summary of orders per user."""
    return _totals(daily, S.ORDER_TD_SUMS, ("order_date_first", "order_date_last"), first, last).select(*S.ORDER_TD_COLUMNS, "dt")


def user_login_totals(logins: DataFrame, first: str, last: str) -> DataFrame:
    """Lifetime logins of every user as of each day."""
    daily = logins.groupBy("user_id", F.col("date_id").alias("dt")).agg(F.count(F.lit(1)).alias("logins"))
    return _totals(daily, [("logins", "login_count_td", "bigint")], ("login_date_first", "login_date_last"), first, last).select(
        *S.LOGIN_TD_COLUMNS, "dt")


def _trailing(daily: DataFrame, key: list[str], names: list[str], measures: list[tuple], first: str, last: str) -> DataFrame:
    """Sums over 7 and 30 days ending on each day. Rows are dealt out by ``key`` first, so that they are not shuffled once a day."""
    rows = daily.repartition(*key).withColumnRenamed("dt", "day")
    held = held_on(rows, "day", F.date_add("day", 29), first, last)
    return held.groupBy(*key, *names, "dt").agg(*S.window_sums(F.col("day") >= F.date_sub("dt", 6), measures))


def user_sku_order_trailing(daily: DataFrame, first: str, last: str) -> DataFrame:
    """``summaries.user_sku_order_nd`` of every day."""
    return _trailing(daily, ["user_id", "sku_id"], S.SKU_NAMES, S.USER_SKU_MEASURES, first, last)


def province_order_trailing(daily: DataFrame, first: str, last: str) -> DataFrame:
    """``summaries.province_order_nd`` of every day."""
    return _trailing(daily, ["province_id"], S.PROVINCE_NAMES, S.PROVINCE_MEASURES, first, last)
