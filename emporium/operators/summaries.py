"""Daily, trailing and to-date summaries.

One-day summaries take a day range and keep the day as ``dt``: the daily job
passes one day, the trailing summaries pass thirty and aggregate again, so the
catalog names of each day stay those of that day. Facts are aggregated before
any dimension join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.columns import lit_date, money_sum
from ..sources.schemas import MONEY
from .dimensions import one_per_key

SKU_NAMES = ["sku_name", "category1_id", "category1_name", "category2_id", "category2_name", "category3_id",
             "category3_name", "tm_id", "tm_name"]
CATEGORY_PATH = ["category1_id", "category1_name", "category2_id", "category2_name", "category3_id",
                 "category3_name"]
PROVINCE_NAMES = ["province_name", "area_code", "iso_code", "iso_3166_2"]
ORDER_AMOUNTS = [("split_original_amount", "order_original_amount"),
                 ("split_activity_amount", "activity_reduce_amount"),
                 ("split_coupon_amount", "coupon_reduce_amount"),
                 ("split_total_amount", "order_total_amount")]


def _in_days(df: DataFrame, start: str, end: str, column: str = "date_id") -> DataFrame:
    return df.where(F.col(column).between(lit_date(start), lit_date(end))).withColumn("dt", F.col(column))


def _amount_sums(suffix: str):
    return [money_sum(src).alias(f"{name}{suffix}") for src, name in ORDER_AMOUNTS]


def user_sku_order_1d(lines: DataFrame, dim_sku: DataFrame, start: str, end: str | None = None) -> DataFrame:
    """Per day, user and SKU: order lines, units and four amounts, with the day's SKU names."""
    end = end or start
    agg = (_in_days(lines, start, end).groupBy("dt", "user_id", "sku_id")
           .agg(F.count(F.lit(1)).alias("order_count_1d"), F.sum("sku_num").alias("order_num_1d"),
                *_amount_sums("_1d")))
    names = one_per_key(dim_sku.select(F.col("id").alias("sku_id"), *SKU_NAMES, "dt"), "sku_id")
    out = agg.join(names, ["sku_id", "dt"], "left")
    return out.select("user_id", "sku_id", *SKU_NAMES, "order_count_1d", "order_num_1d",
                      "order_original_amount_1d", "activity_reduce_amount_1d", "coupon_reduce_amount_1d",
                      "order_total_amount_1d", "dt")


def user_order_1d(lines: DataFrame, start: str, end: str | None = None) -> DataFrame:
    """Per day and user: distinct orders, units and four amounts."""
    end = end or start
    return (_in_days(lines, start, end).groupBy("user_id", "dt")
            .agg(F.count_distinct("order_id").alias("order_count_1d"), F.sum("sku_num").alias("order_num_1d"),
                 *_amount_sums("_1d"))
            .select("user_id", "order_count_1d", "order_num_1d", "order_original_amount_1d",
                    "activity_reduce_amount_1d", "coupon_reduce_amount_1d", "order_total_amount_1d", "dt"))


def user_cart_add_1d(cart_adds: DataFrame, start: str, end: str | None = None) -> DataFrame:
    """Per day and user: cart additions and units added."""
    end = end or start
    return (_in_days(cart_adds, start, end).groupBy("user_id", "dt")
            .agg(F.count(F.lit(1)).alias("cart_add_count_1d"), F.sum("sku_num").alias("cart_add_num_1d"))
            .select("user_id", "cart_add_count_1d", "cart_add_num_1d", "dt"))


def user_payment_1d(payments: DataFrame, start: str, end: str | None = None) -> DataFrame:
    """Per day and user: distinct paid orders, units paid and amount paid."""
    end = end or start
    return (_in_days(payments, start, end).groupBy("user_id", "dt")
            .agg(F.count_distinct("order_id").alias("payment_count_1d"), F.sum("sku_num").alias("payment_num_1d"),
                 money_sum("split_payment_amount").alias("payment_amount_1d"))
            .select("user_id", "payment_count_1d", "payment_num_1d", "payment_amount_1d", "dt"))


def province_order_1d(lines: DataFrame, dim_province: DataFrame, start: str, end: str | None = None) -> DataFrame:
    """Per day and province: distinct orders and four amounts, with the day's province names."""
    end = end or start
    agg = (_in_days(lines, start, end).groupBy("province_id", "dt")
           .agg(F.count_distinct("order_id").alias("order_count_1d"), *_amount_sums("_1d")))
    names = one_per_key(dim_province.select(F.col("id").alias("province_id"), *PROVINCE_NAMES, "dt"), "province_id")
    out = agg.join(F.broadcast(names), ["province_id", "dt"], "left")
    return out.select("province_id", *PROVINCE_NAMES, "order_count_1d", "order_original_amount_1d",
                      "activity_reduce_amount_1d", "coupon_reduce_amount_1d", "order_total_amount_1d", "dt")


def user_coupon_used_1d(uses: DataFrame, dim_coupon: DataFrame, start: str, end: str | None = None) -> DataFrame:
    """Per day, user and coupon: uses, with the day's coupon name, type and rule."""
    end = end or start
    agg = (_in_days(uses, start, end).groupBy("user_id", "coupon_id", "dt")
           .agg(F.count(F.lit(1)).alias("used_count_1d")))
    names = one_per_key(dim_coupon.select(F.col("id").alias("coupon_id"), "coupon_name", "coupon_type_code", "coupon_type_name",
                                          "benefit_rule", "dt"), "coupon_id")
    out = agg.join(names, ["coupon_id", "dt"], "left")
    return out.select("user_id", "coupon_id", "coupon_name", "coupon_type_code", "coupon_type_name", "benefit_rule",
                      "used_count_1d", "dt")


def sku_favor_add_1d(favors: DataFrame, dim_sku: DataFrame, start: str, end: str | None = None) -> DataFrame:
    """Per day and SKU: favourite additions, with the day's SKU names."""
    end = end or start
    agg = (_in_days(favors, start, end).groupBy("sku_id", "dt").agg(F.count(F.lit(1)).alias("favor_add_count_1d")))
    names = one_per_key(dim_sku.select(F.col("id").alias("sku_id"), *SKU_NAMES, "dt"), "sku_id")
    out = agg.join(names, ["sku_id", "dt"], "left")
    return out.select("sku_id", *SKU_NAMES, "favor_add_count_1d", "dt")


SESSION_KEYS = ["session_id", "mid_id", "brand", "model", "operate_system", "version_code", "channel"]
VISITOR_KEYS = ["mid_id", "brand", "model", "operate_system", "page_id"]


def session_page_view_1d(views: DataFrame, start: str, end: str | None = None) -> DataFrame:
    """Per day and session (with device, version and channel): dwell time and pages viewed."""
    end = end or start
    return (_in_days(views.where(F.col("session_id").isNotNull()), start, end).groupBy(*SESSION_KEYS, "dt")
            .agg(F.coalesce(F.sum("during_time"), F.lit(0)).cast("bigint").alias("during_time_1d"),
                 F.count(F.lit(1)).alias("page_count_1d")))


def page_visitor_page_view_1d(views: DataFrame, start: str, end: str | None = None) -> DataFrame:
    """Per day, device and page: dwell time and views."""
    end = end or start
    return (_in_days(views, start, end).groupBy(*VISITOR_KEYS, "dt")
            .agg(F.coalesce(F.sum("during_time"), F.lit(0)).cast("bigint").alias("during_time_1d"),
                 F.count(F.lit(1)).alias("view_count_1d")))


# ----------------------------------------------------------------------------------------------
# Trailing windows: one scan of the 30 daily partitions, the 7-day sums as conditional sums.


def window_sums(in7: Column, measures: list[tuple[str, str, str]]) -> list[Column]:
    """Sums of the measures over the rows ``in7``, the last seven days, and over all rows."""
    out = []
    for suffix, cond in (("_7d", in7), ("_30d", None)):
        for src, name, kind in measures:
            value = F.col(src) if cond is None else F.when(cond, F.col(src))
            total = F.coalesce(F.sum(value), F.lit(0))
            out.append((total.cast(MONEY) if kind == "money" else total.cast("bigint")).alias(f"{name}{suffix}"))
    return out


USER_SKU_MEASURES = [("order_count_1d", "order_count", "count"), ("order_num_1d", "order_num", "count"),
                     ("order_original_amount_1d", "order_original_amount", "money"),
                     ("activity_reduce_amount_1d", "activity_reduce_amount", "money"),
                     ("coupon_reduce_amount_1d", "coupon_reduce_amount", "money"),
                     ("order_total_amount_1d", "order_total_amount", "money")]
PROVINCE_MEASURES = [("order_count_1d", "order_count", "count"),
                     ("order_original_amount_1d", "order_original_amount", "money"),
                     ("activity_reduce_amount_1d", "activity_reduce_amount", "money"),
                     ("coupon_reduce_amount_1d", "coupon_reduce_amount", "money"),
                     ("order_total_amount_1d", "order_total_amount", "money")]


def _last_week(day: str) -> Column:
    return F.col("dt") >= F.date_sub(lit_date(day), 6)


def trailing_window(daily: DataFrame, day: str) -> DataFrame:
    """Daily rows in [day-29, day]; nothing after ``day`` counts."""
    return daily.where(F.col("dt").between(F.date_sub(lit_date(day), 29), lit_date(day)))


def user_sku_order_nd(daily: DataFrame, day: str) -> DataFrame:
    """Per user and SKU (names included): the six measures over 7 and 30 days ending ``day``."""
    keys = ["user_id", "sku_id", *SKU_NAMES]
    return trailing_window(daily, day).groupBy(*keys).agg(*window_sums(_last_week(day), USER_SKU_MEASURES))


def province_order_nd(daily: DataFrame, day: str) -> DataFrame:
    """Per province (names included): order counts and four amounts over 7 and 30 days ending ``day``."""
    keys = ["province_id", *PROVINCE_NAMES]
    return trailing_window(daily, day).groupBy(*keys).agg(*window_sums(_last_week(day), PROVINCE_MEASURES))


# ----------------------------------------------------------------------------------------------
# To date


ORDER_TD_COLUMNS = ["user_id", "order_date_first", "order_date_last", "order_count_td", "order_num_td",
                    "original_amount_td", "activity_reduce_amount_td", "coupon_reduce_amount_td", "total_amount_td"]
ORDER_TD_SUMS = [("order_count_1d", "order_count_td", "bigint"), ("order_num_1d", "order_num_td", "bigint"),
            ("order_original_amount_1d", "original_amount_td", MONEY),
            ("activity_reduce_amount_1d", "activity_reduce_amount_td", MONEY),
            ("coupon_reduce_amount_1d", "coupon_reduce_amount_td", MONEY),
            ("order_total_amount_1d", "total_amount_td", MONEY)]


def user_order_td_rebuild(user_order_daily: DataFrame, day: str) -> DataFrame:
    """Lifetime order totals per user as of ``day`` from the one-day rows of all days."""
    rows = user_order_daily.where((F.col("dt") <= lit_date(day)) & F.col("user_id").isNotNull())
    return rows.groupBy("user_id").agg(
        F.min("dt").alias("order_date_first"), F.max("dt").alias("order_date_last"),
        *[F.coalesce(F.sum(s), F.lit(0)).cast(t).alias(n) for s, n, t in ORDER_TD_SUMS]).select(*ORDER_TD_COLUMNS)


def user_order_td_advance(previous: DataFrame, today: DataFrame, day: str) -> DataFrame:
    """Previous totals plus one day of one-day rows (a full outer join on the user)."""
    t = today.where(F.col("user_id").isNotNull()).select(
        "user_id", *[F.col(s).alias(f"t_{n}") for s, n, _ in ORDER_TD_SUMS])
    j = previous.join(t, "user_id", "full")
    active = F.col("t_order_count_td").isNotNull()
    return j.select(
        "user_id",
        F.coalesce("order_date_first", F.when(active, lit_date(day))).alias("order_date_first"),
        F.when(active, lit_date(day)).otherwise(F.col("order_date_last")).alias("order_date_last"),
        *[(F.coalesce(F.col(n), F.lit(0)) + F.coalesce(F.col(f"t_{n}"), F.lit(0))).cast(t).alias(n)
          for _, n, t in ORDER_TD_SUMS])


LOGIN_TD_COLUMNS = ["user_id", "login_date_last", "login_date_first", "login_count_td"]


def user_login_td_rebuild(logins: DataFrame, day: str) -> DataFrame:
    """Per user: last and first login dates and lifetime logins as of ``day``."""
    rows = logins.where((F.col("date_id") <= lit_date(day)) & F.col("user_id").isNotNull())
    return rows.groupBy("user_id").agg(F.max("date_id").alias("login_date_last"),
                                       F.min("date_id").alias("login_date_first"),
                                       F.count(F.lit(1)).alias("login_count_td"))


def user_login_td_advance(previous: DataFrame, logins_today: DataFrame, day: str) -> DataFrame:
    t = (logins_today.where(F.col("user_id").isNotNull()).groupBy("user_id")
         .agg(F.count(F.lit(1)).alias("t_count")))
    j = previous.join(t, "user_id", "full")
    active = F.col("t_count").isNotNull()
    return j.select(
        "user_id",
        F.when(active, lit_date(day)).otherwise(F.col("login_date_last")).alias("login_date_last"),
        F.coalesce("login_date_first", F.when(active, lit_date(day))).alias("login_date_first"),
        (F.coalesce(F.col("login_count_td"), F.lit(0)) + F.coalesce(F.col("t_count"), F.lit(0)))
        .cast("bigint").alias("login_count_td"))


HORIZON_DAYS = C.HORIZONS
