"""The sixteen daily reports.

Each report takes the summary or fact tables it needs and the report day and
returns that day's rows, ``dt`` first. Ratios are computed in exact integer
arithmetic so that rounding matches the decimal definition at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.columns import epoch_seconds_of_text, lit_date
from ..sources.schemas import MONEY
from .sequence import number_within_groups
from .dimensions import one_per_key
from .summaries import CATEGORY_PATH, PROVINCE_NAMES


def ratio_half_up(num: Column, den: Column, multiplier: int = 1) -> Column:
    """round_half_up(num * multiplier / den, 2) as decimal(16,2) for num, den >= 0; NULL when den is 0."""
    n = num.cast("decimal(38,0)") * F.lit(200 * multiplier)
    d = den.cast("decimal(38,0)")
    hundredths = F.floor((n + d) / (d * 2))
    return F.when(den > 0, (hundredths.cast("decimal(38,0)") / F.lit(100)).cast(MONEY))


def _with_dt(df: DataFrame, day: str) -> DataFrame:
    return df.select(lit_date(day).alias("dt"), *[c for c in df.columns if c != "dt"])


def _horizons(day: str, column: str = "dt", widest: int = 30) -> tuple[DataFrame, Column]:
    """Explodes each row once per horizon that contains its day."""
    n = F.explode(F.array(*[F.lit(h) for h in C.HORIZONS if h <= widest])).alias("recent_days")
    return n, F.col(column) >= F.date_sub(lit_date(day), F.col("recent_days") - 1)


# ----------------------------------------------------------------------------------------------
# Traffic


def session_sums() -> list[Column]:
    return [F.sum("during_time_1d").alias("dur"), F.sum("page_count_1d").alias("pages"), F.count(F.lit(1)).alias("sv_count"),
            F.count_if(F.col("page_count_1d") == 1).alias("bounces")]


def session_rates() -> list[str | Column]:
    """What the traffic report shows of a channel's visitors and ``session_sums``."""
    return [F.col("recent_days").cast("bigint").alias("recent_days"), "channel", "uv_count",
            F.expr("dur div (sv_count * 1000)").cast("bigint").alias("avg_duration_sec"),
            F.expr("pages div sv_count").cast("bigint").alias("avg_page_count"), "sv_count",
            ratio_half_up(F.col("bounces"), F.col("sv_count")).alias("bounce_rate")]


def traffic_stats_by_channel(sessions: DataFrame, day: str) -> DataFrame:
    """Per horizon and channel: visitors, sessions, average dwell seconds and pages, bounce rate."""
    rows = sessions.where(F.col("dt").between(F.date_sub(lit_date(day), 29), lit_date(day)))
    n, inside = _horizons(day)
    rows = rows.select("*", n).where(inside)
    agg = rows.groupBy("recent_days", "channel").agg(F.count_distinct("mid_id").alias("uv_count"), *session_sums())
    return _with_dt(agg.select(*session_rates()), day)


def page_path(views: DataFrame, day: str) -> DataFrame:
    """Counts of step-labelled page transitions within the day's sessions."""
    return page_paths(views.where(F.col("date_id") == lit_date(day)))


def page_paths(views: DataFrame) -> DataFrame:
    """``page_path`` of every day; a session that goes past midnight starts anew."""
    visit = F.struct("date_id", "session_id").alias("visit")
    seq = number_within_groups(views.where(F.col("session_id").isNotNull()).select(visit, "view_time", "page_id"), "visit",
                               ["view_time", "page_id"], "page_id")
    source = F.concat(F.lit("step-"), F.col("k").cast("string"), F.lit(":"), F.col("page_id"))
    target = F.when(F.col("next_value").isNull(), F.lit("null")).otherwise(
        F.concat(F.lit("step-"), (F.col("k") + 1).cast("string"), F.lit(":"), F.col("next_value")))
    return seq.select(F.col("visit.date_id").alias("dt"), source.alias("source"), target.alias("target")).groupBy(
        "dt", "source", "target").agg(F.count(F.lit(1)).alias("path_count"))


# ----------------------------------------------------------------------------------------------
# Users


def user_change(login_td_today: DataFrame, login_td_yesterday: DataFrame, day: str) -> DataFrame:
    """Users whose last login was exactly seven days ago; users back after eight or more idle days."""
    d = lit_date(day)
    churn = login_td_today.agg(
        F.count_if(F.col("login_date_last") == F.date_sub(d, C.CHURN_DAYS)).alias("user_churn_count"))
    today = login_td_today.where(F.col("login_date_last") == d).select("user_id")
    before = login_td_yesterday.select("user_id", F.col("login_date_last").alias("prev_last"))
    back = today.join(before, "user_id").agg(
        F.count_if(F.datediff(d, F.col("prev_last")) >= C.RETURN_GAP_DAYS).alias("user_back_count"))
    return churn.crossJoin(back).select(d.alias("dt"), "user_churn_count", "user_back_count")


def user_retention(login_td: DataFrame, day: str) -> DataFrame:
    """Per first-login cohort of the last seven days: size, retained on ``day`` and rate in percent."""
    d = lit_date(day)
    rows = login_td.where(F.col("login_date_first").between(F.date_sub(d, C.RETENTION_DAYS), F.date_sub(d, 1)))
    agg = rows.groupBy(F.col("login_date_first").alias("create_date")).agg(
        F.count_if(F.col("login_date_last") == d).alias("retention_count"),
        F.count(F.lit(1)).alias("new_user_count"))
    return agg.select(
        d.alias("dt"), "create_date", F.datediff(d, F.col("create_date")).cast("int").alias("retention_day"),
        "retention_count", "new_user_count",
        ratio_half_up(F.col("retention_count"), F.col("new_user_count"), 100).alias("retention_rate"))


def user_stats(login_td: DataFrame, day: str) -> DataFrame:
    """Per horizon: users whose first login and last login fall in it; no row without active users."""
    d = lit_date(day)
    cols = []
    for h in C.HORIZONS:
        lo = F.date_sub(d, h - 1)
        cols += [F.count_if(F.col("login_date_first").between(lo, d)).alias(f"new_{h}"),
                 F.count_if(F.col("login_date_last").between(lo, d)).alias(f"active_{h}")]
    wide = login_td.agg(*cols)
    stack = ", ".join(f"{h}L, new_{h}, active_{h}" for h in C.HORIZONS)
    long = wide.selectExpr(f"stack({len(C.HORIZONS)}, {stack}) as (recent_days, new_user_count, active_user_count)")
    return long.where(F.col("active_user_count") > 0).select(d.alias("dt"), "recent_days", "new_user_count",
                                                            "active_user_count")


def user_action(visitors: DataFrame, cart_adds: DataFrame, orders: DataFrame, payments: DataFrame,
                day: str) -> DataFrame:
    """One-row funnel: home and detail visitors, cart adders, buyers and payers, counted independently."""
    pages = visitors.where(F.col("page_id").isin(C.PAGE_HOME, C.PAGE_DETAIL)).agg(
        F.sum(F.when(F.col("page_id") == C.PAGE_HOME, 1).otherwise(0)).cast("bigint").alias("home_count"),
        F.sum(F.when(F.col("page_id") == C.PAGE_DETAIL, 1).otherwise(0)).cast("bigint").alias("good_detail_count"))
    carts = cart_adds.agg(F.count(F.lit(1)).alias("cart_count"))
    buys = orders.agg(F.count(F.lit(1)).alias("order_count"))
    pays = payments.agg(F.count(F.lit(1)).alias("payment_count"))
    return (pages.crossJoin(carts).crossJoin(buys).crossJoin(pays)
            .select(lit_date(day).alias("dt"), "home_count", "good_detail_count", "cart_count", "order_count",
                    "payment_count"))


# ----------------------------------------------------------------------------------------------
# Trade


def new_order_user_stats(order_td: DataFrame, day: str) -> DataFrame:
    """Per horizon: users whose first order falls in it; no row when there are none."""
    d = lit_date(day)
    wide = order_td.agg(*[F.count_if(F.col("order_date_first").between(F.date_sub(d, h - 1), d)).alias(f"n_{h}")
                          for h in C.HORIZONS])
    stack = ", ".join(f"{h}L, n_{h}" for h in C.HORIZONS)
    long = wide.selectExpr(f"stack({len(C.HORIZONS)}, {stack}) as (recent_days, new_order_user_count)")
    return long.where(F.col("new_order_user_count") > 0).select(d.alias("dt"), "recent_days", "new_order_user_count")


def order_continuously_user_count(user_order_daily: DataFrame, day: str) -> DataFrame:
    """Users with orders on three consecutive days within the last seven days (one row, zero allowed)."""
    d = lit_date(day)
    days = (user_order_daily.where(F.col("dt").between(F.date_sub(d, 6), d) & F.col("user_id").isNotNull())
            .select("user_id", "dt").distinct())
    # At most seven rows per user reach this window.
    w = Window.partitionBy("user_id").orderBy("dt")
    streak = days.withColumn("ahead", F.lead("dt", C.STREAK_DAYS - 1).over(w))
    hit = streak.where(F.datediff(F.col("ahead"), F.col("dt")) == C.STREAK_DAYS - 1)
    return hit.agg(F.count_distinct("user_id").alias("order_continuously_user_count")).select(
        d.alias("dt"), F.lit(7).cast("bigint").alias("recent_days"), "order_continuously_user_count")


def repeat_purchase_by_tm(user_sku_nd: DataFrame, day: str) -> DataFrame:
    """Per brand over 30 days: buyers with at least two order lines over buyers with at least one."""
    per_user = user_sku_nd.groupBy("user_id", "tm_id", "tm_name").agg(F.sum("order_count_30d").alias("lines"))
    agg = per_user.groupBy("tm_id", "tm_name").agg(F.count_if(F.col("lines") >= 2).alias("repeat"),
                                                   F.count_if(F.col("lines") >= 1).alias("once"))
    return agg.select(lit_date(day).alias("dt"), F.lit(30).cast("bigint").alias("recent_days"), "tm_id", "tm_name",
                      ratio_half_up(F.col("repeat"), F.col("once")).alias("order_repeat_rate"))


def _order_stats(user_sku_1d: DataFrame, user_sku_nd: DataFrame, keys: list[str], day: str) -> DataFrame:
    one = user_sku_1d.where(F.col("dt") == lit_date(day)).groupBy(*keys).agg(
        F.sum("order_count_1d").cast("bigint").alias("order_count"),
        F.count_distinct("user_id").alias("order_user_count")).withColumn("recent_days", F.lit(1).cast("bigint"))
    parts = [one]
    for h in (7, 30):
        c = F.col(f"order_count_{h}d")
        parts.append(user_sku_nd.groupBy(*keys).agg(
            F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias("order_count"),
            F.count_distinct(F.when(c > 0, F.col("user_id"))).alias("order_user_count"))
            .withColumn("recent_days", F.lit(h).cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(lit_date(day).alias("dt"), "recent_days", *keys, "order_count", "order_user_count")


def order_stats_by_tm(user_sku_1d: DataFrame, user_sku_nd: DataFrame, day: str) -> DataFrame:
    """Per horizon and brand: order lines and distinct buyers."""
    return _order_stats(user_sku_1d, user_sku_nd, ["tm_id", "tm_name"], day)


def order_stats_by_cate(user_sku_1d: DataFrame, user_sku_nd: DataFrame, day: str) -> DataFrame:
    """Per horizon and full category path: order lines and distinct buyers."""
    return _order_stats(user_sku_1d, user_sku_nd, CATEGORY_PATH, day)


def _top_with_ties(df: DataFrame, group: list[str], measure: str) -> DataFrame:
    # Groups are catalog groups (a brand or category path), bounded by the catalog size.
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    return df.withColumn("rk", F.rank().over(w)).where(F.col("rk") <= C.TOP_K).withColumn(
        "rk", F.col("rk").cast("bigint"))


def sku_cart_num_top3_by_cate(cart_rows: DataFrame, dim_sku: DataFrame, day: str) -> DataFrame:
    """Per category path, the SKUs with the most units in carts, top three by rank with ties kept."""
    per_sku = cart_rows.groupBy("sku_id").agg(F.sum("sku_num").cast("bigint").alias("cart_num"))
    names = one_per_key(dim_sku.where(F.col("dt") == lit_date(day)).select(F.col("id").alias("sku_id"), "sku_name", *CATEGORY_PATH, "dt"),
                        "sku_id")
    ranked = _top_with_ties(per_sku.join(names, "sku_id", "left"), CATEGORY_PATH, "cart_num")
    return ranked.select(lit_date(day).alias("dt"), *CATEGORY_PATH, "sku_id", "sku_name", "cart_num", "rk")


def sku_favor_count_top3_by_tm(sku_favor_1d: DataFrame, day: str) -> DataFrame:
    """Per brand, the SKUs most added to favourites, top three by rank with ties kept."""
    rows = sku_favor_1d.where(F.col("dt") == lit_date(day)).withColumnRenamed("favor_add_count_1d", "favor_count")
    ranked = _top_with_ties(rows, ["tm_id", "tm_name"], "favor_count")
    return ranked.select(lit_date(day).alias("dt"), "tm_id", "tm_name", "sku_id", "sku_name",
                         F.col("favor_count").cast("bigint").alias("favor_count"), "rk")


def order_to_pay_interval_avg(trade_flow: DataFrame, day: str) -> DataFrame:
    """Mean whole seconds from order to payment over orders paid on ``day`` (NULL when none)."""
    paid = trade_flow.where(F.col("payment_date_id") == lit_date(day))
    secs = epoch_seconds_of_text(F.col("payment_time")) - epoch_seconds_of_text(F.col("order_time"))
    agg = paid.agg(F.sum(secs).alias("s"), F.count(secs).alias("n"))
    return agg.select(lit_date(day).alias("dt"),
                      F.when(F.col("n") > 0, F.expr("s div n")).cast("bigint").alias("order_to_pay_interval_avg"))


def order_by_province(province_1d: DataFrame, province_nd: DataFrame, day: str) -> DataFrame:
    """Per horizon and province: orders and revenue with names and codes; identical rows once."""
    cols = ["province_id", *PROVINCE_NAMES]
    one = province_1d.where(F.col("dt") == lit_date(day)).select(
        F.lit(1).cast("bigint").alias("recent_days"), *cols, F.col("order_count_1d").alias("order_count"),
        F.col("order_total_amount_1d").alias("order_total_amount"))
    parts = [one] + [province_nd.select(
        F.lit(h).cast("bigint").alias("recent_days"), *cols, F.col(f"order_count_{h}d").alias("order_count"),
        F.col(f"order_total_amount_{h}d").alias("order_total_amount")) for h in (7, 30)]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()
    return out.select(lit_date(day).alias("dt"), "recent_days", "province_id", "province_name", "area_code",
                      "iso_code", F.col("iso_3166_2").alias("iso_code_3166_2"),
                      F.col("order_count").cast("bigint").alias("order_count"),
                      F.col("order_total_amount").cast(MONEY).alias("order_total_amount"))


def coupon_stats(user_coupon_1d: DataFrame, day: str) -> DataFrame:
    """Per coupon: total uses and number of users who used it."""
    rows = user_coupon_1d.where(F.col("dt") == lit_date(day))
    agg = rows.groupBy("coupon_id", "coupon_name").agg(F.sum("used_count_1d").cast("bigint").alias("used_count"),
                                                       F.count(F.lit(1)).alias("used_user_count"))
    return agg.select(lit_date(day).alias("dt"), "coupon_id", "coupon_name", "used_count", "used_user_count")
