"""Analyses beside the daily reports: refunds, ratings, promotions, membership levels, new users, the calendar, carts.

Each public function takes ``(spark, root)``, and the report day where it has one, and reads the landing tables in
``root``. Facts are aggregated before names are joined to them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions.columns import date_part, lit_date, money_sum, null_if_empty, utc_date_of_millis, utc_date_of_seconds
from ..operators import dimensions as D
from ..operators import facts as FT
from ..operators.keyed import first_per_key, last_per_key
from ..parallel import together
from ..sources.landing import LandingSources, is_json_object, split_line
from ..sources.schemas import MONEY
from . import tables
from .store import Warehouse, default_location

# Public holidays in mainland China: name, first and last day.
HOLIDAYS = (
    ("元旦", "2026-01-01", "2026-01-03"), ("春节", "2026-02-17", "2026-02-23"), ("清明节", "2026-04-05", "2026-04-07"),
    ("劳动节", "2026-05-01", "2026-05-05"), ("端午节", "2026-06-19", "2026-06-21"), ("国庆节", "2026-10-01", "2026-10-07"),
    ("中秋节", "2026-10-08", "2026-10-08"),
    ("元旦", "2027-01-01", "2027-01-03"), ("春节", "2027-02-06", "2027-02-12"), ("清明节", "2027-03-27", "2027-03-29"),
    ("劳动节", "2027-05-01", "2027-05-05"), ("端午节", "2027-06-09", "2027-06-11"), ("中秋节", "2027-09-25", "2027-09-27"),
    ("国庆节", "2027-10-01", "2027-10-07"),
)
REFUND_PAID = "0705"
RATINGS = {"good_count": "1201", "medium_count": "1202", "bad_count": "1203", "auto_count": "1204"}


def dim_date(spark: SparkSession, root: str, holidays: tuple[tuple[str, str, str], ...] = HOLIDAYS) -> DataFrame:
    """Calendar from the year of the first catalog copy to the end of the year after the last one."""
    copies = LandingSources(spark, root).shop_lines().agg(F.year(F.min("dt")).alias("first"), F.year(F.max("dt")).alias("last"))
    day = F.sequence(F.make_date("first", F.lit(1), F.lit(1)), F.make_date(F.col("last") + 1, F.lit(12), F.lit(31)))
    d = F.col("date_id")
    holiday = F.coalesce(*[F.when(d.between(lit_date(a), lit_date(b)), F.lit(name)) for name, a, b in holidays],
                         F.lit(None).cast("string"))
    workday = (F.weekday(d) < 5) & holiday.isNull()
    parts = {"week_id": F.weekofyear(d), "week_day": F.weekday(d) + 1, "day": F.day(d), "month": F.month(d),
             "quarter": F.quarter(d), "year": F.year(d), "is_workday": workday.cast("int")}
    return copies.select(F.explode(day).alias("date_id")).select(
        d, *[c.cast("string").alias(name) for name, c in parts.items()], holiday.alias("holiday_id"))


def _recent(rows: DataFrame, day: str) -> DataFrame:
    """Each row once per horizon that holds its ``date_id``."""
    near = rows.where(F.col("date_id").between(F.date_sub(lit_date(day), max(C.HORIZONS) - 1), lit_date(day)))
    horizon = F.explode(F.array(*[F.lit(n).cast("bigint") for n in C.HORIZONS])).alias("recent_days")
    return near.select("*", horizon).where(F.col("date_id") > F.date_sub(lit_date(day), F.col("recent_days").cast("int")))


def _first_changes(src: LandingSources, table: str, op: str, *columns: Column, where: Column | None = None) -> DataFrame:
    """Earliest record per id among changes of one kind."""
    rows = src.changes(table).where((F.col("op_type") == op) & F.col("data.id").isNotNull())
    rows = rows if where is None else rows.where(where)
    return first_per_key(rows.select(F.col("data.id").alias("id"), *columns, "ts"), ["id"], ["ts"])


def ads_refund_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per day and reason: refund requests with their users, units and amounts, and what was paid back.

    A repayment counts under the reason of the earliest request for the same order and SKU.
    """
    src = LandingSources(spark, root)
    field = lambda name: F.col(f"data.{name}").alias(name)
    asked = _first_changes(src, "order_refund_info", "insert", *map(field, (
        "user_id", "order_id", "sku_id", "refund_num", "refund_amount", "refund_reason_type", "create_time")))
    paid = _first_changes(src, "refund_payment", "update", *map(field, ("order_id", "sku_id", "total_amount", "callback_time")),
                          where=FT.old_has("refund_status") & (F.col("data.refund_status") == REFUND_PAID))
    reasons = first_per_key(asked, ["order_id", "sku_id"], ["create_time", "id"], ["refund_reason_type"]).select(
        F.col("order_id").alias("o"), F.col("sku_id").alias("s"), "refund_reason_type")
    paid = paid.join(reasons, F.col("order_id").eqNullSafe(F.col("o")) & F.col("sku_id").eqNullSafe(F.col("s")), "left")
    rows = asked.select(date_part("create_time").alias("dt"), "refund_reason_type", F.lit(1).alias("asked"), "user_id",
                        F.col("refund_num").try_cast("bigint").alias("refund_num"), "refund_amount").unionByName(
        paid.select(date_part("callback_time").alias("dt"), "refund_reason_type", F.lit(1).alias("repaid"), "total_amount"),
        allowMissingColumns=True)
    stats = rows.groupBy("dt", "refund_reason_type").agg(
        F.count("asked").alias("refund_count"), F.count_distinct("user_id").alias("refund_user_count"),
        F.coalesce(F.sum("refund_num"), F.lit(0)).alias("refund_num"), money_sum("refund_amount").alias("refund_amount"),
        F.count("repaid").alias("repaid_count"), money_sum("total_amount").alias("repaid_amount"))
    codes = src.snapshot("base_dic")
    newest = F.broadcast(codes.agg(F.max("dt").alias("dt")))
    names = codes.join(newest, "dt").groupBy(F.col("dic_code").alias("refund_reason_type")).agg(F.min("dic_name").alias("refund_reason_name"))
    return stats.join(names, "refund_reason_type", "left").select(
        "dt", "refund_reason_type", "refund_reason_name", "refund_count", "refund_user_count", "refund_num", "refund_amount",
        "repaid_count", "repaid_amount")


def ads_comment_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per day and SKU: comments, and how many were good, medium, bad or automatic."""
    src = LandingSources(spark, root)
    rows = _first_changes(src, "comment_info", "insert", F.col("data.sku_id").cast("string").alias("sku_id"),
                          F.col("data.appraise").alias("appraise"), F.col("data.create_time").alias("create_time"))
    stats = rows.groupBy(date_part("create_time").alias("dt"), "sku_id").agg(
        F.count(F.lit(1)).alias("comment_count"),
        *[F.count_if(F.col("appraise") == code).alias(name) for name, code in RATINGS.items()])
    names = src.snapshot("sku_info").groupBy(F.col("id").alias("sku_id"), "dt").agg(F.min("sku_name").alias("sku_name"))
    return stats.join(names, ["sku_id", "dt"], "left").select("dt", "sku_id", "sku_name", "comment_count", *RATINGS)


def ads_activity_stats(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    """Per horizon and activity rule: orders, buyers, and what the discount cost against what it sold."""
    src = LandingSources(spark, root)
    lines = FT.order_detail(src).where(F.col("activity_rule_id").isNotNull()).drop("activity_id")
    stats = _recent(lines, day).groupBy("recent_days", "activity_rule_id").agg(
        F.count_distinct("order_id").alias("order_count"), F.count_distinct("user_id").alias("order_user_count"),
        money_sum("split_original_amount").alias("original_amount"),
        money_sum("split_activity_amount").alias("activity_reduce_amount"),
        money_sum("split_total_amount").alias("total_amount"))
    names = D.one_per_key(D.dim_activity_full(src, day).select("activity_rule_id", "activity_id", "activity_name", "activity_type_name",
                                                               "benefit_rule", "dt"), "activity_rule_id").drop("dt")
    return stats.join(names, "activity_rule_id", "left").select(
        lit_date(day).alias("dt"), "recent_days", "activity_rule_id", "activity_id", "activity_name", "activity_type_name",
        "benefit_rule", "order_count", "order_user_count", "original_amount", "activity_reduce_amount", "total_amount")


def ads_search_keyword_stats(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    """Per horizon and keyword: searches, devices, and searches after which the session viewed a product page.

    Keywords are told apart without regard to case and surplus white space. A session's last product view decides for all
    its searches, so that no session's views are sorted or gathered.
    """
    views = FT.page_view(LandingSources(spark, root).log()).where(F.col("date_id") <= lit_date(day))
    keyword = F.trim(F.regexp_replace(F.lower("page_item"), r"(?U)\s+", " "))
    searches = views.where((F.col("page_id") == "search") & (F.col("page_item_type") == "keyword")).withColumn("keyword", keyword)
    details = views.where(F.col("page_id") == C.PAGE_DETAIL).groupBy("session_id").agg(F.max("view_time").alias("last_detail"))
    found = _recent(searches.where(F.col("keyword") != ""), day).join(details, "session_id", "left")
    return found.groupBy(lit_date(day).alias("dt"), "recent_days", "keyword").agg(
        F.count(F.lit(1)).alias("search_count"), F.count_distinct("mid_id").alias("search_user_count"),
        F.count_if(F.col("last_detail") > F.col("view_time")).alias("detail_count"))


def ads_promotion_pos_stats(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    """Per horizon and promotion slot: items displayed, page views it led to, and the devices reached by each."""
    src = LandingSources(spark, root)
    log = src.log().where(F.col("page.page_id").isNotNull() & F.col("ts").isNotNull()
                          & (F.col("displays").isNotNull() | F.col("page.from_pos_id").isNotNull()))
    log = log.withColumn("date_id", utc_date_of_millis("ts"))
    log = log.where(F.col("date_id").between(F.date_sub(lit_date(day), max(C.HORIZONS) - 1), lit_date(day)))
    log = log.select("common", "page", "actions", "displays", "start", "err", "ts", "date_id").distinct()

    def seen(pos: Column, shown: int) -> Column:
        return F.struct(pos.alias("pos_id"), F.lit(shown).alias("shown"), F.lit(1 - shown).alias("visited"))

    displays = F.transform(F.coalesce("displays", F.array()), lambda x: seen(x["pos_id"], 1))
    rows = log.select("date_id", F.col("common.mid").alias("mid"),
                      F.explode(F.concat(displays, F.array(seen(F.col("page.from_pos_id"), 0)))).alias("x"))
    daily = rows.select("date_id", "mid", "x.*").where(F.col("pos_id").isNotNull()).groupBy("date_id", "pos_id", "mid").agg(
        F.sum("shown").alias("shown"), F.sum("visited").alias("visited"))
    stats = _recent(daily, day).groupBy("recent_days", "pos_id").agg(
        F.sum("shown").alias("display_count"), F.count_distinct(F.when(F.col("shown") > 0, F.col("mid"))).alias("display_user_count"),
        F.sum("visited").alias("visit_count"), F.count_distinct(F.when(F.col("visited") > 0, F.col("mid"))).alias("visit_user_count"))
    names = D.one_per_key(D.dim_promotion_pos_full(src, day).select(F.col("id").alias("pos_id"), "pos_location", "pos_type", "promotion_type", "dt"),
                          "pos_id").drop("dt")
    return stats.join(names, "pos_id", "left").select(
        lit_date(day).alias("dt"), "recent_days", "pos_id", "pos_location", "pos_type", "promotion_type", "display_count",
        "display_user_count", "visit_count", "visit_user_count")


def ads_order_stats_by_user_level(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    """Per horizon and membership level on the day of the order: orders, buyers and revenue."""
    src = LandingSources(spark, root)
    lines = FT.order_detail(src).where(F.col("date_id").between(F.date_sub(lit_date(day), max(C.HORIZONS) - 1), lit_date(day)))
    levels = D.dim_user_zip_rebuild(src, day).select(F.col("id").alias("buyer"), "user_level", "start_date", "end_date")
    held = (F.col("user_id") == F.col("buyer")) & F.col("date_id").between(F.col("start_date"), F.col("end_date"))
    return _recent(lines.join(levels, held, "left"), day).groupBy("recent_days", "user_level").agg(
        F.count_distinct("order_id").alias("order_count"), F.count_distinct("user_id").alias("order_user_count"),
        money_sum("split_total_amount").alias("order_total_amount")).select(
        lit_date(day).alias("dt"), "recent_days", "user_level", "order_count", "order_user_count", "order_total_amount")


def ads_register_value_by_channel(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    """Per horizon and marketing channel: new users, how many of them have ordered, and their spending so far."""
    users = tables.dwd_user_register_inc(spark, root).select("user_id", "channel", "date_id")
    spent = tables.dws_trade_user_order_td(spark, root, day).select("user_id", "total_amount_td", F.lit(1).alias("ordered"))
    return _recent(users.join(spent, "user_id", "left"), day).groupBy("recent_days", "channel").agg(
        F.count(F.lit(1)).alias("register_count"), F.count("ordered").alias("order_user_count"),
        money_sum("total_amount_td").alias("order_total_amount")).select(
        lit_date(day).alias("dt"), "recent_days", "channel", "register_count", "order_user_count",
        F.col("order_total_amount").cast(MONEY).alias("order_total_amount"))


CART_FIELDS = {"user_id": 1, "sku_id": 2, "sku_num": 4, "is_ordered": 10}


def reconcile_cart_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Compares each nightly cart copy with the cart table rebuilt from the change feed.

    Every cart id on which they disagree is stored with its day and the kind of disagreement in the warehouse table
    ``checks/cart_disagreements``; the returned counts have one row per copy day.
    """
    src, wh = LandingSources(spark, root), Warehouse(spark, default_location(spark, root))
    copies = src.read("cart_snapshot")
    days = sorted(r["dt"] for r in copies.select("dt").distinct().collect())
    if not days:
        return spark.createDataFrame([], "dt date, snapshot_rows bigint, feed_rows bigint, missing_in_feed bigint, "
                                         "missing_in_snapshot bigint, different_rows bigint")
    parts = split_line(F.col("line"))
    copied = copies.where((F.size(parts) == 12) & (parts[0] != "")).select(
        "dt", parts[0].alias("id"), F.struct(*[null_if_empty(parts[i]).alias(name) for name, i in CART_FIELDS.items()]).alias("copied"))

    # The last change of each day is carried to every copy day from then on.
    feed = src.feed().where((F.col("src_table") == "cart_info") & is_json_object(F.col("data")))
    feed = feed.select(F.get_json_object("data", "$.id").alias("id"), "op_type", "ts", "xid", "data",
                       F.greatest(utc_date_of_seconds("ts"), F.lit(days[0])).alias("since")).where("id is not null")
    last = last_per_key(feed, ["id", "since"], ["ts", "xid", "data"], ["op_type", "ts", "xid", "data"])
    carried = last.select("*", F.explode(F.filter(F.array(*map(F.lit, days)), lambda d: d >= F.col("since"))).alias("dt"))
    state = last_per_key(carried, ["dt", "id"], ["ts", "xid", "data"], ["op_type", "data"]).where("op_type <> 'delete'")
    state = state.select("dt", "id", F.struct(*[null_if_empty(F.get_json_object("data", f"$.{name}")).alias(name)
                                                for name in CART_FIELDS]).alias("rebuilt"))

    found = copied.join(state, ["dt", "id"], "full").groupBy("dt", "id").agg(
        F.count("copied").alias("lines"), F.count("rebuilt").alias("states"),
        F.bool_or(~F.col("copied").eqNullSafe(F.col("rebuilt"))).alias("differs"))
    kind = (F.when(F.col("states") == 0, "missing_in_feed").when(F.col("lines") == 0, "missing_in_snapshot")
            .when(F.col("differs"), "different"))
    found = wh.stage(found.select("dt", "id", "lines", "states", kind.alias("kind")), "cart_comparison")
    disagreeing = found.where("kind is not null").select("dt", "id", "kind")
    together(partial(wh.write_day, disagreeing.where(F.col("dt") == F.lit(d)), "checks", "cart_disagreements", d.isoformat())
             for d in days)
    counts = found.groupBy("dt").agg(
        F.count_if(F.col("lines") > 0).alias("snapshot_rows"), F.count_if(F.col("states") > 0).alias("feed_rows"),
        *[F.count_if(F.col("kind") == k).alias(name) for k, name in (
            ("missing_in_feed", "missing_in_feed"), ("missing_in_snapshot", "missing_in_snapshot"), ("different", "different_rows"))])
    return spark.createDataFrame([(d,) for d in days], "dt date").join(counts, "dt", "left").fillna(0)
