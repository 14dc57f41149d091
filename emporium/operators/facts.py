"""Fact tables built from the change feed, the click log and the cart copies.

Facts are computed over the whole feed, whatever day a record landed on, and
are dated by their own event time. Repeated records of one business key keep
the earliest (``keyed.first_per_key``: an aggregate, so hot keys are combined
map-side).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.columns import (date_part, millis_timestamp, money, money_or_zero, null_if_empty,
                                 utc_date_of_millis)
from ..sources.schemas import MONEY
from .keyed import each_once, first_per_key


def _ops(src, table: str, *ops: str) -> DataFrame:
    return src.changes(table).where(F.col("op_type").isin(*ops))


def _text(field: str, alias: str | None = None):
    return F.col(f"data.{field}").cast("string").alias(alias or field)


def old_has(key: str):
    """The update changed ``key`` (its prior value may have been NULL)."""
    return F.coalesce(F.map_contains_key(F.col("old"), key), F.lit(False))


# ----------------------------------------------------------------------------------------------
# Trade


def cart_add(src) -> DataFrame:
    """One row per cart item inserted, dated by its creation time."""
    rows = _ops(src, "cart_info", "insert").where(F.col("data.id").isNotNull()).select(
        _text("id"), _text("user_id"), _text("sku_id"), F.col("data.sku_num").try_cast("bigint").alias("sku_num"),
        _text("create_time"), "ts")
    first = first_per_key(rows, ["id"], ["ts"], ["user_id", "sku_id", "create_time", "sku_num"])
    return first.select("id", "user_id", "sku_id", date_part("create_time").alias("date_id"), "create_time",
                        "sku_num")


def _order_headers(src) -> DataFrame:
    rows = _ops(src, "order_info", "insert").where(F.col("data.id").isNotNull()).select(
        _text("id", "order_id"), _text("user_id"), _text("province_id"), _text("create_time"),
        F.col("data.original_total_amount").alias("original_total_amount"),
        F.col("data.activity_reduce_amount").alias("activity_reduce_amount"),
        F.col("data.coupon_reduce_amount").alias("coupon_reduce_amount"),
        F.col("data.total_amount").alias("total_amount"), "ts")
    return first_per_key(rows, ["order_id"], ["ts"])


def order_detail(src) -> DataFrame:
    """Order lines with buyer, province, promotion links and four amounts, dated by order time."""
    lines = _ops(src, "order_detail", "insert").where(F.col("data.id").isNotNull()).select(
        _text("id"), _text("order_id"), _text("sku_id"), F.col("data.sku_num").try_cast("bigint").alias("sku_num"),
        _text("create_time"), F.col("data.order_price").alias("order_price"),
        F.col("data.split_total_amount").alias("split_total_amount"),
        F.col("data.split_activity_amount").alias("split_activity_amount"),
        F.col("data.split_coupon_amount").alias("split_coupon_amount"), "ts")
    lines = first_per_key(lines, ["id"], ["ts"])
    headers = _order_headers(src).select("order_id", "user_id", "province_id")
    act = first_per_key(
        _ops(src, "order_detail_activity", "insert").select(
            _text("order_detail_id", "id"), _text("activity_id"), _text("activity_rule_id"), "ts"),
        ["id"], ["ts"], ["activity_id", "activity_rule_id"])
    cou = first_per_key(
        _ops(src, "order_detail_coupon", "insert").select(_text("order_detail_id", "id"), _text("coupon_id"), "ts"),
        ["id"], ["ts"], ["coupon_id"])
    out = (lines.join(headers, "order_id", "left").join(act, "id", "left").join(cou, "id", "left"))
    return out.select(
        "id", "order_id", "user_id", "sku_id", "province_id", "activity_id", "activity_rule_id", "coupon_id",
        date_part("create_time").alias("date_id"), "create_time", "sku_num",
        (F.col("sku_num") * F.col("order_price")).cast(MONEY).alias("split_original_amount"),
        money_or_zero("split_activity_amount").alias("split_activity_amount"),
        money_or_zero("split_coupon_amount").alias("split_coupon_amount"),
        money("split_total_amount").alias("split_total_amount"))


def successful_payments(src) -> DataFrame:
    """Payment updates that set the status to paid; the earliest record per payment id."""
    rows = (_ops(src, "payment_info", "update")
            .where(old_has("payment_status") & (F.col("data.payment_status") == C.PAYMENT_SUCCEEDED))
            .where(F.col("data.id").isNotNull())
            .select(_text("id", "payment_id"), _text("order_id"), _text("user_id", "payer_id"),
                    _text("payment_type"), _text("callback_time"), F.col("data.total_amount").alias("total_amount"),
                    "ts"))
    return first_per_key(rows, ["payment_id"], ["ts"])


def payment_method_names(src) -> DataFrame:
    """Payment method code to name, from any copy day (latest copy wins)."""
    dic = src.snapshot("base_dic").where(F.col("parent_code") == C.DIC_PAYMENT_METHOD)
    from .keyed import last_per_key
    return F.broadcast(last_per_key(dic, ["dic_code"], ["dt"], ["dic_name"]).select(
        F.col("dic_code").alias("payment_type"), F.col("dic_name").alias("payment_type_name")))


def pay_detail(src, lines: DataFrame | None = None) -> DataFrame:
    """Each successful payment expanded to every line of its order, whatever day the order was placed."""
    lines = lines if lines is not None else order_detail(src)
    pays = successful_payments(src)
    line_cols = lines.select(
        "order_id", F.col("id").alias("line_id"), "user_id", "sku_id", "province_id", "activity_id",
        "activity_rule_id", "coupon_id", "sku_num", "split_original_amount", "split_activity_amount",
        "split_coupon_amount", F.col("split_total_amount").alias("split_payment_amount"))
    out = pays.join(line_cols, "order_id", "left").join(payment_method_names(src), "payment_type", "left")
    return out.select(
        F.col("line_id").alias("id"), "order_id", "user_id", "sku_id", "province_id", "activity_id",
        "activity_rule_id", "coupon_id", F.col("payment_type").alias("payment_type_code"), "payment_type_name",
        date_part("callback_time").alias("date_id"), "callback_time", "sku_num", "split_original_amount",
        "split_activity_amount", "split_coupon_amount", "split_payment_amount")


TRADE_FLOW_COLUMNS = ["order_id", "user_id", "province_id", "order_date_id", "order_time", "payment_date_id",
                      "payment_time", "finish_date_id", "finish_time", "order_original_amount",
                      "order_activity_amount", "order_coupon_amount", "order_total_amount", "payment_amount"]


def orders_placed(src) -> DataFrame:
    """Every order with its amounts, dated by when it was placed."""
    return _order_headers(src).select(
        "order_id", "user_id", "province_id", date_part("create_time").alias("order_date_id"), F.col("create_time").alias("order_time"),
        money_or_zero("original_total_amount").alias("order_original_amount"),
        money_or_zero("activity_reduce_amount").alias("order_activity_amount"),
        money_or_zero("coupon_reduce_amount").alias("order_coupon_amount"),
        money("total_amount").alias("order_total_amount"))


def orders_paid(src) -> DataFrame:
    """Every successful payment, dated by its callback."""
    return successful_payments(src).select(
        "payment_id", "order_id", date_part("callback_time").alias("payment_date_id"), F.col("callback_time").alias("payment_time"),
        money("total_amount").alias("payment_amount"), "ts")


def orders_finished(src) -> DataFrame:
    """Per order and day, the earliest 'finished' entry of its status log."""
    entries = (_ops(src, "order_status_log", "insert").where(F.col("data.order_status") == C.ORDER_FINISHED)
               .select(_text("order_id"), _text("create_time", "finish_time"), "ts"))
    return first_per_key(entries.withColumn("finish_date_id", date_part("finish_time")), ["order_id", "finish_date_id"], ["finish_time", "ts"],
                         ["finish_time", "ts"])


def _file_under(df: DataFrame) -> DataFrame:
    return df.withColumn("dt", F.coalesce(F.col("finish_date_id"), F.lit(C.OPEN_END).cast("date")))


def _first_payments(paid: DataFrame) -> DataFrame:
    return first_per_key(paid, ["order_id"], ["payment_time", "ts"], ["payment_date_id", "payment_time", "payment_amount"])


def _first_finishes(finished: DataFrame) -> DataFrame:
    return first_per_key(finished, ["order_id"], ["finish_time", "ts"], ["finish_date_id", "finish_time"])


def trade_flow(placed: DataFrame, paid: DataFrame, finished: DataFrame) -> DataFrame:
    """Every order placed with the earliest payment and finish among those given."""
    out = placed.join(_first_payments(paid), "order_id", "left").join(_first_finishes(finished), "order_id", "left")
    return _file_under(out.select(*TRADE_FLOW_COLUMNS))


def trade_flow_rebuild(src, day: str) -> DataFrame:
    """Every order placed on or before ``day`` with its milestones as of ``day``."""
    upto = lambda rows, column: rows.where(F.col(column) <= F.lit(day).cast("date"))
    return trade_flow(upto(orders_placed(src), "order_date_id"), upto(orders_paid(src), "payment_date_id"),
                      upto(orders_finished(src), "finish_date_id"))


def trade_flow_advance(open_rows: DataFrame, placed: DataFrame, paid: DataFrame, finished: DataFrame) -> DataFrame:
    """Advances the unfinished orders of a day by the next day's orders, payments and finishes.

    A milestone already set wins. Returns all these orders; rows with ``dt = OPEN_END`` form the new open set, the others
    are finished.
    """
    cur = open_rows.select(*TRADE_FLOW_COLUMNS).unionByName(placed, allowMissingColumns=True)
    pays = _first_payments(paid).select(
        "order_id", F.col("payment_date_id").alias("p_date"), F.col("payment_time").alias("p_time"),
        F.col("payment_amount").alias("p_amount"))
    fins = _first_finishes(finished).select(
        "order_id", F.col("finish_date_id").alias("f_date"), F.col("finish_time").alias("f_time"))
    j = cur.join(pays, "order_id", "left").join(fins, "order_id", "left")
    paid_before = F.col("payment_time").isNotNull()
    out = j.select(
        "order_id", "user_id", "province_id", "order_date_id", "order_time",
        F.when(paid_before, F.col("payment_date_id")).otherwise(F.col("p_date")).alias("payment_date_id"),
        F.when(paid_before, F.col("payment_time")).otherwise(F.col("p_time")).alias("payment_time"),
        F.coalesce("finish_date_id", "f_date").alias("finish_date_id"),
        F.coalesce("finish_time", "f_time").alias("finish_time"),
        "order_original_amount", "order_activity_amount", "order_coupon_amount", "order_total_amount",
        F.when(paid_before, F.col("payment_amount")).otherwise(F.col("p_amount")).alias("payment_amount"))
    return _file_under(out)


# ----------------------------------------------------------------------------------------------
# Tools and interaction


def coupon_used(src) -> DataFrame:
    """Coupon uses: updates that set ``used_time``; the earliest record per coupon-use id."""
    rows = (_ops(src, "coupon_use", "update").where(old_has("used_time")).where(F.col("data.id").isNotNull())
            .select(_text("id"), _text("coupon_id"), _text("user_id"), _text("order_id"),
                    _text("used_time", "payment_time"), "ts"))
    first = first_per_key(rows, ["id"], ["ts"], ["coupon_id", "user_id", "order_id", "payment_time"])
    return first.select("id", "coupon_id", "user_id", "order_id", date_part("payment_time").alias("date_id"),
                        "payment_time")


def favor_add(src) -> DataFrame:
    """Favourite additions; later cancellations do not remove them."""
    rows = _ops(src, "favor_info", "insert").where(F.col("data.id").isNotNull()).select(
        _text("id"), _text("user_id"), _text("sku_id"), _text("create_time"), "ts")
    first = first_per_key(rows, ["id"], ["ts"], ["user_id", "sku_id", "create_time"])
    return first.select("id", "user_id", "sku_id", date_part("create_time").alias("date_id"), "create_time")


# ----------------------------------------------------------------------------------------------
# Click log


def log_lines(log: DataFrame, stage: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Click-log lines with exact repeats written once; with ``stage`` as in ``keyed.each_once``, which shuffles less.

    The nested arrays and sections that no page metric reads are folded into a
    64-bit hash for the duplicate check, which keeps the shuffle narrow.
    """
    rest = F.xxhash64(F.col("actions"), F.col("displays"), F.col("start"), F.col("err"))
    lines = log.select("common", "page", "ts", rest.alias("rest_hash"))
    return (each_once(lines, stage, by=["common", "page", "ts"]) if stage else lines.distinct()).drop("rest_hash")


def page_view(log: DataFrame, stage: Callable[[DataFrame], DataFrame] | None = None, repeats: bool = False) -> DataFrame:
    """Page lines flattened to device, session and page columns, dated by the UTC day of ``ts``; each once unless ``repeats``."""
    lines = log.where(F.col("page").isNotNull() & F.col("page.page_id").isNotNull() & F.col("ts").isNotNull())
    lines = lines if repeats else log_lines(lines, stage)
    c, p = "common", "page"
    return lines.select(
        F.col(f"{c}.ar").alias("province_id"), F.col(f"{c}.ba").alias("brand"), F.col(f"{c}.ch").alias("channel"),
        F.col(f"{c}.is_new").alias("is_new"), F.col(f"{c}.md").alias("model"), F.col(f"{c}.mid").alias("mid_id"),
        F.col(f"{c}.os").alias("operate_system"), null_if_empty(F.col(f"{c}.uid")).alias("user_id"),
        F.col(f"{c}.vc").alias("version_code"), F.col(f"{p}.item").alias("page_item"),
        F.col(f"{p}.item_type").alias("page_item_type"), F.col(f"{p}.last_page_id").alias("last_page_id"),
        F.col(f"{p}.page_id").alias("page_id"), F.col(f"{p}.from_pos_id").alias("from_pos_id"),
        F.col(f"{p}.from_pos_seq").alias("from_pos_seq"), F.col(f"{p}.refer_id").alias("refer_id"),
        utc_date_of_millis("ts").alias("date_id"), millis_timestamp("ts").alias("view_time"),
        F.col(f"{c}.sid").alias("session_id"),
        F.col(f"{p}.during_time").try_cast("bigint").alias("during_time"))


LOGIN_CONTEXT = ["channel", "province_id", "version_code", "mid_id", "brand", "model", "operate_system"]


def user_login(views: DataFrame) -> DataFrame:
    """Per session, the first page view carrying a user id (ties: smaller page id)."""
    signed = views.where(F.col("session_id").isNotNull() & F.col("user_id").isNotNull())
    first = first_per_key(signed, ["session_id"], ["view_time", "page_id"], ["user_id", "view_time", *LOGIN_CONTEXT])
    return first.select("session_id", "user_id", utc_date_of_view("view_time").alias("date_id"),
                        F.col("view_time").alias("login_time"), *LOGIN_CONTEXT)


def utc_date_of_view(c: str):
    """UTC date of a timestamp column, independent of the session time zone."""
    return utc_date_of_millis(F.unix_millis(F.col(c)))


def user_register(src, log: DataFrame) -> DataFrame:
    """New users with the device context of their first registration page view."""
    users = _ops(src, "user_info", "insert").where(F.col("data.id").isNotNull()).select(
        _text("id", "user_id"), _text("create_time"), "ts")
    users = first_per_key(users, ["user_id"], ["ts"], ["create_time"])
    views = log.where((F.col("page.page_id") == C.PAGE_REGISTER) & F.col("ts").isNotNull()
                      & F.col("common.uid").isNotNull() & (F.col("common.uid") != ""))
    views = views.select(
        F.col("common.uid").alias("user_id"), "ts", F.col("common.ch").alias("channel"),
        F.col("common.ar").alias("province_id"), F.col("common.vc").alias("version_code"),
        F.col("common.mid").alias("mid_id"), F.col("common.ba").alias("brand"), F.col("common.md").alias("model"),
        F.col("common.os").alias("operate_system"))
    views = first_per_key(views, ["user_id"], ["ts"], LOGIN_CONTEXT)
    out = users.join(views, "user_id", "left")
    return out.select("user_id", date_part("create_time").alias("date_id"), "create_time", *LOGIN_CONTEXT)


def cart_full(src, day: str) -> DataFrame:
    """What sits unordered in carts at the end of ``day``."""
    rows = src.snapshot("cart_info", day, day).where(F.col("is_ordered") == "0")
    return rows.select("id", "user_id", "sku_id", "sku_name", "sku_num")
