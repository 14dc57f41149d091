"""Analyses beside the daily reports, on small made-up tables and by the laws that tie them to the facts."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium import config as C
from emporium.plans import analyses, tables
from emporium.plans.store import Warehouse, default_location

FEED = "src_table string, op_type string, ts long, xid long, data string, old string, dt date"
DAY = dt.date(2026, 7, 15)
NOON = 1784116800  # 2026-07-15 12:00 UTC


def change(table, op, at=NOON, old=None, **row):
    return (table, op, at, 1, json.dumps(row), old and json.dumps(old), DAY)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """A made-up shop of two refunds, three comments and a few cart rows."""
    root = str(tmp_path_factory.mktemp("shop"))
    asked = {"user_id": 7, "order_id": 5, "refund_num": 2, "refund_reason_type": "1502", "create_time": "2026-07-14 09:00:00"}
    paid = {"order_id": 5, "refund_status": "0705", "callback_time": "2026-07-15 09:00:00"}
    cart = {"user_id": 1, "sku_id": 2, "sku_num": 3, "is_ordered": "0"}
    feed = [
        change("order_refund_info", "insert", id=1, sku_id=None, refund_amount="12.50", **asked),
        change("order_refund_info", "insert", at=NOON + 5, id=1, sku_id=None, refund_amount=99, **asked),
        change("refund_payment", "update", old={"refund_status": None}, id=1, sku_id=None, total_amount=12.5, **paid),
        change("refund_payment", "update", old={"refund_status": "0701"}, id=2, sku_id=3, total_amount=4, **paid),
        change("refund_payment", "update", old={"subject": "x"}, id=3, sku_id=None, total_amount=1000, **paid),
        *[change("comment_info", "insert", id=i, sku_id=4, appraise=a, create_time="2026-07-15 10:00:00") for i, a in enumerate(["1201", "1204", None])],
        ("comment_info", "insert", NOON, 1, '{"id": 9, "sku', None, DAY),
        change("cart_info", "insert", at=NOON - 86_400, id=1, **cart), change("cart_info", "update", id=1, **cart | {"sku_num": 4}),
        change("cart_info", "insert", id=2, **cart), change("cart_info", "insert", id=3, **cart), change("cart_info", "delete", at=NOON + 1, id=3, **cart),
    ]
    spark.createDataFrame(feed, FEED).write.parquet(f"{root}/db_changes.parquet")
    sku = "\t".join(["4", "1", "9.99", "kettle", *[""] * 8])
    lines = [("sku_info", DAY, sku), ("base_dic", DAY, "1502\twrong item\t15\t\t"), ("base_dic", DAY - dt.timedelta(1), "1502\told name\t15\t\t")]
    spark.createDataFrame(lines, "src_table string, dt date, line string").write.parquet(f"{root}/shop_snapshot.parquet")
    row = lambda i, n: "\t".join([str(i), "1", "2", "", str(n), *[""] * 5, "0", ""])
    copies = [(DAY - dt.timedelta(1), row(1, 3)), (DAY, row(1, 3)), (DAY, row(8, 3)), (DAY, "2\tshort line"), (DAY - dt.timedelta(2), "")]
    spark.createDataFrame(copies, "dt date, line string").write.parquet(f"{root}/cart_snapshot.parquet")
    return root


def test_repayments_take_the_reason_of_their_request(spark, shop):
    rows = {tuple(r) for r in analyses.ads_refund_stats(spark, shop).collect()}
    zero, money = Decimal("0.00"), Decimal("12.50")
    assert rows == {(dt.date(2026, 7, 14), "1502", "wrong item", 1, 1, 2, money, 0, zero),
                    (DAY, "1502", "wrong item", 0, 0, 0, zero, 1, money),
                    (DAY, None, None, 0, 0, 0, zero, 1, Decimal("4.00"))}


def test_unrated_comments_count_as_comments_only(spark, shop):
    assert [tuple(r) for r in analyses.ads_comment_stats(spark, shop).collect()] == [(DAY, "4", "kettle", 3, 1, 0, 0, 1)]


def test_cart_copies_are_compared_day_by_day(spark, shop):
    rows = {r["dt"]: tuple(r)[1:] for r in analyses.reconcile_cart_snapshot(spark, shop).collect()}
    assert rows == {DAY - dt.timedelta(2): (0, 0, 0, 0, 0), DAY - dt.timedelta(1): (1, 1, 0, 0, 0), DAY: (2, 2, 1, 1, 1)}
    stored = Warehouse(spark, default_location(spark, shop)).read("checks", "cart_disagreements")
    assert {(r["id"], r["kind"]) for r in stored.collect()} == {("1", "different"), ("2", "missing_in_snapshot"), ("8", "missing_in_feed")}


def test_calendar_knows_weeks_and_holidays(spark, shop):
    days = {r["date_id"]: r for r in analyses.dim_date(spark, shop).collect()}
    assert len(days) == 730 and max(days) == dt.date(2027, 12, 31)
    assert tuple(days[dt.date(2027, 1, 3)])[1:] == ("53", "7", "3", "1", "1", "2027", "0", "元旦")
    assert (days[DAY]["is_workday"], days[DAY]["holiday_id"], days[dt.date(2026, 7, 18)]["is_workday"]) == ("1", None, "0")


def test_totals_agree_with_the_facts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    since = lambda n: F.col("date_id").between(F.lit(C.shift(C.DEFAULT_DAY, 1 - n)).cast("date"), F.lit(C.DEFAULT_DAY).cast("date"))
    lines, users = tables.dwd_trade_order_detail_inc(spark, root), tables.dwd_user_register_inc(spark, root)
    levels = analyses.ads_order_stats_by_user_level(spark, root).groupBy("recent_days").agg(F.sum("order_total_amount")).collect()
    channels = analyses.ads_register_value_by_channel(spark, root)
    assert channels.where("order_user_count > register_count").count() == 0
    registered = dict(map(tuple, channels.groupBy("recent_days").agg(F.sum("register_count")).collect()))
    assert len(levels) == len(registered) == len(C.HORIZONS)
    for n, amount in levels:
        assert lines.where(since(n)).agg(F.sum("split_total_amount")).first()[0] == amount
        assert users.where(since(n)).count() == registered[n]


def test_displays_and_visits_equal_a_plain_count(spark, data_dir):
    root = f"{data_dir}/odd"
    shown, visits, devices = {}, {}, {}
    seen = set()
    for r in spark.read.parquet(f"{root}/app_log.parquet").drop("dt").collect():
        if repr(r) in seen or r.ts is None or not r.page or r.page.page_id is None:
            continue
        seen.add(repr(r))
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r.ts)).date()
        if day == DAY:
            for pos in [d.pos_id for d in r.displays or [] if d.pos_id]:
                shown[pos] = shown.get(pos, 0) + 1
                devices.setdefault(pos, set()).add(r.common.mid)
            if r.page.from_pos_id:
                visits[r.page.from_pos_id] = visits.get(r.page.from_pos_id, 0) + 1
    rows = analyses.ads_promotion_pos_stats(spark, root).where("recent_days = 1").collect()
    assert {r.pos_id: (r.display_count, r.display_user_count, r.visit_count) for r in rows} == {
        pos: (shown.get(pos, 0), len(devices.get(pos, set()) - {None}), visits.get(pos, 0)) for pos in shown.keys() | visits.keys()}


def test_searches_that_lead_to_a_product(spark, tmp_path):
    """Made-up searches: one keyword in three spellings, a session without an id, an empty keyword, one a week earlier."""
    noon = NOON * 1000
    views = [(noon, "a", "s1", "search", " Red  Shoe"), (noon + 5, "a", "s1", "good_detail", "1"), (noon + 9, "a", "s1", "search", "red shoe"),
             (noon, None, None, "search", "RED\tSHOE "), (noon + 1, "b", None, "good_detail", "1"), (noon, "b", "s2", "search", "  "),
             (noon - 7 * 86_400_000, "c", "s3", "search", "hat"), (noon - 7 * 86_400_000 + 1, "c", "s3", "good_detail", "1")]
    spark.createDataFrame(views, "ts long, mid string, sid string, page string, item string").selectExpr(
        "named_struct('ar', '1', 'ba', 'b', 'ch', 'web', 'is_new', '0', 'md', 'm', 'mid', mid, 'os', 'o', 'sid', sid, 'uid', '', 'vc', 'v') common",
        "named_struct('during_time', '5', 'item', item, 'item_type', if(page = 'search', 'keyword', 'sku_id'), 'last_page_id', '', 'page_id', page,"
        " 'from_pos_id', '', 'from_pos_seq', '', 'refer_id', '') page", "ts", "cast(null as array<string>) actions",
        "cast(null as array<string>) displays", "string(null) start", "string(null) err", "date'2026-07-15' dt").write.parquet(f"{tmp_path}/app_log.parquet")
    found = {tuple(r)[1:] for r in analyses.ads_search_keyword_stats(spark, str(tmp_path)).collect()}
    assert found == {(n, "red shoe", 3, 1, 1) for n in (1, 7, 30)} | {(30, "hat", 1, 1, 1)}
