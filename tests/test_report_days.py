"""Reports of many days at once against those of each day."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from emporium.operators import report_days as RD
from emporium.operators import reports as R
from emporium.operators import summaries as S
from emporium.plans import report_files
from emporium.plans.store import Warehouse
from pyspark.sql import functions as F

FIRST, LAST = "2026-06-03", "2026-07-12"
DAYS = (FIRST, "2026-06-09", "2026-07-01", LAST)


def day(n):
    return dt.date(2026, 6, 1) + dt.timedelta(n)


@pytest.fixture(scope="module")
def orders(spark):
    """Made-up orders: buyers and brands that are unknown, that pause for weeks, or that a brand's new name splits in two."""
    some = random.Random(5)
    rows = []
    for n in [*some.choices(range(20), k=60), *some.choices(range(45), k=60)]:
        brand = some.choice("ab") if n < 25 else some.choice("bc")
        names = {c: f"{c} {brand}" for c in S.SKU_NAMES} | {"tm_name": None if brand == "a" else f"{brand}{n // 20}"}
        rows.append((some.choice(["u1", "u2", "u3", "u4", None]), f"s{brand}", *names.values(), some.choice([1, 1, 2]), 1, *[Decimal(1)] * 4, day(n)))
    names = ", ".join(f"{c} string" for c in ["user_id", "sku_id", *S.SKU_NAMES])
    sums = ", ".join(f"{c} {'decimal(16,2)' if kind == 'money' else 'bigint'}" for c, _, kind in S.USER_SKU_MEASURES)
    return spark.createDataFrame(rows, f"{names}, {sums}, dt date").cache()


def same(found, each):
    for d in DAYS:
        one = each(d)
        assert Counter(map(str, found.where(F.col("dt") == d).select(*one.columns).collect())) == Counter(map(str, one.collect())) != Counter(), d


def test_order_reports(spark, orders):
    nd = lambda d: S.user_sku_order_nd(orders, d)
    same(RD.order_stats_by_tm(orders, FIRST, LAST), lambda d: R.order_stats_by_tm(orders, nd(d), d))
    same(RD.order_stats_by_cate(orders, FIRST, LAST), lambda d: R.order_stats_by_cate(orders, nd(d), d))
    same(RD.repeat_purchase_by_tm(orders, FIRST, LAST).withColumn("recent_days", F.col("recent_days").cast("bigint")),
         lambda d: R.repeat_purchase_by_tm(nd(d), d))


def test_traffic_report(spark):
    some = random.Random(6)
    rows = [(some.choice(["web", "app", None]), some.choice(["m1", "m2", "m3", None]), some.randrange(90_000), some.choice([1, 2, 5]), day(some.randrange(45)))
            for _ in range(150)]
    sessions = spark.createDataFrame(rows, "channel string, mid_id string, during_time_1d bigint, page_count_1d bigint, dt date").cache()
    same(RD.traffic_stats_by_channel(sessions, FIRST, LAST), lambda d: R.traffic_stats_by_channel(sessions, d))


def test_days_are_replaced_each_by_itself(spark, tmp_path):
    wh, report = Warehouse(spark, str(tmp_path)), "ads_page_path"
    rows = lambda *days: spark.createDataFrame([(day(n), "step-1:home", None, n) for n in days], report_files.REPORT_SCHEMAS[report])
    report_files.write_report_days(wh, report, rows(1, 2, 3), ["2026-06-02", "2026-06-03", "2026-06-04"])
    report_files.write_report_days(wh, report, rows(2, 4), ["2026-06-03", "2026-06-04"])
    assert {r.path_count for r in report_files.read_report_history(wh, report).collect()} == {1, 2}
    assert report_files.read_report_day(wh, report, "2026-06-04").count() == 0
