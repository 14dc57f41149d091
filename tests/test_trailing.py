"""Trailing totals of many days at once against those of each day."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from emporium.operators import snapshots as N
from emporium.operators import summaries as S
from pyspark.sql import functions as F


def test_trailing_days_equal_each_day(spark):
    buys = [("u1", "s1", 1), ("u1", "s1", 5), ("u1", "s2", 5), (None, "s1", 8), ("u2", None, 30), ("u1", "s1", 31)]
    rows = [(user, sku, *["name"] * len(S.SKU_NAMES), n, n, *[Decimal(n)] * 4, dt.date(2026, 6, 1) + dt.timedelta(n)) for user, sku, n in buys]
    names = ", ".join(f"{c} string" for c in ["user_id", "sku_id", *S.SKU_NAMES])
    sums = ", ".join(f"{c} {'decimal(16,2)' if kind == 'money' else 'bigint'}" for c, _, kind in S.USER_SKU_MEASURES)
    daily = spark.createDataFrame(rows, f"{names}, {sums}, dt date")
    found = N.user_sku_order_trailing(daily, "2026-06-03", "2026-07-10")
    for day in ("2026-06-03", "2026-06-09", "2026-07-02", "2026-07-10"):
        each = S.user_sku_order_nd(daily, day)
        assert Counter(found.where(F.col("dt") == day).select(*each.columns).collect()) == Counter(each.collect()) != Counter()
