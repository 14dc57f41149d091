"""The stored warehouse against the direct queries: repeated records, late rows, and state built in two ways."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from emporium import config as C
from emporium.operators import dimensions as D
from emporium.operators import facts as FT
from emporium.plans import daily, report_files, tables
from emporium.plans.events import TABLES
from emporium.sources.landing import LandingSources

LANDED = "2026-06-05"


def rows(df, columns=None):
    return Counter(map(str, df.select(*(columns or sorted(df.columns))).collect()))


def same(stored, direct):
    assert rows(stored, direct.columns) == rows(direct, direct.columns)


@pytest.fixture(scope="module")
def landed(spark, data_dir, tmp_path_factory):
    """Landing tables as they stand on the evening of a day, two orders of which lie three days back.

    The two late orders, their lines and payments, and a late change of a user are made up from the rows of other days.
    """
    root = str(tmp_path_factory.mktemp("landed"))
    for name in ("shop_snapshot", "cart_snapshot", "app_log"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").where(F.col("dt") <= LANDED).write.parquet(f"{root}/{name}.parquet")
    feed = spark.read.parquet(f"{data_dir}/sf0.001/db_changes.parquet")
    early = feed.where(F.to_date(F.timestamp_seconds("ts")) == F.lit("2026-06-02").cast("date"))
    late = early.where(F.col("xid").isin([r.xid for r in early.where("src_table = 'order_info' and op_type = 'insert'").select("xid").limit(2).collect()])
                       | ((F.col("src_table") == "user_info") & (F.col("op_type") == "update")))
    assert late.count() > 4
    feed = feed.where(F.col("dt") <= LANDED).join(late.select("src_table", "op_type", "ts", "data"), ["src_table", "op_type", "ts", "data"], "left_anti")
    feed.unionByName(late.withColumn("dt", F.lit(LANDED).cast("date"))).select(*late.columns).write.parquet(f"{root}/db_changes.parquet")
    return root


def test_late_rows_reach_every_layer(spark, landed):
    found = daily.refresh_late_days(spark, landed, LANDED)
    run = daily.as_of(spark, landed, C.shift(LANDED, -1), "reported")
    days = sorted({r.dt.isoformat() for r in found.select("dt").collect()})
    assert days == C.day_range(days[0], LANDED) and days[0] <= "2026-06-02"
    for day in ("2026-06-02", LANDED):
        same(found.where(F.col("dt") == day), tables.ads_order_by_province(spark, landed, day))
        for name in ("ads_order_stats_by_tm", "ads_new_order_user_stats", "ads_user_stats", "ads_order_to_pay_interval_avg"):
            same(report_files.read_report_day(run.wh, name, day), tables.REPORTS[name](spark, landed, day))
        same(run.wh.read_day("dws", "dws_trade_user_order_td", day), tables.dws_trade_user_order_td(spark, landed, day))
        same(run.wh.read_day("dws", "dws_user_user_login_td", day), tables.dws_user_user_login_td(spark, landed, day))
    src = LandingSources(spark, landed)
    for name, table in TABLES.items():
        same(run.wh.read(table.layer, name), table.build(src).where(F.col(table.day).isNotNull()))
    same(run.trade_flow_as_of(LANDED), FT.trade_flow_rebuild(src, LANDED))
    versions = run.wh.read("dim", "dim_user_zip").drop("dt").unionByName(run.wh.read_day("dim", "dim_user_zip_open", LANDED).drop("dt"))
    same(versions, D.dim_user_zip_rebuild(src, LANDED))


def test_landing_a_day_again_changes_nothing(spark, landed):
    run = daily.as_of(spark, landed, C.shift(LANDED, -1), "reported")
    run.know(LANDED)
    assert not any(run.add_landed(again=[LANDED]).values())


def test_state_built_at_once_equals_state_carried(spark, landed):
    run = daily.as_of(spark, landed, "2026-06-05", "carried")
    run.build_range(run.first_day, "2026-06-05")
    kept = [("dim", "dim_user_zip_open"), ("dim", "dim_user_zip"), ("dwd", "dwd_trade_trade_flow_acc_open"), ("dwd", "dwd_trade_trade_flow_acc"),
            *(("dws", t) for t in daily.TOTALS)]
    run.carry_state("2026-06-05")
    carried = {table: rows(run.wh.read(*table)) for table in kept}
    staged = [p.name for p in Path(run.wh.location, "_staging", run.wh.run_id).iterdir()]
    assert not any(name.startswith("user_zip") for name in staged)  # open versions are written once a day, not twice
    run.fill_state("2026-06-05")
    assert all(sum(found.values()) > 0 for found in carried.values())
    for table in kept:
        assert rows(run.wh.read(*table)) == carried[table], table
