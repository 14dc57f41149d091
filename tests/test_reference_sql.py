"""Spark tables and reports equal the reference SQL over the same landing tables."""

import pytest

from compare import diff
from emporium.plans import tables
from emporium.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, data_dir, name):
    root = f"{data_dir}/sf0.01"
    n_spark, n_ref, only_spark, only_ref = diff(getattr(tables, name)(spark, root), root, REFERENCE_SQL[name])
    assert (only_spark, only_ref) == ([], [])
    assert n_spark == n_ref


def test_odd_rows_run_everywhere(spark, data_dir):
    """Nulls, repeated rows and repeated keys must not break any table or report."""
    root = f"{data_dir}/odd"
    for name in ["dwd_trade_order_detail_inc", "dwd_user_login_inc", "dim_user_zip", "ads_page_path",
                 "dws_trade_user_sku_order_1d", "ads_order_stats_by_tm", "ads_order_by_province", "ads_traffic_stats_by_channel"]:
        n_spark, n_ref, only_spark, only_ref = diff(getattr(tables, name)(spark, root), root, REFERENCE_SQL[name])
        assert (only_spark, only_ref) == ([], []), name
