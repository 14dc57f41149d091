"""Every warehouse table and report computed straight from a folder of landing tables.

Each public function takes ``(spark, root, day)`` and returns the table's rows
for that business day (or, for whole-history facts, all rows). History-based
tables (user versions, order milestones, to-date totals) are computed from all
history up to the day; ``plans.daily`` computes the same tables day by day
from stored state, and ``plans.daily.verify_incremental_state`` checks both
agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions.columns import lit_date
from ..operators import dimensions as D
from ..operators import facts as FT
from ..operators import reports as R
from ..operators import summaries as S
from ..sources.landing import LandingSources


class Inputs:
    """Facts and dimensions of one source, built lazily and shared within one plan."""

    def __init__(self, src):
        self.src = src
        self._memo: dict = {}

    def _get(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def order_lines(self) -> DataFrame:
        return self._get("lines", lambda: FT.order_detail(self.src))

    def payments(self) -> DataFrame:
        return self._get("pays", lambda: FT.pay_detail(self.src, self.order_lines()))

    def cart_adds(self) -> DataFrame:
        return self._get("carts", lambda: FT.cart_add(self.src))

    def coupon_uses(self) -> DataFrame:
        return self._get("coupons", lambda: FT.coupon_used(self.src))

    def favors(self) -> DataFrame:
        return self._get("favors", lambda: FT.favor_add(self.src))

    def page_views(self) -> DataFrame:
        return self._get("views", lambda: FT.page_view(self.src.log()))

    def logins(self) -> DataFrame:
        return self._get("logins", lambda: FT.user_login(self.page_views()))

    def dim(self, name: str, start: str, end: str | None = None) -> DataFrame:
        return self._get((name, start, end), lambda: D.SNAPSHOT_DIMENSIONS[name](self.src, start, end))

    # One-day summaries over a day range.
    def user_sku_order(self, start: str, end: str) -> DataFrame:
        return self._get(("usku", start, end), lambda: S.user_sku_order_1d(
            self.order_lines(), self.dim("dim_sku_full", start, end), start, end))

    def user_order(self, start: str, end: str) -> DataFrame:
        return self._get(("uorder", start, end), lambda: S.user_order_1d(self.order_lines(), start, end))

    def province_order(self, start: str, end: str) -> DataFrame:
        return self._get(("prov", start, end), lambda: S.province_order_1d(
            self.order_lines(), self.dim("dim_province_full", start, end), start, end))


def landing(spark: SparkSession, root: str) -> Inputs:
    return Inputs(LandingSources(spark, root))


def _day(df: DataFrame) -> DataFrame:
    return df.drop("dt")


# ----------------------------------------------------------------------------------------------
# Dimensions


def dim_sku_full(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    """One row per SKU on ``day`` with product, category path, brand and sorted attribute sets."""
    return landing(spark, root).dim("dim_sku_full", day)


def dim_province_full(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    """One row per province on ``day`` with codes and region name."""
    return landing(spark, root).dim("dim_province_full", day)


def dim_coupon_full(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    """One row per coupon on ``day`` with decoded type and scope and a readable rule."""
    return landing(spark, root).dim("dim_coupon_full", day)


def dim_activity_full(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    """One row per activity rule on ``day`` with the activity's details and a readable rule."""
    return landing(spark, root).dim("dim_activity_full", day)


def dim_promotion_pos_full(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    """Promotion slots on ``day``."""
    return landing(spark, root).dim("dim_promotion_pos_full", day)


def dim_promotion_refer_full(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    """Marketing channels on ``day``."""
    return landing(spark, root).dim("dim_promotion_refer_full", day)


def mask_user(spark: SparkSession, root: str) -> DataFrame:
    """Every captured user change with personal fields masked."""
    return D.mask_user(LandingSources(spark, root))


def dim_user_zip(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    """Masked user history as type-2 versions, as of ``day``."""
    return D.dim_user_zip_rebuild(LandingSources(spark, root), day)


# ----------------------------------------------------------------------------------------------
# Facts


def dwd_trade_cart_add_inc(spark: SparkSession, root: str) -> DataFrame:
    """Cart additions dated by when they were added."""
    return landing(spark, root).cart_adds()


def dwd_trade_order_detail_inc(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with buyer, province, promotion links and four amounts."""
    return landing(spark, root).order_lines()


def dwd_trade_pay_detail_suc_inc(spark: SparkSession, root: str) -> DataFrame:
    """Successful payments expanded to order lines, dated by payment callback."""
    return landing(spark, root).payments()


def dwd_trade_trade_flow_acc(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    """Order milestones as of ``day``; finished orders filed under their finish date."""
    return FT.trade_flow_rebuild(LandingSources(spark, root), day)


def dwd_tool_coupon_used_inc(spark: SparkSession, root: str) -> DataFrame:
    """Coupons spent on paid orders, dated by the time of use."""
    return landing(spark, root).coupon_uses()


def dwd_interaction_favor_add_inc(spark: SparkSession, root: str) -> DataFrame:
    """Favourite additions; cancellations ignored."""
    return landing(spark, root).favors()


def dwd_user_register_inc(spark: SparkSession, root: str) -> DataFrame:
    """New users with the device context of their registration page."""
    src = LandingSources(spark, root)
    return FT.user_register(src, src.log())


def dwd_traffic_page_view_inc(spark: SparkSession, root: str) -> DataFrame:
    """Page views flattened to device, session and page columns."""
    return landing(spark, root).page_views()


def dwd_user_login_inc(spark: SparkSession, root: str) -> DataFrame:
    """Per session, the first page view carrying a user id."""
    return landing(spark, root).logins()


def dwd_trade_cart_full(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    """Cart contents not yet ordered at the end of ``day``."""
    return FT.cart_full(LandingSources(spark, root), day)


# ----------------------------------------------------------------------------------------------
# One-day summaries


def dws_trade_user_sku_order_1d(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    return _day(landing(spark, root).user_sku_order(day, day))


def dws_trade_user_order_1d(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    return _day(landing(spark, root).user_order(day, day))


def dws_trade_user_cart_add_1d(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    return _day(S.user_cart_add_1d(landing(spark, root).cart_adds(), day))


def dws_trade_user_payment_1d(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    return _day(S.user_payment_1d(landing(spark, root).payments(), day))


def dws_trade_province_order_1d(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    return _day(landing(spark, root).province_order(day, day))


def dws_tool_user_coupon_coupon_used_1d(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    i = landing(spark, root)
    return _day(S.user_coupon_used_1d(i.coupon_uses(), i.dim("dim_coupon_full", day), day))


def dws_interaction_sku_favor_add_1d(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    i = landing(spark, root)
    return _day(S.sku_favor_add_1d(i.favors(), i.dim("dim_sku_full", day), day))


def dws_traffic_session_page_view_1d(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    return _day(S.session_page_view_1d(landing(spark, root).page_views(), day))


def dws_traffic_page_visitor_page_view_1d(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    return _day(S.page_visitor_page_view_1d(landing(spark, root).page_views(), day))


# ----------------------------------------------------------------------------------------------
# Trailing and to-date summaries


def _window_start(day: str) -> str:
    return C.shift(day, -29)


def dws_trade_user_sku_order_nd(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    i = landing(spark, root)
    return S.user_sku_order_nd(i.user_sku_order(_window_start(day), day), day)


def dws_trade_province_order_nd(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    i = landing(spark, root)
    return S.province_order_nd(i.province_order(_window_start(day), day), day)


def _order_td(i: Inputs, day: str) -> DataFrame:
    return S.user_order_td_rebuild(S.user_order_1d(i.order_lines().where(F.col("date_id") <= lit_date(day)),
                                                   "0001-01-01", day), day)


def dws_trade_user_order_td(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    return _order_td(landing(spark, root), day)


def dws_user_user_login_td(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    return S.user_login_td_rebuild(landing(spark, root).logins(), day)


# ----------------------------------------------------------------------------------------------
# Reports


def ads_traffic_stats_by_channel(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    i = landing(spark, root)
    return R.traffic_stats_by_channel(S.session_page_view_1d(i.page_views(), _window_start(day), day), day)


def ads_page_path(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    return R.page_path(landing(spark, root).page_views(), day)


def ads_user_change(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    logins = landing(spark, root).logins()
    return R.user_change(S.user_login_td_rebuild(logins, day), S.user_login_td_rebuild(logins, C.shift(day, -1)), day)


def ads_user_retention(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    return R.user_retention(S.user_login_td_rebuild(landing(spark, root).logins(), day), day)


def ads_user_stats(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    return R.user_stats(S.user_login_td_rebuild(landing(spark, root).logins(), day), day)


def ads_user_action(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    i = landing(spark, root)
    return R.user_action(S.page_visitor_page_view_1d(i.page_views(), day), S.user_cart_add_1d(i.cart_adds(), day),
                         i.user_order(day, day), S.user_payment_1d(i.payments(), day), day)


def ads_new_order_user_stats(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    return R.new_order_user_stats(_order_td(landing(spark, root), day), day)


def ads_order_continuously_user_count(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    return R.order_continuously_user_count(landing(spark, root).user_order(C.shift(day, -6), day), day)


def ads_repeat_purchase_by_tm(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    i = landing(spark, root)
    return R.repeat_purchase_by_tm(S.user_sku_order_nd(i.user_sku_order(_window_start(day), day), day), day)


def ads_order_stats_by_tm(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    i = landing(spark, root)
    daily = i.user_sku_order(_window_start(day), day)
    return R.order_stats_by_tm(daily, S.user_sku_order_nd(daily, day), day)


def ads_order_stats_by_cate(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    i = landing(spark, root)
    daily = i.user_sku_order(_window_start(day), day)
    return R.order_stats_by_cate(daily, S.user_sku_order_nd(daily, day), day)


def ads_sku_cart_num_top3_by_cate(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    i = landing(spark, root)
    return R.sku_cart_num_top3_by_cate(FT.cart_full(i.src, day), i.dim("dim_sku_full", day), day)


def ads_sku_favor_count_top3_by_tm(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    i = landing(spark, root)
    return R.sku_favor_count_top3_by_tm(S.sku_favor_add_1d(i.favors(), i.dim("dim_sku_full", day), day), day)


def ads_order_to_pay_interval_avg(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    return R.order_to_pay_interval_avg(FT.trade_flow_rebuild(LandingSources(spark, root), day), day)


def ads_order_by_province(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    i = landing(spark, root)
    daily = i.province_order(_window_start(day), day)
    return R.order_by_province(daily, S.province_order_nd(daily, day), day)


def ads_coupon_stats(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    i = landing(spark, root)
    return R.coupon_stats(S.user_coupon_used_1d(i.coupon_uses(), i.dim("dim_coupon_full", day), day), day)


REPORTS = {
    "ads_traffic_stats_by_channel": ads_traffic_stats_by_channel,
    "ads_page_path": ads_page_path,
    "ads_user_change": ads_user_change,
    "ads_user_retention": ads_user_retention,
    "ads_user_stats": ads_user_stats,
    "ads_user_action": ads_user_action,
    "ads_new_order_user_stats": ads_new_order_user_stats,
    "ads_order_continuously_user_count": ads_order_continuously_user_count,
    "ads_repeat_purchase_by_tm": ads_repeat_purchase_by_tm,
    "ads_order_stats_by_tm": ads_order_stats_by_tm,
    "ads_order_stats_by_cate": ads_order_stats_by_cate,
    "ads_sku_cart_num_top3_by_cate": ads_sku_cart_num_top3_by_cate,
    "ads_sku_favor_count_top3_by_tm": ads_sku_favor_count_top3_by_tm,
    "ads_order_to_pay_interval_avg": ads_order_to_pay_interval_avg,
    "ads_order_by_province": ads_order_by_province,
    "ads_coupon_stats": ads_coupon_stats,
}
