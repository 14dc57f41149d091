"""The daily warehouse run: ingest, dimensions, facts, summaries, reports, publishing.

Every step reads stored tables and replaces its own partitions, so a step can
be rerun, and a stopped run restarted, with the same result. What lands on a
day is filed under the days on which it happened, by business key
(``plans.events``). State carried from day to day (user versions, the open
order set, to-date totals) is read from ``D - 1`` and written to ``D``. When
rows land late, summaries of the days that changed are computed anew, and state
and reports from the earliest of them on; earlier days stay as they are.

The ``(spark, root, ...)`` functions at the bottom are the job entry points;
they make sure the raw layer is loaded and the state of the previous day
exists (rebuilding it from history when asked), then run one step and return
per-table row counts.
"""

from __future__ import annotations

import logging
import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions.columns import lit_date
from ..operators import dimensions as D
from ..operators import facts as FT
from ..operators import report_days as RD
from ..operators import reports as R
from ..operators import snapshots as N
from ..operators import summaries as S
from ..parallel import together
from ..sources import ingest
from ..sources.landing import LandingSources
from . import report_files
from .events import LINES, TABLES, EventTables
from .store import Warehouse, WarehouseSources, default_location

log = logging.getLogger(__name__)

TOTALS = ["dws_trade_user_order_td", "dws_user_user_login_td"]


class MissingState(RuntimeError):
    """The previous day's state is missing and no rebuild was requested."""


class DailyRun:
    """One warehouse fed by one landing folder.

    With ``until``, it knows only what landed up to that day. ``raw_location`` names a warehouse whose raw layer it shares.
    """

    def __init__(self, spark: SparkSession, root: str, location: str | None = None,
                 first_day: str = C.FIRST_DAY, until: str | None = None, raw_location: str | None = None):
        self.spark = spark
        self.root = root
        self.wh = Warehouse(spark, location or default_location(spark, root))
        self.raw_wh = Warehouse(spark, raw_location) if raw_location else self.wh
        self.landing = LandingSources(spark, root)
        self.first_day = first_day
        self.know(until)

    def know(self, until: str | None) -> None:
        """From now on, use what landed up to ``until``."""
        self.until = until
        self.raw = WarehouseSources(self.raw_wh).within("0001-01-01", until or C.OPEN_END)
        self.events = EventTables(self.wh, self.raw)

    def _count_day(self, layer: str, table: str, day: str) -> int:
        return self.wh.read_day(layer, table, day).count()

    def _mark(self, wh: Warehouse, what: str, days: list[str]) -> None:
        marks = self.spark.createDataFrame([(d,) for d in days], "dt string").withColumn("x", F.lit(1))
        wh.write_by_date(marks, "meta", what)

    # Raw layer ---------------------------------------------------------------------------------
    def ingest(self, days: list[str] | None = None) -> dict[str, DataFrame]:
        """Loads landing days, all unless given, into the raw layer."""
        wh, landing = self.raw_wh, self.landing
        snaps = ingest.load_snapshots(wh, landing, days)
        feed = ingest.load_change_feed(wh, landing, days)
        logs = ingest.load_click_log(wh, landing, days)
        self.know(self.until)
        if days is None:
            found = landing.feed().select("dt").union(landing.log().select("dt")).union(landing.shop_lines().select("dt"))
            self._mark(wh, "loaded", [r.dt.isoformat() for r in found.distinct().collect()])
            self.spark.createDataFrame([(1,)], "x int").write.mode("overwrite").parquet(wh.path("ods", "_all_loaded"))
        else:
            self._mark(wh, "loaded", days)
        return {"snapshots": snaps, "feed": feed, "log": logs}

    def add_landed(self, again: list[str] | None = None) -> dict[str, list[str]]:
        """Files what has landed since the last time, and on days to be added again, under the days on which it happened.

        Returns the days that changed, by table.
        """
        added = set(self.wh.days("meta", "added")) - set(again or [])
        new = [d for d in self.raw_wh.days("meta", "loaded") if d not in added and d <= (self.until or C.OPEN_END)]
        if not new:
            return {}
        changed = self.events.add(new, max(added, default=None))
        self._mark(self.wh, "added", new)
        return changed

    def ensure_raw(self) -> None:
        if not self.raw_wh.exists(self.raw_wh.path("ods", "_all_loaded") + "/_SUCCESS"):
            self.ingest(None)

    # Dimensions --------------------------------------------------------------------------------
    def dimensions(self, day: str, rebuild: bool = False) -> list[tuple[str, int]]:
        self.catch_up()
        together(partial(self.wh.write_day, build(self.raw, day), "dim", name, day) for name, build in D.SNAPSHOT_DIMENSIONS.items())
        out = [(name, self._count_day("dim", name, day)) for name in D.SNAPSHOT_DIMENSIONS]
        self.user_zip(day, rebuild)
        return [*out, ("dim_user_zip", self._count_day("dim", "dim_user_zip_open", day))]

    def user_zip(self, day: str, rebuild: bool = False) -> None:
        """Stores the open versions after ``day`` under ``day`` and the versions closed on ``day - 1``."""
        prev = C.shift(day, -1)
        if day == self.first_day:
            open_prev = None
        elif self.wh.has_partition("dim", "dim_user_zip_open", prev):
            open_prev = self.wh.read_day("dim", "dim_user_zip_open", prev).drop("dt")
        elif rebuild:
            self._rebuild_user_zip(prev)
            open_prev = self.wh.read_day("dim", "dim_user_zip_open", prev).drop("dt")
        else:
            raise MissingState(f"open user versions of {prev} are missing")
        todays = self.events.day("user_versions", day)
        if open_prev is None:
            opened = todays.withColumn("end_date", lit_date(C.OPEN_END))
            closed = opened.limit(0)
        else:
            opened, closed = D.dim_user_zip_advance(open_prev, todays, day)
        self.wh.write_day(opened, "dim", "dim_user_zip_open", day)
        self.wh.write_day(closed, "dim", "dim_user_zip", prev)

    def _rebuild_user_zip(self, day: str) -> None:
        allv = self.wh.stage(D.user_history(self.events.until("user_versions", day)), f"user_zip_rebuild_{day}")
        self.wh.write_day(allv.where(F.col("end_date") == lit_date(C.OPEN_END)), "dim", "dim_user_zip_open", day)
        closed = allv.where(F.col("end_date") != lit_date(C.OPEN_END)).withColumn("dt", F.col("end_date"))
        self.wh.write_by_date(closed, "dim", "dim_user_zip")

    # Facts -------------------------------------------------------------------------------------
    def facts(self, day: str, rebuild: bool = False) -> list[tuple[str, int]]:
        """The ten facts of ``day``; whatever has landed is filed first, late rows under their own days."""
        self.catch_up()
        self.trade_flow(day, rebuild)
        self.wh.write_day(FT.cart_full(self.raw, day), "dwd", "dwd_trade_cart_full", day)
        counts = [(name, self.events.day(name, day).count()) for name, table in TABLES.items() if table.layer == "dwd"]
        return counts + [(t, self._count_day("dwd", t, day)) for t in ("dwd_trade_trade_flow_acc", "dwd_trade_cart_full")]

    def trade_flow(self, day: str, rebuild: bool = False) -> None:
        """Advances the open order set; finished orders go under their finish date."""
        prev = C.shift(day, -1)
        if day == self.first_day:
            open_prev = self._flow_as_of(day).limit(0).drop("dt")
        elif self.wh.has_partition("dwd", "dwd_trade_trade_flow_acc_open", prev):
            open_prev = self.wh.read_day("dwd", "dwd_trade_trade_flow_acc_open", prev).drop("dt")
        elif rebuild:
            allrows = self.wh.stage(self._flow_as_of(prev), f"flow_rebuild_{prev}")
            self.wh.write_day(allrows.where(F.col("dt") == lit_date(C.OPEN_END)), "dwd",
                              "dwd_trade_trade_flow_acc_open", prev)
            self.wh.write_by_date(allrows.where(F.col("dt") != lit_date(C.OPEN_END)), "dwd", "dwd_trade_trade_flow_acc")
            open_prev = self.wh.read_day("dwd", "dwd_trade_trade_flow_acc_open", prev).drop("dt")
        else:
            raise MissingState(f"open orders of {prev} are missing")
        today = (self.events.day(name, day) for name in ("orders_placed", "orders_paid", "orders_finished"))
        rows = self.wh.stage(FT.trade_flow_advance(open_prev, *today), f"flow_{day}")
        self.wh.write_day(rows.where(F.col("dt") == lit_date(C.OPEN_END)), "dwd", "dwd_trade_trade_flow_acc_open", day)
        self.wh.write_day(rows.where(F.col("dt") == lit_date(day)), "dwd", "dwd_trade_trade_flow_acc", day)

    def _flow_as_of(self, day: str) -> DataFrame:
        return FT.trade_flow(*(self.events.until(name, day) for name in ("orders_placed", "orders_paid", "orders_finished")))

    def trade_flow_as_of(self, day: str) -> DataFrame:
        """Closed orders up to ``day`` plus the open set stored for ``day``."""
        closed = self.wh.read("dwd", "dwd_trade_trade_flow_acc").where(F.col("dt") <= lit_date(day))
        return closed.unionByName(self.wh.read_day("dwd", "dwd_trade_trade_flow_acc_open", day)
                                  .withColumn("dt", lit_date(C.OPEN_END)))

    # Summaries ---------------------------------------------------------------------------------
    def summaries_1d(self, day: str) -> list[tuple[str, int]]:
        sku = self.wh.read_day("dim", "dim_sku_full", day)
        lines = self.events.day("dwd_trade_order_detail_inc", day)
        views = self.events.day("dwd_traffic_page_view_inc", day)
        built = {
            "dws_trade_user_sku_order_1d": S.user_sku_order_1d(lines, sku, day),
            "dws_trade_user_order_1d": S.user_order_1d(lines, day),
            "dws_trade_user_cart_add_1d": S.user_cart_add_1d(self.events.day("dwd_trade_cart_add_inc", day), day),
            "dws_trade_user_payment_1d": S.user_payment_1d(self.events.day("dwd_trade_pay_detail_suc_inc", day), day),
            "dws_trade_province_order_1d": S.province_order_1d(lines, self.wh.read_day("dim", "dim_province_full", day),
                                                               day),
            "dws_tool_user_coupon_coupon_used_1d": S.user_coupon_used_1d(
                self.events.day("dwd_tool_coupon_used_inc", day), self.wh.read_day("dim", "dim_coupon_full", day), day),
            "dws_interaction_sku_favor_add_1d": S.sku_favor_add_1d(
                self.events.day("dwd_interaction_favor_add_inc", day), sku, day),
            "dws_traffic_session_page_view_1d": S.session_page_view_1d(views, day),
            "dws_traffic_page_visitor_page_view_1d": S.page_visitor_page_view_1d(views, day),
        }
        together(partial(self.wh.write_day, df, "dws", name, day) for name, df in built.items())
        return [(name, self._count_day("dws", name, day)) for name in built]

    def summaries_nd(self, day: str) -> list[tuple[str, int]]:
        self.write_trailing(day)
        return [(t, self._count_day("dws", t, day)) for t in
                ("dws_trade_user_sku_order_nd", "dws_trade_province_order_nd")]

    def write_trailing(self, day: str) -> None:
        start = C.shift(day, -29)
        usku = self.wh.read_days("dws", "dws_trade_user_sku_order_1d", start, day)
        prov = self.wh.read_days("dws", "dws_trade_province_order_1d", start, day)
        self.wh.write_day(S.user_sku_order_nd(usku, day), "dws", "dws_trade_user_sku_order_nd", day)
        self.wh.write_day(S.province_order_nd(prov, day), "dws", "dws_trade_province_order_nd", day)

    def write_trailing_days(self, days: list[str]) -> None:
        """``write_trailing`` for many days, ascending, in one job a table."""
        if not days:
            return
        for name, source, build in (("dws_trade_user_sku_order_nd", "dws_trade_user_sku_order_1d", N.user_sku_order_trailing),
                                    ("dws_trade_province_order_nd", "dws_trade_province_order_1d", N.province_order_trailing)):
            daily = self.wh.read_days("dws", source, C.shift(days[0], -29), days[-1])
            rows = build(daily, days[0], days[-1]).where(F.col("dt").isin([C.as_date(d) for d in days]))
            ordered = [r.dt.isoformat() for r in daily.select("dt").distinct().collect()]
            empty = self.spark.createDataFrame([], rows.schema)
            self.wh.write_by_date(rows, "dws", name)
            together(partial(self.wh.write_day, empty, "dws", name, d) for d in days
                     if not any(C.shift(d, -29) <= o <= d for o in ordered))

    def summaries_td(self, day: str, rebuild: bool = False) -> list[tuple[str, int]]:
        for table in TOTALS:
            self.carry_total(table, day, rebuild)
        return [(table, self._count_day("dws", table, day)) for table in TOTALS]

    def carry_total(self, table: str, day: str, rebuild: bool = False) -> None:
        """Adds ``day`` to the to-date totals of the day before."""
        prev = C.shift(day, -1)
        if day == self.first_day:
            previous = None
        elif self.wh.has_partition("dws", table, prev) or rebuild:
            if not self.wh.has_partition("dws", table, prev):
                self._rebuild_td(table, prev)
            previous = self.wh.read_day("dws", table, prev).drop("dt")
        else:
            raise MissingState(f"{table} of {prev} is missing")
        if table == "dws_trade_user_order_td":
            today, start, advance = self.wh.read_day("dws", "dws_trade_user_order_1d", day), S.user_order_td_rebuild, S.user_order_td_advance
        else:
            today, start, advance = self.events.day("dwd_user_login_inc", day), S.user_login_td_rebuild, S.user_login_td_advance
        self.wh.write_day(start(today, day) if previous is None else advance(previous, today, day), "dws", table, day)

    def _rebuild_td(self, table: str, day: str) -> None:
        """Rebuilds a to-date table from history; one-day partitions are used where stored, facts otherwise."""
        if table == "dws_trade_user_order_td":
            rows = S.user_order_td_rebuild(S.user_order_1d(self.events.until(LINES, day), self.first_day, day), day)
        else:
            rows = S.user_login_td_rebuild(self.events.until("dwd_user_login_inc", day), day)
        self.wh.write_day(rows, "dws", table, day)

    # Reports -----------------------------------------------------------------------------------
    def report_frames(self, day: str) -> dict[str, DataFrame]:
        wh = self.wh
        prev = C.shift(day, -1)
        start = C.shift(day, -29)
        usku_daily = wh.read_days("dws", "dws_trade_user_sku_order_1d", day, day)
        usku_nd = wh.read_day("dws", "dws_trade_user_sku_order_nd", day)
        login_td = wh.read_day("dws", "dws_user_user_login_td", day)
        # Before the first day of history nobody has logged in.
        login_td_prev = (login_td.limit(0) if day == self.first_day
                         else wh.read_day("dws", "dws_user_user_login_td", prev))
        return {
            "ads_traffic_stats_by_channel": R.traffic_stats_by_channel(
                wh.read_days("dws", "dws_traffic_session_page_view_1d", start, day), day),
            "ads_page_path": R.page_path(self.events.day("dwd_traffic_page_view_inc", day), day),
            "ads_user_change": R.user_change(login_td, login_td_prev, day),
            "ads_user_retention": R.user_retention(login_td, day),
            "ads_user_stats": R.user_stats(login_td, day),
            "ads_user_action": R.user_action(
                wh.read_day("dws", "dws_traffic_page_visitor_page_view_1d", day),
                wh.read_day("dws", "dws_trade_user_cart_add_1d", day), wh.read_day("dws", "dws_trade_user_order_1d", day),
                wh.read_day("dws", "dws_trade_user_payment_1d", day), day),
            "ads_new_order_user_stats": R.new_order_user_stats(wh.read_day("dws", "dws_trade_user_order_td", day), day),
            "ads_order_continuously_user_count": R.order_continuously_user_count(
                wh.read_days("dws", "dws_trade_user_order_1d", C.shift(day, -6), day), day),
            "ads_repeat_purchase_by_tm": R.repeat_purchase_by_tm(usku_nd, day),
            "ads_order_stats_by_tm": R.order_stats_by_tm(usku_daily, usku_nd, day),
            "ads_order_stats_by_cate": R.order_stats_by_cate(usku_daily, usku_nd, day),
            "ads_sku_cart_num_top3_by_cate": R.sku_cart_num_top3_by_cate(
                wh.read_day("dwd", "dwd_trade_cart_full", day), wh.read_day("dim", "dim_sku_full", day), day),
            "ads_sku_favor_count_top3_by_tm": R.sku_favor_count_top3_by_tm(
                wh.read_day("dws", "dws_interaction_sku_favor_add_1d", day), day),
            "ads_order_to_pay_interval_avg": R.order_to_pay_interval_avg(self.trade_flow_as_of(day), day),
            "ads_order_by_province": R.order_by_province(
                wh.read_day("dws", "dws_trade_province_order_1d", day),
                wh.read_day("dws", "dws_trade_province_order_nd", day), day),
            "ads_coupon_stats": R.coupon_stats(wh.read_day("dws", "dws_tool_user_coupon_coupon_used_1d", day), day),
        }

    def reports(self, day: str) -> list[tuple[str, int]]:
        self.write_reports(day)
        return [(name, report_files.read_report_day(self.wh, name, day).count()) for name in R_NAMES]

    def write_reports(self, day: str) -> None:
        together(partial(report_files.write_report_day, self.wh, name, df, day) for name, df in self.report_frames(day).items())

    def write_reports_days(self, days: list[str]) -> None:
        """``write_reports`` for many days, ascending. The reports that take most of the time need one job each for all of them."""
        if not days:
            return
        first, last = days[0], days[-1]
        sessions, orders = (self.wh.read_days("dws", name, C.shift(first, -29), last)
                            for name in ("dws_traffic_session_page_view_1d", "dws_trade_user_sku_order_1d"))
        at_once = {"ads_traffic_stats_by_channel": RD.traffic_stats_by_channel(sessions, first, last),
                   "ads_page_path": R.page_paths(self.wh.read_days("dwd", "dwd_traffic_page_view_inc", first, last)),
                   **{name: build(orders, first, last) for name, build in (
                       ("ads_order_stats_by_tm", RD.order_stats_by_tm), ("ads_order_stats_by_cate", RD.order_stats_by_cate),
                       ("ads_repeat_purchase_by_tm", RD.repeat_purchase_by_tm))}}

        def write_others(day: str) -> None:
            together(partial(report_files.write_report_day, self.wh, name, df, day)
                     for name, df in self.report_frames(day).items() if name not in at_once)

        together([*(partial(report_files.write_report_days, self.wh, name, df, days) for name, df in at_once.items()),
                  *(partial(write_others, d) for d in days)])

    def publish(self, day: str, max_bad_ratio: float = C.MAX_BAD_RATIO) -> DataFrame:
        return report_files.publish(self.wh, list(R_NAMES), day, max_bad_ratio)

    # Whole day ---------------------------------------------------------------------------------
    def run_day(self, day: str, rebuild: bool = False) -> list[tuple[str, str, int]]:
        """Ingests landing day ``day``, builds every layer for it and corrects the days before that it changes."""
        loaded = self.ingest([day])
        rows = [("ods", f"ods_{r['src_table']}_full", int(r["loaded"])) for r in loaded["snapshots"].collect()]
        rows += [("ods", f"ods_{r['src_table']}_inc", int(r["loaded"])) for r in loaded["feed"].collect()]
        rows += [("ods", "ods_log_inc", int(r["loaded"])) for r in loaded["log"].collect()]
        self.catch_up(again=[day])
        rows += [("dim", t, n) for t, n in self.dimensions(day, rebuild)]
        rows += [("dwd", t, n) for t, n in self.facts(day, rebuild)]
        rows += [("dws", t, n) for t, n in self.summaries_1d(day)]
        rows += [("dws", t, n) for t, n in self.summaries_nd(day)]
        rows += [("dws", t, n) for t, n in self.summaries_td(day, rebuild)]
        rows += [("ads", t, n) for t, n in self.reports(day)]
        self._mark(self.wh, "history_built", [day])
        published = self.publish(day)
        failed = [r["report"] for r in published.collect() if not r["published"]]
        if failed:
            raise RuntimeError(f"reports refused for {day}: {failed}")
        return rows

    def catch_up(self, again: list[str] | None = None) -> list[str]:
        """Files what has landed (see ``add_landed``) and brings what was built of the days that changed, and after them, up to date.

        Only the one-day summaries of the days that changed are computed anew. State is carried again from the day before
        the earliest of them, so that no older history is read. Days and tables that were never built stay so. Returns the
        days whose reports were replaced.
        """
        changed = self.add_landed(again)
        built = self.wh.days("meta", "history_built") if changed else []
        touched = sorted({d for days in changed.values() for d in days}.intersection(built))
        if not touched:
            return []
        days = [d for d in built if d >= touched[0]]
        together(partial(self.wh.replace_days, df.where(F.col("dt").isin([C.as_date(d) for d in touched])), "dws", name, touched)
                 for name, df in self.one_day_summaries(touched[0], touched[-1]).items())
        self.carry_state(days[-1], since=days[0])
        self.write_trailing_days([d for d in days if self.wh.has_partition("dws", "dws_trade_user_sku_order_nd", d)])
        reported = [d for d in days if self.wh.exists(report_files.day_path(self.wh, R_NAMES[0], d))]
        self.write_reports_days(reported)
        return reported

    # Making sure earlier steps have run ----------------------------------------------------------
    def build_range(self, start: str, end: str) -> None:
        """Builds the snapshot dimensions, facts and one-day summaries of every day in [start, end].

        One job per table covers the whole range (rows carry their own day), which
        is how history is filled in when daily partitions are missing.
        """
        src, days = self.raw, C.day_range(start, end)
        together(partial(self.wh.write_range, build(src, start, end), "dim", name, days)
                 for name, build in D.SNAPSHOT_DIMENSIONS.items())
        self.catch_up()
        carts = src.snapshot("cart_info", start, end).where(F.col("is_ordered") == "0").select(
            "id", "user_id", "sku_id", "sku_name", "sku_num", "dt")
        self.wh.write_range(carts, "dwd", "dwd_trade_cart_full", days)
        together(partial(self.wh.write_range, df, "dws", name, days) for name, df in self.one_day_summaries(start, end).items())
        self._mark(self.wh, "history_built", days)

    def one_day_summaries(self, start: str, end: str) -> dict[str, DataFrame]:
        """The nine one-day summaries of every day in [start, end], from stored facts and dimensions."""
        def fact(name):
            return self.wh.read_days("dwd", name, start, end).drop("dt")

        sku = self.wh.read_days("dim", "dim_sku_full", start, end)
        rlines, views = fact("dwd_trade_order_detail_inc"), fact("dwd_traffic_page_view_inc")
        return {
            "dws_trade_user_sku_order_1d": S.user_sku_order_1d(rlines, sku, start, end),
            "dws_trade_user_order_1d": S.user_order_1d(rlines, start, end),
            "dws_trade_user_cart_add_1d": S.user_cart_add_1d(fact("dwd_trade_cart_add_inc"), start, end),
            "dws_trade_user_payment_1d": S.user_payment_1d(fact("dwd_trade_pay_detail_suc_inc"), start, end),
            "dws_trade_province_order_1d": S.province_order_1d(
                rlines, self.wh.read_days("dim", "dim_province_full", start, end), start, end),
            "dws_tool_user_coupon_coupon_used_1d": S.user_coupon_used_1d(
                fact("dwd_tool_coupon_used_inc"), self.wh.read_days("dim", "dim_coupon_full", start, end), start, end),
            "dws_interaction_sku_favor_add_1d": S.sku_favor_add_1d(fact("dwd_interaction_favor_add_inc"), sku, start,
                                                                   end),
            "dws_traffic_session_page_view_1d": S.session_page_view_1d(views, start, end),
            "dws_traffic_page_visitor_page_view_1d": S.page_visitor_page_view_1d(views, start, end),
        }

    def carry_state(self, end: str, since: str | None = None) -> None:
        """Carries user versions, open orders and to-date totals day by day to ``end``, from the first day of history or ``since``.

        Tables whose state before ``since`` is not stored are left out.
        """
        since = since or self.first_day
        before = C.shift(since, -1)
        steps = {("dim", "dim_user_zip_open"): self.user_zip, ("dwd", "dwd_trade_trade_flow_acc_open"): self.trade_flow,
                 **{("dws", t): partial(self.carry_total, t) for t in TOTALS}}

        def carry(step) -> None:
            for d in C.day_range(since, end):
                step(d)

        together(partial(carry, step) for table, step in steps.items() if since == self.first_day or self.wh.has_partition(*table, before))

    def build_totals_input(self, start: str, end: str) -> None:
        """Files what has landed and builds the orders per user of every day in [start, end], from which totals are carried."""
        self.catch_up()
        orders = S.user_order_1d(self.wh.read("dwd", LINES).drop("dt"), start, end)
        self.wh.write_range(orders, "dws", "dws_trade_user_order_1d", C.day_range(start, end))

    def fill_state(self, last: str) -> None:
        """Builds the state of every day up to ``last`` at once, with the rows that carrying it day by day gives."""
        first, days = self.first_day, C.day_range(self.first_day, last)
        history = self.wh.stage(D.user_history(self.events.until("user_versions", last)), f"history_{last}")
        flow = self.wh.stage(self._flow_as_of(last), f"flow_{last}")
        orders, logins = self.wh.read_days("dws", "dws_trade_user_order_1d", first, last), self.events.until("dwd_user_login_inc", last)
        built = {
            ("dim", "dim_user_zip"): history.where(F.col("end_date") < lit_date(C.OPEN_END)).withColumn("dt", F.col("end_date")),
            ("dim", "dim_user_zip_open"): N.open_user_versions(history, first, last),
            ("dwd", "dwd_trade_trade_flow_acc"): flow.where(F.col("dt") < lit_date(C.OPEN_END)),
            ("dwd", "dwd_trade_trade_flow_acc_open"): N.open_orders(flow, first, last),
            ("dws", "dws_trade_user_order_td"): N.user_order_totals(orders, first, last),
            ("dws", "dws_user_user_login_td"): N.user_login_totals(logins, first, last),
        }
        together(partial(self.wh.write_range, rows, *table, days) for table, rows in built.items())

    def build_all(self, last: str) -> None:
        """Builds every day of history up to ``last``, reports included."""
        days = C.day_range(self.first_day, last)
        self.build_range(self.first_day, last)
        self.fill_state(last)
        self.write_trailing_days(days)
        self.write_reports_days(days)

    def ensure_history(self, start: str, end: str) -> None:
        self.ensure_raw()
        self.catch_up()
        start = max(start, self.first_day)
        missing = [d for d in C.day_range(start, end) if not self.wh.has_partition("meta", "history_built", d)]
        if missing:
            self.build_range(min(missing), max(missing))


R_NAMES = ("ads_traffic_stats_by_channel", "ads_page_path", "ads_user_change", "ads_user_retention",
           "ads_user_stats", "ads_user_action", "ads_new_order_user_stats", "ads_order_continuously_user_count",
           "ads_repeat_purchase_by_tm", "ads_order_stats_by_tm", "ads_order_stats_by_cate",
           "ads_sku_cart_num_top3_by_cate", "ads_sku_favor_count_top3_by_tm", "ads_order_to_pay_interval_avg",
           "ads_order_by_province", "ads_coupon_stats")


def _counts(spark: SparkSession, rows: list[tuple[str, int]], day: str) -> DataFrame:
    return spark.createDataFrame([(t, n) for t, n in rows], "table_name string, row_count bigint").select(
        "table_name", lit_date(day).alias("dt"), "row_count")


def as_of(spark: SparkSession, root: str, day: str, name: str = "as-of") -> DailyRun:
    """A warehouse of its own with what landed up to ``day``, beside the main one, whose raw layer it reads."""
    main = DailyRun(spark, root)
    main.ensure_raw()
    return DailyRun(spark, root, f"{main.wh.location}/{name}-{day}", until=day, raw_location=main.wh.location)


def _ensure_history(run: DailyRun, day: str, days_back: int) -> None:
    run.ensure_history(C.shift(day, -days_back), day)


# ----------------------------------------------------------------------------------------------
# Job entry points


def build_dimensions_day(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    """Writes the six snapshot dimensions for ``day`` and advances the user history to ``day``."""
    run = DailyRun(spark, root)
    run.ensure_raw()
    return _counts(spark, run.dimensions(day, rebuild=True), day)


def build_facts_day(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    """Writes the ten facts for ``day`` (late rows merged into their own days)."""
    run = DailyRun(spark, root)
    run.ensure_raw()
    return _counts(spark, run.facts(day, rebuild=True), day)


def build_summaries_1d(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    """Writes the nine one-day summaries for ``day``."""
    run = DailyRun(spark, root)
    run.ensure_history(day, day)
    return _counts(spark, run.summaries_1d(day), day)


def build_summaries_nd(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    """Writes the 7- and 30-day summaries for ``day`` from the stored one-day partitions."""
    run = DailyRun(spark, root)
    _ensure_history(run, day, 29)
    return _counts(spark, run.summaries_nd(day), day)


def build_summaries_td(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY,
                       rebuild: bool = True) -> DataFrame:
    """Writes the to-date totals for ``day`` from ``day - 1`` (rebuilt from history when missing and asked)."""
    run = DailyRun(spark, root)
    run.ensure_history(day, day)
    return _counts(spark, run.summaries_td(day, rebuild), day)


def build_reports_day(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    """Computes the sixteen reports for ``day`` and replaces day ``day`` in each report's TSV history."""
    run = DailyRun(spark, root)
    _ensure_history(run, day, 29)
    if not run.wh.has_partition("dwd", "dwd_trade_trade_flow_acc_open", day):
        run.trade_flow(day, rebuild=True)
    run.summaries_nd(day)
    if day > run.first_day:
        run.summaries_td(C.shift(day, -1), rebuild=True)
    run.summaries_td(day, rebuild=True)
    return _counts(spark, run.reports(day), day)


def publish_reports(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY,
                    max_bad_ratio: float = C.MAX_BAD_RATIO) -> DataFrame:
    """Publishes day ``day`` of every report, refusing any whose bad-row share exceeds the limit."""
    run = DailyRun(spark, root)
    if not all(run.wh.exists(report_files.day_path(run.wh, r, day)) for r in R_NAMES):
        build_reports_day(spark, root, day)
    result = run.publish(day, max_bad_ratio)
    refused = [r["report"] for r in result.collect() if not r["published"]]
    if refused:
        raise RuntimeError(f"reports refused for {day}: {refused}")
    return result


def write_report_day(spark: SparkSession, root: str, report: str = "ads_traffic_stats_by_channel",
                     day: str = C.DEFAULT_DAY) -> DataFrame:
    """Replaces day ``day`` of one report's TSV history and returns the stored rows read back."""
    from . import tables
    wh = Warehouse(spark, default_location(spark, root))
    report_files.write_report_day(wh, report, tables.REPORTS[report](spark, root, day), day)
    return report_files.read_report_day(wh, report, day)


def run_business_day(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY) -> DataFrame:
    """Ingest, dimensions, facts, summaries, reports and publishing for one business day."""
    run = DailyRun(spark, root)
    _ensure_history(run, day, 29)
    rows = run.run_day(day, rebuild=True)
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def backfill_date_range(spark: SparkSession, root: str, start: str = C.FIRST_DAY, end: str = "2026-07-17",
                        location: str | None = None) -> DataFrame:
    """Builds every report of every day of [start, end] from all input landed up to ``end``.

    Facts, one-day summaries and state are written for all days at once, and the reports of different days are then
    independent. Days after the last catalog copy bring late rows only and have no reports.
    Returns the row count of each report and day, 0 for an empty one.
    """
    run = DailyRun(spark, root, location=location)
    run.ensure_raw()
    if not location and end < run.raw_wh.days("meta", "loaded")[-1]:
        run = as_of(spark, root, end)
    copied = run.raw.snapshot("sku_info", None, end).agg(F.max("dt")).first()[0]
    last = min(end, copied.isoformat()) if copied else C.shift(start, -1)
    days = C.day_range(start, last)
    if days:
        run.build_all(last)
    expected = spark.createDataFrame([(d, name) for d in days for name in R_NAMES], "dt string, table_name string")
    expected = expected.withColumn("dt", F.col("dt").cast("date"))
    if not days:
        return expected.withColumn("row_count", F.lit(0).cast("bigint"))
    counts = reduce(DataFrame.unionByName, (
        report_files.read_report_history(run.wh, name).groupBy("dt").agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("table_name", F.lit(name)) for name in R_NAMES))
    return expected.join(counts, ["dt", "table_name"], "left").fillna(0, ["row_count"])


def merge_late_facts(spark: SparkSession, root: str, landing_day: str = C.DEFAULT_DAY) -> DataFrame:
    """Merges order lines that landed on ``landing_day`` into the partitions of their event days by id.

    Runs on a fact table of its own that holds the lines landed before, so that the counts of ``date_id``, ``rows_before``,
    ``rows_added`` and ``rows_after`` do not depend on what ran earlier.
    """
    run = as_of(spark, root, C.shift(landing_day, -1), f"late-facts-{uuid.uuid4().hex[:12]}")
    ids = lambda: run.wh.read("dwd", LINES).select("id", "dt")
    run.events.add([C.shift(landing_day, -1)], only=[LINES])
    before = run.wh.stage(ids(), "ids_before")
    run.know(landing_day)
    run.events.add([landing_day], only=[LINES])
    landed = (run.raw.within(landing_day, landing_day).changes("order_detail").where(F.col("op_type") == "insert")
              .select(F.col("data.id").cast("string").alias("id")).distinct())
    received = ids().join(landed, "id")
    added = received.join(before, "id", "left_anti").groupBy("dt").agg(F.count(F.lit(1)).alias("rows_added"))
    out = received.select("dt").distinct().join(added, "dt", "left")
    for rows, name in ((before, "rows_before"), (ids(), "rows_after")):
        out = out.join(rows.groupBy("dt").agg(F.count(F.lit(1)).alias(name)), "dt", "left")
    return out.fillna(0).select(F.col("dt").alias("date_id"), "rows_before", "rows_added", "rows_after")


def refresh_late_days(spark: SparkSession, root: str, landing_day: str = "2026-07-13") -> DataFrame:
    """Loads one landing day into a warehouse that has reported every day before, and corrects all days that it changes.

    Returns the stored orders per province of every day from the earliest order that landed, or line of one, to
    ``landing_day``. The warehouse lies beside the main one and is built first if need be.
    """
    before = C.shift(landing_day, -1)
    run = as_of(spark, root, before, "reported")
    if before >= run.first_day and not run.wh.has_partition("meta", "reported", before):
        run.build_all(before)
        run._mark(run.wh, "reported", [before])
    run.know(landing_day)
    run.run_day(landing_day, rebuild=True)
    landed = run.raw.within(landing_day, landing_day)
    happened = reduce(DataFrame.union, (landed.changes(t).where(F.col("op_type") == "insert").select(F.to_date(F.substring("data.create_time", 1, 10)))
                                        for t in ("order_info", "order_detail")))
    first = happened.toDF("day").agg(F.min("day")).first()[0]
    first = max(run.first_day, min(landing_day, first.isoformat())) if first else landing_day
    stored = report_files.read_report_history(run.wh, "ads_order_by_province")
    return stored.where(F.col("dt").between(lit_date(first), lit_date(landing_day)))


def verify_incremental_state(spark: SparkSession, root: str, day: str = C.DEFAULT_DAY,
                             location: str | None = None) -> DataFrame:
    """Compares the day-by-day state tables through ``day`` with a rebuild from all history."""
    run = DailyRun(spark, root, location=location)
    run.ensure_raw()
    run.build_totals_input(run.first_day, day)
    run.carry_state(day)
    src = run.raw
    versions = run.wh.read("dim", "dim_user_zip").drop("dt").unionByName(
        run.wh.read_day("dim", "dim_user_zip_open", day).drop("dt"))
    pairs = {
        "dim_user_zip": (versions, D.dim_user_zip_rebuild(src, day)),
        "dwd_trade_trade_flow_acc": (run.trade_flow_as_of(day), FT.trade_flow_rebuild(src, day)),
        "dws_trade_user_order_td": (run.wh.read_day("dws", "dws_trade_user_order_td", day).drop("dt"),
                                    S.user_order_td_rebuild(S.user_order_1d(FT.order_detail(src), run.first_day, day),
                                                            day)),
        "dws_user_user_login_td": (run.wh.read_day("dws", "dws_user_user_login_td", day).drop("dt"),
                                   S.user_login_td_rebuild(FT.user_login(FT.page_view(src.log())), day)),
    }

    def compare(name: str, carried: DataFrame, rebuilt: DataFrame) -> tuple:
        cols = sorted(carried.columns)
        both = carried.select(*cols, F.lit(1).alias("carried")).unionByName(rebuilt.select(*cols, F.lit(-1).alias("carried")))
        counts = both.groupBy(*cols).agg(F.count_if(F.col("carried") > 0).alias("inc"), F.count_if(F.col("carried") < 0).alias("reb"))
        return (name, *counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("inc", "reb", F.abs(F.col("inc") - F.col("reb"))))).first())

    rows = together(partial(compare, name, *pair) for name, pair in pairs.items())
    return spark.createDataFrame(rows, "table_name string, incremental_rows bigint, rebuilt_rows bigint, "
                                       "mismatched_rows bigint")
