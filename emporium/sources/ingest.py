"""Raw layer: load landing tables into typed raw tables partitioned by landing day.

* Snapshot lines are split on TAB; a line with the wrong field count goes to
  quarantine, the rest are typed and written to ``ods/snapshot_<table>``.
* Change records whose payload (or ``old``) is not a JSON object go to
  quarantine; the rest are typed per source table and written once to
  ``ods/changes_<table>``.
* Click-log lines without a time or without both page and start sections go
  to quarantine; the rest are written once to ``ods/log``.

Each load replaces the landing days it covers and returns per-day counts.
"""

from __future__ import annotations

import itertools
import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators.keyed import each_once
from ..parallel import together
from . import schemas as S
from .landing import LandingSources, feed_validity, parse_changes, parse_snapshot_lines, split_line

log = logging.getLogger(__name__)


def _landing_days(df: DataFrame, days: list[str] | None) -> DataFrame:
    return df if days is None else df.where(F.col("dt").isin([F.lit(d).cast("date") for d in days]))


def _expected_fields() -> "F.Column":
    pairs = list(itertools.chain.from_iterable((F.lit(t), F.lit(len(c))) for t, c in S.SNAPSHOT_COLUMNS.items()))
    return F.create_map(*pairs)


def snapshot_lines(landing: LandingSources, days: list[str] | None = None) -> DataFrame:
    lines = landing.shop_lines().select("src_table", "dt", "line").unionByName(
        landing.cart_lines().select("src_table", "dt", "line"))
    lines = _landing_days(lines, days)
    return lines.withColumn(
        "valid", F.coalesce(F.size(split_line(F.col("line"))) == F.element_at(_expected_fields(), F.col("src_table")),
                            F.lit(False)))


def load_snapshots(wh, landing: LandingSources, days: list[str] | None = None) -> DataFrame:
    """Writes typed snapshot tables and the quarantine; returns src_table, dt, lines, loaded, rejected."""
    lines = snapshot_lines(landing, days)
    def load(table: str) -> None:
        rows = parse_snapshot_lines(lines.where(F.col("src_table") == table), table)
        wh.load(rows, "ods", f"snapshot_{table}", days)

    together(partial(load, table) for table in S.SNAPSHOT_COLUMNS)
    wh.load(lines.where(~F.col("valid")).select("src_table", "line", "dt"), "quarantine", "snapshot_lines", days)
    return lines.groupBy("src_table", "dt").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("valid").alias("loaded"),
        F.count_if(~F.col("valid")).alias("rejected"))


def _stage(wh, rows: DataFrame) -> DataFrame:
    return wh.stage(rows, f"load_{uuid.uuid4().hex}")


def load_change_feed(wh, landing: LandingSources, days: list[str] | None = None) -> DataFrame:
    """Writes one typed raw change table per source table and the quarantine; returns counts per table and day."""
    feed = _landing_days(landing.feed(), days).withColumn("valid", feed_validity(landing.feed()))
    cols = ["src_table", "op_type", "ts", "xid", "data", "old", "dt"]
    distinct = each_once(feed.select(*cols), partial(_stage, wh)).withColumn("valid", feed_validity(landing.feed()))
    routed = F.when(F.col("src_table").isin(list(S.CHANGE_FIELDS)), F.col("src_table")).alias("routed")
    once = wh.stage(distinct.where("valid").select(*cols, routed), f"feed_{uuid.uuid4().hex}", "routed")  # each table reads its own records
    together(partial(wh.load, parse_changes(once.where(F.col("routed") == table), table), "ods", f"changes_{table}", days)
             for table in S.CHANGE_FIELDS)
    wh.load(feed.where(~F.col("valid")).select(*cols), "quarantine", "change_records", days)
    counts = feed.groupBy("src_table", "dt").agg(F.count(F.lit(1)).alias("received"),
                                                 F.count_if("valid").alias("valid_rows"),
                                                 F.count_if(~F.col("valid")).alias("rejected"))
    loaded = once.groupBy("src_table", "dt").agg(F.count(F.lit(1)).alias("loaded"))
    out = counts.join(loaded, ["src_table", "dt"], "left").fillna(0, ["loaded"])
    return out.select("src_table", "dt", "received", "loaded",
                      (F.col("valid_rows") - F.col("loaded")).alias("duplicates"), "rejected")


def log_accepted():
    return F.col("ts").isNotNull() & (F.col("page").isNotNull() | F.col("start").isNotNull())


def load_click_log(wh, landing: LandingSources, days: list[str] | None = None) -> DataFrame:
    """Writes the raw log (repeats once) and the quarantine; returns dt, received, loaded, rejected."""
    raw = _landing_days(landing.log(), days)
    if days is not None:
        present = {r["dt"].isoformat() for r in raw.select("dt").distinct().collect()}
        for d in days:
            if d not in present:
                log.warning("no click-log input for landing day %s; its partition becomes empty", d)
    cols = [f.name for f in S.LOG_SCHEMA.fields] + ["dt"]
    ok = each_once(raw.where(log_accepted()).select(*cols), partial(_stage, wh), by=["common", "page", "ts"])
    wh.load(ok, "ods", "log", days)
    wh.load(raw.where(~log_accepted()).select(*cols), "quarantine", "log_lines", days)
    counts = raw.groupBy("dt").agg(F.count(F.lit(1)).alias("received"),
                                   F.count_if(~log_accepted()).alias("rejected"))
    stored = _landing_days(wh.spark.read.schema(ok.schema).parquet(wh.path("ods", "log")), days)
    loaded = F.when(F.col("received") > F.col("rejected"), F.col("loaded")).otherwise(0).alias("loaded")
    return counts.join(stored.groupBy("dt").agg(F.count(F.lit(1)).alias("loaded")), "dt", "left").select("dt", "received", loaded, "rejected")


def _warehouse(spark: SparkSession, root: str):
    from ..plans.store import Warehouse, default_location
    return Warehouse(spark, default_location(spark, root))


def ingest_snapshots(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """Loads nightly catalog and cart copies (all landing days unless given) into typed raw tables."""
    wh = _warehouse(spark, root)
    return wh.stage(load_snapshots(wh, LandingSources(spark, root), days), "ingest_snapshots")


def ingest_change_feed(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """Splits the change feed into typed raw change tables per source table and landing day."""
    wh = _warehouse(spark, root)
    return wh.stage(load_change_feed(wh, LandingSources(spark, root), days), "ingest_change_feed")


def ingest_click_log(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """Loads the click log into the raw log table, one partition per landing day."""
    wh = _warehouse(spark, root)
    return wh.stage(load_click_log(wh, LandingSources(spark, root), days), "ingest_click_log")


def table_state(feed: DataFrame, table: str, day: str) -> DataFrame:
    """Keyed mirror of one source table as of the end of ``day`` (UTC), rebuilt from its changes.

    The winner per id has the greatest ts, then xid (NULL lowest); a deleted id is absent.
    """
    from ..operators.keyed import last_per_key
    end = (F.unix_date(F.lit(day).cast("date")).cast("bigint") + 1) * 86_400
    rows = (feed.where((F.col("src_table") == table) & F.json_object_keys("data").isNotNull())
            .withColumn("id", F.get_json_object("data", "$.id"))
            .where(F.col("id").isNotNull() & (F.col("ts") < end)))
    win = last_per_key(rows, ["id"], ["ts", "xid", "data"], ["op_type", "ts", "data"])
    return win.where(F.col("op_type") != "delete").select("id", "op_type", "ts", F.col("data").alias("row_json"))


def table_state_as_of(spark: SparkSession, root: str, table: str = "order_info",
                      day: str = C.DEFAULT_DAY) -> DataFrame:
    """Current state of any captured source table as of ``day``, rebuilt from its change feed."""
    return table_state(LandingSources(spark, root).feed(), table, day)
