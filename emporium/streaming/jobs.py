"""Structured Streaming jobs over the click log and the change feed.

Sources are file streams over the landing folder (in production the same code
reads the message-bus topics; only ``stream_source`` changes). Every job is
checkpointed under the warehouse root, so a stopped job restarts where it
left off.

Each micro-batch adds its records to a state table, in a folder of its own and
by event day, so replaying a batch after a failure replaces what it wrote.
No watermark is used: records count however late or out of order they come.
Repeats are removed and results computed from the state table with ordinary
aggregates, which combine before the shuffle and hold no day's ids in one group.
Page-view results are computed again only for the days that new records fall on.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .. import config as C
from ..functions.columns import date_part, utc_date_of_millis, utc_date_of_seconds
from ..operators import facts as FT
from ..operators.keyed import each_once, first_per_key, last_per_key
from ..parallel import together
from ..plans.store import Warehouse, default_location
from ..sources import schemas as S
from ..sources.ingest import log_accepted
from ..sources.landing import feed_validity, typed_payload

#: What tells two log lines or two change records apart.
LINE = ["common", "page", "ts", "rest_hash"]
CHANGE = ["src_table", "op_type", "ts", "xid", "data", "old"]

#: Size of the files that one micro-batch takes in, at least one file. A small batch leaves most machines idle.
BATCH_BYTES = 1 << 30


def stream_source(spark: SparkSession, root: str, table: str) -> DataFrame:
    """An unbounded table over one landing table, which is a file or a folder of files."""
    path = f"{root.rstrip('/')}/{table}.parquet"
    stream = spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", BATCH_BYTES)
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isDirectory():
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{table}.parquet").parquet(root)  # a stream watches folders only


def _workspace(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, default_location(spark, root))


def run_to_end(stream: DataFrame, wh: Warehouse, name: str, batch_fn: Callable[[DataFrame, int], None]) -> None:
    """Runs a stream until its input is drained (``availableNow``), resuming from its checkpoint."""
    q = (stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", wh.path("stream_checkpoints", name))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _stored(wh: Warehouse, path: str, like: DataFrame) -> DataFrame:
    """A stored table with the columns of ``like``; empty when nothing has been written yet."""
    if not wh.exists(path):
        return wh.spark.createDataFrame([], like.schema)
    return wh.spark.read.schema(like.schema).parquet(path).select(*like.columns)


def all_records(stream: DataFrame, wh: Warehouse, name: str) -> DataFrame:
    """Adds the new records of a stream to its state table, by their ``dt``, and returns the whole table."""
    path = wh.path("stream_records", name)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("dt").parquet(f"{path}/batch={batch_id}")

    run_to_end(stream, wh, name, write)
    return _stored(wh, path, stream)


def _served(wh: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Writes a result to its serving table, partitioned by ``dt``, and returns the table."""
    rows = rows.where(F.col("dt").isNotNull())
    wh.write_by_date(rows, "streams", name)
    return _stored(wh, wh.path("streams", name), rows)


def _served_by_day(wh: Warehouse, name: str, records: DataFrame, summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Summarises the days with records that no finished run has served; other days are neither read nor written.

    The last batch served is noted after the result is written, so a run that stops in between is made up for by the next.
    """
    path, mark = wh.path("stream_records", name), wh.path("stream_served", name)
    done = wh.spark.read.parquet(mark).agg(F.max("batch")).first()[0] if wh.exists(mark) else -1
    new = []
    if wh.exists(path):
        batches = wh.spark.read.schema(StructType([*records.schema, StructField("batch", LongType())])).parquet(path)
        new = batches.where(F.col("batch") > done).groupBy("dt").agg(F.max("batch").alias("batch")).collect()
    table = _served(wh, name, summarise(records.where(F.col("dt").isin([r["dt"] for r in new]))))
    if new:
        wh.spark.createDataFrame([(max(r["batch"] for r in new),)], "batch long").write.mode("append").parquet(mark)
    return table


# ----------------------------------------------------------------------------------------------
# Stream shapes


def feed_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_source(spark, root, "db_changes")


def table_changes(feed: DataFrame, table: str) -> DataFrame:
    """Valid change records of one table with the payload typed."""
    rows = feed.where((F.col("src_table") == table) & feed_validity(feed))
    return rows.select("op_type", "ts", "old", typed_payload(F.col("data"), table).alias("p"))


def log_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_source(spark, root, "app_log").withColumn("rest_hash", F.xxhash64("actions", "displays", "start", "err"))


def page_views(spark: SparkSession, root: str, wh: Warehouse, name: str, seconds: int = 1) -> DataFrame:
    """All page views so far, repeats included, by the day on which their window of some ``seconds`` begins."""
    lines = log_stream(spark, root).where(F.col("page.page_id").isNotNull() & F.col("ts").isNotNull())
    begin = F.col("ts") - F.pmod("ts", F.lit(1000 * seconds))
    return all_records(lines.select(*LINE, utc_date_of_millis(begin).alias("dt")), wh, name)


# ----------------------------------------------------------------------------------------------
# Jobs


def stream_window_summary(spark: SparkSession, root: str, seconds: int = 10) -> DataFrame:
    """Page views in tumbling event-time windows by version, channel, province and new-visitor flag."""
    wh = _workspace(spark, root)
    name = f"window_summary_{seconds}s"
    keys = [F.col("common.vc").alias("version_code"), F.col("common.ch").alias("channel"),
            F.col("common.ar").alias("province_id"), F.col("common.is_new").alias("is_new")]

    def windows(views: DataFrame) -> DataFrame:
        rows = each_once(views.select(*LINE), partial(_stage, wh)).groupBy(F.window(F.timestamp_millis("ts"), f"{seconds} seconds").alias("w"), *keys).agg(
            F.count(F.lit(1)).alias("pv_count"), F.count_distinct("common.mid").alias("uv_count"),
            F.count_distinct("common.sid").alias("sv_count"),
            F.sum(F.coalesce(F.col("page.during_time").try_cast("bigint"), F.lit(0))).alias("dur_sum"))
        return rows.select(
            F.col("w.start").alias("stt"), F.col("w.end").alias("edt"), "version_code", "channel", "province_id", "is_new",
            "pv_count", "uv_count", "sv_count", "dur_sum", utc_date_of_millis(F.unix_millis(F.col("w.start"))).alias("dt"))

    return _served_by_day(wh, name, page_views(spark, root, wh, name, seconds), windows)


def stream_page_visitor_window(spark: SparkSession, root: str) -> DataFrame:
    """Daily distinct visitors of the home page and of product detail pages."""
    wh, name = _workspace(spark, root), "page_visitors_by_day"
    views = stream_source(spark, root, "app_log").where(F.col("page.page_id").isNotNull() & F.col("ts").isNotNull())
    visitors = views.select(F.col("common.mid").alias("mid"), F.col("page.page_id").alias("page_id"), utc_date_of_millis("ts").alias("dt"))
    mid, page = F.col("mid"), F.col("page_id")  # a repeated line adds no visitor
    return _served_by_day(wh, name, all_records(visitors, wh, name), lambda views: views.groupBy("dt").agg(
        F.count_distinct(F.when(page == C.PAGE_HOME, mid)).alias("home_uv_count"),
        F.count_distinct(F.when(page == C.PAGE_DETAIL, mid)).alias("good_detail_uv_count")))


def _inserts(spark: SparkSession, root: str, wh: Warehouse, name: str, table: str, *values: Column) -> DataFrame:
    """The earliest insert of every id of a table, with ``values`` and the day of its creation."""
    rows = table_changes(feed_stream(spark, root), table).where((F.col("op_type") == "insert") & F.col("p.id").isNotNull())
    rows = rows.select(F.col("p.id").cast("string").alias("id"), "ts", *values, date_part(F.col("p.create_time")).alias("dt"))
    return first_per_key(all_records(rows, wh, name), ["id"], ["ts"])


def stream_register_window(spark: SparkSession, root: str) -> DataFrame:
    """Daily count of new user registrations."""
    wh = _workspace(spark, root)
    users = _inserts(spark, root, wh, "register_window", "user_info")
    return _served(wh, "register_window", users.groupBy("dt").agg(F.count("id").alias("register_count")))


def stream_cart_add_window(spark: SparkSession, root: str) -> DataFrame:
    """Daily number of distinct users adding to a cart."""
    wh = _workspace(spark, root)
    adds = _inserts(spark, root, wh, "cart_add_window", "cart_info", F.col("p.user_id").cast("string").alias("user_id"))
    return _served(wh, "cart_add_window", adds.groupBy("dt").agg(F.count_distinct("user_id").alias("cart_add_uu_count")))


def stream_order_window_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders and revenue per province from order creations."""
    wh = _workspace(spark, root)
    orders = _inserts(spark, root, wh, "order_window_by_province", "order_info",
                      F.col("p.province_id").cast("string").alias("province_id"), F.col("p.total_amount").alias("total_amount"))
    return _served(wh, "order_window_by_province", orders.groupBy("dt", "province_id").agg(
        F.count("id").alias("order_count"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(S.MONEY).alias("order_amount"))).select(
        "dt", "province_id", "order_count", "order_amount")


def stream_payment_window(spark: SparkSession, root: str) -> DataFrame:
    """Daily distinct paying users and first-time payers."""
    wh = _workspace(spark, root)
    pays = table_changes(feed_stream(spark, root), "payment_info")
    pays = pays.where((F.col("op_type") == "update") & F.coalesce(
        F.map_contains_key(F.from_json("old", "map<string,string>"), "payment_status"), F.lit(False))
        & (F.col("p.payment_status") == C.PAYMENT_SUCCEEDED))
    pays = pays.select(F.col("p.id").cast("string").alias("id"), "ts", F.col("p.user_id").cast("string").alias("user_id"),
                       date_part(F.col("p.callback_time")).alias("dt"))
    pays = first_per_key(all_records(pays, wh, "payment_window"), ["id"], ["ts"])
    user_days = pays.where(F.col("user_id").isNotNull() & F.col("dt").isNotNull()).select("user_id", "dt").distinct()
    first = user_days.groupBy("user_id").agg(F.min("dt").alias("first_day"))
    j = user_days.join(first, "user_id")
    return j.groupBy("dt").agg(F.count_distinct("user_id").alias("payment_suc_uu_count"),
                               F.count_if(F.col("dt") == F.col("first_day")).alias("payment_new_user_count"))


def stream_user_login_window(spark: SparkSession, root: str) -> DataFrame:
    """Daily distinct logged-in users and users back after eight or more idle days."""
    wh = _workspace(spark, root)
    views = log_stream(spark, root).where(F.col("page.page_id").isNotNull() & F.col("ts").isNotNull())
    signed = views.select(
        F.col("common.sid").alias("session_id"),
        F.when(F.col("common.uid") != "", F.col("common.uid")).alias("user_id"),
        F.timestamp_millis("ts").alias("view_time"), F.col("page.page_id").alias("page_id"), utc_date_of_millis("ts").alias("dt"))
    signed = signed.where(F.col("session_id").isNotNull() & F.col("user_id").isNotNull())
    sessions = first_per_key(all_records(signed, wh, "user_login_window"), ["session_id"], ["view_time", "page_id"], ["user_id", "view_time"])
    days = sessions.select("user_id", FT.utc_date_of_view("view_time").alias("day")).distinct()
    from pyspark.sql import Window
    w = Window.partitionBy("user_id").orderBy("day")
    days = days.withColumn("prev", F.lag("day").over(w))
    return days.groupBy(F.col("day").alias("dt")).agg(
        F.count_distinct("user_id").alias("uu_count"),
        F.count_if(F.datediff(F.col("day"), F.col("prev")) >= C.RETURN_GAP_DAYS).alias("back_count"))


def stream_sync_dimensions(spark: SparkSession, root: str, routes: list[str] | None = None) -> DataFrame:
    """Mirrors routed source tables from the change stream into keyed tables (latest change per id wins)."""
    wh = _workspace(spark, root)
    feed = feed_stream(spark, root)
    mirrors = []
    for table in routes or _routes(spark, wh):
        rows = (feed.where((F.col("src_table") == table) & F.json_object_keys("data").isNotNull())
                .withColumn("id", F.get_json_object("data", "$.id")).where(F.col("id").isNotNull())
                .select("src_table", "id", "op_type", "ts", "xid", F.col("data").alias("row_json"), utc_date_of_seconds("ts").alias("dt")))
        newest = last_per_key(all_records(rows, wh, f"changes_{table}"), ["src_table", "id"], ["ts", "xid", "row_json"],
                              ["op_type", "ts", "row_json"])
        rows = newest.where(F.col("op_type") != "delete").select("src_table", "id", "ts", "row_json")
        rows.write.mode("overwrite").parquet(wh.path("streams", f"mirror_{table}"))
        mirrors.append(_stored(wh, wh.path("streams", f"mirror_{table}"), rows))
    return reduce(DataFrame.unionByName, mirrors)


def _routes(spark: SparkSession, wh: Warehouse) -> list[str]:
    """Routed tables from the configuration table ``config/dimension_routes`` (default: user_info)."""
    path = wh.path("config", "dimension_routes")
    if not wh.exists(path):
        spark.createDataFrame([("user_info",)], "src_table string").write.mode("overwrite").parquet(path)
    return [r["src_table"] for r in spark.read.parquet(path).collect()]


# Business processes split from the raw streams: (process, stream, filter, id field or None for log lines).
DEFAULT_SPLIT_ROUTES = [
    ("page", "log", "page.page_id IS NOT NULL AND ts IS NOT NULL", None),
    ("start", "log", "start IS NOT NULL AND ts IS NOT NULL", None),
    ("display", "log", "page.page_id IS NOT NULL AND ts IS NOT NULL AND displays IS NOT NULL", "displays"),
    ("action", "log", "page.page_id IS NOT NULL AND ts IS NOT NULL AND actions IS NOT NULL", "actions"),
    ("error", "log", "err IS NOT NULL", None),
    ("cart_add", "cart_info", "op_type = 'insert'", "id"),
    ("favor_add", "favor_info", "op_type = 'insert'", "id"),
    ("coupon_used", "coupon_use", "op_type = 'update' AND map_contains_key(from_json(old, 'map<string,string>'), "
                                  "'used_time')", "id"),
]


def _split_routes(spark: SparkSession, wh: Warehouse) -> DataFrame:
    path = wh.path("config", "split_routes")
    if not wh.exists(path):
        spark.createDataFrame(DEFAULT_SPLIT_ROUTES, "process string, stream string, condition string, key string") \
            .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stream_split_facts(spark: SparkSession, root: str) -> DataFrame:
    """Splits the raw streams into one output per business process, as routed by a configuration table."""
    wh = _workspace(spark, root)
    log, feed = log_stream(spark, root), feed_stream(spark, root)
    feed = feed.where(feed_validity(feed))

    def split(process: str, stream: str, condition: str, key: str | None) -> DataFrame:
        if stream == "log":
            rows, record = log.where(condition).withColumn("dt", utc_date_of_millis("ts")), LINE
            if key in ("displays", "actions"):
                rows, record = rows.select(*LINE, "dt", F.posexplode(key).alias("pos", "item")), [*LINE, "pos"]
            else:
                rows = rows.select(*LINE, "dt", "start", "err")
        else:
            rows = feed.where((F.col("src_table") == stream) & F.expr(condition)).withColumn("record", F.get_json_object("data", "$.id"))
            rows, record = rows.where(F.col("record").isNotNull()).select("record", "data", utc_date_of_seconds("ts").alias("dt")), ["record"]
        records = all_records(rows, wh, f"split_{process}").select(*record)
        records = each_once(records, partial(_stage, wh)) if stream == "log" else records.distinct()
        return spark.createDataFrame([(process, records.count())], "process string, rows bigint")

    return reduce(DataFrame.unionByName, together(partial(split, *route) for route in _split_routes(spark, wh).collect()))


def _stage(wh: Warehouse, rows: DataFrame) -> DataFrame:
    return wh.stage(rows, f"stream_{uuid.uuid4().hex}")


def _land(batch: DataFrame, batch_id: int, wh: Warehouse, name: str, accepted: Column, folders: list[str]) -> None:
    """Writes the records of a batch that no earlier batch has landed on the same day, each once; bad ones under ``accepted=false``."""
    path, landed = wh.path("streams", name), None
    if batch_id and wh.exists(path):
        days = [r["dt"] for r in batch.select("dt").distinct().collect()]
        more = [StructField("row_hash", LongType()), StructField("batch", LongType())]
        landed = wh.spark.read.schema(StructType([*batch.schema, *more])).parquet(path)
        landed = landed.where((F.col("batch") < batch_id) & (F.col("dt").isin([d for d in days if d is not None]) | F.col("dt").isNull()))
    new = each_once(batch, partial(_stage, wh), landed)
    new = new.withColumns({"row_hash": F.xxhash64(*batch.columns), "accepted": F.coalesce(accepted, F.lit(False))})
    new.write.mode("overwrite").partitionBy("accepted", *folders).parquet(f"{path}/batch={batch_id}")


def stream_land_raw(spark: SparkSession, root: str) -> DataFrame:
    """Lands both raw streams in per-table, per-day folders, quarantining bad records; exact repeats once."""
    wh = _workspace(spark, root)
    log, feed = stream_source(spark, root, "app_log"), feed_stream(spark, root)

    def land(stream: DataFrame, name: str, accepted: Column, folders: list[str]) -> DataFrame:
        run_to_end(stream, wh, name, lambda batch, batch_id: _land(batch, batch_id, wh, name, accepted, folders))
        return _stored(wh, wh.path("streams", name), stream.withColumn("accepted", F.lit(True))).where("accepted")

    logs, changes = together([partial(land, log, "raw_log", log_accepted(), ["dt"]),
                              partial(land, feed, "raw_feed", feed_validity(feed), ["src_table", "dt"])])
    rows = F.count(F.lit(1)).alias("rows")
    return logs.groupBy(F.lit("log").alias("stream_name"), "dt").agg(rows).unionByName(
        changes.groupBy(F.col("src_table").alias("stream_name"), "dt").agg(rows))
