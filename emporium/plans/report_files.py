"""Report history as TSV files and the serving copy.

Each report keeps its whole history as TAB-separated text with NULL written as
``\\N``, one folder per report day (``ads/<report>/day=<D>``); writing a day
replaces that folder only, so a rerun on corrected input leaves just the new
rows and other days stay untouched. Publishing reads a day back, counts rows
with a wrong field count or a field that fails its column type, and copies the
day into the serving store when the bad share is within the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config as C
from ..sources import tsv

# Column types of every report, in file order.
REPORT_SCHEMAS = {
    "ads_traffic_stats_by_channel": "dt date, recent_days bigint, channel string, uv_count bigint, "
                                    "avg_duration_sec bigint, avg_page_count bigint, sv_count bigint, "
                                    "bounce_rate decimal(16,2)",
    "ads_page_path": "dt date, source string, target string, path_count bigint",
    "ads_user_change": "dt date, user_churn_count bigint, user_back_count bigint",
    "ads_user_retention": "dt date, create_date date, retention_day int, retention_count bigint, "
                          "new_user_count bigint, retention_rate decimal(16,2)",
    "ads_user_stats": "dt date, recent_days bigint, new_user_count bigint, active_user_count bigint",
    "ads_user_action": "dt date, home_count bigint, good_detail_count bigint, cart_count bigint, order_count bigint, "
                       "payment_count bigint",
    "ads_new_order_user_stats": "dt date, recent_days bigint, new_order_user_count bigint",
    "ads_order_continuously_user_count": "dt date, recent_days bigint, order_continuously_user_count bigint",
    "ads_repeat_purchase_by_tm": "dt date, recent_days bigint, tm_id string, tm_name string, "
                                 "order_repeat_rate decimal(16,2)",
    "ads_order_stats_by_tm": "dt date, recent_days bigint, tm_id string, tm_name string, order_count bigint, "
                             "order_user_count bigint",
    "ads_order_stats_by_cate": "dt date, recent_days bigint, category1_id string, category1_name string, "
                               "category2_id string, category2_name string, category3_id string, "
                               "category3_name string, order_count bigint, order_user_count bigint",
    "ads_sku_cart_num_top3_by_cate": "dt date, category1_id string, category1_name string, category2_id string, "
                                     "category2_name string, category3_id string, category3_name string, "
                                     "sku_id string, sku_name string, cart_num bigint, rk bigint",
    "ads_sku_favor_count_top3_by_tm": "dt date, tm_id string, tm_name string, sku_id string, sku_name string, "
                                      "favor_count bigint, rk bigint",
    "ads_order_to_pay_interval_avg": "dt date, order_to_pay_interval_avg bigint",
    "ads_order_by_province": "dt date, recent_days bigint, province_id string, province_name string, "
                             "area_code string, iso_code string, iso_code_3166_2 string, order_count bigint, "
                             "order_total_amount decimal(16,2)",
    "ads_coupon_stats": "dt date, coupon_id string, coupon_name string, used_count bigint, used_user_count bigint",
}



def schema_of(report: str) -> T.StructType:
    return T.StructType.fromDDL(REPORT_SCHEMAS[report])


def history_path(wh, report: str) -> str:
    return wh.path("ads", report)


def day_path(wh, report: str, day: str) -> str:
    return wh.partition_path("ads", report, day, key="day")


def _rows(report: str, df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema_of(report).fields]).distinct()


def write_report_day(wh, report: str, df: DataFrame, day: str) -> None:
    """Replaces day ``day`` of a report's history; exact duplicate rows are written once."""
    _rows(report, df).write.mode("overwrite").options(**tsv.WRITE).csv(day_path(wh, report, day))


def write_report_days(wh, report: str, df: DataFrame, days: list[str]) -> None:
    """``write_report_day`` for many days, whose rows ``dt`` tells apart; a day without rows becomes empty."""
    rows = wh.stage(_rows(report, df.where(F.col("dt").isin([C.as_date(d) for d in days]))), f"{report}_days")
    (rows.withColumn("day", F.col("dt")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").options(**tsv.WRITE).csv(history_path(wh, report)))
    filled = {r.dt.isoformat() for r in rows.select("dt").distinct().collect()}
    for day in sorted(set(days) - filled):
        write_report_day(wh, report, rows.limit(0), day)


def _reader(wh, schema: T.StructType, corrupt: bool = False):
    r = wh.spark.read.options(**tsv.READ)
    if corrupt:
        schema = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType())])
        r = r.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
    else:
        r = r.option("mode", "FAILFAST")
    return r.schema(schema)


def read_report_day(wh, report: str, day: str) -> DataFrame:
    """The stored rows of one report day, typed."""
    return _reader(wh, schema_of(report)).csv(day_path(wh, report, day))


def read_report_history(wh, report: str) -> DataFrame:
    """All stored days of one report, typed."""
    return _reader(wh, schema_of(report)).csv(history_path(wh, report)).drop("day")


def bad_row_counts(wh, report: str, day: str) -> DataFrame:
    """total_rows and bad_rows of one stored report day (wrong field count or a field failing its type)."""
    schema = schema_of(report)
    rows = _reader(wh, schema, corrupt=True).csv(day_path(wh, report, day)).cache()
    return rows.agg(F.count(F.lit(1)).alias("total_rows"),
                    F.count_if(F.col("_corrupt_record").isNotNull()).alias("bad_rows"))


def publish(wh, reports: list[str], day: str, max_bad_ratio: float) -> DataFrame:
    """Copies each report day into the serving store when its bad share is within the limit."""
    results = []
    for report in reports:
        counts = bad_row_counts(wh, report, day).first()
        total, bad = int(counts["total_rows"]), int(counts["bad_rows"])
        ok = total == 0 or bad / total <= max_bad_ratio
        if ok:
            good = _reader(wh, schema_of(report), corrupt=True).csv(day_path(wh, report, day))
            good = good.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record")
            good.write.mode("overwrite").parquet(wh.partition_path("serving", report, day, key="day"))
        results.append((report, total, bad, ok))
    return wh.spark.createDataFrame(
        [(r, t, b, p) for r, t, b, p in results],
        "report string, total_rows bigint, bad_rows bigint, published boolean").select(
        "report", F.lit(day).cast("date").alias("dt"), "total_rows", "bad_rows", "published")
