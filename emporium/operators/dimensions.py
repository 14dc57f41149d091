"""Dimension tables built from the nightly catalog copies.

Every builder takes a day range and keeps ``dt`` in its join keys, so one call
builds one day (the daily job) or many days at once (trailing summaries need
the catalog as it was on each day). The catalog does not grow with traffic;
Spark's size-checked broadcast decides how its joins run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions import rules
from ..functions.masking import mask_email, mask_name, mask_phone
from .keyed import last_per_key


def _snap(src, table: str, start: str, end: str) -> DataFrame:
    return src.snapshot(table, start, end)


def named(src, table: str, start: str, end: str, key: str, *values: Column) -> DataFrame:
    """The names of a table for joins: one row per key and copy day."""
    return one_per_key(_snap(src, table, start, end).select(F.col("id").alias(key), *values, "dt"), key)


def one_per_key(names: DataFrame, key: str) -> DataFrame:
    """Where a copy repeats a key, the row with the greatest values stands for all, so that a join adds no rows."""
    return last_per_key(names, [key, "dt"], [])


def dictionary(src, parent_code: str, start: str, end: str) -> DataFrame:
    """Codes under one parent of the dictionary, per copy day: dic_code, dic_name, dt."""
    dic = _snap(src, "base_dic", start, end).where(F.col("parent_code") == parent_code)
    return F.broadcast(one_per_key(dic.select("dic_code", "dic_name", "dt"), "dic_code"))


def dim_sku_full(src, start: str, end: str | None = None) -> DataFrame:
    """One row per SKU and copy day with product, category path, brand and attribute sets."""
    end = end or start
    sku = _snap(src, "sku_info", start, end)
    spu = named(src, "spu_info", start, end, "spu_id", F.col("spu_name"))
    c3 = named(src, "base_category3", start, end, "category3_id", F.col("name").alias("category3_name"), F.col("category2_id"))
    c2 = named(src, "base_category2", start, end, "category2_id", F.col("name").alias("category2_name"), F.col("category1_id"))
    c1 = named(src, "base_category1", start, end, "category1_id", F.col("name").alias("category1_name"))
    tm = named(src, "base_trademark", start, end, "tm_id", F.col("tm_name"))
    attrs = (_snap(src, "sku_attr_value", start, end)
             .groupBy("sku_id", "dt")
             .agg(F.sort_array(F.collect_set(F.struct("attr_id", "value_id", "attr_name", "value_name")))
                  .alias("sku_attr_values"))
             .withColumnRenamed("sku_id", "id"))
    sale = (_snap(src, "sku_sale_attr_value", start, end)
            .groupBy("sku_id", "dt")
            .agg(F.sort_array(F.collect_set(F.struct("sale_attr_id", "sale_attr_value_id", "sale_attr_name",
                                                     "sale_attr_value_name")))
                 .alias("sku_sale_attr_values"))
            .withColumnRenamed("sku_id", "id"))
    out = (sku.join(spu, ["spu_id", "dt"], "left")
           .join(c3, ["category3_id", "dt"], "left")
           .join(c2, ["category2_id", "dt"], "left")
           .join(c1, ["category1_id", "dt"], "left")
           .join(tm, ["tm_id", "dt"], "left")
           .join(attrs, ["id", "dt"], "left")
           .join(sale, ["id", "dt"], "left"))
    return out.select(
        "id", "price", "sku_name", "sku_desc", "weight",
        F.coalesce(F.col("is_sale") == "1", F.lit(False)).alias("is_sale"),
        "spu_id", "spu_name", "category3_id", "category3_name", "category2_id", "category2_name",
        "category1_id", "category1_name", "tm_id", "tm_name", "sku_attr_values", "sku_sale_attr_values",
        "create_time", "dt")


def dim_province_full(src, start: str, end: str | None = None) -> DataFrame:
    """One row per province and copy day with its codes and region name."""
    end = end or start
    prov = _snap(src, "base_province", start, end)
    region = named(src, "base_region", start, end, "region_id", F.col("region_name"))
    out = prov.join(F.broadcast(region), ["region_id", "dt"], "left")
    return out.select("id", F.col("name").alias("province_name"), "area_code", "iso_code", "iso_3166_2",
                      "region_id", "region_name", "dt")


def dim_coupon_full(src, start: str, end: str | None = None) -> DataFrame:
    """One row per coupon and copy day with decoded type and scope and a readable rule."""
    end = end or start
    coupon = _snap(src, "coupon_info", start, end)
    ctype = dictionary(src, C.DIC_COUPON_TYPE, start, end).select(
        F.col("dic_code").alias("coupon_type"), F.col("dic_name").alias("coupon_type_name"), "dt")
    scope = dictionary(src, C.DIC_COUPON_SCOPE, start, end).select(
        F.col("dic_code").alias("range_type"), F.col("dic_name").alias("range_type_name"), "dt")
    out = coupon.join(ctype, ["coupon_type", "dt"], "left").join(scope, ["range_type", "dt"], "left")
    rule = rules.coupon_rule(F.col("coupon_type"), F.col("condition_amount"), F.col("condition_num"),
                             F.col("benefit_amount"), F.col("benefit_discount"))
    return out.select(
        "id", "coupon_name", F.col("coupon_type").alias("coupon_type_code"), "coupon_type_name",
        "condition_amount", "condition_num", "activity_id", "benefit_amount", "benefit_discount",
        rule.alias("benefit_rule"), "create_time", F.col("range_type").alias("range_type_code"),
        "range_type_name", "limit_num", "taken_count", "start_time", "end_time", "operate_time", "expire_time",
        "dt")


def dim_activity_full(src, start: str, end: str | None = None) -> DataFrame:
    """One row per activity rule and copy day with the activity's details and a readable rule."""
    end = end or start
    rule = _snap(src, "activity_rule", start, end)
    info = named(src, "activity_info", start, end, "activity_id", *map(F.col, ("activity_name", "activity_desc", "start_time", "end_time")),
                 F.col("create_time").alias("activity_create_time"))
    atype = dictionary(src, C.DIC_ACTIVITY_TYPE, start, end).select(
        F.col("dic_code").alias("activity_type"), F.col("dic_name").alias("activity_type_name"), "dt")
    out = rule.join(info, ["activity_id", "dt"], "left").join(atype, ["activity_type", "dt"], "left")
    text = rules.activity_rule(F.col("activity_type"), F.col("condition_amount"), F.col("condition_num"),
                               F.col("benefit_amount"), F.col("benefit_discount"))
    return out.select(
        F.col("id").alias("activity_rule_id"), "activity_id", "activity_name",
        F.col("activity_type").alias("activity_type_code"), "activity_type_name", "activity_desc",
        "start_time", "end_time", F.col("activity_create_time").alias("create_time"), "condition_amount",
        "condition_num", "benefit_amount", "benefit_discount", text.alias("benefit_rule"), "benefit_level", "dt")


def dim_promotion_pos_full(src, start: str, end: str | None = None) -> DataFrame:
    """Promotion slots per copy day."""
    end = end or start
    return _snap(src, "promotion_pos", start, end).select(
        "id", "pos_location", "pos_type", "promotion_type", "create_time", "operate_time", "dt")


def dim_promotion_refer_full(src, start: str, end: str | None = None) -> DataFrame:
    """Marketing channels per copy day."""
    end = end or start
    return _snap(src, "promotion_refer", start, end).select("id", "refer_name", "create_time", "operate_time", "dt")


SNAPSHOT_DIMENSIONS = {
    "dim_sku_full": dim_sku_full,
    "dim_province_full": dim_province_full,
    "dim_coupon_full": dim_coupon_full,
    "dim_activity_full": dim_activity_full,
    "dim_promotion_pos_full": dim_promotion_pos_full,
    "dim_promotion_refer_full": dim_promotion_refer_full,
}


# ----------------------------------------------------------------------------------------------
# Users: masking and type-2 history


def user_changes(src) -> DataFrame:
    """Captured user changes with the payload flattened; exact redeliveries once."""
    ch = src.changes("user_info")
    flat = ch.select(
        F.col("data.id").cast("string").alias("id"), "ts", "xid", "op_type",
        *[F.col(f"data.{f}").alias(f) for f in ("name", "phone_num", "email", "user_level", "birthday", "gender",
                                                "create_time", "operate_time")],
        "data_json")
    return flat.dropDuplicates(["op_type", "ts", "xid", "data_json"])


def mask_user(src) -> DataFrame:
    """Every captured user change with name, phone and email masked."""
    ch = user_changes(src)
    return ch.select("id", "ts", "xid", mask_name(F.col("name")).alias("name"),
                     mask_phone(F.col("phone_num")).alias("phone_num"),
                     mask_email(F.col("email")).alias("email"))


USER_VERSION_COLUMNS = ["id", "name", "phone_num", "email", "user_level", "birthday", "gender", "create_time",
                        "operate_time"]


def daily_user_versions(src) -> DataFrame:
    """Per user and UTC change day: the day's last change, masked.

    Last means greatest ts, then operate_time, then xid, NULL lowest.
    """
    from ..functions.columns import utc_date_of_seconds
    ch = user_changes(src).where(F.col("id").isNotNull()).withColumn("start_date", utc_date_of_seconds("ts"))
    values = ["name", "phone_num", "email", "user_level", "birthday", "gender", "create_time", "operate_time",
              "data_json"]
    last = last_per_key(ch, ["id", "start_date"], ["ts", "operate_time", "xid"], values)
    return last.select(
        "id", mask_name(F.col("name")).alias("name"), mask_phone(F.col("phone_num")).alias("phone_num"),
        mask_email(F.col("email")).alias("email"), "user_level", "birthday", "gender", "create_time",
        "operate_time", "start_date")


def user_history(versions: DataFrame) -> DataFrame:
    """Versions with the day on which each ends, from one version per user and change day.

    The window below holds at most one row per day for any user, however many changes the user has.
    """
    nxt = F.lead("start_date").over(Window.partitionBy("id").orderBy("start_date"))
    return versions.select(*USER_VERSION_COLUMNS, "start_date",
                           F.coalesce(F.date_sub(nxt, 1), F.lit(C.OPEN_END).cast("date")).alias("end_date"))


def dim_user_zip_rebuild(src, day: str) -> DataFrame:
    """All user versions as of ``day``, computed from the whole change history."""
    return user_history(daily_user_versions(src).where(F.col("start_date") <= F.lit(day).cast("date")))


def dim_user_zip_advance(open_rows: DataFrame, todays: DataFrame, day: str) -> tuple[DataFrame, DataFrame]:
    """Advances the open versions of ``day - 1`` by the versions opened on ``day``.

    Returns (open versions after ``day``, versions closed on ``day - 1``).
    """
    d = F.lit(day).cast("date")
    opened = todays.select(*USER_VERSION_COLUMNS, "start_date").withColumn("end_date", F.lit(C.OPEN_END).cast("date"))
    changed = todays.select("id").distinct()
    prev = open_rows.select(*USER_VERSION_COLUMNS, "start_date", "end_date")
    keep = prev.join(changed, "id", "left_anti")
    closed = prev.join(changed, "id", "left_semi").withColumn("end_date", F.date_sub(d, 1))
    return keep.unionByName(opened), closed
