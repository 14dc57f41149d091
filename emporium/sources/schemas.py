"""Declared layouts of the raw inputs.

Snapshot tables arrive as TAB-joined lines; the column lists give the field
order of each source table. Change-feed payloads are JSON objects whose fields
are listed per source table. Types follow the raw-layer rules: in snapshots
ids and codes are text, money is decimal(16,2) and counts are bigint; in the
change feed ids are bigint, money is decimal(16,2) and everything else is text.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(16, 2)

# Field order of each nightly snapshot table.
SNAPSHOT_COLUMNS: dict[str, list[str]] = {
    "activity_info": ["id", "activity_name", "activity_type", "activity_desc", "start_time", "end_time",
                      "create_time", "operate_time"],
    "activity_rule": ["id", "activity_id", "activity_type", "condition_amount", "condition_num",
                      "benefit_amount", "benefit_discount", "benefit_level", "create_time", "operate_time"],
    "base_category1": ["id", "name", "create_time", "operate_time"],
    "base_category2": ["id", "name", "category1_id", "create_time", "operate_time"],
    "base_category3": ["id", "name", "category2_id", "create_time", "operate_time"],
    "base_dic": ["dic_code", "dic_name", "parent_code", "create_time", "operate_time"],
    "base_province": ["id", "name", "region_id", "area_code", "iso_code", "iso_3166_2", "create_time",
                      "operate_time"],
    "base_region": ["id", "region_name", "create_time", "operate_time"],
    "base_trademark": ["id", "tm_name", "logo_url", "create_time", "operate_time"],
    "coupon_info": ["id", "coupon_name", "coupon_type", "condition_amount", "condition_num", "activity_id",
                    "benefit_amount", "benefit_discount", "create_time", "range_type", "limit_num",
                    "taken_count", "start_time", "end_time", "operate_time", "expire_time", "range_desc"],
    "sku_attr_value": ["id", "attr_id", "value_id", "sku_id", "attr_name", "value_name", "create_time",
                       "operate_time"],
    "sku_info": ["id", "spu_id", "price", "sku_name", "sku_desc", "weight", "tm_id", "category3_id",
                 "sku_default_img", "is_sale", "create_time", "operate_time"],
    "sku_sale_attr_value": ["id", "sku_id", "spu_id", "sale_attr_value_id", "sale_attr_id", "sale_attr_name",
                            "sale_attr_value_name", "create_time", "operate_time"],
    "spu_info": ["id", "spu_name", "description", "category3_id", "tm_id", "create_time", "operate_time"],
    "promotion_pos": ["id", "pos_location", "pos_type", "promotion_type", "create_time", "operate_time"],
    "promotion_refer": ["id", "refer_name", "create_time", "operate_time"],
    # The cart table arrives in its own nightly copy.
    "cart_info": ["id", "user_id", "sku_id", "cart_price", "sku_num", "img_url", "sku_name", "is_checked",
                  "create_time", "operate_time", "is_ordered", "order_time"],
}

SNAPSHOT_MONEY = {"price", "weight", "condition_amount", "benefit_amount", "benefit_discount", "cart_price"}
SNAPSHOT_COUNTS = {"condition_num", "limit_num", "taken_count", "sku_num"}

# Payload fields of each source table in the change feed.
CHANGE_FIELDS: dict[str, list[str]] = {
    "user_info": ["id", "login_name", "nick_name", "passwd", "name", "phone_num", "email", "head_img",
                  "user_level", "birthday", "gender", "create_time", "operate_time", "status"],
    "cart_info": ["id", "user_id", "sku_id", "cart_price", "sku_num", "img_url", "sku_name", "is_checked",
                  "create_time", "operate_time", "is_ordered", "order_time"],
    "favor_info": ["id", "user_id", "sku_id", "spu_id", "is_cancel", "create_time", "operate_time"],
    "coupon_use": ["id", "coupon_id", "user_id", "order_id", "coupon_status", "get_time", "using_time",
                   "used_time", "expire_time", "create_time", "operate_time"],
    "order_info": ["id", "consignee", "consignee_tel", "total_amount", "order_status", "user_id", "payment_way",
                   "delivery_address", "order_comment", "out_trade_no", "trade_body", "create_time",
                   "operate_time", "expire_time", "process_status", "tracking_no", "parent_order_id", "img_url",
                   "province_id", "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount",
                   "feight_fee", "feight_fee_reduce", "refundable_time"],
    "order_detail": ["id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num", "create_time",
                     "source_type", "source_id", "split_total_amount", "split_activity_amount",
                     "split_coupon_amount", "operate_time"],
    "order_detail_activity": ["id", "order_id", "order_detail_id", "activity_id", "activity_rule_id", "sku_id",
                              "create_time", "operate_time"],
    "order_detail_coupon": ["id", "order_id", "order_detail_id", "coupon_id", "coupon_use_id", "sku_id",
                            "create_time", "operate_time"],
    "payment_info": ["id", "out_trade_no", "order_id", "user_id", "payment_type", "trade_no", "total_amount",
                     "subject", "payment_status", "create_time", "callback_time", "callback_content",
                     "operate_time"],
    "order_status_log": ["id", "order_id", "order_status", "create_time", "operate_time"],
    "comment_info": ["id", "user_id", "nick_name", "head_img", "sku_id", "spu_id", "order_id", "appraise",
                     "comment_txt", "create_time", "operate_time"],
    "order_refund_info": ["id", "user_id", "order_id", "sku_id", "refund_type", "refund_num", "refund_amount",
                          "refund_reason_type", "refund_reason_txt", "refund_status", "create_time",
                          "operate_time"],
    "refund_payment": ["id", "out_trade_no", "order_id", "sku_id", "payment_type", "trade_no", "total_amount",
                       "subject", "refund_status", "create_time", "callback_time", "callback_content",
                       "operate_time"],
}

CHANGE_MONEY = {"cart_price", "order_price", "split_total_amount", "split_activity_amount", "split_coupon_amount",
                "total_amount", "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount",
                "feight_fee", "feight_fee_reduce", "refund_amount"}


def is_id_field(name: str) -> bool:
    return name == "id" or name.endswith("_id")


def change_field_type(name: str) -> T.DataType:
    if name in CHANGE_MONEY:
        return MONEY
    if is_id_field(name):
        return T.LongType()
    return T.StringType()


def snapshot_field_type(name: str) -> T.DataType:
    if name in SNAPSHOT_MONEY:
        return MONEY
    if name in SNAPSHOT_COUNTS:
        return T.LongType()
    return T.StringType()


def text_struct(fields: list[str]) -> T.StructType:
    """All-text struct: numbers in a JSON payload keep their literal text."""
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def change_payload_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(f, change_field_type(f)) for f in CHANGE_FIELDS[table]])


def snapshot_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(f, snapshot_field_type(f)) for f in SNAPSHOT_COLUMNS[table]])


LOG_SCHEMA = T.StructType([
    T.StructField("common", T.StructType([T.StructField(f, T.StringType()) for f in
                                          ["ar", "ba", "ch", "is_new", "md", "mid", "os", "sid", "uid", "vc"]])),
    T.StructField("page", T.StructType([T.StructField(f, T.StringType()) for f in
                                        ["during_time", "item", "item_type", "last_page_id", "page_id",
                                         "from_pos_id", "from_pos_seq", "refer_id"]])),
    T.StructField("actions", T.ArrayType(T.StructType([
        T.StructField("action_id", T.StringType()), T.StructField("item", T.StringType()),
        T.StructField("item_type", T.StringType()), T.StructField("ts", T.LongType())]))),
    T.StructField("displays", T.ArrayType(T.StructType([
        T.StructField(f, T.StringType()) for f in ["display_type", "item", "item_type", "pos_seq", "pos_id"]]))),
    T.StructField("start", T.StructType([
        T.StructField("entry", T.StringType()), T.StructField("first_open", T.LongType()),
        T.StructField("loading_time", T.LongType()), T.StructField("open_ad_id", T.LongType()),
        T.StructField("open_ad_ms", T.LongType()), T.StructField("open_ad_skip_ms", T.LongType())])),
    T.StructField("err", T.StructType([T.StructField("error_code", T.LongType()),
                                       T.StructField("msg", T.StringType())])),
    T.StructField("ts", T.LongType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("src_table", T.StringType()), T.StructField("op_type", T.StringType()),
    T.StructField("ts", T.LongType()), T.StructField("xid", T.LongType()),
    T.StructField("data", T.StringType()), T.StructField("old", T.StringType()),
])
