"""Reference SQL (DuckDB dialect) for the warehouse tables at the default report day.

Each constant is a standalone query over the landing tables registered as
views named ``app_log``, ``db_changes``, ``shop_snapshot`` and
``cart_snapshot``. It states what a table must contain in plain windowed SQL,
independently of the Spark plans, and the tests compare the two.
"""

from __future__ import annotations

from .. import config as C

DAY = C.DEFAULT_DAY


def _j(field: str, alias: str | None = None) -> str:
    return f"json_extract_string(data, '$.{field}') AS {alias or field}"


def _m(field: str, alias: str | None = None) -> str:
    return f"TRY_CAST(json_extract_string(data, '$.{field}') AS DECIMAL(16,2)) AS {alias or field}"


def _n(field: str, alias: str | None = None) -> str:
    return f"TRY_CAST(json_extract_string(data, '$.{field}') AS BIGINT) AS {alias or field}"


def _first(select: str, table: str, key: str, where: str = "TRUE", order: str = "ts") -> str:
    return f"""(SELECT * EXCLUDE (rn) FROM (
        SELECT {select}, row_number() OVER (PARTITION BY json_extract_string(data, '$.{key}') ORDER BY {order}) AS rn
        FROM feed WHERE src_table = '{table}' AND ({where}) AND json_extract_string(data, '$.{key}') IS NOT NULL
    ) WHERE rn = 1)"""


def _snap(table: str, fields: list[tuple[str, str]], day: str | None = DAY) -> str:
    n = len(fields) if table != "sku_info" else 12
    cols = ", ".join(f"{'TRY_CAST(' if t != 'text' else ''}NULLIF(f[{i + 1}], ''){' AS ' + t + ')' if t != 'text' else ''} AS {name}"
                     for i, (name, t) in enumerate(fields))
    when = f"dt = DATE '{day}' AND " if day else ""
    return f"""(SELECT {cols}, dt FROM (SELECT string_split(line, chr(9)) AS f, dt FROM shop_snapshot
        WHERE {when}src_table = '{table}') WHERE len(f) = {n})"""


def _one_name(table: str, names: str) -> str:
    """One row per id and day, so that a repeated id does not repeat what is joined to it."""
    order = ", ".join(f"{n.strip()} DESC NULLS LAST" for n in names.split(","))
    return f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, dt ORDER BY {order}) AS nth FROM {table}) WHERE nth = 1)"


FEED = """feed AS (
  SELECT * FROM db_changes
  WHERE CASE WHEN json_valid(data) THEN json_type(data::JSON) = 'OBJECT' ELSE FALSE END
    AND (old IS NULL OR CASE WHEN json_valid(old) THEN json_type(old::JSON) = 'OBJECT' ELSE FALSE END)
)"""

LINES = f"""lines AS (
  SELECT l.id, l.order_id, h.user_id, l.sku_id, h.province_id, a.activity_id, a.activity_rule_id, c.coupon_id,
         CAST(substr(l.create_time, 1, 10) AS DATE) AS date_id, l.create_time, l.sku_num,
         CAST(l.sku_num * l.order_price AS DECIMAL(16,2)) AS split_original_amount,
         COALESCE(l.split_activity_amount, 0)::DECIMAL(16,2) AS split_activity_amount,
         COALESCE(l.split_coupon_amount, 0)::DECIMAL(16,2) AS split_coupon_amount,
         l.split_total_amount
  FROM {_first(", ".join([_j("id"), _j("order_id"), _j("sku_id"), _n("sku_num"), _j("create_time"),
                          _m("order_price"), _m("split_total_amount"), _m("split_activity_amount"),
                          _m("split_coupon_amount")]), "order_detail", "id", "op_type = 'insert'")} l
  LEFT JOIN {_first(", ".join([_j("id", "oid"), _j("user_id"), _j("province_id")]), "order_info", "id",
                    "op_type = 'insert'")} h ON h.oid = l.order_id
  LEFT JOIN {_first(", ".join([_j("order_detail_id", "odid"), _j("activity_id"), _j("activity_rule_id")]),
                    "order_detail_activity", "order_detail_id", "op_type = 'insert'")} a ON a.odid = l.id
  LEFT JOIN {_first(", ".join([_j("order_detail_id", "odid"), _j("coupon_id")]), "order_detail_coupon",
                    "order_detail_id", "op_type = 'insert'")} c ON c.odid = l.id
)"""

_PAID = ("op_type = 'update' AND list_contains(json_keys(old), 'payment_status') "
         "AND json_extract_string(data, '$.payment_status') = '1602'")

PAYMENTS = f"""pays AS (
  SELECT l.id, p.order_id, l.user_id, l.sku_id, l.province_id, l.activity_id, l.activity_rule_id, l.coupon_id,
         p.payment_type AS payment_type_code, d.dic_name AS payment_type_name,
         CAST(substr(p.callback_time, 1, 10) AS DATE) AS date_id, p.callback_time, l.sku_num,
         l.split_original_amount, l.split_activity_amount, l.split_coupon_amount,
         l.split_total_amount AS split_payment_amount
  FROM {_first(", ".join([_j("id"), _j("order_id"), _j("payment_type"), _j("callback_time")]), "payment_info", "id",
               _PAID)} p
  LEFT JOIN lines l ON l.order_id = p.order_id
  LEFT JOIN (SELECT dic_code, arg_max(dic_name, dt) AS dic_name
             FROM {_snap("base_dic", [("dic_code", "text"), ("dic_name", "text"), ("parent_code", "text"),
                                      ("create_time", "text"), ("operate_time", "text")], None)}
             WHERE parent_code = '11' GROUP BY dic_code) d ON d.dic_code = p.payment_type
)"""

VIEWS = """views AS (
  SELECT common.ar AS province_id, common.ba AS brand, common.ch AS channel, common.is_new AS is_new,
         common.md AS model, common.mid AS mid_id, common.os AS operate_system, NULLIF(common.uid, '') AS user_id,
         common.vc AS version_code, page.item AS page_item, page.item_type AS page_item_type,
         page.last_page_id AS last_page_id, page.page_id AS page_id, page.from_pos_id AS from_pos_id,
         page.from_pos_seq AS from_pos_seq, page.refer_id AS refer_id,
         DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS date_id,
         make_timestamp(ts * 1000) AS view_time, common.sid AS session_id,
         TRY_CAST(page.during_time AS BIGINT) AS during_time
  FROM (SELECT DISTINCT common, page, actions, displays, start, err, ts FROM app_log
        WHERE page IS NOT NULL AND page.page_id IS NOT NULL AND ts IS NOT NULL)
)"""

LOGINS = """logins AS (
  SELECT session_id, user_id, CAST(view_time AS DATE) AS date_id, view_time AS login_time, channel, province_id,
         version_code, mid_id, brand, model, operate_system
  FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY view_time, page_id) AS rn
        FROM views WHERE session_id IS NOT NULL AND user_id IS NOT NULL) WHERE rn = 1
)"""

SKU = f"""sku AS (
  SELECT s.id, s.price, s.sku_name, s.sku_desc, s.weight, COALESCE(s.is_sale = '1', FALSE) AS is_sale, s.spu_id,
         p.spu_name, s.category3_id, c3.name AS category3_name, c3.category2_id, c2.name AS category2_name,
         c2.category1_id, c1.name AS category1_name, s.tm_id, t.tm_name, s.create_time, s.dt
  FROM {_snap("sku_info", [("id", "text"), ("spu_id", "text"), ("price", "DECIMAL(16,2)"), ("sku_name", "text"),
                           ("sku_desc", "text"), ("weight", "DECIMAL(16,2)"), ("tm_id", "text"),
                           ("category3_id", "text"), ("sku_default_img", "text"), ("is_sale", "text"),
                           ("create_time", "text"), ("operate_time", "text")], None)} s
  LEFT JOIN {_snap("spu_info", [("id", "text"), ("spu_name", "text"), ("description", "text"),
                                ("category3_id", "text"), ("tm_id", "text"), ("create_time", "text"),
                                ("operate_time", "text")], None)} p ON p.id = s.spu_id AND p.dt = s.dt
  LEFT JOIN {_snap("base_category3", [("id", "text"), ("name", "text"), ("category2_id", "text"),
                                      ("create_time", "text"), ("operate_time", "text")], None)} c3
         ON c3.id = s.category3_id AND c3.dt = s.dt
  LEFT JOIN {_snap("base_category2", [("id", "text"), ("name", "text"), ("category1_id", "text"),
                                      ("create_time", "text"), ("operate_time", "text")], None)} c2
         ON c2.id = c3.category2_id AND c2.dt = s.dt
  LEFT JOIN {_snap("base_category1", [("id", "text"), ("name", "text"), ("create_time", "text"),
                                      ("operate_time", "text")], None)} c1 ON c1.id = c2.category1_id AND c1.dt = s.dt
  LEFT JOIN {_snap("base_trademark", [("id", "text"), ("tm_name", "text"), ("logo_url", "text"),
                                      ("create_time", "text"), ("operate_time", "text")], None)} t
         ON t.id = s.tm_id AND t.dt = s.dt
)"""

PROVINCE = f"""province AS (
  SELECT p.id, p.name AS province_name, p.area_code, p.iso_code, p.iso_3166_2, p.region_id, r.region_name, p.dt
  FROM {_snap("base_province", [("id", "text"), ("name", "text"), ("region_id", "text"), ("area_code", "text"),
                                ("iso_code", "text"), ("iso_3166_2", "text"), ("create_time", "text"),
                                ("operate_time", "text")], None)} p
  LEFT JOIN {_snap("base_region", [("id", "text"), ("region_name", "text"), ("create_time", "text"),
                                   ("operate_time", "text")], None)} r ON r.id = p.region_id AND r.dt = p.dt
)"""

USKU_1D = f"""usku AS (
  SELECT l.date_id AS dt, l.user_id, l.sku_id, s.sku_name, s.category1_id, s.category1_name, s.category2_id,
         s.category2_name, s.category3_id, s.category3_name, s.tm_id, s.tm_name, l.order_count_1d, l.order_num_1d,
         l.order_original_amount_1d, l.activity_reduce_amount_1d, l.coupon_reduce_amount_1d, l.order_total_amount_1d
  FROM (SELECT date_id, user_id, sku_id, count(*) AS order_count_1d, CAST(sum(sku_num) AS BIGINT) AS order_num_1d,
               CAST(COALESCE(sum(split_original_amount), 0) AS DECIMAL(16,2)) AS order_original_amount_1d,
               CAST(COALESCE(sum(split_activity_amount), 0) AS DECIMAL(16,2)) AS activity_reduce_amount_1d,
               CAST(COALESCE(sum(split_coupon_amount), 0) AS DECIMAL(16,2)) AS coupon_reduce_amount_1d,
               CAST(COALESCE(sum(split_total_amount), 0) AS DECIMAL(16,2)) AS order_total_amount_1d
        FROM lines WHERE date_id BETWEEN DATE '{DAY}' - 29 AND DATE '{DAY}' GROUP BY ALL) l
  LEFT JOIN {_one_name('sku', 'sku_name, category1_id, category1_name, category2_id, category2_name, category3_id, category3_name, tm_id, tm_name')} s ON s.id = l.sku_id AND s.dt = l.date_id
)"""

USKU_ND = f"""usku_nd AS (
  SELECT user_id, sku_id, sku_name, category1_id, category1_name, category2_id, category2_name, category3_id,
         category3_name, tm_id, tm_name,
         CAST(sum(CASE WHEN dt >= DATE '{DAY}' - 6 THEN order_count_1d ELSE 0 END) AS BIGINT) AS order_count_7d,
         CAST(sum(order_count_1d) AS BIGINT) AS order_count_30d
  FROM usku GROUP BY ALL
)"""

PROV_1D = f"""prov AS (
  SELECT l.date_id AS dt, l.province_id, p.province_name, p.area_code, p.iso_code, p.iso_3166_2, l.order_count_1d,
         l.order_total_amount_1d
  FROM (SELECT date_id, province_id, count(DISTINCT order_id) AS order_count_1d,
               CAST(COALESCE(sum(split_total_amount), 0) AS DECIMAL(16,2)) AS order_total_amount_1d
        FROM lines WHERE date_id BETWEEN DATE '{DAY}' - 29 AND DATE '{DAY}' GROUP BY ALL) l
  LEFT JOIN {_one_name('province', 'province_name, area_code, iso_code, iso_3166_2')} p ON p.id = l.province_id AND p.dt = l.date_id
)"""

LOGIN_TD = f"""login_td AS (
  SELECT user_id, max(date_id) AS login_date_last, min(date_id) AS login_date_first, count(*) AS login_count_td
  FROM logins WHERE date_id <= DATE '{DAY}' GROUP BY user_id
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


DWD_TRADE_ORDER_DETAIL_INC = _with(FEED, LINES) + "SELECT * FROM lines"
DWD_TRADE_PAY_DETAIL_SUC_INC = _with(FEED, LINES, PAYMENTS) + "SELECT * FROM pays"
DWD_TRAFFIC_PAGE_VIEW_INC = _with(VIEWS) + "SELECT * FROM views"
DWD_USER_LOGIN_INC = _with(VIEWS, LOGINS) + "SELECT * FROM logins"
DIM_SKU_FULL_NAMES = _with(SKU) + f"SELECT * FROM sku WHERE dt = DATE '{DAY}'"
DWS_TRADE_USER_SKU_ORDER_1D = _with(FEED, LINES, SKU, USKU_1D) + f"SELECT * EXCLUDE (dt) FROM usku WHERE dt = DATE '{DAY}'"

ADS_ORDER_STATS_BY_TM = _with(FEED, LINES, SKU, USKU_1D, USKU_ND) + f"""
SELECT DATE '{DAY}' AS dt, 1::BIGINT AS recent_days, tm_id, tm_name, CAST(sum(order_count_1d) AS BIGINT) AS order_count,
       count(DISTINCT user_id) AS order_user_count
FROM usku WHERE dt = DATE '{DAY}' GROUP BY tm_id, tm_name
UNION ALL
SELECT DATE '{DAY}', 7, tm_id, tm_name, CAST(sum(order_count_7d) AS BIGINT),
       count(DISTINCT CASE WHEN order_count_7d > 0 THEN user_id END)
FROM usku_nd GROUP BY tm_id, tm_name
UNION ALL
SELECT DATE '{DAY}', 30, tm_id, tm_name, CAST(sum(order_count_30d) AS BIGINT),
       count(DISTINCT CASE WHEN order_count_30d > 0 THEN user_id END)
FROM usku_nd GROUP BY tm_id, tm_name"""

ADS_REPEAT_PURCHASE_BY_TM = _with(FEED, LINES, SKU, USKU_1D, USKU_ND) + f"""
SELECT DATE '{DAY}' AS dt, 30::BIGINT AS recent_days, tm_id, tm_name,
       CAST(((200 * count(*) FILTER (WHERE n >= 2) + count(*) FILTER (WHERE n >= 1))
             // (2 * count(*) FILTER (WHERE n >= 1))) / 100.0 AS DECIMAL(16,2)) AS order_repeat_rate
FROM (SELECT user_id, tm_id, tm_name, sum(order_count_30d) AS n FROM usku_nd GROUP BY ALL)
GROUP BY tm_id, tm_name"""

ADS_ORDER_BY_PROVINCE = _with(FEED, LINES, PROVINCE, PROV_1D) + f"""
SELECT DISTINCT * FROM (
  SELECT DATE '{DAY}' AS dt, 1::BIGINT AS recent_days, province_id, province_name, area_code, iso_code,
         iso_3166_2 AS iso_code_3166_2, order_count_1d AS order_count, order_total_amount_1d AS order_total_amount
  FROM prov WHERE dt = DATE '{DAY}'
  UNION ALL
  SELECT DATE '{DAY}', h, province_id, province_name, area_code, iso_code, iso_3166_2,
         CAST(sum(CASE WHEN dt >= DATE '{DAY}' - (h - 1) THEN order_count_1d ELSE 0 END) AS BIGINT),
         CAST(sum(CASE WHEN dt >= DATE '{DAY}' - (h - 1) THEN order_total_amount_1d ELSE 0 END) AS DECIMAL(16,2))
  FROM prov, (VALUES (7), (30)) AS hs(h)
  GROUP BY h, province_id, province_name, area_code, iso_code, iso_3166_2
)"""

ADS_TRAFFIC_STATS_BY_CHANNEL = _with(VIEWS) + f"""
, sessions AS (
  SELECT date_id AS dt, session_id, mid_id, brand, model, operate_system, version_code, channel,
         COALESCE(sum(during_time), 0) AS during_time_1d, count(*) AS page_count_1d
  FROM views WHERE session_id IS NOT NULL AND date_id BETWEEN DATE '{DAY}' - 29 AND DATE '{DAY}' GROUP BY ALL
)
SELECT DATE '{DAY}' AS dt, h::BIGINT AS recent_days, channel, count(DISTINCT mid_id) AS uv_count,
       CAST(sum(during_time_1d) // (count(*) * 1000) AS BIGINT) AS avg_duration_sec,
       CAST(sum(page_count_1d) // count(*) AS BIGINT) AS avg_page_count, count(*) AS sv_count,
       CAST(((200 * count(*) FILTER (WHERE page_count_1d = 1) + count(*)) // (2 * count(*))) / 100.0
            AS DECIMAL(16,2)) AS bounce_rate
FROM sessions, (VALUES (1), (7), (30)) AS hs(h)
WHERE dt >= DATE '{DAY}' - (h - 1)
GROUP BY h, channel"""

ADS_PAGE_PATH = _with(VIEWS) + f"""
, seq AS (
  SELECT page_id, row_number() OVER w AS k, lead(page_id) OVER w AS nxt
  FROM views WHERE date_id = DATE '{DAY}' AND session_id IS NOT NULL
  WINDOW w AS (PARTITION BY session_id ORDER BY view_time, page_id)
)
SELECT DATE '{DAY}' AS dt, 'step-' || k || ':' || page_id AS source,
       CASE WHEN nxt IS NULL THEN 'null' ELSE 'step-' || (k + 1) || ':' || nxt END AS target,
       count(*) AS path_count
FROM seq GROUP BY ALL"""

ADS_USER_RETENTION = _with(VIEWS, LOGINS, LOGIN_TD) + f"""
SELECT DATE '{DAY}' AS dt, login_date_first AS create_date,
       CAST(DATE '{DAY}' - login_date_first AS INTEGER) AS retention_day,
       count(*) FILTER (WHERE login_date_last = DATE '{DAY}') AS retention_count, count(*) AS new_user_count,
       CAST(((20000 * count(*) FILTER (WHERE login_date_last = DATE '{DAY}') + count(*)) // (2 * count(*))) / 100.0
            AS DECIMAL(16,2)) AS retention_rate
FROM login_td WHERE login_date_first BETWEEN DATE '{DAY}' - 7 AND DATE '{DAY}' - 1
GROUP BY login_date_first"""

ADS_USER_STATS = _with(VIEWS, LOGINS, LOGIN_TD) + f"""
SELECT * FROM (
  SELECT DATE '{DAY}' AS dt, h::BIGINT AS recent_days,
         count(*) FILTER (WHERE login_date_first >= DATE '{DAY}' - (h - 1)) AS new_user_count,
         count(*) FILTER (WHERE login_date_last >= DATE '{DAY}' - (h - 1)) AS active_user_count
  FROM login_td, (VALUES (1), (7), (30)) AS hs(h) GROUP BY h
) WHERE active_user_count > 0"""

DWS_TRADE_USER_ORDER_TD = _with(FEED, LINES) + f"""
SELECT user_id, min(date_id) AS order_date_first, max(date_id) AS order_date_last,
       CAST(sum(n) AS BIGINT) AS order_count_td, CAST(sum(u) AS BIGINT) AS order_num_td,
       CAST(sum(o) AS DECIMAL(16,2)) AS original_amount_td, CAST(sum(a) AS DECIMAL(16,2)) AS activity_reduce_amount_td,
       CAST(sum(c) AS DECIMAL(16,2)) AS coupon_reduce_amount_td, CAST(sum(t) AS DECIMAL(16,2)) AS total_amount_td
FROM (SELECT user_id, date_id, count(DISTINCT order_id) AS n, sum(sku_num) AS u, sum(split_original_amount) AS o,
             sum(split_activity_amount) AS a, sum(split_coupon_amount) AS c,
             COALESCE(sum(split_total_amount), 0) AS t
      FROM lines WHERE date_id <= DATE '{DAY}' AND user_id IS NOT NULL GROUP BY ALL)
GROUP BY user_id"""

DWD_TRADE_TRADE_FLOW_ACC = _with(FEED) + f"""
, orders AS {_first(", ".join([_j("id", "order_id"), _j("user_id"), _j("province_id"), _j("create_time"),
                               _m("original_total_amount"), _m("activity_reduce_amount"), _m("coupon_reduce_amount"),
                               _m("total_amount")]), "order_info", "id", "op_type = 'insert'")}
, pay AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY callback_time, ts) AS rn2 FROM
          {_first(", ".join([_j("id"), _j("order_id"), _j("callback_time"), _m("total_amount"), "ts"]), "payment_info",
                  "id", _PAID)}
          WHERE CAST(substr(callback_time, 1, 10) AS DATE) <= DATE '{DAY}') WHERE rn2 = 1)
, fin AS (SELECT json_extract_string(data, '$.order_id') AS order_id,
                 min(json_extract_string(data, '$.create_time')) AS finish_time
          FROM feed WHERE src_table = 'order_status_log' AND op_type = 'insert'
            AND json_extract_string(data, '$.order_status') = '1004'
            AND CAST(substr(json_extract_string(data, '$.create_time'), 1, 10) AS DATE) <= DATE '{DAY}'
          GROUP BY 1)
SELECT o.order_id, o.user_id, o.province_id, CAST(substr(o.create_time, 1, 10) AS DATE) AS order_date_id,
       o.create_time AS order_time, CAST(substr(p.callback_time, 1, 10) AS DATE) AS payment_date_id,
       p.callback_time AS payment_time, CAST(substr(f.finish_time, 1, 10) AS DATE) AS finish_date_id, f.finish_time,
       COALESCE(o.original_total_amount, 0)::DECIMAL(16,2) AS order_original_amount,
       COALESCE(o.activity_reduce_amount, 0)::DECIMAL(16,2) AS order_activity_amount,
       COALESCE(o.coupon_reduce_amount, 0)::DECIMAL(16,2) AS order_coupon_amount,
       o.total_amount AS order_total_amount, p.total_amount AS payment_amount,
       COALESCE(CAST(substr(f.finish_time, 1, 10) AS DATE), DATE '9999-12-31') AS dt
FROM orders o LEFT JOIN pay p ON p.order_id = o.order_id LEFT JOIN fin f ON f.order_id = o.order_id
WHERE CAST(substr(o.create_time, 1, 10) AS DATE) <= DATE '{DAY}'"""

ADS_ORDER_TO_PAY_INTERVAL_AVG = f"""SELECT DATE '{DAY}' AS dt,
  CAST(sum(CAST(epoch(CAST(payment_time AS TIMESTAMP)) - epoch(CAST(order_time AS TIMESTAMP)) AS BIGINT))
       AS BIGINT) // count(*) AS order_to_pay_interval_avg
FROM ({DWD_TRADE_TRADE_FLOW_ACC}) WHERE payment_date_id = DATE '{DAY}'"""

DIM_USER_ZIP = _with(FEED) + f"""
, ch AS (
  SELECT DISTINCT json_extract_string(data, '$.id') AS id, ts, xid, op_type, data,
         json_extract_string(data, '$.operate_time') AS operate_time,
         DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS d
  FROM feed WHERE src_table = 'user_info' AND json_extract_string(data, '$.id') IS NOT NULL
)
, last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, d ORDER BY ts DESC, operate_time DESC NULLS LAST,
                                              xid DESC NULLS LAST, data DESC) AS rn FROM ch WHERE d <= DATE '{DAY}')
  WHERE rn = 1
)
SELECT id,
       substr(json_extract_string(data, '$.name'), 1, 1) || '*' AS name,
       CASE WHEN regexp_full_match(json_extract_string(data, '$.phone_num'),
                 '(13[0-9]|14[01456879]|15[0-35-9]|16[2567]|17[0-8]|18[0-9]|19[0-35-9])[0-9]{{8}}')
            THEN substr(json_extract_string(data, '$.phone_num'), 1, 3) || '*' END AS phone_num,
       CASE WHEN regexp_full_match(json_extract_string(data, '$.email'),
                 '[a-zA-Z0-9_-]+@[a-zA-Z0-9_-]+(\\.[a-zA-Z0-9_-]+)+')
            THEN '*@' || split_part(json_extract_string(data, '$.email'), '@', 2) END AS email,
       json_extract_string(data, '$.user_level') AS user_level, json_extract_string(data, '$.birthday') AS birthday,
       json_extract_string(data, '$.gender') AS gender, json_extract_string(data, '$.create_time') AS create_time,
       operate_time, d AS start_date,
       COALESCE(lead(d) OVER (PARTITION BY id ORDER BY d) - 1, DATE '9999-12-31') AS end_date
FROM last"""

# Query name to reference SQL, for the tables that have one.
REFERENCE_SQL = {
    "dwd_trade_order_detail_inc": DWD_TRADE_ORDER_DETAIL_INC,
    "dwd_trade_pay_detail_suc_inc": DWD_TRADE_PAY_DETAIL_SUC_INC,
    "dwd_traffic_page_view_inc": DWD_TRAFFIC_PAGE_VIEW_INC,
    "dwd_user_login_inc": DWD_USER_LOGIN_INC,
    "dwd_trade_trade_flow_acc": DWD_TRADE_TRADE_FLOW_ACC,
    "dws_trade_user_sku_order_1d": DWS_TRADE_USER_SKU_ORDER_1D,
    "dws_trade_user_order_td": DWS_TRADE_USER_ORDER_TD,
    "dim_user_zip": DIM_USER_ZIP,
    "ads_order_stats_by_tm": ADS_ORDER_STATS_BY_TM,
    "ads_repeat_purchase_by_tm": ADS_REPEAT_PURCHASE_BY_TM,
    "ads_order_by_province": ADS_ORDER_BY_PROVINCE,
    "ads_traffic_stats_by_channel": ADS_TRAFFIC_STATS_BY_CHANNEL,
    "ads_page_path": ADS_PAGE_PATH,
    "ads_user_retention": ADS_USER_RETENTION,
    "ads_user_stats": ADS_USER_STATS,
    "ads_order_to_pay_interval_avg": ADS_ORDER_TO_PAY_INTERVAL_AVG,
}
