"""Tables of what happened on each day, kept right whenever its records land.

A table here is defined over all records, whatever day they landed, and filed under the day of the event. When records
land, the business keys that they name are looked up in the id columns of the raw layer, which tell the landing days that
hold records of these keys. Only those days are read, and only the rows of those keys are computed anew, by the same
definition as the whole table. So a record that repeats a stored one, or corrects it, replaces it in its own day and never
enters a second one, and a day is rewritten only if one of its rows has changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..operators import dimensions as D
from ..operators import facts as FT
from ..parallel import together


def _field(name: str) -> str:
    return f"cast(data.{name} as string)"


def _keys(rows: DataFrame, column: str) -> DataFrame:
    return rows.select(F.expr(column).alias("key")).where("key is not null").distinct()


def _union(*parts: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).distinct()


def of_keys(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``column``, an SQL expression, is among ``keys``, read from those partitions ``dt`` alone that hold any."""
    named = rows.withColumn("key", F.expr(column))
    days = [r.dt for r in named.select("key", "dt").join(keys, "key", "left_semi").select("dt").distinct().collect()]
    return named.where(F.col("dt").isin(days)).join(keys, "key", "left_semi").drop("key")


class KeyedSources:
    """Raw tables with the records of some keys only. ``keys`` names each table's key column and the keys wanted."""

    def __init__(self, src, keys: dict[str, tuple[str, DataFrame]]):
        self.src, self.keys = src, keys

    def changes(self, table: str) -> DataFrame:
        return of_keys(self.src.changes(table), *self.keys[table])

    def log(self) -> DataFrame:
        return of_keys(self.src.log(), *self.keys["log"])

    def snapshot(self, table: str, start: str | None = None, end: str | None = None) -> DataFrame:
        return self.src.snapshot(table, start, end)


# ----------------------------------------------------------------------------------------------
# Which keys of a table the landed records name, and which records define these keys' rows. Each function takes the landed
# records, all records up to them, and a way to store a small table.


def _by_id(table: str, field: str = "id"):
    def named(new, known, stage) -> tuple[DataFrame, dict]:
        keys = stage(_keys(new.changes(table), _field(field)))
        return keys, {table: (_field(field), keys)}
    return named


def _lines(new, known, stage) -> tuple[DataFrame, dict]:
    """Order lines change with their own records, their promotions and the header of their order."""
    lines, header = known.changes("order_detail"), stage(_keys(new.changes("order_info"), _field("id")))
    keys = stage(_union(_keys(new.changes("order_detail"), _field("id")), _keys(of_keys(lines, _field("order_id"), header), _field("id")),
                        *(_keys(new.changes(t), _field("order_detail_id")) for t in ("order_detail_activity", "order_detail_coupon"))))
    orders = stage(_keys(of_keys(lines, _field("id"), keys), _field("order_id")))
    promotion = _field("order_detail_id"), keys
    return keys, {"order_detail": (_field("id"), keys), "order_info": (_field("id"), orders),
                  "order_detail_activity": promotion, "order_detail_coupon": promotion}


def _paid_orders(new, known, stage) -> tuple[DataFrame, dict]:
    """Paid lines change with the payments of their order and with the lines themselves."""
    payments = known.changes("payment_info")
    _, lines = _lines(new, known, stage)
    orders = stage(_union(lines["order_info"][1], _keys(new.changes("payment_info"), _field("order_id"))))
    for _ in range(2):  # a payment id that was used for two orders concerns both
        ids = stage(_keys(of_keys(payments, _field("order_id"), orders), _field("id")))
        orders = stage(_union(orders, _keys(of_keys(payments, _field("id"), ids), _field("order_id"))))
    return orders, {"payment_info": (_field("id"), ids)}


_REGISTERED = f"if(page.page_id = '{C.PAGE_REGISTER}', common.uid, null)"


def _registrations(new, known, stage) -> tuple[DataFrame, dict]:
    keys = stage(_union(_keys(new.changes("user_info"), _field("id")), _keys(new.log(), _REGISTERED)))
    return keys, {"user_info": (_field("id"), keys), "log": (_REGISTERED, keys)}


def _by_log(column: str):
    def named(new, known, stage) -> tuple[DataFrame, dict]:
        keys = stage(_keys(new.log(), column))
        return keys, {"log": (column, keys)}
    return named


@dataclass(frozen=True)
class EventTable:
    """``build`` makes the table from all records, ``day`` is its column and ``key`` an expression, ``named`` as above."""

    layer: str
    day: str
    key: str
    build: Callable[..., DataFrame]
    named: Callable[..., tuple[DataFrame, dict]]


PAYMENTS, LINES = "dwd_trade_pay_detail_suc_inc", "dwd_trade_order_detail_inc"
_MILLIS = "cast(unix_millis(view_time) as string)"

TABLES = {
    "dwd_trade_cart_add_inc": EventTable("dwd", "date_id", "id", FT.cart_add, _by_id("cart_info")),
    LINES: EventTable("dwd", "date_id", "id", FT.order_detail, _lines),
    PAYMENTS: EventTable("dwd", "date_id", "order_id", FT.pay_detail, _paid_orders),
    "dwd_tool_coupon_used_inc": EventTable("dwd", "date_id", "id", FT.coupon_used, _by_id("coupon_use")),
    "dwd_interaction_favor_add_inc": EventTable("dwd", "date_id", "id", FT.favor_add, _by_id("favor_info")),
    "dwd_user_register_inc": EventTable("dwd", "date_id", "user_id", lambda src: FT.user_register(src, src.log()), _registrations),
    "dwd_traffic_page_view_inc": EventTable("dwd", "date_id", _MILLIS, lambda src: FT.page_view(src.log(), getattr(src, "stage", None)),
                                            _by_log("cast(ts as string)")),
    "dwd_user_login_inc": EventTable("dwd", "date_id", "session_id", lambda src: FT.user_login(FT.page_view(src.log(), repeats=True)),
                                     _by_log("common.sid")),
    # What state is carried from.
    "orders_placed": EventTable("state", "order_date_id", "order_id", FT.orders_placed, _by_id("order_info")),
    "orders_paid": EventTable("state", "payment_date_id", "payment_id", FT.orders_paid, _by_id("payment_info")),
    "orders_finished": EventTable("state", "finish_date_id", "order_id", FT.orders_finished, _by_id("order_status_log", "order_id")),
    "user_versions": EventTable("state", "start_date", "id", D.daily_user_versions, _by_id("user_info")),
}


class EventTables:
    """The event tables of one warehouse."""

    def __init__(self, wh, raw):
        self.wh, self.raw = wh, raw

    def _stage(self, rows: DataFrame) -> DataFrame:
        return self.wh.stage(rows, f"events_{uuid.uuid4().hex}")

    def day(self, name: str, day: str) -> DataFrame:
        """What happened on ``day``, nothing included."""
        table = TABLES[name]
        if self.wh.has_partition(table.layer, name, day):
            return self.wh.read_day(table.layer, name, day).drop("dt")
        return self.wh.read(table.layer, name).limit(0).drop("dt")

    def until(self, name: str, day: str) -> DataFrame:
        return self.wh.read(TABLES[name].layer, name).where(F.col("dt") <= F.lit(day).cast("date")).drop("dt")

    def add(self, landed: list[str], last: str | None = None, only: list[str] | None = None) -> dict[str, list[str]]:
        """Brings the tables up to date after these landing days were loaded; returns the days that changed, by table.

        ``last`` is the latest landing day that the tables know, if later. Adding a day again changes nothing.
        """
        names = only or list(TABLES)
        new, known = self.raw.within(min(landed), max(landed)), self.raw.within("0001-01-01", max(*landed, last or landed[0]))
        merge = lambda name: (name, self._merge(name, new, known))
        changed = dict(together(partial(merge, name) for name in names if name != PAYMENTS))
        return changed | dict(merge(name) for name in names if name == PAYMENTS)  # paid lines are read from the order lines

    def _merge(self, name: str, new, known) -> list[str]:
        table = TABLES[name]
        filed = lambda rows: rows.withColumn("dt", F.col(table.day)).where("dt is not null")
        more = [self.wh.read("dwd", LINES)] if name == PAYMENTS else []
        if not self.wh.days(table.layer, name):
            rows = filed(table.build(known, *more))
            self.wh.write_by_date(rows, table.layer, name)
            if not self.wh.days(table.layer, name):
                self.wh.write_day(rows.limit(0), table.layer, name, C.FIRST_DAY)
            return self.wh.days(table.layer, name)
        keys, records = table.named(new, known, self._stage)
        more = [of_keys(lines, "order_id", keys) for lines in more]
        rows = filed(table.build(KeyedSources(known, records), *more)).withColumn("key", F.expr(table.key))
        rows = self._stage(rows.join(keys, "key", "left_semi").drop("key"))
        stored = self.wh.read(table.layer, name).select(*rows.columns)
        before = self._stage(of_keys(stored, table.key, keys))
        days = [r.dt for r in rows.exceptAll(before).unionAll(before.exceptAll(rows)).select("dt").distinct().collect()]
        if not days:
            return []
        touched = F.col("dt").isin(days)
        others = stored.where(touched).withColumn("key", F.expr(table.key)).join(keys, "key", "left_anti").drop("key")
        self.wh.replace_days(self._stage(others.unionByName(rows.where(touched))), table.layer, name, [d.isoformat() for d in days])
        return sorted(d.isoformat() for d in days)
