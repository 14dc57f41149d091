"""Typed access to the raw inputs.

Two implementations share one shape so every transform can run either
straight from the landing tables or from the warehouse's raw layer:

* ``LandingSources`` reads the four landing tables (a folder of Parquet tables
  named ``app_log``, ``db_changes``, ``shop_snapshot`` and ``cart_snapshot``)
  and parses them on the fly.
* ``plans.store.WarehouseSources`` reads the typed raw tables written by the
  ingest jobs.

Shapes returned:

* ``changes(table)``: ``op_type, ts, xid, data struct<typed payload>,
  old map<string,string>, data_json, dt`` for rows whose payload parses as a
  JSON object and whose ``old`` is NULL or a JSON object.
* ``snapshot(table)``: the table's declared columns, typed, plus ``dt``, for
  lines whose TAB field count matches the declaration.
* ``log()``: the nested click-log columns plus ``dt``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas as S


def _table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object."""
    return F.json_object_keys(text).isNotNull()


def feed_validity(feed: DataFrame) -> Column:
    return is_json_object(F.col("data")) & (F.col("old").isNull() | is_json_object(F.col("old")))


def typed_payload(data_text: Column, table: str) -> Column:
    """Parses a payload with every field as text, then casts to the declared types.

    Parsing as text first keeps quoted numbers ("12.50") and bare numbers alike. The struct is cast as a whole, since Spark
    would parse the payload once for every field that is taken out of it.
    """
    return F.from_json(data_text, S.text_struct(S.CHANGE_FIELDS[table])).try_cast(S.change_payload_schema(table))


def parse_changes(feed: DataFrame, table: str) -> DataFrame:
    """Valid change rows of one source table in the typed change shape."""
    rows = feed.where((F.col("src_table") == table) & feed_validity(feed))
    return rows.select(
        "op_type", "ts", "xid",
        typed_payload(F.col("data"), table).alias("data"),
        F.from_json("old", "map<string,string>").alias("old"),
        F.col("data").alias("data_json"),
        "dt",
    )


def split_line(line: Column) -> Column:
    return F.split(line, "\t", -1)


def parse_snapshot_lines(lines: DataFrame, table: str) -> DataFrame:
    """Well-formed lines of one snapshot table, typed; an empty field is NULL."""
    cols = S.SNAPSHOT_COLUMNS[table]
    parts = lines.select("dt", split_line(F.col("line")).alias("f"))
    parts = parts.where(F.size("f") == len(cols))
    out = []
    for i, name in enumerate(cols):
        raw = F.get(F.col("f"), i)
        value = F.when(raw == "", F.lit(None).cast("string")).otherwise(raw)
        out.append(value.try_cast(S.snapshot_field_type(name)).alias(name))
    return parts.select(*out, "dt")


class LandingSources:
    """Typed views over the landing tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(_table_path(self.root, name))

    def feed(self) -> DataFrame:
        return self.read("db_changes")

    def log(self) -> DataFrame:
        return self.read("app_log")

    def shop_lines(self) -> DataFrame:
        return self.read("shop_snapshot")

    def cart_lines(self) -> DataFrame:
        return self.read("cart_snapshot").withColumn("src_table", F.lit("cart_info"))

    def changes(self, table: str) -> DataFrame:
        return parse_changes(self.feed(), table)

    def snapshot(self, table: str, start: str | None = None, end: str | None = None) -> DataFrame:
        lines = self.cart_lines() if table == "cart_info" else \
            self.shop_lines().where(F.col("src_table") == table)
        if start is not None:
            lines = lines.where(F.col("dt") >= F.lit(start).cast("date"))
        if end is not None:
            lines = lines.where(F.col("dt") <= F.lit(end).cast("date"))
        return parse_snapshot_lines(lines, table)
