"""Where the warehouse keeps its tables, and how partitions are replaced.

Tables are Parquet folders partitioned by ``dt`` (``<root>/<layer>/<table>/dt=<day>``).
A day is replaced by overwriting exactly its partition folder, which also
empties a day whose new content has no rows. State that a job reads and
rewrites in the same table is first materialised in a staging folder of the
same run, so a write never deletes what it is still reading.

The root defaults to a folder under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``), falling back to the SQL warehouse directory.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..parallel import together
from ..sources import schemas as S
from ..sources.landing import parse_changes


def default_location(spark: SparkSession, source_root: str) -> str:
    base = (spark.conf.get("emporium.warehouse.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir"))
    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/emporium-warehouse/{tag}"


#: A task keeps the files of so many days open. With more days, or none kept open, Spark sorts the rows of a task by day before
#: it writes them, and a large task does not fit into memory for that.
OPEN_DAYS = 100


class Warehouse:
    """A warehouse root: table paths, partition reads and writes."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        if int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", "0")) == 0:
            spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_DAYS))
        self.location = location.rstrip("/")
        self.run_id = uuid.uuid4().hex[:12]
        self._schemas: dict[str, T.StructType] = {}

    # Paths ---------------------------------------------------------------------------------------
    def path(self, layer: str, table: str) -> str:
        return f"{self.location}/{layer}/{table}"

    def partition_path(self, layer: str, table: str, day: str, key: str = "dt") -> str:
        return f"{self.path(layer, table)}/{key}={day}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def has_partition(self, layer: str, table: str, day: str, key: str = "dt") -> bool:
        return self.exists(self.partition_path(layer, table, day, key))

    # Reads ---------------------------------------------------------------------------------------
    def read(self, layer: str, table: str) -> DataFrame:
        p = self.path(layer, table)
        return self.spark.read.option("basePath", p).parquet(p)

    def read_day(self, layer: str, table: str, day: str) -> DataFrame:
        """One day of a table; its columns are looked up in the files once a run."""
        path, known = self.partition_path(layer, table, day), self._schemas.get(f"{layer}/{table}")
        rows = (self.spark.read.schema(known) if known else self.spark.read).parquet(path)
        self._schemas[f"{layer}/{table}"] = rows.schema
        return rows.withColumn("dt", F.lit(day).cast("date"))

    def read_days(self, layer: str, table: str, start: str, end: str) -> DataFrame:
        return self.read(layer, table).where(F.col("dt").between(F.lit(start).cast("date"), F.lit(end).cast("date")))

    # Writes --------------------------------------------------------------------------------------
    def write_day(self, df: DataFrame, layer: str, table: str, day: str) -> None:
        """Replaces partition ``day`` with ``df`` (rows of that day; a ``dt`` column is dropped)."""
        df.drop("dt").write.mode("overwrite").parquet(self.partition_path(layer, table, day))

    def write_by_date(self, df: DataFrame, layer: str, table: str) -> None:
        """Replaces the partitions named by the rows' own ``dt`` values, leaving other days untouched."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dt").parquet(self.path(layer, table)))

    def load(self, df: DataFrame, layer: str, table: str, days: list[str] | None) -> None:
        """Replaces each of ``days``, also by nothing; without them, the days that the rows name."""
        if days is None:
            self.write_by_date(df, layer, table)
        for day in days or []:
            self.write_day(df.where(F.col("dt") == F.lit(day).cast("date")), layer, table, day)

    def write_range(self, df: DataFrame, layer: str, table: str, days: list[str]) -> None:
        """``write_by_date``, after which every one of ``days`` has its partition, if an empty one, so readers see a complete range."""
        self.write_by_date(df, layer, table)
        empty = self.spark.createDataFrame([], df.schema)
        together(partial(self.write_day, empty, layer, table, d) for d in set(days).difference(self.days(layer, table)))

    def replace_days(self, df: DataFrame, layer: str, table: str, days: list[str]) -> None:
        """Replaces these days by the rows that ``df`` has of them; a day without rows becomes empty."""
        self.write_by_date(df, layer, table)
        filled = {r.dt.isoformat() for r in df.select("dt").distinct().collect()}
        for day in set(days) - filled:
            self.write_day(df.limit(0), layer, table, day)

    def days(self, layer: str, table: str) -> list[str]:
        """Days that have a partition, in order."""
        fs, p = self._fs(self.path(layer, table))
        names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(n[3:] for n in names if re.fullmatch(r"dt=\d{4}-\d\d-\d\d", n))

    def stage(self, df: DataFrame, name: str, *folders: str) -> DataFrame:
        """Materialises ``df`` in this run's staging folder, split by ``folders``, and returns it read back (lineage cut)."""
        p = f"{self.location}/_staging/{self.run_id}/{name}"
        df.write.mode("overwrite").partitionBy(*folders).parquet(p)
        return self.spark.read.schema(df.schema).parquet(p)


def _with_dt(schema):
    return T.StructType(list(schema.fields) + [T.StructField("dt", T.DateType())])


class WarehouseSources:
    """The raw layer of a warehouse in the shape of ``sources.landing.LandingSources``.

    ``landed`` limits every read to landing days in [start, end], so a daily
    job reads a bounded window of raw partitions rather than all history.
    """

    def __init__(self, wh: Warehouse, landed: tuple[str, str] | None = None, opened: dict | None = None):
        self.wh = wh
        self.landed = landed
        self._opened: dict[str, DataFrame] = {} if opened is None else opened

    def forget(self) -> None:
        """Lists files anew at the next read; to be called after a load."""
        self._opened.clear()

    def stage(self, df: DataFrame) -> DataFrame:
        return self.wh.stage(df, f"raw_{uuid.uuid4().hex}")

    def _window(self, df: DataFrame) -> DataFrame:
        if self.landed is None:
            return df
        lo, hi = self.landed
        return df.where(F.col("dt").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))

    def within(self, start: str, end: str) -> "WarehouseSources":
        return WarehouseSources(self.wh, (start, end), self._opened)

    def _read_or_empty(self, table: str, empty: Callable[[], DataFrame]) -> DataFrame:
        """A raw table, or an empty frame of its shape when nothing has been loaded into it yet."""
        if table not in self._opened:
            try:
                self._opened[table] = self.wh.read("ods", table)
            except AnalysisException:
                return empty()
        return self._opened[table]

    def _empty(self, schema) -> DataFrame:
        return self.wh.spark.createDataFrame([], schema)

    def changes(self, table: str) -> DataFrame:
        return self._window(self._read_or_empty(
            f"changes_{table}", lambda: parse_changes(self._empty(_with_dt(S.FEED_SCHEMA)), table)))

    def snapshot(self, table: str, start: str | None = None, end: str | None = None) -> DataFrame:
        df = self._read_or_empty(f"snapshot_{table}", lambda: self._empty(_with_dt(S.snapshot_schema(table))))
        if start is not None:
            df = df.where(F.col("dt") >= F.lit(start).cast("date"))
        if end is not None:
            df = df.where(F.col("dt") <= F.lit(end).cast("date"))
        return self._window(df)

    def log(self) -> DataFrame:
        return self._window(self._read_or_empty("log", lambda: self._empty(_with_dt(S.LOG_SCHEMA))))
