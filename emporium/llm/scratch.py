"""Intermediate tables in the cluster's shared folder, so that a lost executor never costs more than one step."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def folder(spark: SparkSession) -> str:
    """A new folder name under ``spark.checkpoint.dir``.

    Without that setting a session on one machine gets a temporary folder; a cluster gets an error.
    """
    context = spark.sparkContext
    shared = context.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        shared = tempfile.mkdtemp(prefix="emporium-scratch-")
        spark.conf.set("spark.checkpoint.dir", shared)
    return f"{shared.rstrip('/')}/llm-{uuid.uuid4().hex}"


def stored(table: DataFrame) -> DataFrame:
    """Write a table as Parquet into the shared folder and return it read back: computed once, with no lineage.

    Unlike ``DataFrame.checkpoint`` this runs the plan once, compresses, and lets later reads prune columns.
    """
    spark, path = table.sparkSession, folder(table.sparkSession)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
