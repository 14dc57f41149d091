"""Text files, database export and folder streams on small made-up rows."""

import uuid

import pytest

from emporium.sources import tsv
from emporium.streaming.jobs import stream_source


def test_texts_come_back_as_they_were(spark, tmp_path):
    texts = [" two spaces ", "", None, 'a "b"', "c\\", "d\te", "f\ng", '"', '""']
    spark.createDataFrame(list(enumerate(texts)), "i int, s string").write.options(**tsv.WRITE).csv(str(tmp_path / "t"))
    found = spark.read.options(**tsv.READ).schema("i int, s string").csv(str(tmp_path / "t")).collect()
    assert [r.s for r in sorted(found)] == texts


def test_streams_read_a_file_or_a_folder(spark, tmp_path):
    spark.range(10).repartition(3).write.parquet(str(tmp_path / "many.parquet"))
    spark.range(10).coalesce(1).write.parquet(str(tmp_path / "part"))
    next((tmp_path / "part").glob("*.parquet")).rename(tmp_path / "one.parquet")
    for table in ("many", "one"):
        query = (stream_source(spark, str(tmp_path), table).writeStream.format("memory").queryName(f"read_{table}")
                 .option("checkpointLocation", str(tmp_path / f"state_{table}")).trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table(f"read_{table}").count() == 10
