"""How the warehouse writes its tables."""

from emporium.plans.store import Warehouse


def test_rows_are_not_sorted_to_be_split_by_day(spark, tmp_path):
    Warehouse(spark, str(tmp_path))
    spark.sql(f"create table split_by_day (n bigint, dt date) using parquet partitioned by (dt) location '{tmp_path}/split'")
    try:
        plan = spark.sql("explain insert into split_by_day select id, date_add(date'2026-06-01', cast(id as int)) from range(9)").first()[0]
    finally:
        spark.sql("drop table split_by_day")
    assert "WriteFiles" in plan and "Sort" not in plan
