"""Position and successor of each row within its group, safe for very large groups.

A plain ``row_number``/``lead`` window sends every row of a group to one task,
so a single hot group (one endless session, say) would be sorted by one core.
Here rows are first cut into buckets by a coarse prefix of the ordering (for
page views: the second of the view time). Ranking then runs per (group,
bucket), and a small table of per-bucket counts and first rows supplies the
offset of each bucket and the successor across bucket edges. The only window
over a whole group runs on that bucket table, whose size is bounded by the
time span of the group, not by its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within_groups(df: DataFrame, group: str, order: Sequence[str], value: str,
                         bucket: Column | None = None) -> DataFrame:
    """Adds ``k`` (1-based position by ``order`` within ``group``) and ``next_value``.

    ``next_value`` is ``value`` of the following row in the group, NULL for the
    last row. ``bucket`` must be non-decreasing along ``order``; by default it is
    the whole second of the first ordering column (a timestamp).
    """
    if bucket is None:
        bucket = F.floor(F.unix_millis(F.col(order[0])) / 1000)
    rows = df.withColumn("_b", bucket)
    order_cols = [F.col(o) for o in order]

    in_bucket = Window.partitionBy(group, "_b").orderBy(*order_cols)
    ranked = rows.withColumn("_local_k", F.row_number().over(in_bucket)).withColumn(
        "_next_in_bucket", F.lead(value).over(in_bucket))

    buckets = rows.groupBy(group, "_b").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.min(F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], F.col(value).alias("_v")))
        .alias("_first"))
    across = Window.partitionBy(group).orderBy("_b")
    buckets = buckets.select(
        group, "_b", "_cnt",
        F.coalesce(F.sum("_cnt").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
        F.lead(F.col("_first._v")).over(across).alias("_next_bucket_first"))

    out = ranked.join(buckets, [group, "_b"])
    last_in_bucket = F.col("_local_k") == F.col("_cnt")
    return out.select(
        *df.columns,
        (F.col("_offset") + F.col("_local_k")).cast("bigint").alias("k"),
        F.when(last_in_bucket, F.col("_next_bucket_first")).otherwise(F.col("_next_in_bucket")).alias("next_value"))
