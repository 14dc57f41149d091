"""Pick one row per key by an ordering, as an aggregate, and drop repeated rows.

``min``/``max`` over a struct whose leading fields are the ordering is a plain
hash aggregate: Spark combines map-side before the shuffle, so a key holding a
large share of the rows costs one partial row per task instead of one task
sorting the whole group (which a ``row_number`` window would need).
Struct comparison puts NULL lowest, field by field.

``each_once`` drops repeats of whole rows. Where few rows have one, it shuffles
a hash of every row instead of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: As many hashes of repeated rows are sent to every machine at most; with more, whole rows are shuffled.
MOST_REPEATED = 4_000_000


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], values: Sequence[str] | None,
          agg) -> DataFrame:
    values = list(values) if values is not None else [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)])
    picked = df.groupBy(*keys).agg(agg(packed).alias("_p"))
    return picked.select(*keys, *[F.col(f"_p._v{i}").alias(v) for i, v in enumerate(values)])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  values: Sequence[str] | None = None) -> DataFrame:
    """The row with the smallest ``order`` per key (ties broken by the remaining values)."""
    return _pick(df, keys, order, values, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 values: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` per key (ties broken by the remaining values)."""
    return _pick(df, keys, order, values, F.max)


def each_once(rows: DataFrame, stage: Callable[[DataFrame], DataFrame], known: DataFrame | None = None,
              by: Sequence[str] | None = None) -> DataFrame:
    """Every row once, without those that ``known``, a table of the same columns, already holds.

    Equal rows have equal hashes, so only rows whose hash comes more than once are compared with one another. ``stage``
    stores a small table and returns it read back. ``known`` may have its rows' hashes in a column ``row_hash``. Where the
    columns ``by`` tell most rows apart, only they are hashed, and wide columns beside them need not be read for it.
    """
    row_hash = F.xxhash64(*(by or rows.columns)).alias("row_hash")
    hashes = rows.select(row_hash, F.lit(True).alias("is_new"))
    if known is not None:
        stored = F.col("row_hash") if "row_hash" in known.columns else row_hash
        hashes = hashes.unionAll(known.select(stored, F.lit(False)))
    counts = hashes.groupBy("row_hash").agg(F.count(F.lit(1)).alias("n"), F.max("is_new").alias("is_new"))
    repeated = stage(counts.where("n > 1 and is_new").select("row_hash"))

    def compared(some: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return some(rows).distinct() if known is None else some(rows).subtract(some(known.select(*rows.columns)))

    if repeated.count() > MOST_REPEATED:
        return compared(lambda df: df)
    among = lambda df, how: df.withColumn("row_hash", row_hash).join(F.broadcast(repeated), "row_hash", how).select(*rows.columns)
    return among(rows, "left_anti").unionByName(compared(lambda df: among(df, "left_semi")))
