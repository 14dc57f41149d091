"""Shards of near-equal size through a fixed number of virtual slots.

Every record belongs to a slot by a hash of its id, for ever. Bytes are summed per slot, and a small map sends slots to
shards. The map carries a version and is edited, not rebuilt, when shards are added or grow apart: only the slots that
the edit names change place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """Shard of each slot, and the map's version."""

    shards: tuple[int, ...]
    version: int = 1

    def save(self, spark: SparkSession, path: str) -> None:
        """Add this version to the stored map."""
        rows = spark.range(SLOTS).select(F.col("id").cast("int").alias("slot"), _look_up(self.shards, F.col("id")).cast("int").alias("shard"))
        rows.coalesce(1).write.parquet(f"{path}/version={self.version}")

    @staticmethod
    def load(spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
        """A stored version; the latest by default."""
        rows = spark.read.parquet(path)
        version = version or rows.agg(F.max("version")).first()[0]
        return SlotMap(tuple(r["shard"] for r in rows.where(F.col("version") == version).orderBy("slot").collect()), version)


def record_size(text: str = "text") -> Column:
    """Bytes of the text in UTF-8, and eight for the record."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def slot_of(key: str = "doc_id") -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def slot_totals(records: DataFrame) -> list[tuple[int, int]]:
    """Bytes and rows of every slot of ``records(virtual_slot, size)``."""
    rows = records.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()
    found = {r[0]: (r[1], r[2]) for r in rows}
    return [found.get(i, (0, 0)) for i in range(SLOTS)]


def first_map(sizes: list[int], shards: int) -> SlotMap:
    """Largest slots first, each to the shard that has least."""
    return rebalance(SlotMap((-1,) * SLOTS, 0), sizes, shards)


def rebalance(old: SlotMap, sizes: list[int], shards: int) -> SlotMap:
    """The next version of a map for ``shards`` shards: moves slots from the fullest shard while that evens sizes out."""
    held: list[list[int]] = [[] for _ in range(shards)]
    full = [0] * shards
    homeless = []
    for slot, shard in enumerate(old.shards):
        if 0 <= shard < shards:
            held[shard].append(slot)
            full[shard] += sizes[slot]
        else:
            homeless.append(slot)
    for slot in sorted(homeless, key=lambda s: (-sizes[s], s)):
        least = min(range(shards), key=lambda i: (full[i], len(held[i]), i))
        held[least].append(slot)
        full[least] += sizes[slot]
    while True:
        most, least = max(range(shards), key=full.__getitem__), min(range(shards), key=full.__getitem__)
        gap = full[most] - full[least]
        slot = max((s for s in held[most] if 0 < sizes[s] < gap), key=lambda s: (-abs(2 * sizes[s] - gap), -s), default=None)
        if slot is None or gap * 1000 <= sum(sizes) / shards:
            break
        held[most].remove(slot)
        held[least].append(slot)
        full[most] -= sizes[slot]
        full[least] += sizes[slot]
    where = {slot: shard for shard, slots in enumerate(held) for slot in slots}
    return SlotMap(tuple(where[i] for i in range(SLOTS)), old.version + 1)


def _look_up(values: tuple[int, ...] | list[int], slot: Column) -> Column:
    return F.element_at(F.lit(list(values)), slot.cast("int") + 1)


def with_shard(records: DataFrame, slots: SlotMap, key: str = "doc_id") -> DataFrame:
    """``records`` with the ``shard`` of each; nothing is moved."""
    return records.withColumn("shard", _look_up(slots.shards, slot_of(key)).cast("int"))


def place(records: DataFrame, shards: int) -> DataFrame:
    """Shard and place in it of every record of ``records(doc_id, text)``.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard``, ``slot`` (places 0, 1, ... without gaps in
    each shard) and ``map_version``. Places follow the virtual slots, then ids and texts, so they are numbered per slot
    and shifted by the rows of the slots before. A null text has 8 bytes and the checksum of an empty one; records
    without an id share a slot, as do rows that repeat one. Other columns are ignored.
    """
    records = records.select("doc_id", record_size().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                             slot_of().alias("virtual_slot"))
    totals = slot_totals(records)
    slots = first_map([size for size, _ in totals], shards)
    before, rows = [], [0] * shards
    for shard, (_, count) in zip(slots.shards, totals, strict=True):
        before.append(rows[shard])
        rows[shard] += count
    number = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return (records.withColumn("shard", _look_up(slots.shards, F.col("virtual_slot")).cast("int"))
            .withColumn("slot", (number + _look_up(before, F.col("virtual_slot"))).cast("long")).withColumn("map_version", F.lit(slots.version)))
