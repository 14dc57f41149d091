"""Bulk exchange of 64-bit keys between documents: every task packs its keys by bucket, so a key costs about 4 bytes.

A key is known by its bucket and 32 further bits. Buckets hold a fixed amount of text, so two different keys in one
bucket look alike equally rarely at any size of the input; users of the exchange confirm what it proposes. Keys sent
with their places in the text keep all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.words import U64

#: Text behind one bucket, and keys that a task gathers before it packs them.
BUCKET_BYTES, GATHERED = 16 << 20, 3 << 20
PACKED = "bucket int, marked boolean, owners binary, sizes binary, prints binary, places binary"
PACKED_SCHEMA = pa.schema([("bucket", pa.int32()), ("marked", pa.bool_()), ("owners", pa.binary()), ("sizes", pa.binary()), ("prints", pa.binary()), ("places", pa.binary())])


def bucket_count(docs: DataFrame) -> int:
    """Buckets for the whole text of ``docs``."""
    return 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES


def names(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Each key's name in the exchange: its bucket and 32 bits of it."""
    return (((keys >> U64(32)) * U64(buckets)) & ~U64(0xFFFFFFFF)) | (keys & U64(0xFFFFFFFF))


def packed(parts: Iterable[tuple], buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``PACKED`` from parts ``(owners, keys per owner, keys, marked)`` or those with each key's place as well.

    Owners are rows of 64-bit integers.
    """
    held: dict[bool, list] = {False: [], True: []}
    size = 0
    for owners, sizes, keys, marked, *places in parts:
        held[marked].append((owners, sizes, keys, *places))
        size += len(keys)
        if size > GATHERED:
            for kind, found in held.items():
                yield from _pack(found, buckets, kind)
            held, size = {False: [], True: []}, 0
    for kind, found in held.items():
        yield from _pack(found, buckets, kind)


def _pack(found: list, buckets: int, marked: bool) -> Iterator[pa.RecordBatch]:
    if not found:
        return
    owners, sizes, keys, *places = (np.concatenate(x) for x in zip(*found, strict=True))
    owner = np.repeat(np.arange(len(owners), dtype=np.int32), sizes)
    bucket = (names(keys, buckets) >> U64(32)).astype(np.uint16 if buckets <= 1 << 16 else np.uint32)
    order = np.argsort(bucket, kind="stable")
    bucket, owner, prints = bucket[order], owner[order], keys[order]
    places = places[0][order].astype(np.uint32) if places else np.zeros(0, np.uint32)
    prints = prints if len(places) else prints.astype(np.uint32)
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)])) if len(bucket) else [0]
    rows: list[tuple] = []
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        mine = owner[low:high]
        begins = np.concatenate(([0], np.flatnonzero(np.diff(mine)) + 1))
        rows.append((int(bucket[low]), marked, owners[mine[begins]].tobytes(),
                     np.diff(begins, append=high - low).astype(np.uint32).tobytes(), prints[low:high].tobytes(), places[low:high].tobytes()))
        if len(rows) == 256:
            yield _batch(rows)
            rows = []
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), PACKED_SCHEMA, strict=True)], schema=PACKED_SCHEMA)


def unpacked(table: pa.Table, width: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All keys of one bucket: owners (``width`` integers each), each key's owner row, its bits, its mark, its place."""
    columns = {c: table[c].to_pylist() for c in ("owners", "sizes", "prints", "places")}
    read = lambda c, kind: np.concatenate([np.frombuffer(x, kind) for x in columns[c]])
    owners, sizes, places = read("owners", np.int64).reshape(-1, width), read("sizes", np.uint32), read("places", np.uint32)
    prints = read("prints", U64 if len(places) else np.uint32)
    marks = np.repeat(table["marked"].to_numpy(), [len(x) // prints.itemsize for x in columns["prints"]])
    return owners, np.repeat(np.arange(len(owners)), sizes), prints, marks, places
