"""Test items inside training documents, by size-partitioned MinHash containment search and an exact check.

An item is short and a document long, so their similarity is low even if the document holds the whole item. The search
therefore keeps only the items' smallest shingle hashes and looks these up among all shingles of a document. Items are
partitioned by size; each partition keeps as many hashes as its items may lose, and one, so that no item is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.jaccard import shingle_sets
from emporium.llm.words import U64, Words, pieces

#: Text of the items that tasks hold at once; more items are searched in several passes.
ITEM_BYTES = 8 << 20


def find_items(docs: DataFrame, items: DataFrame, k: int = 5, percent: int = 75) -> DataFrame:
    """Pairs of a document and a test item of which it holds at least ``percent`` % of the ``k``-word shingles.

    Takes ``docs(doc_id, text)`` and ``items(item_id, text)``; returns ``doc_id``, ``item_id`` and ``containment``. A-Z
    count as a-z. A text of fewer than ``k`` words is one shingle, so a shorter item is found only where it is the whole
    document; texts that are null or have no words are never found. Repeated rows are found once each; other columns
    are ignored. The items are sent to all tasks in parts of a fixed size, however many there are.
    """
    docs, items = docs.select("doc_id", "text"), items.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    passes = 1 + size // ITEM_BYTES
    name = items.schema["item_id"].dataType.simpleString()
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    return reduce(DataFrame.unionByName, (
        docs.mapInArrow(_search(docs, items.where(number == i).collect(), name, k, percent), f"doc_id long, item_id {name}, containment double")
        for i in range(passes)))


def _search(docs: DataFrame, rows: list, name: str, k: int, percent: int):
    ids, sets = [], []
    for row, (_, found) in zip(rows, shingle_sets(pa.array([x["text"] for x in rows], pa.string()), k), strict=True):
        if len(found):
            ids.append(row["item_id"])
            sets.append(found)
    partition = [len(x).bit_length() for x in sets]
    largest = {c: max(len(x) for x, p in zip(sets, partition, strict=True) if p == c) for c in set(partition)}
    kept = [x[: largest[c] + (-percent * largest[c] // 100) + 1] for x, c in zip(sets, partition, strict=True)]
    sketch = np.concatenate([*kept, np.zeros(0, U64)])
    item = np.repeat(np.arange(len(kept)), [len(x) for x in kept])
    order = np.argsort(sketch)
    shared = docs.sparkSession.sparkContext.broadcast((ids, sets, sketch[order], item[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets, sketch, item = shared.value
        likely = np.zeros(1 << 22, bool)
        likely[(sketch & U64(len(likely) - 1)).astype(np.int64)] = True
        for batch in batches:
            rows = []
            for row, part in pieces(batch["text"]):
                _, hashes, own = Words(part, fold_case=True).runs(k)
                at = np.flatnonzero(likely[(hashes & U64(len(likely) - 1)).astype(np.int64)])
                low, high = (np.searchsorted(sketch, hashes[at], side) for side in ("left", "right"))
                text = np.searchsorted(own, at, "right") - 1
                for i, j in sorted({(i, j) for i, a, b in zip(text, low, high, strict=True) for j in item[a:b]}):
                    part_held = np.isin(sets[j], hashes[own[i] : own[i + 1]]).sum()
                    if 100 * part_held >= percent * len(sets[j]):
                        rows.append((batch["doc_id"][row + int(i)].as_py(), ids[j], part_held / len(sets[j])))
            doc, found, part = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch([pa.array(doc, pa.int64()), pa.array(found, _TYPES.get(name)), pa.array(part, pa.float64())], ["doc_id", "item_id", "containment"])
    return run


_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
