"""Removal of word sequences that stand earlier in the corpus, found by fixed-block anchors.

Every text is cut into blocks of half a window, and every window holds one whole block of its own text. These blocks are
the index; every rolling run of block length in the corpus probes it. Only windows around a block that was hit more than
by itself are extended: compared in full, by a hash of all their words. Touching windows join into maximal exact repeats.

A task sends each run once for some million words, without the places where it stands, and each window once for its first
document. So a passage that stands in a third of all texts fills no group; its blocks meet the index in a join that Spark
can split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.exchange import GATHERED, bucket_count, names
from emporium.llm.scratch import stored
from emporium.llm.words import Words, pieces

_LAST = (1 << 63) - 1
#: What a block adds to its run's sum, beyond 1 for each occurrence.
_BLOCK = 1 << 40
#: Rows in one Arrow batch.
_ROWS = 1 << 18


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Texts of ``docs(doc_id, text)`` without the words covered by a window that also starts earlier.

    Earlier means in a smaller ``doc_id``, or nearer the beginning of the same text; windows are runs of ``window``
    words of one document, compared unchanged and on the input. Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the words left, joined by one space. A null text has no words. Documents without an id come after all
    others; they are not repeats of each other, nor are rows that repeat a ``doc_id``. Other columns are ignored.

    Windows are told apart by 64 bits: among 4 trillion repeated windows about one in ten million is taken by mistake.
    """
    return _cut(docs, window, text=True)


def repeat_digest(docs: DataFrame, window: int = 20) -> DataFrame:
    """``remove_repeats`` with the SHA-256 of the kept words (``kept_sha256``, lower-case hex) in place of the words."""
    return _cut(docs, window, text=False)


def _cut(docs: DataFrame, window: int, text: bool) -> DataFrame:
    block, buckets = window // 2, bucket_count(docs)
    docs = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), "text")
    runs = docs.mapInArrow(_runs(window, block, buckets), "bucket int, n long, runs binary")
    repeated = stored(runs.groupBy("bucket").applyInArrow(_repeated, "run long"))
    hits = docs.mapInArrow(_blocks(window, block, buckets), "run long, doc long").join(repeated, "run")
    marked = docs.join(stored(_by_document(hits, "hits")), "doc", "left")
    firsts = marked.mapInArrow(_windows(window, block, buckets), "run long, doc long").groupBy("run").agg(F.min("doc").alias("doc"))
    kept = "kept string" if text else "kept_sha256 string"
    return (marked.join(_by_document(firsts, "firsts"), "doc", "left")
            .mapInArrow(_kept(window, block, buckets, text), f"doc_id long, n_words long, n_removed long, {kept}"))


def _by_document(found: DataFrame, name: str) -> DataFrame:
    """One row per document; what it holds is bounded by the document's own length."""
    return found.groupBy("doc").agg(F.collect_list("run").alias(name))


def _rows(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    table = pa.record_batch([pa.array(x.astype(np.int64, copy=False)) for x in columns.values()], list(columns))
    return (table.slice(at, _ROWS) for at in range(0, len(table), _ROWS))


def _block_runs(part: pa.Array, window: int, block: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All rolling runs of texts that hold a window: names, whether they are blocks, and the index of their text."""
    words = Words(part)
    at, hashes, own = words.runs(block)
    text = np.repeat(np.arange(len(part)), np.diff(own))
    long = (np.diff(words.first) >= window)[text]
    return names(hashes[long], buckets).view(np.int64), ((at - words.first[text]) % block == 0)[long], text[long]


def _runs(window: int, block: int, buckets: int):
    """Rolling runs by bucket, each once with its occurrences (2 for more) and whether one of them is a block."""
    def summed(found: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        runs, n = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(runs)
        runs, begins = _distinct(runs[order])
        n = np.add.reduceat(n[order], begins) if len(runs) else n
        n = np.minimum(n % _BLOCK, 2) + _BLOCK * (n >= _BLOCK)
        for kind in np.unique(n):
            mine = runs[n == kind]
            bucket, cuts = _distinct(mine >> 32)
            rows = np.split(mine.astype(np.uint32), cuts[1:])
            yield pa.record_batch([pa.array(bucket.astype(np.int32)), pa.array(np.full(len(bucket), kind)),
                                   pa.array([x.tobytes() for x in rows], pa.binary())], ["bucket", "n", "runs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for _, part in pieces(batch["text"]):
                runs, blocks, _ = _block_runs(part, window, block, buckets)
                found.append((runs, 1 + blocks * _BLOCK))
                size += len(runs)
                if size > GATHERED:
                    yield from summed(found)
                    found, size = [], 0
        if found:
            yield from summed(found)
    return run


def _distinct(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values of a sorted array of numbers from 0, and where each begins."""
    begins = np.flatnonzero(np.diff(ordered, prepend=-1))
    return ordered[begins], begins


def _repeated(table: pa.Table) -> pa.Table:
    """Of one bucket, the runs that are a block somewhere and occur somewhere else as well."""
    parts = [np.frombuffer(x, np.uint32) for x in table["runs"].to_pylist()]
    runs, n = np.concatenate(parts), np.repeat(table["n"].to_numpy(), [len(x) for x in parts])
    order = np.argsort(runs)
    runs, begins = _distinct(runs[order].astype(np.int64))
    hit = runs[np.add.reduceat(n[order], begins) > _BLOCK + 1]
    return pa.table({"run": hit + (table["bucket"][0].as_py() << 32)})


def _blocks(window: int, block: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in pieces(batch["text"]):
                runs, blocks, text = _block_runs(part, window, block, buckets)
                yield from _rows(run=runs[blocks], doc=batch["doc"].to_numpy()[row + text[blocks]])
    return run


def _lists(column: pa.Array) -> Iterator[np.ndarray]:
    """The lists of a column as arrays; null lists are empty."""
    values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return (values[low:high] for low, high in zip(offsets[:-1], offsets[1:], strict=True))


def _around_hits(batch: pa.RecordBatch, window: int, block: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every text, the hashes and places of its windows that hold a hit block."""
    hits = _lists(batch["hits"])
    for _, part in pieces(batch["text"]):
        words = Words(part)
        _, runs, own = words.runs(block)
        _, hashes, mine = words.runs(window)
        hashes = hashes.view(np.int64)
        for i, n in enumerate(np.diff(words.first)):
            known = next(hits)
            if n < window or not len(known):
                yield hashes[:0], np.zeros(0, np.int64)
                continue
            blocks = names(runs[own[i] : own[i + 1] : block], buckets).view(np.int64)
            hit = np.flatnonzero(np.isin(blocks, known)) * block
            change = np.zeros(n + 2, np.int32)
            np.add.at(change, np.maximum(hit - (window - block), 0), 1)
            np.add.at(change, hit + 1, -1)
            place = np.flatnonzero(np.cumsum(change)[: n - window + 1])
            yield hashes[mine[i] + place], place


def _windows(window: int, block: int, buckets: int):
    """Windows around hits, each with the first document of the batch that holds it."""
    def first(found: list[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        runs = np.concatenate([x for _, x in found])
        doc = np.repeat([d for d, _ in found], [len(x) for _, x in found])
        order = np.lexsort((doc, runs))
        runs, doc = runs[order], doc[order]
        new = np.ones(len(runs), bool)
        new[1:] = runs[1:] != runs[:-1]
        return _rows(run=runs[new], doc=doc[new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for doc, (hashes, _) in zip(batch["doc"].to_pylist(), _around_hits(batch, window, block, buckets), strict=True):
                if len(hashes):
                    found.append((doc, hashes))
                    size += len(hashes)
                if size > 4 * _ROWS:
                    yield from first(found)
                    found, size = [], 0
            if found:
                yield from first(found)
    return run


def _later(hashes: np.ndarray, places: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Places of the windows that stand in an earlier document or nearer the beginning of this one."""
    first = np.zeros(len(hashes), bool)
    first[np.unique(hashes, return_index=True)[1]] = True
    return places[~(first & np.isin(hashes, firsts))]


def _kept(window: int, block: int, buckets: int, text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for body, found, firsts in zip(batch["text"], _around_hits(batch, window, block, buckets), _lists(batch["firsts"]), strict=True):
                words = (body.as_buffer().to_pybytes() if body.is_valid else b"").split()
                n, starts = len(words), _later(*found, firsts)
                if len(starts):
                    change = np.zeros(n + 1, np.int32)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + window, -1)
                    words = list(compress(words, np.cumsum(change)[:-1] == 0))
                kept = b" ".join(words)
                rows.append((n, n - len(words), kept.decode() if text else hashlib.sha256(kept).hexdigest()))
            n_words, n_removed, kept = zip(*rows, strict=True) if rows else ((), (), ())
            doc = batch["doc"].to_numpy()
            yield pa.record_batch([pa.array(doc, mask=doc == _LAST), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                   pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept" if text else "kept_sha256"])
    return run
