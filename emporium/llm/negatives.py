"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives.

Scores are exact integer inner products, by fast float32 matrix products in a residue number system: vectors are reduced
modulo a few primes, so small that no sum leaves the 24 bits that float32 holds exactly, and the remainders of a score
give the score by Chinese remaindering.

Every anchor has to meet every row. The rows are dealt into stripes that stay in a task's memory, and the anchors stream
past each stripe, first to find their positives, then with the score windows that follow from them. What a stripe returns
of an anchor is bounded, and merged by anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most rows of a stripe, and anchors scored at one time.
STRIPE, TOGETHER = 1 << 18, 256
#: Squared length from which on a vector takes no part, so that scores times 100 fit 64 bits.
LONGEST = 1 << 55
FOUND = "array<struct<score:long,id:long>>"


def choose_primes(components: int, most: int) -> list[int]:
    """Primes whose residues have exact float32 products, enough of them for scores from ``-most`` to ``most``."""
    largest, chosen = 2 * isqrt(((1 << 24) - 1) // max(components, 1)) + 1, []
    for p in range(largest | 1, 2, -2):
        if all(p % q for q in range(3, isqrt(p) + 1, 2)):
            chosen.append(p)
            if prod(chosen) - prod(chosen[:-1]) > 2 * most:
                return chosen
    raise ValueError(f"vectors of {components} components are too long")


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The vectors modulo each prime, as float32 around zero."""
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of both sides, from their residues."""
    scores, modulus = np.zeros((len(left[0]), len(right[0])), np.int64), 1
    for a, b, p in zip(left, right, primes, strict=True):
        digit = ((a @ b.T).astype(np.int64) - scores) % p * pow(modulus, -1, p) % p
        if p == primes[-1]:  # the last digit carries the sign
            digit -= np.where(digit > p // 2, p, 0)
        scores += digit * modulus
        modulus *= p
    return scores


def _first(query: np.ndarray, score: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """The ``n`` highest scores of each query; equal ones by smaller id."""
    order = np.lexsort((row, -score, query))
    begins = np.flatnonzero(np.diff(query[order], prepend=-1))
    order = order[np.arange(len(order)) - np.repeat(begins, np.diff(begins, append=len(order))) < n]
    return query[order], score[order], row[order]


class Stripe:
    """Rows in a task's memory, in the order of their labels."""

    def __init__(self, rows: pa.Table, width: int, primes: list[int]):
        self.width, self.primes = width, primes
        ids, labels, vectors = self.arrays(rows)
        order = np.argsort(labels, kind="stable")
        self.ids, self.labels, self.residues = ids[order], labels[order], [r[order] for r in residues(vectors, primes)]

    def arrays(self, rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, labels and vectors, the shorter ones filled up with zeros."""
        lists = rows["vector"].combine_chunks() if isinstance(rows, pa.Table) else rows["vector"]
        sizes = lists.value_lengths().to_numpy()
        vectors = np.zeros((len(rows), self.width), np.int64)
        vectors[np.arange(self.width) < sizes[:, None]] = lists.flatten().to_numpy()
        return rows["id"].to_numpy(), rows["label"].to_numpy(), vectors

    def best(self, ids: np.ndarray, left: list[np.ndarray], labels: np.ndarray | None, rows: slice, low: np.ndarray,
             high: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
        """Of each anchor and score window, the first ``n`` of ``rows`` inside: the window's number, scores and ids.

        Where ``labels`` are given, rows of an anchor's own label are left out. The windows of an anchor are a row of
        ``low`` and ``high``. Once ``n`` rows are known, only scores that reach the last of them are looked at.
        """
        found = tuple(np.zeros(0, np.int64) for _ in range(3))
        least, windows, at, size = low.copy(), low.shape[1], rows.start, 256
        while at < rows.stop:
            part = slice(at, min(rows.stop, at + size))
            scores = products(left, [r[part] for r in self.residues], self.primes)
            new = [found]
            for j in range(windows):
                inside = (scores >= least[:, j, None]) & (scores <= high[:, j, None])
                if labels is not None:
                    inside &= self.labels[part] != labels[:, None]
                anchor, row = np.nonzero(inside)
                other = self.ids[part][row] != ids[anchor]
                anchor, row = anchor[other], row[other]
                new.append((anchor * windows + j, scores[anchor, row], self.ids[part][row]))
            found = _first(*(np.concatenate(x) for x in zip(*new, strict=True)), n)
            query, known = np.unique(found[0], return_counts=True)
            last = np.cumsum(known) - 1
            full = known == n
            least.ravel()[query[full]] = found[1][last[full]]
            at, size = part.stop, min(size * 2, 8192)
        return found


def _stripes(width: int, primes: list[int], n: int, low: int, high: int):
    """Lets anchors pass a stripe. Without positives, an anchor looks for them; with, for the negatives of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, stripe = [], None
        for batch in batches:
            passing = batch["passing"].to_numpy(zero_copy_only=False)
            if not passing.all():
                if stripe:
                    raise RuntimeError("rows of a stripe came after its anchors")
                rows.append(batch.slice(0, int(np.argmax(passing)) if passing.any() else len(batch)))
            anchors = batch.slice(int(np.argmax(passing)) if passing.any() else len(batch))
            if len(anchors) and stripe is None:
                stripe = Stripe(pa.Table.from_batches(rows), width, primes) if rows else None
                rows = []
            for at in range(0, len(anchors) if stripe else 0, TOGETHER):
                yield from _pass(stripe, anchors.slice(at, TOGETHER), n, low, high)
    return run


def _pass(stripe: Stripe, anchors: pa.RecordBatch, n: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    ids, labels, vectors = stripe.arrays(anchors)
    left = residues(vectors, stripe.primes)
    positives = anchors["found"]
    if positives.null_count:
        everything = np.iinfo(np.int64)
        for label in np.unique(labels):
            mine = np.flatnonzero(labels == label)
            rows = slice(*np.searchsorted(stripe.labels, [label, label + 1]).tolist())
            ends = [np.full((len(mine), 1), x) for x in (everything.min, everything.max)]
            query, score, row = stripe.best(ids[mine], [r[mine] for r in left], None, rows, *ends, n)
            yield _batch(ids[mine[query]], np.zeros(len(query), np.int64), np.zeros(len(query), np.int64), score, row)
        return
    sizes = positives.value_lengths().to_numpy()
    most = int(sizes.max(initial=0))
    known = np.arange(most) < sizes[:, None]
    values = positives.flatten()
    scores, others = np.zeros((2, len(anchors), most), np.int64)
    scores[known], others[known] = values.field("score").to_numpy(), values.field("id").to_numpy()
    lowest, highest = -(-low * scores // 100), np.where(known, high * scores // 100, np.iinfo(np.int64).min)
    query, score, row = stripe.best(ids, left, labels, slice(0, len(stripe.ids)), lowest, highest, n)
    yield _batch(ids[query // max(most, 1)], others.ravel()[query], scores.ravel()[query], score, row)


def _batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score", "score", "id"])


def mine_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256) -> DataFrame:
    """Hard negatives of the rows for which ``anchors`` holds, from all of ``rows(vec_id, label, embedding)``.

    Components count as ``floor(scale * x)``. A row's score is its inner product with the anchor; higher scores come first,
    equal ones by smaller id. An anchor's positives are its first rows of the same label and another id. The negatives of
    a positive are the first rows of other labels that score from ``low`` to ``high`` percent of it.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    Anchors without positives and positives without negatives have no rows. Rows without an id, a label or a vector, with a
    null or non-finite component, or of a squared length from 2^55 on take no part. Shorter vectors count as filled up with
    zeros. Of anchors with one id the one with the smallest label and vector stands for all. Other columns are ignored.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector"), anchors.alias("anchor"))
            .withColumn("length", F.aggregate("vector", F.lit(0.0), lambda n, x: n + x.cast("double") * x)).where(F.col("length") < LONGEST))
    count, width, length = rows.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max("length")).first()
    width, longest = width or 0, int(length or 0) + 1
    primes = choose_primes(width, longest)
    kind = "short" if longest < 1 << 30 else "long"
    rows = rows.withColumn("vector", F.col("vector").cast(f"array<{kind}>"))
    stripes = max(-(-count // STRIPE), rows.sparkSession.sparkContext.defaultParallelism)
    resident = rows.select(F.pmod(F.xxhash64("id"), F.lit(stripes)).alias("stripe"), F.lit(False).alias("passing"), "id", "label", "vector",
                           F.lit(None).cast(FOUND).alias("found"))
    queries = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")

    def passed(some: DataFrame, n: int) -> DataFrame:
        everywhere = some.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(stripes - 1).cast("long"))).alias("stripe"), F.lit(True).alias("passing"),
                                 "id", "label", "vector", "found")
        together = resident.unionByName(everywhere).repartition(stripes, "stripe").sortWithinPartitions("stripe", "passing")
        found = together.groupBy("stripe").applyInArrow(
            _stripes(width, primes, n, low, high), "anchor_id long, positive_id long, positive_score long, score long, id long")
        best = F.slice(F.sort_array(F.collect_list(F.struct("score", (-F.col("id")).alias("minus"))), asc=False), 1, n)
        return found.groupBy("anchor_id", "positive_id", "positive_score").agg(
            F.transform(best, lambda x: F.struct(x["score"].alias("score"), (-x["minus"]).alias("id"))).alias("found"))

    known = passed(queries.withColumn("found", F.lit(None).cast(FOUND)), positives).select(F.col("anchor_id").alias("id"), "found")
    return (passed(queries.join(known, "id"), negatives)
            .select("anchor_id", "positive_id", "positive_score", F.posexplode("found").alias("at", "negative"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
                    "positive_score", F.col("negative.score").alias("negative_score")))
