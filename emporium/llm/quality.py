"""Quality score of a text from statistics of its bytes and words.

Random Fourier features stand in for a Gaussian kernel over the statistics. Ridge regression is fitted from normal
equations that every partition sums up for itself, and an isotonic curve turns its values into chances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.scratch import stored
from emporium.llm.words import Words, pieces

FEATURES, BINS = 256, 1000
#: Kinds of bytes whose share is a statistic: capitals, small letters, digits, white space, other ASCII, beyond ASCII,
#: then single signs.
_KINDS = np.stack([np.isin(np.arange(256), list(kind)) for kind in (
    range(65, 91), range(97, 123), range(48, 58), (9, 10, 11, 12, 13, 32), b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", range(128, 256),
    b".", b",", b"!?", b"#*$%&", b"|<>", b"\n")], axis=1).astype(np.float64)
N_STATISTICS = _KINDS.shape[1] + 7


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text, from the whole text; a null text counts as empty."""
    rows = []
    for _, part in pieces(texts):
        words = Words(part)
        hashes, sizes = words.hashes(), words.ends - words.starts
        again = np.concatenate((hashes[1:] == hashes[:-1], [False]))
        for i, (low, high) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
            data, n = words.data[words.bounds[i] : words.bounds[i + 1]], high - low
            shares = np.bincount(data, minlength=256) @ _KINDS / max(1, len(data))
            own, size = hashes[low:high], sizes[low:high]
            rows.append([*shares, np.log1p(len(data)), np.log1p(n), size.mean() if n else 0, size.std() if n else 0,
                         len(np.unique(own)) / n ** 0.8 if n else 0, again[low : high - 1].mean() if n > 1 else 0, (size == 1).mean() if n else 0])
    return np.array(rows).reshape(-1, N_STATISTICS)


def _waves(values: np.ndarray, centre: np.ndarray, spread: np.ndarray, width: float) -> np.ndarray:
    """Random Fourier features of a Gaussian kernel of the given width, and a constant."""
    chance = np.random.default_rng(11)
    turns = chance.normal(size=(N_STATISTICS, FEATURES)) / width
    scaled = np.clip((values - centre) / spread, -8, 8)
    return np.hstack((np.cos(scaled @ turns + chance.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES), np.ones((len(values), 1))))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)


def score_quality(docs: DataFrame, labelled: DataFrame, ridge: float = 1e-3, width: float = 5.0) -> DataFrame:
    """Chance of label 1 for every text of ``docs(doc_id, text)``, learnt from ``labelled(doc_id, quality)``.

    Returns ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on). Only the texts are looked at. Labels are
    0 or 1; null ones and those of unknown documents do not count, and a document with several has their mean. Without
    any label every score is 0.5. Null texts are scored as empty ones. Every row gives one row; other columns are ignored.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = statistics(batch["text"])
            offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * N_STATISTICS)
            yield pa.record_batch([batch["doc_id"], pa.ListArray.from_arrays(offsets, pa.array(values.reshape(-1)))], ["doc_id", "values"])

    measured = stored(docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, values array<double>"))
    labels = labelled.where("quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    known = stored(measured.join(labels, "doc_id").select("values", F.col("label").cast("double").alias("label")))
    moments = known.agg(F.count("*"), *(f(F.col("values")[i]) for f in (F.avg, F.stddev_pop) for i in range(N_STATISTICS))).first()
    if not moments[0]:
        return measured.select("doc_id", F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    centre, spread = np.array(moments[1:], float).reshape(2, -1)
    spread = np.maximum(spread, 1e-6)
    side = FEATURES + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((side, side + 1))
        for batch in batches:
            x = _waves(_matrix(batch["values"]), centre, spread, width)
            total += x.T @ np.column_stack((x, batch["label"].to_numpy()))
        yield rows({0: total})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((side, side + 1))
        for batch in batches:
            for row in batch["sums"]:
                total += np.frombuffer(row.as_py()).reshape(total.shape)
        yield rows({0: total})

    def rows(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["sums"])

    sums = known.mapInArrow(add, "sums binary").repartition(8).mapInArrow(merge, "sums binary").collect()
    sums = sum(np.frombuffer(row["sums"]).reshape(side, side + 1) for row in sums)
    weights = np.linalg.solve(sums[:, :-1] + ridge * moments[0] * np.eye(side) / 10, sums[:, -1])

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.clip(_waves(_matrix(batch["values"]), centre, spread, width) @ weights, -0.5, 1.5)
            yield pa.record_batch([batch.column(0), pa.array(raw)], [batch.schema.names[0], "raw"])

    bins = (known.select("label", "values").mapInArrow(value, "label double, raw double")
            .groupBy(F.floor((F.col("raw") + 0.5) / 2 * BINS).alias("bin")).agg(F.avg("raw").alias("raw"), F.sum("label").alias("ones"), F.count("*").alias("n")).orderBy("raw").collect())
    at, chance = isotonic([(r["raw"], r["ones"], r["n"]) for r in bins])
    found = measured.select("doc_id", "values").mapInArrow(value, "doc_id long, raw double")
    return _curve(found, at, chance)


def isotonic(bins: list[tuple[float, float, int]]) -> tuple[list[float], list[float]]:
    """Rising curve through ``(place, ones, rows)`` in order of place, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for at, ones, n in bins:
        pools.append([at * n, ones, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last, strict=True)]
    return [at / n for at, _, n in pools], [ones / n for _, ones, n in pools]


def _curve(found: DataFrame, at: list[float], chance: list[float]) -> DataFrame:
    """Chances between the points of the curve, with a hundredth of the raw value so that equal chances keep its order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch["raw"].to_numpy()
            score = 0.99 * np.interp(raw, at, chance) + 0.01 * (raw + 0.5) / 2
            yield pa.record_batch([batch["doc_id"], pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return found.mapInArrow(run, "doc_id long, score double, predicted int")
