"""Language of a text by a string kernel: which short byte sequences two texts have in common, whatever their counts.

The kernel is blended (sequences of one to three bytes) and normalised. Its space is spanned by a few labelled texts
per language, the landmarks (Nystroem's method), and one ridge regression per language is fitted in it. Landmarks and
weights fold into one matrix, so a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from emporium.llm.words import Words, pieces

#: Columns of the presence table; texts handled at once.
SLOTS, ROWS = 1 << 15, 64
UNKNOWN = "und"


def presence(texts: pa.Array) -> Iterator[np.ndarray]:
    """Which byte sequences each text holds, for up to ``ROWS`` texts at a time."""
    for _, part in pieces(texts, 1 << 20):
        for low in range(0, len(part), ROWS):
            block = Words(part.slice(low, ROWS))
            data = block.data.astype(np.uint32)
            data[(data > 64) & (data < 91)] += 32
            row = np.repeat(np.arange(len(block.bounds) - 1, dtype=np.uint32) * np.uint32(SLOTS), np.diff(block.bounds))
            held, code = np.zeros((len(block.bounds) - 1) * SLOTS, bool), np.zeros(len(data), np.uint32)
            for order in range(3):
                code = (code[: len(data) - order] * np.uint32(257) + data[order:] + np.uint32(1)) if order else data + np.uint32(1)
                inside = row[: len(code)] == row[order:] if order else slice(None)
                held[(row[: len(code)] + ((code * np.uint32(0x9E3779B1)) >> np.uint32(17)))[inside]] = True
            yield held.reshape(-1, SLOTS)


def fit(labelled: DataFrame, per_language: int = 200, landmarks: int = 40, ridge: float = 1e-2) -> tuple[list[str], np.ndarray]:
    """Languages and their weights per byte sequence, from ``labelled(text, lang)``.

    Learns from at most ``per_language`` different texts of each language, those with the smallest hashes, and takes
    the first ``landmarks`` of them as landmarks. Rows without a text, a letter or a language are left out; with none
    left there are no languages.
    """
    labelled = (labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
                .withColumn("key", F.xxhash64("text")))
    chosen = labelled.select("lang", "key").distinct()
    for group in (["lang", F.pmod("key", F.lit(256))], ["lang"]):  # parts of a language first, so that no task ranks all of its texts
        place = F.row_number().over(Window.partitionBy(*group).orderBy("key"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= per_language).drop("place")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.packbits(x).tobytes() for held in presence(batch["text"]) for x in held]
            yield pa.record_batch([batch["lang"], batch["key"], pa.array(rows, pa.binary())], ["lang", "key", "held"])

    rows = (labelled.join(F.broadcast(chosen), ["lang", "key"]).dropDuplicates(["lang", "key"])
            .select("text", "lang", "key").mapInArrow(packed, "lang string, key long, held binary").collect())
    rows.sort(key=lambda x: (x["lang"], x["key"]))
    names = sorted({x["lang"] for x in rows})
    if not rows:
        return names, np.zeros((SLOTS, 0), np.float32)
    held = np.unpackbits(np.frombuffer(b"".join(x["held"] for x in rows), np.uint8).reshape(len(rows), -1), axis=1).astype(np.float32)
    held /= np.sqrt(held.sum(1, keepdims=True))
    lang = np.array([names.index(x["lang"]) for x in rows])
    marks = held[[i for k in range(len(names)) for i in np.flatnonzero(lang == k)[:landmarks]]]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    space = (held @ marks.T) @ root
    goal = np.where(lang[:, None] == np.arange(len(names)), 1.0, -1.0)
    weights = np.linalg.solve(space.T @ space + ridge * len(rows) / len(marks) * np.eye(len(marks)), space.T @ goal)
    return names, (marks.T @ (root @ weights)).astype(np.float32)


def detect_language(docs: DataFrame, labelled: DataFrame, **limits: float) -> DataFrame:
    """``docs`` with ``lang_pred``, the likeliest of the languages of ``labelled(text, lang)``, and ``score`` from 0 to 1.

    Only ``text`` is looked at, and all of it. A text that is null or has no letter is ``und`` with score 0, and so is
    every text if nothing is labelled. Columns of these two names are replaced; all others are kept.
    """
    names, weights = fit(labelled, **limits)
    model = docs.sparkSession.sparkContext.broadcast((names, weights))
    docs = docs.drop("lang_pred", "score")
    kept = [f.name for f in docs.schema]
    docs = docs.withColumn("lang_pred", F.when(F.col("text").rlike(r"\p{L}"), "").otherwise(UNKNOWN))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights = model.value
        for batch in batches:
            best, score = [], []
            for held in presence(batch["text"]) if names else ():
                found = held.astype(np.float32) @ weights / np.sqrt(np.maximum(held.sum(1, keepdims=True), 1))
                best.append(found.argmax(1))
                score.append(np.clip((1 + found.max(1)) / 2, 0, 1))
            told = batch["lang_pred"].to_numpy(zero_copy_only=False) == ""
            best = np.concatenate(best) if best else np.zeros(len(told), int)
            told &= bool(names)
            lang = np.where(told, np.array([*names, UNKNOWN], object)[best], UNKNOWN)
            score = np.where(told, np.concatenate(score) if score else 0.0, 0.0)
            yield pa.record_batch([*(batch[c] for c in kept), pa.array(lang, pa.string()), pa.array(score, pa.float64())], [*kept, "lang_pred", "score"])

    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.0)).schema)
