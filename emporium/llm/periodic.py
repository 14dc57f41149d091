"""Stretches of text that repeat themselves at once, such as looping generated text.

A stretch that holds its period at least twice holds each of its words at least twice. So a word that occurs once within
a segment is in no such stretch of it and splits the segment; the parts are counted anew, until none splits. What is
left is scanned for every lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emporium.llm.words import U64, Words, mix, pieces

#: Comparisons of blocks at one time.
COMPARED = 1 << 20
_BASE = U64(0x9E3779B97F4A7C15)


def segments(words: np.ndarray, bounds: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Parts of the texts between ``bounds`` in which every word occurs twice or more, of ``least`` words at least."""
    place, segment = np.arange(len(words)), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    codes = np.unique(words, return_inverse=True)[1]
    while len(place):
        order = np.lexsort((codes[place], segment))
        new = np.ones(len(place), bool)
        new[1:] = (np.diff(segment[order]) != 0) | (np.diff(codes[place[order]]) != 0)
        begins = np.flatnonzero(new)
        count = np.empty(len(place), np.int64)
        count[order] = np.repeat(np.diff(begins, append=len(place)), np.diff(begins, append=len(place)))
        often = count > 1
        stay, old = place[often], segment[often]
        cut = np.ones(len(stay), bool)
        cut[1:] = (np.diff(stay) != 1) | (np.diff(old) != 0)
        sizes = np.diff(np.flatnonzero(cut), append=len(stay))
        long = np.repeat(sizes >= least, sizes)
        stable = len(stay) == len(place) and long.all()
        place, segment = stay[long], np.repeat(np.arange(len(sizes)), sizes)[long]
        if stable:
            begins = np.flatnonzero(np.diff(segment, prepend=-1))
            yield from zip(place[begins].tolist(), (place[begins] + np.diff(begins, append=len(place))).tolist(), strict=True)
            return


def _equal_blocks(words: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Lags at which words repeat for long enough, with a block of equal words at each such place.

    A run of period ``q`` has ``max(least - q, q)`` places in a row that equal the one ``q`` words on. Half as many fill
    a block at a multiple of its length. So all lags together take about n log n comparisons of hashed blocks.
    """
    n, spread = len(words), mix(words.copy())
    sums, powers = np.zeros(n + 1, U64), np.full(n + 1, _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    np.cumsum(spread * powers[:n], out=sums[1:])
    lags = np.arange(1, n // 2 + 1)
    blocks = (np.maximum(least - lags, lags) + 1) // 2
    counts = np.maximum((n - lags) // blocks, 0)
    total, low = np.cumsum(counts), 0
    while low < len(lags):
        before = total[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(total, before + COMPARED, "right")))
        lag, block = np.repeat(lags[low:high], counts[low:high]), np.repeat(blocks[low:high], counts[low:high])
        at = (np.arange(len(lag)) - np.repeat(total[low:high] - counts[low:high] - before, counts[low:high])) * block
        same = (sums[at + block] - sums[at]) * powers[lag] == sums[at + lag + block] - sums[at + lag]
        yield from zip(lag[same].tolist(), at[same].tolist(), block[same].tolist(), strict=True)
        low = high


def _reach(words: np.ndarray, at: int, lag: int, way: int) -> int:
    """How many words from ``at`` on equal those ``lag`` words later, forwards or backwards."""
    most, found, step = (len(words) - lag - at if way > 0 else at + 1), 0, 64
    while found < most:
        size = min(step, most - found)
        low = at + found if way > 0 else at - found - size + 1
        differ = np.flatnonzero(words[low : low + size] != words[low + lag : low + lag + size])
        if len(differ):
            return found + int(differ[0] if way > 0 else size - 1 - differ[-1])
        found, step = found + size, step * 2
    return found


def runs_in(words: np.ndarray, least: int = 12) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every longest stretch that holds its period twice and ``least`` words."""
    found: list[tuple[int, int, int]] = []
    covered = np.zeros(len(words), np.int64)  # how far runs of much smaller periods reach from each place
    lag_before, end, waiting = 0, 0, 0
    for lag, at, block in _equal_blocks(words, least):
        if lag != lag_before:
            lag_before, end = lag, 0
            while waiting < len(found) and found[waiting][2] <= block:
                start, length, _ = found[waiting]
                np.maximum(covered[start : start + length], start + length, out=covered[start : start + length])
                waiting += 1
        if at < end or covered[at] >= at + lag + block:  # of a stretch seen before, or of a smaller period throughout
            continue
        start = at - _reach(words, at - 1, lag, -1) if at else 0
        end = at + _reach(words, at, lag, 1)
        length = end - start + lag
        if length >= max(least, 2 * lag) and not any(s <= start and start + length <= s + n for s, n, _ in reversed(found)):
            found.append((start, length, lag))
    return found


def find_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Periodic runs of every text of ``docs(doc_id, text)``, and the text without their repeats.

    A run is a stretch of consecutive words that equal the ones a period later, with the smallest such period, at least
    ``least`` words and two periods long, which no neighbouring word extends. Returns ``doc_id``, ``runs``, an array of
    ``start`` (word number from 0), ``length`` and ``period`` in that order of sorting, and ``collapsed``: the words joined
    by one space, without those that stand in a run after its first period. Null and empty texts have no runs and
    collapse to an empty text. Rows with a repeated or null id are judged on their own. Other columns are ignored.

    Words are told apart by 64 bits.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in pieces(batch["text"]):
                words = Words(part)
                codes, runs = words.hashes(), [[] for _ in range(len(part))]
                for low, high in segments(codes, words.first, least):
                    text = int(np.searchsorted(words.first, low, "right")) - 1
                    first = int(words.first[text])
                    runs[text] += [{"start": low - first + s, "length": n, "period": q} for s, n, q in runs_in(codes[low:high], least)]
                collapsed = []
                for body, repeats in zip(part, runs, strict=True):
                    repeats.sort(key=lambda r: (r["start"], r["period"]))
                    kept = body.as_buffer().to_pybytes().split() if body.is_valid else []
                    drop = np.zeros(len(kept), bool)
                    for r in repeats:
                        drop[r["start"] + r["period"] : r["start"] + r["length"]] = True
                    if repeats:
                        kept = [kept[i] for i in np.flatnonzero(~drop)]
                    collapsed.append(b" ".join(kept).decode())
                yield pa.record_batch([batch["doc_id"].slice(row, len(part)), pa.array(runs, RUNS), pa.array(collapsed, pa.string())],
                                      ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        found, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
