"""Token counts of whole texts by a finite-state transducer compiled from a SentencePiece BPE model.

In byte-pair encoding a row of pieces is the encoding of its text exactly if every two neighbours are the encoding of
theirs. So a deterministic transducer can read a text once: its state remembers where a later piece can begin and the
piece before, and every transition says by how many tokens the encoding grows. States and transitions are compiled when
a text first needs them.

Between two characters that no piece joins, such as a word and the space after it, the transducer is back in its first
state. Texts are cut there. Such a chunk takes every state to the same one, so that its state map is that state and a
number, and maps compose by a prefix sum over the chunks of many texts at once. A longer chunk is cut anywhere, and the
maps of its parts are looked up by the state in which they begin.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
#: A border that never merges with its neighbours, as no piece holds a line feed.
WALL = "\n"
#: Characters of one chunk, and remembered chunks and states per worker.
CHUNK, MAPS, STATES = 64, 800_000, 200_000


class State(dict):
    """Transitions by character: the next state and the tokens that the encoding grows by.

    ``starts`` are the places where a later piece can begin: the text since then, the last piece of the encoding up to
    there (None at a border), and the tokens up to there less those up to now.
    """

    __hash__, __eq__ = object.__hash__, object.__eq__

    def __init__(self, transducer: "Transducer", starts: tuple):
        super().__init__()
        self.transducer, self.starts = transducer, starts

    def __missing__(self, character: str) -> tuple["State", int]:
        self[character] = step = self.transducer.step(self, character)
        return step


class Transducer:
    """Counts the tokens that a SentencePiece BPE model gives."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        special = (self.model.is_control, self.model.is_unknown, self.model.is_byte, self.model.is_unused)
        self.pieces = {self.model.id_to_piece(i): i for i in range(len(self.model)) if not any(kind(i) for kind in special)}
        self.begins = {p[:n] for p in self.pieces for n in range(1, len(p))}
        if any(re.search(f"[^{SPACE}]{SPACE}|{WALL}", p) for p in self.pieces):
            raise ValueError("a piece of this model goes beyond a word or a line")
        self.words = re.compile(f" *[^ {WALL}]+| +|{WALL}")
        self._reset()

    def _reset(self) -> None:
        self.states: dict[tuple, State] = {}
        self.first = self._state((("", None, 0),))
        self.apart: dict[tuple[str, str], bool] = {}
        self.maps: dict[tuple[State, str], tuple[State, int]] = {}
        self.chunks: dict[str, int] = {}

    def _state(self, starts: tuple) -> State:
        if starts not in self.states:
            self.states[starts] = State(self, starts)
        return self.states[starts]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether the model gives exactly these two pieces for their text."""
        pair = (left, right)
        if pair not in self.apart:
            self.apart[pair] = self.model.encode(WALL + left + right)[2:] == [self.pieces[left], self.pieces[right]]
        return self.apart[pair]

    def step(self, state: State, character: str) -> tuple[State, int]:
        """Compile one transition."""
        if character not in self.pieces:  # spelt in bytes, never merged
            return self.first, len(character.encode())
        starts = [(text + character, before, n) for text, before, n in state.starts]
        piece, grown = next((text, n + 1) for text, before, n in starts
                            if text in self.pieces and (before is None or self._stay_apart(before, text)))
        open_starts = tuple((text, before, n - grown) for text, before, n in starts if text in self.begins)
        return self._state((*open_starts, ("", piece, 0))), grown

    def _map(self, state: State, part: str) -> tuple[State, int]:
        """Where a part of a chunk leads from a state, and the tokens it adds."""
        n = 0
        for character in part:
            state, more = state[character]
            n += more
        return state, n

    def _count(self, chunk: str) -> int:
        """Tokens of a chunk; the state maps of its parts are composed in order."""
        state, n = self.first, 0
        for at in range(0, len(chunk), CHUNK):
            key = state, chunk[at : at + CHUNK]
            if len(chunk) <= CHUNK:
                return self._map(*key)[1]
            if key not in self.maps:
                self.maps[key] = self._map(*key)
            state, more = self.maps[key]
            n += more
        return n

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text, without those that mark begin or end. Null and empty texts have none."""
        if len(self.chunks) + len(self.maps) + len(self.apart) > MAPS or len(self.states) > STATES:
            self._reset()
        ends, numbers = np.zeros(len(texts) + 1, np.int64), []
        known = self.chunks
        for i, text in enumerate(texts):
            for chunk in self.words.findall(" " + text.replace(SPACE, " ")) if text else ():
                n = known.get(chunk)
                if n is None:
                    n = self._count(chunk.replace(" ", SPACE))
                    if len(chunk) <= CHUNK:
                        known[chunk] = n
                numbers.append(n)
            ends[i + 1] = len(numbers)
        sums = np.zeros(len(numbers) + 1, np.int64)
        np.cumsum(numbers, out=sums[1:])
        return np.diff(sums[ends])


@lru_cache(1)
def transducer_of(model: bytes) -> Transducer:
    """The transducer of a model, kept with all that it has compiled for the next tasks of a worker."""
    return Transducer(model)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """UTF-8 bytes and tokens of every text of ``docs(doc_id, text)``, and whether it has more tokens than ``limit``.

    ``model`` is the content of a SentencePiece BPE model file. Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and
    ``over_limit``, one row per row of ``docs``, repeated ids and null ids included. A null text counts as an empty one:
    no bytes, no tokens. Other columns are ignored.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = transducer_of(model)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = part["text"].to_pylist()
                tokens = transducer.count(texts)
                sizes = [len(t.encode()) if t else 0 for t in texts]
                yield pa.record_batch([part["doc_id"], pa.array(sizes, pa.int64()), pa.array(tokens), pa.array(tokens > limit)],
                                      ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
