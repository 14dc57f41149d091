"""Token counts against the tokenizer library itself. All texts are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from emporium.llm import tokens
from emporium.llm.tokens import Transducer, count_tokens


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def odd_texts():
    chance = random.Random(4)
    alphabets = ["ab ", "etaoinshrdlu", "=-_ \n\t#*/.0123", "▁ a", "éßñü öäå", "日本語テキスト漢字", "😀🎉 x", "\x00\x1c  z"]
    made = ["".join(chance.choice(a) for _ in range(chance.randrange(70))) for a in alphabets for _ in range(40)]
    return [None, "", " ", "   ", "\n", "<s> </s> <unk> <0x0A>", "a" * 5000, "ha" * 700, "word " * 3000, "▁▁ x ▁", *made]


def test_counts_equal_the_library(spark, model):
    texts = odd_texts()
    library = SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(i // 2 if i % 9 else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = count_tokens(docs, model, limit=100).collect()
    expected = [(i // 2 if i % 9 else None, len((t or "").encode()), len(library.encode(t or "")), len(library.encode(t or "")) > 100) for i, t in enumerate(texts)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert count_tokens(docs.where(F.lit(False)), model).count() == 0


def test_small_memory_changes_nothing(model, monkeypatch):
    """Forgetting what was compiled, and parts of a few characters."""
    texts = odd_texts()
    expected = Transducer(model).count(texts).tolist()
    monkeypatch.setattr(tokens, "STATES", 50)
    monkeypatch.setattr(tokens, "CHUNK", 3)
    small = Transducer(model)
    assert [int(small.count([t])[0]) for t in texts] == expected
