"""Periodic runs against a plain search of all lags. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from emporium.llm.periodic import find_runs


def plain_runs(words, least):
    found = []
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            run = words[at : at + length]
            smallest = next(p for p in range(1, period + 1) if run[p:] == run[:-p])
            if end > at and smallest == period and length >= max(least, 2 * period):
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_texts():
    chance = random.Random(8)
    texts = [None, "", " \n", "one", "a b " * 5 + "a", "a b " * 6, "la " * 11, "la " * 12, "la " * 3000, "x y z\x1c " * 9]
    for _ in range(400):
        n, letters = chance.randrange(90), chance.choice([1, 2, 3, 6, 40])
        words = [f"w{chance.randrange(letters)}" for _ in range(n)]
        period = chance.randrange(1, 20)
        for i in range(chance.randrange(n + 1) + period, n):
            words[i] = words[i - period]
        texts.append(chance.choice([" ", "\n", " \t"]).join(words))
    a, b = ["a"], ["a", "b"]
    while len(b) < 600:  # a word in which runs overlap as often as they can
        a, b = b, b + a
    return [*texts, " ".join(b)]


def test_runs_equal_a_plain_search(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, runs string, start int")
    for least in (12, 5):
        found = {r.doc_id: r for r in find_runs(docs, least).collect()}
        assert len(found) == len(texts)
        for i, text in enumerate(texts):
            words = [w.decode() for w in (text or "").encode().split()]
            runs = plain_runs(words, least)
            assert [tuple(r) for r in found[i].runs] == runs, text
            assert found[i].collapsed == plain_collapse(words, runs)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "la " * 12), (1, "la " * 12), (None, "la " * 13)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.runs[0].length) for r in find_runs(docs).collect()) == [(0, 13), (1, 12), (1, 12)]
    assert find_runs(docs.where(F.lit(False))).count() == 0
