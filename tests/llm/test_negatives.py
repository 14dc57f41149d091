"""Hard negatives against a ranking of all rows. All vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm import negatives
from emporium.llm.negatives import choose_primes, mine_negatives, products, residues

SCHEMA = "vec_id long, embedding array<float>, label int, stripe string, found int, rank int"


def plain_negatives(rows, is_anchor, low=50, high=95):
    taking = []
    for i, vector, label in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            taking.append((i, [math.floor(256 * float(np.float32(x))) for x in vector], label))
    found = []
    for anchor, vector, label in taking:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, x) for i, v, x in taking if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and low * -score <= 100 * -s[0] <= high * -score][:3]
            found += [(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(near)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(6)
    made = [(i, [chance.randrange(-2, 5) / 4 for _ in range(6)], chance.choice([0, 0, 0, 1, 2, -3])) for i in range(400)]
    made += [(400 + i, [0.5] * 6, i % 2) for i in range(60)]  # many ties
    nan, inf = float("nan"), float("inf")
    return made + [(460, None, 1), (470, [1.0] * 6, None), (480, [nan] * 6, 1), (490, [inf] * 6, 1), (500, [None, 1.0], 1), (None, [1.0] * 6, 1),
                   (510, [], 1), (520, [1.0, 0.5], 2), (530, [0.0] * 6, 0), (540, [3.0] * 6, 77)]


def test_negatives_equal_a_full_ranking(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(4)
    found = mine_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, lambda i: i % 10 == 0)
    assert mine_negatives(table.where(F.lit(False)), F.lit(True)).count() == 0
    assert mine_negatives(table, F.lit(False)).count() == 0


def test_anchors_pass_in_several_groups(spark, rows, monkeypatch):
    monkeypatch.setattr(negatives, "STRIPE", 50)
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    assert sorted(map(tuple, mine_negatives(table, F.lit(True)).collect())) == plain_negatives(rows, lambda i: True)


@pytest.mark.parametrize(("components", "largest"), [(1, 2), (64, 300), (64, 1 << 24), (3000, 1 << 20), (7, 1 << 25)])
def test_scores_are_exact(components, largest):
    chance = np.random.default_rng(1)
    left, right = (chance.integers(-largest, largest + 1, (20, components)) for _ in range(2))
    left[0], right[0] = largest, -largest
    primes = choose_primes(components, components * largest**2)
    assert (products(residues(left, primes), residues(right, primes), primes) == left @ right.T).all()
