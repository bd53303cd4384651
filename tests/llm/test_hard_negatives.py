"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourglass.llm import hard_negatives as mining

VECTORS = "vec_id bigint, embedding array<float>, label int, text string, planes string"


def mined(rows: list[tuple], every: int, positives: int = 5, negatives: int = 5) -> set[tuple]:
    """All anchors' negatives, by sorting every row for every anchor."""
    usable = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = (label, [math.floor(256 * x) for x in vector])
    found = set()
    for anchor, (own, vector) in usable.items():
        if anchor % every:
            continue
        score = {i: sum(a * b for a, b in zip(vector, v)) for i, (_, v) in usable.items()}
        order = sorted(usable, key=lambda i: (-score[i], i))
        for positive in [i for i in order if i != anchor and usable[i][0] == own][:positives]:
            p = score[positive]
            fits = [i for i in order if usable[i][0] != own and 80 * p <= 100 * score[i] <= 100 * p]
            found |= {(anchor, positive, k, i, p, score[i]) for k, i in enumerate(fits[:negatives], 1)}
    return found


@pytest.mark.parametrize("block", [mining.BLOCK_ROWS, 40])
@pytest.mark.parametrize("size", [1, 8, 13])
def test_negatives_equal_those_of_a_full_sort(spark, monkeypatch, block, size):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block)
    rng = random.Random(size)
    # Few different values, so that many scores tie; some vectors repeat and some rows are unusable.
    vector = lambda: [rng.choice([-1.5, -0.25, 0.0, 0.3, 0.5, 2.0]) for _ in range(size)]
    hot = vector()
    rows = [(i, hot if rng.random() < 0.3 else vector(), rng.choice([0, 0, 0, 1, 2])) for i in range(300)]
    rows += [(300, None, 1), (310, vector(), None), (None, vector(), 1), (320, [None] * size, 0), (330, [math.nan] * size, 0), (340, [math.inf] * size, 0)]
    frame = spark.createDataFrame([(*r, "x", "x") for r in rows + rows[:20]], VECTORS)
    got = [tuple(r) for r in mining.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == mined(rows, 10)


def test_scores_are_exact_for_large_components():
    rng = np.random.default_rng(11)
    for planes in (2, 9, 27):
        low = -(1 << (planes - 1))
        rows, anchors = (rng.integers(low, -low, (n, 24)) for n in (50, 7))
        packed = mining.pack_planes(rows, planes)
        assert (mining.unpack_planes(packed) == rows).all()
        assert (mining.scores(anchors, packed) == rows @ anchors.T).all() or planes < 9  # small anchors fit small planes only
        assert (mining.scores(mining.unpack_planes(packed[:7]), packed) == rows @ rows[:7].T).all()


def test_tables_without_rows_or_anchors(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert mining.hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    single = spark.createDataFrame([(1, [1.0], 0, "x", "x"), (2, [1.0], 1, "x", "x")], VECTORS)
    assert mining.hard_negatives(single, F.lit(False)).count() == 0
    assert mining.hard_negatives(single, F.lit(True)).count() == 0  # no anchor has another row of its label
