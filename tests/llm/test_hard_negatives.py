"""Hard negatives against ranking all rows for every anchor."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lograft.llm import hard_negatives as module
from lograft.llm.hard_negatives import hard_negatives, inner_products

SCHEMA = "vec_id bigint, label int, embedding array<float>, score int, anchor_id string"


def by_ranking(rows, every, positives=5, negatives=5, percent=80):
    usable = [(i, label, [math.floor(256 * x) for x in np.array(v, np.float32).astype(float).tolist()]) for i, label, v in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for anchor, own, vector in usable:
        if anchor % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, label) for i, label, v in usable if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == own][:positives]:
            fitting = [(s, i) for s, i, label in ranked if label != own and -percent * score <= -100 * s <= -100 * score]
            result += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fitting[:negatives], 1)]
    return sorted(result)


@pytest.mark.parametrize("per_block, at_once", [(1024, 4096), (3, 7)])
def test_against_ranking(spark, monkeypatch, per_block, at_once):
    monkeypatch.setattr(module, "ANCHORS_PER_BLOCK", per_block)
    monkeypatch.setattr(module, "ROWS_AT_ONCE", at_once)
    rng = random.Random(3)
    rows = [(i, rng.randrange(3), [rng.gauss(0.3, 0.5) for _ in range(4)]) for i in range(150)]
    rows += [(i, rng.randrange(3), rows[7][2]) for i in range(150, 220)]  # ties
    rows += [(i, 8, [0.0] * 4) for i in range(220, 226)] + [(230, 9, [1.0, 1.0, 1.0, 1.0])]
    rows += [(240, None, [1.0] * 4), (245, 1, None), (250, 1, [1.0, None, 1.0, 1.0]), (255, 1, [1.0, float("nan"), 1.0, 1.0]),
             (260, 1, [float("inf")] * 4), (265, 2, [1.0]), (270, 2, []), (None, 1, [1.0] * 4)]
    table = spark.createDataFrame([(*row, 1, "other") for row in rows], SCHEMA).repartition(5)
    found = hard_negatives(table, F.col("vec_id") % 5 == 0)
    expected = by_ranking(rows, 5)
    assert len(expected) > 300 and sorted(map(tuple, found.collect())) == expected


def test_repeated_rows_and_empty_table(spark):
    rows = [(0, 1, [1.0]), (0, 1, [1.0]), (1, 1, [1.0]), (2, 2, [1.0]), (2, 2, [1.0])]
    table = spark.createDataFrame([(*row, 1, "other") for row in rows], SCHEMA)
    found = hard_negatives(table, F.col("vec_id") == 0, negatives=3)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2, 65536, 65536), (0, 1, 2, 2, 65536, 65536)]
    assert hard_negatives(table.where("false"), F.col("vec_id") == 0).count() == 0


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for largest in (100, 1 << 22, 1 << 40):
        a, b = rng.integers(-largest, largest, (5, 9)), rng.integers(-largest, largest, (4, 7))
        exact = np.clip(a[:, :7].astype(object) @ b.astype(object).T, -module.LIMIT, module.LIMIT)
        assert (inner_products(a, b).astype(np.int64) == exact).all()
