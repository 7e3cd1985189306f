"""Toxicity on made-up words: held-out accuracy, also where only a pair of words tells."""

import random

import numpy as np
import pytest

from lograft.llm import toxicity


def made_up(pick, words):
    return " ".join([*words, *pick.choices([f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)], k=30)])


def test_pairs_count_for_more_than_their_words():
    pick = random.Random(3)
    kinds = [((), 0), (("grumph",), 0), (("folk",), 0), (("grumph", "folk"), 1)]
    rows = [(made_up(pick, words), label) for words, label in pick.choices(kinds, k=1200)]
    machine = toxicity.fit([toxicity.terms(t) for t, _ in rows[:800]], np.array([y for _, y in rows[:800]]))
    right = [(machine.margin(machine.known(toxicity.terms(t))) > 0) == bool(y) for t, y in rows[800:]]
    assert np.mean(right) > 0.97
    grumph, folk = (machine.known(toxicity.terms(w))[0] for w in ("grumph", "folk"))
    assert machine.factors[grumph] @ machine.factors[folk] > 0


def test_scores_of_a_table(spark):
    pick = random.Random(4)
    rows = [(i, made_up(pick, ["grumph"] * (i % 5 == 0)), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(900, None, "x"), (901, "", "x"), (1, rows[1][1], "x")],
                                 "doc_id bigint, text string, toxic string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:300]] + [(900, 0), (None, 1), (7000, 1), (901, None)],
                                   "doc_id bigint, toxic int")
    scores = [(r.doc_id, r.score) for r in toxicity.score(docs, toxicity.learn(docs, labels)).collect()]
    assert len(scores) == 403 and all((s >= 0.7) == (i < 400 and i % 5 == 0) for i, s in scores)
    for few in (labels.limit(0), labels.where("toxic = 0")):
        assert 0 <= toxicity.score(docs, toxicity.learn(docs, few)).first().score <= 0.5
    assert toxicity.score(docs.limit(0), toxicity.learn(docs.limit(0), labels)).count() == 0


def test_margin_is_the_sum_over_all_pairs():
    rng = np.random.default_rng(0)
    machine = toxicity.FactorizationMachine(np.arange(9), 0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    for size in range(9):
        known = rng.permutation(9)[:size]
        pairs = sum(machine.factors[i] @ machine.factors[j] for n, i in enumerate(known) for j in known[:n])
        assert machine.margin(known) == pytest.approx(0.3 + sum(machine.weights[i] for i in known) + pairs)
