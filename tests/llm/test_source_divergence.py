"""Divergence of sources against counting term by term."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lograft.llm import source_divergence
from lograft.llm.source_divergence import Forest, divergence

SCHEMA = "text string, lang string, source string, term string, uses int"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def term_by_term(rows, least_docs, top):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    result = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        sources = [s for (other, s) in uses if other == lang]
        counts = {s: {t: uses[lang, s][t] for t in kept} for s in sources}
        whole = {t: sum(c[t] for c in counts.values()) for t in kept}

        def shares(count):
            return {t: 1 + 1_000_000_000 * (n + 5) // (sum(count.values()) + 5 * len(kept)) for t, n in count.items()}

        p, q = {s: shares(c) for s, c in counts.items()}, shares(whole)
        for s in sources:
            parts = {"pair": [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s],
                     "term": [(q[t] - p[s][t], t.encode(), t) for t in kept if counts[s][t] and p[s][t] > q[t]]}
            for part, items in parts.items():
                for rank, (value, _, item) in enumerate(sorted(items)[:top if part == "term" else None], 1):
                    result.append((lang, s, part, item, -value, rank))
    return sorted(result)


@pytest.mark.parametrize("least_docs, top, block", [(3, 50, 4096), (3, 4, 8), (1, 50, 3), (1000, 50, 8)])
def test_against_counting(spark, monkeypatch, least_docs, top, block):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", block)
    rng = random.Random(5)
    words = [a + b for a in "aBcdéZ" for b in "xyÉzя"] + ["it's", "a1b", "_u_", "x\x7fy", "😀", "Ǆ"]
    rows = [(" ".join(rng.choices(words[:10 + 3 * s] if s < 9 else words, k=rng.randrange(40))), lang, f"s{s}")
            for lang in ("en", "de", None) for s in range(12) for _ in range(3)]
    rows += [rows[0], (None, "en", None), ("", "en", "empty"), ("alone " * 5, "fr", "one"), (None, None, None), (None, "xx", "s")]
    table = spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA).repartition(3)
    found = divergence(table, least_docs, top)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == term_by_term(rows, least_docs, top)


def test_equal_subtrees_are_one_node():
    counts = np.array([[0, 1, 0, 1, 0, 1, 0, 1], [0, 1, 0, 1, 0, 1, 0, 2], [0, 1, 0, 1, 0, 1, 0, 1]])
    forest = Forest(counts)
    assert [level.shape[1] for level in forest.levels] == [2, 2, 2]
    assert forest.roots[0] == forest.roots[2] != forest.roots[1]


def test_empty_table(spark):
    assert divergence(spark.createDataFrame([], SCHEMA)).count() == 0
