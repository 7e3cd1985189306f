"""Repeated passages against a search of all windows."""

import random

import pytest

from lograft.llm import repeated_passages
from lograft.llm.repeated_passages import COVERS, cover_for, without_repeats

SCHEMA = "doc_id bigint, text string, part int, file string"


def by_all_windows(rows, window):
    first = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            key, order = tuple(words[i:i + window]), float("inf") if doc_id is None else doc_id
            first[key] = min(first.get(key, order), order)
    result = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < (float("inf") if doc_id is None else doc_id):
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        result.append((doc_id, kept, len(words), len(gone)))
    return sorted(result, key=repr)


def test_covers_hold_every_shift():
    for period, places in COVERS.items():
        assert {(a - b) % period for a in places for b in places} == set(range(period))
    assert cover_for(50)[0] == 31 and cover_for(3)[0] == 1


@pytest.mark.parametrize("window, part_bytes", [(50, 1 << 24), (50, 2000), (11, 500), (3, 1 << 24)])
def test_against_all_windows(spark, monkeypatch, window, part_bytes):
    monkeypatch.setattr(repeated_passages, "PART_BYTES", part_bytes)
    rng = random.Random(window)
    words = [f"w{i}" for i in range(40)] + ["é", "naïve space", " "]

    def prose(n):
        return [rng.choice(words) for _ in range(n)]

    passages = [prose(rng.choice([window - 1, window, window + 7, 3 * window])) for _ in range(5)]
    rows = []
    for _ in range(60):
        text = prose(rng.randrange(window))
        for _ in range(rng.randrange(4)):
            text += rng.choice(passages) + prose(rng.randrange(window // 2 + 1))
        rows.append((rng.randrange(-50, 50), rng.choice([" ", "\n", " \t\x0b"]).join(text)))
    rows += [rows[0], (None, rows[1][1]), (None, rows[1][1]), (70, None), (71, ""), (72, " \n"), (73, "a " * 400),
             (74, "a " * 300), (75, " ".join(passages[3] * 40))]
    table = spark.createDataFrame([(*row, 1, "other") for row in rows], SCHEMA).repartition(3)
    found = without_repeats(table, window)
    assert found.columns == ["doc_id", "text", "n_words", "n_removed"]
    assert sorted(map(tuple, found.collect()), key=repr) == by_all_windows(rows, window)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
