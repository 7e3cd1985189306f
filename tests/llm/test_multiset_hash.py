"""Additive fingerprints: order does not matter, parts add up, and every document meets its neighbour."""

import hashlib

import pytest
import xxhash
from pyspark.sql import functions as F

from lograft.llm import multiset_hash


def prints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return {r.id: r.fingerprint for r in multiset_hash.fingerprint(rows, ["id"], "text").collect()}


def test_sums_of_paragraphs(spark):
    found = prints(spark, ["a b c\nd\n\nd", "d\n\na b c\nd", "a b c\nd\nd", "a b c\nd", "\nd", None, "", "a b c d"])
    assert found[0] == found[1]
    assert len({tuple(f) for f in found.values()}) == 6 and found[5] == found[6]
    both = spark.createDataFrame([(found[0], found[3], found[4])], "whole array<bigint>, a array<bigint>, b array<bigint>")
    row = both.select(multiset_hash.plus(F.col("a"), F.col("b")).alias("sum"),
                      multiset_hash.minus(F.col("whole"), F.col("b")).alias("rest")).first()
    assert row["sum"] == found[0] and row["rest"] == found[3]


@pytest.mark.parametrize("neighbours", [1, 3, 1024])
def test_edited_documents(spark, neighbours, monkeypatch):
    monkeypatch.setattr(multiset_hash, "NEIGHBOURS", neighbours)
    texts = [f"Line {i} of words {i * i}\nand é {i}\n\nmore {'long ' * i}text 😀{i}" for i in range(20)]
    texts += [None, "", "abc", "abcd", "x\ny", "tail line\n", "\n\n\n\n", texts[3], "a " * 3000]
    rows = [(i * i - 30, t, "other") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in multiset_hash.edited_fingerprints(
        spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")).collect()}
    assert len(found) == len(rows)
    edited = []
    for (doc_id, text, _), (_, after, _) in zip(rows, rows[1:] + rows[:1]):
        text, after = text or "", after or ""
        quarter = len(text) // 4
        edited.append(text[:len(text) - quarter] + after[:quarter])
        assert found[doc_id].n_chars == len(text)
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited[-1].encode()).hexdigest()
    whole = prints(spark, [t for _, t, _ in rows] + edited)
    for i, (doc_id, _, _) in enumerate(rows):
        digits = ["".join(f"{c:08x}" for c in whole[k]) for k in (i, i + len(rows), (i + 1) % len(rows))]
        row = found[doc_id]
        assert [row.fingerprint, row.edited_fingerprint] == digits[:2]
        assert (row.near_edited == 1.0) == (digits[0] == digits[1]) and 0 <= row.near_next <= 1


def test_few_rows(spark):
    schema = "doc_id bigint, text string"
    assert multiset_hash.edited_fingerprints(spark.createDataFrame([], schema)).count() == 0
    rows = [(7, "one two three four"), (7, "one two three four"), (None, "x")]
    assert multiset_hash.edited_fingerprints(spark.createDataFrame(rows, schema)).count() == 3
    alone = multiset_hash.edited_fingerprints(spark.createDataFrame(rows[:1], schema)).first()
    assert alone.edited_sha256 == hashlib.sha256(b"one two three one ").hexdigest() and alone.near_next == 1.0


def test_counters_are_sums_over_lines_and_word_pairs(spark):
    def hashed(*parts):
        seed = 42
        for part in parts:
            seed = xxhash.xxh64_intdigest(part.encode(), seed)
        return seed

    texts = ["a b c\nd\n\nd", "one", "é  x\n" * 5]
    found = prints(spark, texts)
    for i, text in enumerate(texts):
        counters = [0] * 69
        for line in text.split("\n"):
            words = line.split(" ")
            whole = [hashed(line), hashed("exact", line)]
            for k in range(4):
                counters[k] += whole[k // 2] >> 32 * (k % 2) & 0xFFFFFFFF
            for pair in [words[n:n + 2] for n in range(len(words))]:
                counters[68] += 1
                for bit in range(64):
                    counters[4 + bit] += hashed(*pair) >> bit & 1
        assert found[i] == [c % (1 << 32) for c in counters]


def test_ids_of_any_spread(spark):
    ids = [-9 * 10**18, 5, 9 * 10**18, *range(100, 160)]
    table = spark.createDataFrame([(i, f"text {i} with some words") for i in ids], "doc_id bigint, text string")
    found = {r.doc_id: r.edited_sha256 for r in multiset_hash.edited_fingerprints(table).collect()}
    ids.sort()
    for doc_id, after in zip(ids, ids[1:] + ids[:1]):
        text, following = f"text {doc_id} with some words", f"text {after} with some words"
        edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        assert found[doc_id] == hashlib.sha256(edited.encode()).hexdigest()
