"""SimHash fingerprints and groups against a direct computation over all pairs."""

import re

import pytest
import xxhash

from lograft.llm import simhash


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_distance):
    group = {i: i for i in prints}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in prints:
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= max_distance:
                a, b = top(i), top(j)
                group[max(a, b)] = min(a, b)
    return {i: top(i) for i in prints}


@pytest.mark.parametrize("text", [None, "", " \n", "One", "ONE two\tthree", "a b c d", "É É a b c d e \x0b f", "x y " * 50])
@pytest.mark.parametrize("block", [5, 1 << 16])
def test_fingerprint(text, block, monkeypatch):
    monkeypatch.setattr(simhash, "WORDS_AT_ONCE", block)
    assert simhash.simhash(text) == plain_simhash(text)


def test_groups_equal_all_pairs(spark):
    base = [f"w{i * 7 % 31}x{k}" for k in range(3) for i in range(40)]
    texts = [None, "", "Same text here now", "Same text here now"]
    for k in range(60):  # long texts that differ in few words, short ones that differ in many
        words = list(base)
        words[k % 40] = f"other{k % 11}"
        texts += [" ".join(words), " ".join(words[:k % 9]), f"unrelated {k} text {k * k} of its own {k}"]
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_simhash(t) for i, t, _ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    expected = plain_groups(prints, 4)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert len(set(expected.values())) < len(rows) - 20


@pytest.mark.parametrize("cell_size", [1, 40, 1000])
def test_links_do_not_depend_on_cells(spark, cell_size, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 3)
    prints = {}
    for i in range(300):
        value = xxhash.xxh64_intdigest(str(i // 6))
        for k in range(i % 6):  # a chain of steps of two to four bits
            value ^= xxhash.xxh64_intdigest(f"{i // 6} {k}") & 0x8421_0000_0000_1248 | 1 << 20 + k
        prints[i] = value
    prints = {i: p for p, i in {p: i for i, p in prints.items()}.items()}
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    links = simhash.links(spark.createDataFrame(signed, "doc_id bigint, fingerprint bigint"), cell_size=cell_size).collect()
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == plain_groups(prints, 4)


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id bigint, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = simhash.near_duplicates(spark.createDataFrame([(None, "a"), (None, "b c"), (4, "a"), (4, "a")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 4), (4, 4), (4, 4)]
