"""Benchmark leaks against a plain edit-distance search."""

import random

from lograft.llm.decontamination import Items, leaks, least_distance, normalised

WORDS = "amber birch cloud delta ember frost grove haven inlet jolly".split()


def plain_distance(pattern, text):
    """Smallest edit distance of the pattern to any part of the text."""
    row = list(range(len(pattern) + 1))
    best = row[-1]
    for c in text:
        last, row[0] = row[0], 0
        for i, p in enumerate(pattern, 1):
            last, row[i] = row[i], min(row[i] + 1, row[i - 1] + 1, last + (p != c))
        best = min(best, row[-1])
    return best


def edited(random_, text, edits):
    for _ in range(edits):
        at = random_.randrange(len(text))
        text = text[:at] + random_.choice(["", "x", "yz"]) + text[at + random_.randrange(2):]
    return text


def test_distance_equals_plain_computation():
    pick = random.Random(1)
    for _ in range(300):
        pattern = "".join(pick.choices("abc", k=pick.randint(1, 70)))
        text = edited(pick, "".join(pick.choices("abc", k=20)) + pattern, pick.randint(0, 6))
        bits = {c: sum(1 << i for i, p in enumerate(pattern) if p == c) for c in set(pattern)}
        assert least_distance(bits, len(pattern), text, len(pattern)) == plain_distance(pattern, text)


def test_every_item_within_the_budget_is_found():
    pick = random.Random(2)
    items = [(i, normalised(" ".join(pick.choices(WORDS, k=pick.randint(6, 30))))) for i in range(20)]
    search = Items(items, 0.1, 24).search
    for _ in range(60):
        _, item = pick.choice(items)
        text = " ".join(pick.choices(WORDS, k=8)) + " " + edited(pick, item, pick.randint(0, 9)) + " end"
        expected = {i: d for i, t in items if len(t) >= 24 and (d := plain_distance(t, text)) <= int(len(t) * 0.1)}
        assert search(text) == expected


def test_leaks_in_a_table(spark):
    item = "What is the tallest mountain that stands on the island, and who climbed it first?"
    docs = [(1, f"Intro. {item} Outro"), (2, item.upper().replace(" ", "\n ")), (3, item[:40]), (4, None), (5, ""),
            (6, item.replace("tallest", "highest")), (6, item), (None, item), (7, "word " * 50000 + item)]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, item_id string")
    benchmark = spark.createDataFrame([(9, item), (9, item), (8, None), (7, "too short"), (None, item)], "item_id int, text string")
    found = leaks(table, benchmark, edits=0.1).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.distance) for r in found) == [
        (0, 9, 0), (1, 9, 0), (2, 9, 0), (6, 9, 0), (6, 9, 4), (7, 9, 0)]
    assert leaks(table.limit(0), benchmark).count() == 0 and leaks(table, benchmark.limit(0)).count() == 0


def test_reworded_items_are_found_by_default(spark):
    item = "What is the tallest mountain that stands on the island, and who climbed it first?"
    texts = [item.replace("mountain", "volcano"), item.replace("tallest", "highest").replace("climbed", "reached"),
             "What is the longest river that flows through the valley, and who crossed it first?"]
    docs = spark.createDataFrame([(i, f"Intro. {t} Outro") for i, t in enumerate(texts)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(9, item)], "item_id bigint, text string")
    assert sorted(r.doc_id for r in leaks(docs, benchmark).collect()) == [0, 1]


def test_every_item_within_a_wide_budget_is_found():
    pick = random.Random(3)
    items = [(i, normalised(" ".join(pick.choices(WORDS, k=pick.randint(4, 30))))) for i in range(20)]
    search = Items(items, 0.15, 24).search
    for _ in range(60):
        _, item = pick.choice(items)
        text = edited(pick, item, pick.randint(0, len(item) // 6)) + pick.choice(["", " end"])
        expected = {i: d for i, t in items if len(t) >= 24 and (d := plain_distance(t, text)) <= int(len(t) * 0.15)}
        assert search(text) == expected


def test_pieces_of_any_length_and_texts_over_many_steps(monkeypatch):
    monkeypatch.setattr("lograft.llm.decontamination.STEP", 200)
    pick = random.Random(4)
    for budget in (0.0, 0.02, 0.08, 0.2):
        items = [(i, normalised(" ".join(pick.choices(WORDS, k=pick.randint(5, 14))))) for i in range(5)]
        search = Items(items, budget, 24)
        texts = [" ".join(pick.choices(WORDS, k=pick.randint(0, 25))) + " "
                 + edited(pick, item, pick.randint(0, int(len(item) * budget) + 1)) + " é漢🙂" for _, item in items]
        texts[3:3] = ["", "a"]
        expected = [{i: d for i, t in items if len(t) >= 24 and (d := plain_distance(t, text)) <= int(len(t) * budget)}
                    for text in texts]
        assert search.search_all(texts) == expected
        long = "a b" + items[0][1] * 20
        assert Items([(7, long)], budget, 24).search_all(["x " + long, long[1:] + " y"]) == [
            {7: 0}, {7: 1} if budget else {}]


def test_benchmark_in_blocks_gives_the_same(spark, monkeypatch):
    pick = random.Random(5)
    items = [(i, " ".join(pick.choices(WORDS, k=12))) for i in range(30)]
    docs = spark.createDataFrame([(i, "Intro " + t) for i, t in items], "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    whole = leaks(docs, benchmark).collect()
    monkeypatch.setattr("lograft.llm.decontamination.BLOCK_CHARS", 500)
    assert sorted(leaks(docs, benchmark).collect()) == sorted(whole) and len(whole) >= 30
