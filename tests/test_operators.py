"""Operators checked against small hand-built inputs, golden vectors and brute-force models."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lograft.functions.net import ipv4_to_long
from lograft.functions.text import split_fields, words
from lograft.operators import sampling
from lograft.operators.changelog import latest, merge_upserts, regroup_deltas
from lograft.operators.ranges import range_lookup
from lograft.operators.sampling import bernoulli_sample, bloom_filter, bloom_parameters, bloom_probe
from lograft.operators.scan import last_non_null, previous, row_index, running
from lograft.operators.temporal import arrival_left_join, as_of_lookup, eager_outer_join, interval_join
from lograft.plans.sales import sum_of_bucket_maxima
from lograft.plans.words import count_words

UTC = dt.timezone.utc


def test_split_fields_drops_trailing_empties(spark):
    rows = [("a\tb",), ("a\tb\t\t",), ("",), ("\t\t",), ("\ta",), (None,)]
    df = spark.createDataFrame(rows, "v string").select(split_fields("v", "\t").alias("f"))
    assert [r.f for r in df.collect()] == [["a", "b"], ["a", "b"], [""], [], ["", "a"], None]


def test_ipv4_to_long(spark):
    rows = [("1.2.3.4",), ("255.255.255.255",), ("256.1.1.1",), ("1.2.3",), (" 1.2.3.4",), ("",), (None,)]
    df = spark.createDataFrame(rows, "ip string").select(ipv4_to_long("ip").alias("n"))
    assert [r.n for r in df.collect()] == [16909060, 4294967295, None, None, None, None, None]


def test_words_are_unicode_and_lowercase(spark):
    df = spark.createDataFrame([("Élan, élan__x 42! ÇA-va",)], "t string").select(words("t").alias("w"))
    assert df.first().w == ["élan", "élan__x", "42", "ça", "va"]


def test_word_count_ignores_case_and_punctuation(spark):
    texts = [("Snow fell; the snow stayed.",), ("",), (None,), ("Stayed? It stayed until May",)]
    got = {r.word: r["count"] for r in count_words(spark.createDataFrame(texts, "text string")).collect()}
    assert got == {"snow": 2, "fell": 1, "the": 1, "stayed": 3, "it": 1, "until": 1, "may": 1}


def test_range_lookup(spark):
    ranges = spark.createDataFrame([(1, 0, 99, "a"), (2, 100, 70000, "b"), (3, 200000, 200001, "c")],
                                   "id long, lo long, hi long, name string")
    facts = spark.createDataFrame([(i, n) for i, n in enumerate([0, 99, 100, 65536, 70000, 70001, 200001, None])],
                                  "i long, n long")
    expect = {0: "a", 1: "a", 2: "b", 3: "b", 4: "b", 5: None, 6: "c", 7: None}
    got = range_lookup(facts, "n", ranges, "lo", "hi", ["name"])
    assert {r.i: r.name for r in got.collect()} == expect


def _random_events(n, keys, seed):
    rnd = random.Random(seed)
    return [(rnd.choice(keys), rnd.randrange(0, 4000), i, rnd.choice([None, 1, 5, -3, 8])) for i in range(n)]


def test_bucketed_running_and_previous_match_plain_windows(spark):
    rows = _random_events(600, ["hot", "hot", "hot", "a", "b"], 7)
    df = spark.createDataFrame(rows, "k string, t long, seq long, v long").withColumn("b", F.floor(F.col("t") / 500))
    w = Window.partitionBy("k").orderBy("t", "seq")
    plain = df.select("seq", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                      F.max("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("m"),
                      F.lag("v").over(w).alias("p"),
                      F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("l"))
    got = running(df, ["k"], ["t", "seq"], "b", {"s": ("v", "sum"), "m": ("v", "max")})
    got = previous(got, ["k"], ["t", "seq"], "b", "v", "p")
    got = last_non_null(got, ["k"], ["t", "seq"], "b", "v", "l")
    expect = {r.seq: (r.s, r.m, r.p, r.l) for r in plain.collect()}
    assert {r.seq: (r.s, r.m, r.p, r.l) for r in got.collect()} == expect


def test_descending_running_sum_is_a_suffix_sum(spark):
    df = spark.createDataFrame([("p", o, o % 7) for o in range(300)], "k string, o long, v long")
    got = running(df.withColumn("b", F.floor(F.col("o") / 64)), ["k"], ["o"], "b", {"s": ("v", "sum")},
                  descending=True)
    values = [o % 7 for o in range(300)]
    assert {r.o: r.s for r in got.collect()} == {o: sum(values[o:]) for o in range(300)}


def test_row_index_matches_global_numbering(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("abc"), rnd.randrange(100)) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, x long").distinct()
    got = row_index(df, ["g", "x"], "g").collect()
    expect = sorted((r.g, r.x) for r in df.collect())
    assert sorted(got, key=lambda r: r.position) and [(r.g, r.x) for r in sorted(got, key=lambda r: r.position)] == expect


def _ts(s):
    return dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=s)


def test_as_of_lookup_golden(spark):
    # Table updates, then stream records; updates emit nothing and deletions clear the value.
    table = [("0", _ts(1), 0, 1, "Y0", False), ("1", _ts(1), 0, 2, "Y1", False),
             ("0", _ts(3), 0, 3, "YY0", False), ("1", _ts(3), 0, 4, "YY1", False),
             ("2", _ts(3), 0, 5, "YY2", False), ("3", _ts(3), 0, 6, "YY3", False),
             ("0", _ts(5), 0, 7, None, True), ("1", _ts(5), 0, 8, None, True)]
    events = [("0", _ts(0), 1, 1, "X0"), ("1", _ts(0), 1, 2, "X1"),
              ("0", _ts(2), 1, 3, "X0"), ("1", _ts(2), 1, 4, "X1"), ("2", _ts(2), 1, 5, "X2"),
              ("3", _ts(2), 1, 6, "X3"),
              ("0", _ts(4), 1, 7, "X0"), ("1", _ts(4), 1, 8, "X1"), ("2", _ts(4), 1, 9, "X2"),
              ("3", _ts(4), 1, 10, "X3"),
              ("0", _ts(5), 1, 11, "XX0"), ("1", _ts(5), 1, 12, "XX1"), ("2", _ts(6), 1, 13, "XX2"),
              ("3", _ts(6), 1, 14, "XX3")]
    tb = spark.createDataFrame(table, "k string, ts timestamp, partition int, offset long, v string, deleted boolean")
    ev = spark.createDataFrame(events, "k string, ts timestamp, partition int, offset long, x string")
    got = as_of_lookup(ev, tb, "k", "ts", ["partition", "offset"], ["v"], "deleted")
    got = {r.offset: r.tb_v for r in got.collect()}
    assert [got[i] for i in range(1, 15)] == [None, None, "Y0", "Y1", None, None, "YY0", "YY1", "YY2", "YY3",
                                              None, None, "YY2", "YY3"]


def test_clicks_by_region_golden(spark):
    from lograft.operators.scan import running as run

    profiles = [("alice", "asia"), ("bob", "americas"), ("chao", "asia"), ("dave", "europe"),
                ("alice", "europe"), ("eve", "americas"), ("fang", "asia")]
    clicks = [("alice", 13), ("bob", 4), ("chao", 25), ("bob", 19), ("dave", 56), ("eve", 78), ("alice", 40),
              ("fang", 99)]
    tb = spark.createDataFrame([(u, _ts(i), 0, i, r, False) for i, (u, r) in enumerate(profiles)],
                               "user string, ts timestamp, partition int, offset long, region string, deleted boolean")
    ev = spark.createDataFrame([(u, _ts(100 + i), 0, i, c) for i, (u, c) in enumerate(clicks)],
                               "user string, ts timestamp, partition int, offset long, clicks long")
    joined = as_of_lookup(ev, tb, "user", "ts", ["partition", "offset"], ["region"], "deleted", prefix="")
    out = run(joined.withColumn("b", F.lit(0)), ["region"], ["ts", "partition", "offset"], "b",
              {"total": ("clicks", "sum")})
    got = [(r.region, r.total) for r in out.orderBy("offset").collect()]
    assert got == [("europe", 13), ("americas", 4), ("asia", 25), ("americas", 23), ("europe", 69),
                   ("americas", 101), ("europe", 109), ("asia", 124)]


def test_regrouped_count_golden(spark):
    updates = [("A", "green"), ("B", "green"), ("A", "blue"), ("C", "yellow"), ("D", "green")]
    ch = spark.createDataFrame([(k, _ts(i), 0, i, g) for i, (k, g) in enumerate(updates)],
                               "k string, ts timestamp, partition int, offset long, g string")
    ch = ch.withColumn("one", F.lit(1)).withColumn("b", F.lit(0))
    d = regroup_deltas(ch, "k", ["ts", "partition", "offset"], "b", "g", "one")
    w = Window.partitionBy("g").orderBy("ts", "partition", "offset", "step").rowsBetween(Window.unboundedPreceding, 0)
    emitted = d.withColumn("n", F.sum("sign").over(w)).orderBy("ts", "step").collect()
    assert [(r.g, r.n) for r in emitted] == [("green", 1), ("green", 2), ("green", 1), ("blue", 1), ("yellow", 1),
                                            ("green", 2)]


def test_latest_and_merge_upserts_are_idempotent(spark):
    ch = spark.createDataFrame([("u1", 1, "a", False), ("u1", 2, "b", False), ("u2", 1, "c", False),
                                ("u2", 3, None, True), ("u3", 5, "e", False)],
                               "k string, o long, v string, deleted boolean")
    snap = latest(ch, "k", ["o"], ["v"])
    assert sorted((r.k, r.v) for r in snap.collect()) == [("u1", "b"), ("u3", "e")]
    once = merge_upserts(None, ch, "k", ["o"], ["v"])
    twice = merge_upserts(once, ch, "k", ["o"], ["v"])
    assert sorted(once.collect()) == sorted(twice.collect())
    older = spark.createDataFrame([("u1", 0, "old", False)], "k string, o long, v string, deleted boolean")
    assert sorted(merge_upserts(once, older, "k", ["o"], ["v"]).collect()) == sorted(once.collect())


def _arrivals(spark):
    # Keys 0..3; left and right records interleaved in arrival (seq) order, all within the window.
    left = [(0, "0", 0), (1, "1", 0), (4, "0", 0), (5, "1", 0), (6, "2", 0), (7, "3", 0)]
    right = [(2, "0", 0), (3, "1", 0), (8, "0", 0), (9, "1", 0), (10, "2", 0), (11, "3", 0)]
    lf = spark.createDataFrame(left, "lseq long, k string, lms long").withColumn("la", F.col("lseq"))
    rt = spark.createDataFrame(right, "rseq long, k string, rms long").withColumn("ra", F.col("rseq"))
    return lf, rt


def test_window_join_golden(spark):
    lf, rt = _arrivals(spark)
    inner = interval_join(lf, rt, "k", "lms", "rms", 100, 100)
    assert inner.count() == 4 * 2 + 2
    outer = eager_outer_join(lf, rt, "k", "lms", "rms", 100, 100, "la", "ra", ["lseq"], ["rseq"])
    padded_left = sorted(r.lseq for r in outer.where(F.col("rseq").isNull()).collect())
    assert padded_left == [0, 1, 6, 7]
    assert outer.where(F.col("lseq").isNull()).count() == 0
    left = arrival_left_join(lf, rt, "k", "lms", "rms", 100, 100, "la", "ra", ["lseq"])
    pairs = sorted((r.lseq, r.rseq) for r in left.collect())
    assert pairs == [(0, None), (1, None), (4, 2), (5, 3), (6, None), (7, None)]


def test_interval_join_matches_brute_force(spark):
    rnd = random.Random(11)
    left = [(i, rnd.choice(["hot", "hot", "x"]), rnd.randrange(0, 200_000)) for i in range(300)]
    right = [(j, rnd.choice(["hot", "x", "y"]), rnd.randrange(0, 200_000)) for j in range(300)]
    lf = spark.createDataFrame(left, "li long, k string, lms long")
    rt = spark.createDataFrame(right, "ri long, k string, rms long")
    got = sorted((r.li, r.ri) for r in interval_join(lf, rt, "k", "lms", "rms", 10_000, 10_000).collect())
    expect = sorted((a, b) for a, k1, t1 in left for b, k2, t2 in right if k1 == k2 and abs(t1 - t2) <= 10_000)
    assert got == expect


def test_two_level_aggregate_golden(spark):
    rows = [("a", 3, 0), ("a", 2, 0), ("c", 4, 0), ("b", 3, 1), ("c", 6, 1), ("c", 8, 1)]
    df = spark.createDataFrame(rows, "k string, v long, part long")
    got = {r.key: r.total for r in sum_of_bucket_maxima(df, "k", "v", F.col("part")).collect()}
    assert got == {"a": 3, "b": 3, "c": 12}


@pytest.mark.parametrize("sent_words", [1 << 20, 1])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, monkeypatch, sent_words):
    monkeypatch.setattr(sampling, "SENT_WORDS", sent_words)
    seen = [f"10.0.{i // 256}.{i % 256}" for i in range(3000)]
    absent = [f"172.16.{i // 256}.{i % 256}" for i in range(3000)]
    m, k = bloom_parameters(len(seen), 0.005)
    words_df = bloom_filter(spark.createDataFrame([(s,) for s in seen], "ip string"), "ip", m, k)
    cands = spark.createDataFrame([(s,) for s in seen[:1000] + absent], "ip string")
    hits = {r.ip for r in bloom_probe(cands, "ip", words_df, m, k).collect()}
    assert set(seen[:1000]) <= hits
    assert len(hits - set(seen)) <= 0.01 * len(absent)


def test_sample_is_seeded_and_near_its_fraction(spark):
    df = spark.range(20000).withColumnRenamed("id", "line_no").withColumn("path", F.lit("f"))
    a = bernoulli_sample(df, 0.01, 42, ["path", "line_no"])
    b = bernoulli_sample(df.repartition(7), 0.01, 42, ["path", "line_no"])
    ids = sorted(r.line_no for r in a.collect())
    assert ids == sorted(r.line_no for r in b.collect())
    n = 20000
    assert abs(len(ids) - 0.01 * n) <= 5 * (0.0099 * n) ** 0.5


def test_sessions_go_on_over_midnight(spark):
    from lograft.plans.access import sessions

    times = ["2024-05-01 23:20:00", "2024-05-01 23:50:00", "2024-05-02 00:20:00", "2024-05-02 00:50:01", "2024-05-04 00:10:00"]
    visits = spark.createDataFrame([("a", t, 2) for t in times + times[:1]], "ip string, ts string, traffic long").withColumn(
        "ts", F.col("ts").cast("timestamp"))
    found = sessions(visits).select(F.col("session_start").cast("string"), F.col("session_end").cast("string"), "visits", "traffic")
    assert sorted(tuple(r) for r in found.collect()) == [
        (times[0], times[2], 4, 8), (times[3], times[3], 1, 2), (times[4], times[4], 1, 2)]


def test_sessions_of_odd_visits_and_of_an_unknown_address(spark):
    from lograft.plans.access import sessions

    rows = [(None, "2024-05-01 10:00:00", 1), (None, "2024-05-01 10:30:00", None), ("", "2024-05-01 10:10:00", None),
            ("a", None, 5), ("a", "1969-12-31 23:45:00", 1), ("a", "1970-01-01 00:15:01", 2), ("a", "1970-01-01 00:45:01", 4)]
    visits = spark.createDataFrame(rows * 2, "ip string, ts string, traffic long").withColumn("ts", F.col("ts").cast("timestamp"))
    found = sessions(visits).select("ip", F.col("session_start").cast("string"), F.col("session_end").cast("string"), "visits", "traffic")
    assert {tuple(r) for r in found.collect()} == {
        (None, rows[0][1], rows[1][1], 4, 2), ("", rows[2][1], rows[2][1], 2, None),
        ("a", rows[4][1], rows[4][1], 2, 2), ("a", rows[5][1], rows[6][1], 4, 12)}
    assert found.count() == 4


def test_copy_differences_tell_nulls_and_neighbouring_fields_apart(spark):
    from lograft.plans.recordlog import copy_differences
    from lograft.sources.tables import SCHEMAS

    def log(*records):
        rows = [("t", 0, at, ts, key, value) for at, ts, key, value in records]
        return (spark.createDataFrame(rows, SCHEMAS["topic_log"].replace("ts timestamp", "ts string"))
                .withColumn("ts", F.col("ts").cast("timestamp")))

    early, late = "2024-05-01 10:00:00", "2024-05-01 10:00:01"
    a = log((0, early, "x", None), (1, early, None, None), (2, early, "", None), (3, early, "ab", "c"), (4, early, "k", "v"),
            (5, early, "k", "v"), (6, None, "k", "v"), (7, early, "k", "v"), (None, early, "k", "v"))
    b = log((0, early, None, "x"), (1, early, None, None), (2, early, None, None), (3, early, "a", "bc"), (4, late, "k", "v"),
            (5, early, "k", "v"), (6, None, "k", "v"), (8, early, "k", "v"), (None, early, "k", "v"))
    found = [(r.offset, r.kind) for r in copy_differences(a, b).collect()]
    assert len(found) == 8 and set(found) == {
        (0, "changed"), (2, "changed"), (3, "changed"), (4, "changed"), (7, "missing_in_b"), (8, "missing_in_a"),
        (None, "missing_in_b"), (None, "missing_in_a")}
