"""Jobs without reference SQL, checked on the landed tables against brute-force
models computed in plain Python, exact round trips, or their stated error bounds."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lograft.plans import envelopes, pageviews, profiles, rawlines, sales
from lograft.sources.records import topic_records


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _ordered_changes(df, value_cols):
    rows = df.select("user", "ts", "partition", "offset", *value_cols).collect()
    return sorted(rows, key=lambda r: (r.ts, r.partition, r.offset))


def test_group_reduce_matches_replay(spark, data_dir):
    changes = profiles.click_changes(spark, data_dir)
    current, totals = {}, defaultdict(int)
    for r in _ordered_changes(changes, ["deleted", "clicks"]):
        old = current.pop(r.user, None)
        if old is not None:
            totals[old[0]] -= old[1] or 0
        if not r.deleted:
            cohort = r.user[:4]
            current[r.user] = (cohort, r.clicks)
            totals[cohort] += r.clicks or 0
    got = {r.cohort: r.total_clicks for r in profiles.table_group_reduce(spark, data_dir).collect()}
    assert got == dict(totals)


def test_group_aggregate_matches_replay(spark, data_dir):
    changes = profiles.profile_changes(spark, data_dir)
    current, users, total, timed = {}, defaultdict(int), defaultdict(int), defaultdict(int)
    for r in _ordered_changes(changes, ["deleted", "region", "profile_time"]):
        old = current.pop(r.user, None)
        if old is not None:
            users[old[0]] -= 1
            total[old[0]] -= old[1] or 0
            timed[old[0]] -= old[1] is not None
        if not r.deleted and r.region is not None:
            ms = None if r.profile_time is None else int(r.profile_time.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
            current[r.user] = (r.region, ms)
            users[r.region] += 1
            total[r.region] += ms or 0
            timed[r.region] += ms is not None
    rows = profiles.table_group_aggregate(spark, data_dir).select(
        "region", "users", F.unix_millis("mean_profile_time").alias("mean")).collect()
    assert {r.region: r.users for r in rows} == dict(users)
    assert {r.region: r.mean for r in rows} == {g: total[g] // timed[g] if timed[g] else None for g in users}


def test_group_aggregate_without_times_and_with_many_users(spark):
    row = "named_struct('user', concat('u', id), 'ts', now(), 'partition', 0, 'offset', id, 'deleted', false, 'region', 'r'"
    few = spark.range(2).selectExpr(f"inline(array({row}, 'profile_time', if(id = 0, timestamp'2024-03-01', null))))")
    stats = profiles.region_profile_stats(few).first()
    assert stats.users == 2 and stats.mean_profile_time == dt.datetime(2024, 3, 1)
    far = spark.range(2000).selectExpr(f"inline(array({row}, 'profile_time', timestamp_millis(9000000000000000))))")
    assert profiles.region_profile_stats(far).selectExpr("unix_millis(mean_profile_time) AS ms").first().ms == 9 * 10**15


def test_eager_outer_join_matches_replay(spark, data_dir):
    v, c = pageviews._join_sides(spark, data_dir)
    views = v.select("user", "pv_partition", "pv_offset", "event_ms", "pv_arrival").collect()
    clicks = c.select("user", "click_partition", "click_offset", "click_ms", "click_arrival").collect()
    events = [("v", r) for r in views] + [("c", r) for r in clicks]
    events.sort(key=lambda e: tuple(e[1].pv_arrival if e[0] == "v" else e[1].click_arrival))
    seen_v, seen_c, out = defaultdict(list), defaultdict(list), []
    for kind, r in events:
        if kind == "v":
            hits = [c2 for c2 in seen_c[r.user] if abs(c2.click_ms - r.event_ms) <= 10_000]
            out += [(r.pv_partition, r.pv_offset, h.click_partition, h.click_offset) for h in hits] or [
                (r.pv_partition, r.pv_offset, None, None)]
            seen_v[r.user].append(r)
        else:
            hits = [v2 for v2 in seen_v[r.user] if abs(v2.event_ms - r.click_ms) <= 10_000]
            out += [(h.pv_partition, h.pv_offset, r.click_partition, r.click_offset) for h in hits] or [
                (None, None, r.click_partition, r.click_offset)]
            seen_c[r.user].append(r)
    got = pageviews.join_window_outer(spark, data_dir).select(
        "pv_partition", "pv_offset", "click_partition", "click_offset").collect()
    key = lambda t: tuple((x is None, x) for x in t)
    assert sorted((tuple(r) for r in got), key=key) == sorted(out, key=key)


def test_pageviews_by_region_change_points_match_direct_counts(spark, data_dir):
    enriched = pageviews._with_region(pageviews._views(spark, data_dir), spark, data_dir)
    views = defaultdict(list)
    for r in enriched.select("region", "event_ms").collect():
        views[r.region or "UNKNOWN"].append(r.event_ms)
    size = 7 * 24 * 3600 * 1000
    rows = pageviews.pageviews_by_region(spark, data_dir).collect()
    assert rows
    for r in rows:
        s = int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        assert r.views == sum(1 for t in views[r.region] if s <= t < s + size)


def test_zip_pairs_rows_by_position(spark, data_dir):
    got = rawlines.set_zip(spark, data_dir).collect()
    lines = sorted((r.path, r.line_no) for r in spark.read.parquet(f"{data_dir}/access_log.parquet").collect())
    recs = sorted((r.topic, r.partition, r.offset)
                  for r in spark.read.parquet(f"{data_dir}/topic_log.parquet").select("topic", "partition", "offset").collect())
    expect = sorted((i, a, b) for i, (a, b) in enumerate(zip(lines, recs)))
    assert sorted((r.position, (r.path, r.line_no), (r.topic, r.partition, r.offset)) for r in got) == expect


def test_two_level_aggregate_matches_model(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/stock_details.parquet").where(F.col("number").isNotNull()).withColumn(
        "b", F.pmod(F.xxhash64("ordernumber"), F.lit(8))).collect()
    best = {}
    for r in rows:
        best[(r.itemid, r.b)] = max(best.get((r.itemid, r.b), 0), r.number)
    totals = defaultdict(int)
    for (item, _), m in best.items():
        totals[item] += m
    got = {r.itemid: r.sum_of_max_number for r in sales.agg_two_level(spark, data_dir).collect()}
    assert got == dict(totals)


def test_envelope_export_round_trips(spark, data_dir):
    evolved = envelopes.schema_evolve(spark, data_dir)
    exported = envelopes.envelope_export(spark, data_dir)
    decoded = envelopes.decode(envelopes.parse_envelopes(exported.withColumn("ts", F.current_timestamp())))
    assert sorted(decoded.collect()) == sorted(evolved.collect())


def test_sample_meets_its_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(f"{data_dir}/access_log.parquet")
    n = lines.count()
    got = rawlines.sample(spark, data_dir)
    k = got.count()
    assert abs(k - 0.01 * n) <= 5 * (0.0099 * n) ** 0.5
    assert got.select("path", "line_no").distinct().count() == k
    share = lambda df: df.where(F.col("value").contains("/video/4500")).count() / max(df.count(), 1)
    assert abs(share(got) - share(lines)) <= 0.02
    assert sorted(rawlines.sample(spark, data_dir).collect()) == sorted(got.collect())


def test_membership_has_no_false_negatives(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    truth = {r.ip for r in rawlines.set_intersect(spark, data_dir).collect()}
    cands = {r.ip for r in rawlines.click_ips(spark, data_dir).distinct().collect()}
    got = {r.ip for r in rawlines.set_membership(spark, data_dir).collect()}
    assert truth <= got
    assert len(got - truth) <= 0.01 * max(len(cands - truth), 1)


def test_event_time_rejects_carry_reasons(spark, data_dir):
    rows = pageviews.event_times(topic_records(spark, data_dir, "page_views"))
    reasons = {r.reason for r in rows.select("reason").distinct().collect()}
    assert reasons <= {None, "null_value", "not_json", "missing_timestamp", "timestamp_not_integer",
                       "negative_timestamp"}
