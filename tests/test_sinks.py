"""Publishing steps: partition replacement, quarantines, routed outputs, JSON and version writes."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lograft.operators.changelog import live
from lograft.plans import access, clicks, envelopes, landing, numbers, profiles, ratings, rawlines, recordlog
from lograft.sinks.tables import publish_access_log, publish_day_stats, read_table_dir, write_json_lines
from lograft.sources.records import topic_records
from lograft.sources.tables import read_table


def test_publish_access_log_replaces_only_written_days(spark, tiny_dir, scratch):
    lines = read_table(spark, tiny_dir, "access_log")
    ranges = read_table(spark, tiny_dir, "ip_ranges")
    clean_dir, bad_dir = f"{scratch}/clean", f"{scratch}/quarantine"
    publish_access_log(lines, ranges, clean_dir, bad_dir)
    stored = read_table_dir(spark, clean_dir).withColumn("day", F.col("day").cast("string"))
    expect = access.clean_access_log(lines, ranges)
    stored_rows = sorted(stored.collect())
    assert len(stored_rows) == expect.count()
    days = sorted(r.day for r in expect.select("day").distinct().collect())
    one_day = lines.where(F.substring("value", 1, 10) == F.lit(f"{days[0][:4]}-{days[0][4:6]}-{days[0][6:]}"))
    publish_access_log(one_day, ranges, clean_dir, f"{scratch}/quarantine-rerun")
    again = read_table_dir(spark, clean_dir).withColumn("day", F.col("day").cast("string"))
    assert sorted(again.collect()) == stored_rows
    rejects = read_table_dir(spark, bad_dir)
    assert set(rejects.columns) == {"path", "line_no", "value", "reason"}


def test_day_stats_rerun_changes_nothing(spark, tiny_dir, scratch):
    stats = access.top_content_by_city(spark, tiny_dir)
    out = f"{scratch}/stats"
    days = [r.day for r in stats.select("day").distinct().collect()]
    publish_day_stats(stats, out, days)
    first = sorted(read_table_dir(spark, out).collect(), key=repr)
    publish_day_stats(stats, out, days)
    assert sorted(read_table_dir(spark, out).collect(), key=repr) == first
    publish_day_stats(stats.where(F.col("day") != days[0]), out, days)  # the first day has lost its rows
    left = read_table_dir(spark, out).select(F.col("day").cast("string")).distinct().collect()
    assert {r.day for r in left} == set(days[1:])


def test_routed_and_branch_outputs(spark, tiny_dir, scratch):
    rawlines.write_routed(rawlines.routed_lines(read_table(spark, tiny_dir, "access_log")), f"{scratch}/routes")
    assert {d for d in os.listdir(f"{scratch}/routes") if d.startswith("route=")} <= {
        "route=video", "route=article", "route=code", "route=other"}
    clicks.write_branches(clicks.click_log_clean(spark, tiny_dir), f"{scratch}/branches")
    stored = read_table_dir(spark, f"{scratch}/branches")
    assert stored.count() == clicks.branch(spark, tiny_dir).count()


def test_ratings_json_round_trip(spark, tiny_dir, scratch):
    latest = ratings.latest_ratings(spark, tiny_dir)
    ratings.write_ratings_json(latest, f"{scratch}/ratings")
    back = ratings.read_ratings_json(spark, f"{scratch}/ratings")
    assert sorted(back.collect()) == sorted(latest.collect())


def test_topic_and_container_and_version_writes(spark, tiny_dir, scratch):
    msgs = clicks.sink_topic(spark, tiny_dir)
    clicks.write_topic(msgs, f"{scratch}/log", "clean_clicks")
    log = read_table_dir(spark, f"{scratch}/log")
    assert log.count() == msgs.count()
    clicks.write_topic(msgs, f"{scratch}/log", "clean_clicks")
    log = read_table_dir(spark, f"{scratch}/log")
    assert log.select("partition", "offset").distinct().count() == 2 * msgs.count()
    landing.write_containers(landing.compact_small_files(spark, tiny_dir), f"{scratch}/containers")
    assert read_table_dir(spark, f"{scratch}/containers").count() == landing.scan_whole_files(spark, tiny_dir).count()
    path = recordlog.write_log_version(recordlog.log_compact(spark, tiny_dir), f"{scratch}/compacted", "1")
    assert read_table_dir(spark, path).count() == recordlog.log_compact(spark, tiny_dir).count()


def test_profile_upsert_store_is_idempotent(spark, tiny_dir, scratch):
    changes = profiles.profile_changes(spark, tiny_dir)
    first = profiles.upsert_profiles(None, changes)
    first.write.parquet(f"{scratch}/v1")
    stored = read_table_dir(spark, f"{scratch}/v1")
    second = profiles.upsert_profiles(stored, changes).select(*stored.columns)
    assert sorted(second.collect()) == sorted(stored.collect())
    current = profiles.table_latest(spark, tiny_dir)
    assert sorted((r.user, r.region) for r in live(second).collect()) == sorted((r.user, r.region) for r in current.collect())


def test_merged_deletion_is_remembered(spark):
    schema = "user string, ts timestamp, partition int, offset bigint, deleted boolean, region string, profile_time timestamp"
    start = dt.datetime(2024, 3, 1)
    added = spark.createDataFrame([("u", start, 0, 1, False, "north", start)], schema)
    removed = spark.createDataFrame([("u", start, 0, 2, True, None, None)], schema)
    stored = None
    for changes in (added, removed, added):
        stored = profiles.upsert_profiles(stored, changes)
    assert stored.count() == 1 and live(stored).count() == 0


def test_quarantines_and_side_outputs(spark, tiny_dir, scratch):
    env = envelopes.rejected_envelopes(topic_records(spark, tiny_dir, "enrollments"))
    write_json_lines(env, f"{scratch}/env_rejects")
    bad = clicks.rejected_clicks(clicks.click_records(spark, tiny_dir))
    assert set(bad.columns) == {"partition", "offset", "value", "reason"}
    rows = numbers.numbers(topic_records(spark, tiny_dir, "smoke_numbers"))
    wc = numbers.window_counts(rows)
    assert wc.agg(F.sum("records")).first()[0] == rows.count()
    per = numbers.keys_per_count(numbers.key_statistics(rows))
    assert per.agg(F.sum("keys")).first()[0] == rows.select("key").distinct().count()


def test_text_records_and_observed_counters(spark, tiny_dir, scratch):
    from lograft.sinks.text import write_records_text

    msgs = clicks.sink_topic(spark, tiny_dir)
    write_records_text(msgs, f"{scratch}/text", "clicks")
    lines = spark.read.text(f"{scratch}/text")
    assert lines.count() == msgs.count()
    assert lines.where(~F.col("value").startswith("[clicks]: ")).count() == 0
    video = read_table(spark, tiny_dir, "landing_files").where(F.col("path").startswith("video/"))
    cleaned, obs = landing.observed_clean(video)
    cleaned.write.mode("overwrite").parquet(f"{scratch}/video")
    counts = obs.get
    expect = landing.etl_counters(spark, tiny_dir).first()
    assert counts["lines_read"] == expect.lines_read and counts["lines_kept"] == expect.lines_kept


def test_sql_text_job_equals_dataframe_job(spark, tiny_dir):
    from lograft.plans import sales, sqlviews

    a = sorted(sqlviews.sales_yearly_sql(spark, tiny_dir).collect())
    b = sorted(sales.sales_yearly(spark, tiny_dir).collect())
    assert [(r.theyear, r.orders) for r in a] == [(r.theyear, r.orders) for r in b]
    assert all(abs(x.total_amount - y.total_amount) < 1e-6 for x, y in zip(a, b))
