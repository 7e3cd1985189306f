"""Streaming jobs on small record logs the tests write: stream equals batch,
restarts resume from the checkpoint, and replayed batches add nothing."""

import contextlib
import datetime as dt
import io
import json

from pyspark.sql import functions as F

from lograft.plans.clicks import clean_clicks, daily_course_clicks
from lograft.plans.profiles import users_per_region
from lograft.session import ship_package
from lograft.sources.tables import SCHEMAS
from lograft.streaming import joins, state
from lograft.streaming import records as rs
from lograft.streaming.sinks import batch_writer

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _click(i, course, status=200, minutes=0):
    # A made-up course click line.
    t = (T0 + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S")
    return f"10.0.0.{i % 250}\t{t}\t\"GET /class/{course}.html HTTP/1.1\"\t{status}\t-"


def _land(spark, folder, name, rows):
    """Append one new file of records to the landing folder."""
    df = spark.createDataFrame(rows, SCHEMAS["topic_log"])
    df.coalesce(1).write.mode("append").parquet(folder)
    return df


def test_click_counters_resume_and_ignore_replays(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/counters", f"{scratch}/ck"
    first = [("course_clicks", 0, i, T0 + dt.timedelta(minutes=i), None, _click(i, 1 + i % 3, minutes=i))
             for i in range(20)]
    second = [("course_clicks", 0, i, T0 + dt.timedelta(minutes=i), None, _click(i, 1 + i % 3, minutes=i))
              for i in range(20, 40)] + [first[-1]]
    a = _land(spark, landing, "f1", first)
    rs.start_click_counters(rs.record_file_stream(spark, landing), out, ck).awaitTermination()
    b = _land(spark, landing, "f2", second)
    rs.start_click_counters(rs.record_file_stream(spark, landing), out, ck).awaitTermination()
    expect = sorted(daily_course_clicks(clean_clicks(a.unionByName(b).dropDuplicates(["topic", "partition", "offset"])))
                    .collect())
    assert sorted(rs.read_daily_counters(spark, out).collect()) == expect
    replay = batch_writer(f"{out}/rows", daily_course_clicks)
    replay(clean_clicks(b.limit(5)), 0)
    replay(clean_clicks(a), 0)
    assert sorted(rs.read_daily_counters(spark, out).collect()) == expect


def test_subscription_copies_each_record_once(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    rows = [(t, p, o, T0 + dt.timedelta(seconds=o), "k", f"v{o}") for t in ("user_a", "user_b", "other")
            for p in (0, 1) for o in range(5)]
    _land(spark, landing, "f1", rows[:15])
    rs.start_subscription(rs.record_file_stream(spark, landing), "user_.*", out, ck).awaitTermination()
    _land(spark, landing, "f2", rows[10:])
    rs.start_subscription(rs.record_file_stream(spark, landing), "user_.*", out, ck).awaitTermination()
    got = sorted((r.topic, r.partition, r.offset) for r in rs.read_rows(spark, out).collect())
    assert got == sorted((t, p, o) for t, p, o, *_ in rows if t.startswith("user_"))


def test_keyed_state_streams_equal_batch(spark, scratch):
    ship_package(spark)
    landing, ck1, out1, ck2, out2 = (f"{scratch}/landing", f"{scratch}/ck1", f"{scratch}/o1", f"{scratch}/ck2",
                                     f"{scratch}/o2")
    regions = ["north", "south", None, "east"]
    profiles = [("user_profiles", 0, i, T0 + dt.timedelta(minutes=i), f"u{i % 4}",
                 None if regions[i % 4] is None and i > 5 else json.dumps({"region": regions[(i * 7) % 4] or "west",
                                                                           "timestamp": 0}))
                for i in range(24)]
    clicks = [("user_clicks", 1, i, T0 + dt.timedelta(minutes=i), f"u{i % 3}", str(i * 3 % 11)) for i in range(18)]
    _land(spark, landing, "f1", profiles[:12] + clicks[:9])
    _land(spark, landing, "f2", profiles[12:] + clicks[9:])
    stream = rs.record_file_stream(spark, landing)
    state.start_region_counts(stream, out1, ck1).awaitTermination()
    stream = rs.record_file_stream(spark, landing)
    state.start_append(state.click_delta_stream(stream), out2, ck2).awaitTermination()
    ch = spark.createDataFrame(profiles, SCHEMAS["topic_log"]).select(
        F.col("key").alias("user"), "ts", "partition", "offset", F.col("value").isNull().alias("deleted"),
        F.get_json_object("value", "$.region").alias("region"), F.lit(None).cast("timestamp").alias("profile_time"))
    expect = sorted((r.region, r.users) for r in users_per_region(ch).collect())
    assert sorted((r.region, r.users) for r in state.read_region_counts(spark, out1).collect()) == expect
    deltas = {r.offset: (r.previous_clicks, r.delta) for r in rs.read_file_sink(spark, out2).collect()}
    last, want = {}, {}
    for _, _, o, _, u, v in clicks:
        prev = last.get(u)
        want[o] = (prev, None if prev is None else int(v) - prev)
        last[u] = int(v)
    assert deltas == want


def test_records_that_arrive_days_late_count_once(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/counters", f"{scratch}/ck"
    rows = [("course_clicks", 0, i, T0 + dt.timedelta(days=i % 5), None, _click(i, 1 + i % 3, minutes=1440 * (i % 5)))
            for i in range(40)]
    for start in (30, 15, 0):  # newest first, with some records sent again
        _land(spark, landing, "f", rows[start:start + 20])
        rs.start_click_counters(rs.record_file_stream(spark, landing), out, ck).awaitTermination()
    assert sum(r.clicks for r in rs.read_daily_counters(spark, out).collect()) == 40


def test_older_profiles_do_not_move_users(spark, scratch):
    ship_package(spark)
    landing, out, ck = f"{scratch}/landing", f"{scratch}/regions", f"{scratch}/ck"

    def profile(offset, minute, region):
        value = None if region is None else json.dumps({"region": region})
        return "user_profiles", 0, offset, T0 + dt.timedelta(minutes=minute), f"u{offset % 2}", value

    for rows in ([profile(4, 40, "north"), profile(5, 50, "south")], [profile(2, 20, "east"), profile(4, 40, "north")],
                 [profile(6, 60, "south"), profile(7, 70, None)]):
        _land(spark, landing, "f", rows)
        state.start_region_counts(rs.record_file_stream(spark, landing), out, ck).awaitTermination()
    assert {r.region: r.users for r in state.read_region_counts(spark, out).collect()} == {"north": 0, "south": 1, "east": 0}


def _view(offset, page, minute):
    value = json.dumps({"user": "u", "page": page, "timestamp": int(T0.timestamp() * 1000) + minute * 60_000 + 500})
    return "page_views", 0, offset, T0 + dt.timedelta(minutes=minute), "u", value


def test_running_views_are_emitted_as_stream_time_advances(spark, scratch):
    ship_package(spark)
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    for rows in ([_view(0, "a", 0), _view(1, "a", 0), _view(2, "a", 1), _view(3, "a", 3)], [_view(4, "b", 300)]):
        _land(spark, landing, "f", rows)
        state.start_append(state.periodic_view_counts(rs.record_file_stream(spark, landing)), out, ck).awaitTermination()
    got = [(r.page, r.m, r.views) for r in rs.read_file_sink(spark, out).selectExpr(
        "page", f"(unix_seconds(emit_at) - {int(T0.timestamp())}) div 60 AS m", "views").collect()]
    assert sorted(got) == [("a", 1, 2), ("a", 2, 3), ("a", 4, 4)]


def test_window_join_compares_a_view_with_clicks_of_its_time(spark, scratch):
    at = [0, 9, 10, 11, 20, 30, 31, 40]  # seconds, on and beside the borders of slices
    views = [("page_views", 0, i, T0 + dt.timedelta(seconds=s), "u", json.dumps(
        {"page": "/p", "timestamp": int(T0.timestamp() + s) * 1000})) for i, s in enumerate(at)]
    clicks = [("user_clicks", 0, i, T0 + dt.timedelta(seconds=s), "u", "1") for i, s in enumerate(at)]
    _land(spark, f"{scratch}/landing", "f1", views + clicks)
    joined = joins.window_join_stream(rs.record_file_stream(spark, f"{scratch}/landing"))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        joined.explain()
    keys = plan.getvalue().split("StreamingSymmetricHashJoin [")[1].split("]")[0]
    assert len(keys.split(", ")) == 2, keys  # the user and a slice of time
    state.start_append(joined, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    found = sorted((r.pv_offset, r.click_offset) for r in rs.read_file_sink(spark, f"{scratch}/out").collect())
    assert found == [(i, j) for i, a in enumerate(at) for j, b in enumerate(at) if abs(a - b) <= 10]


def test_landed_access_lines_are_parsed_once_for_both_outputs(spark, scratch, monkeypatch):
    from lograft.plans.access import clean_access_log, rejected_access_lines
    from lograft.streaming import files

    # Made-up lines, some of them broken on purpose.
    good = "2024-05-01 10:00:00\thttp://www.coursesite.example/video/7\t5\t1.2.3.4"
    values = [good, good, "2024-05-01 10:00:00\tx", good.replace("\t5\t", "\tmany\t"), None, "", good.replace("1.2.3.4", "?")]
    lines = spark.createDataFrame([("a.log", i, v) for i, v in enumerate(values)], SCHEMAS["access_log"])
    ranges = spark.createDataFrame([(1, "1.2.0.0", "1.2.255.255", "Here")], SCHEMAS["ip_ranges"])
    lines.write.parquet(f"{scratch}/landing")
    kept, write = [], files.write_batch

    def watched(rows, *where):
        kept.append("InMemoryRelation" in rows._jdf.queryExecution().withCachedData().toString())
        write(rows, *where)

    monkeypatch.setattr(files, "write_batch", watched)
    files.start_access_clean(spark, f"{scratch}/landing", ranges, f"{scratch}/clean", f"{scratch}/rejects", f"{scratch}/ck").awaitTermination()
    assert kept == [True, True]
    for found, expected in ((files.read_clean(spark, f"{scratch}/clean"), clean_access_log(lines, ranges)),
                            (spark.read.parquet(f"{scratch}/rejects").drop("batch_id"), rejected_access_lines(lines))):
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect())) and expected.count() in (3, 4)
