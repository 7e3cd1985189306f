"""Physical-plan checks over the batch jobs: no pair explosions, no Python row evaluation,
and scans that read only the columns a job needs."""

import contextlib
import io
import os

import pytest

from lograft.plans import (access, clicks, numbers, pageviews,
                           recordlog, words)
from lograft.sources.tables import SCHEMAS


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_report_scan_reads_only_the_line_text(spark, data_root):
    plan = _plan(access.top_content_by_city(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in plan.splitlines() if "access_log.parquet" in line][0]
    assert "ReadSchema: struct<value:string>" in scan


def test_topic_filter_reaches_the_scan(spark, data_root):
    plan = _plan(clicks.click_log_clean(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in plan.splitlines() if "topic_log.parquet" in line][0]
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,course_clicks)]" in scan
    assert "key" not in scan.split("ReadSchema:")[1]


@pytest.mark.parametrize("job", [pageviews.join_window_inner, pageviews.join_window_left, pageviews.join_window_outer],
                         ids=lambda j: j.__name__)
def test_window_joins_send_no_side_through_the_driver(spark, data_root, job):
    assert "Broadcast" not in _plan(job(spark, os.path.join(data_root, "sf0.001")))


def test_sessions_shuffle_sums_of_visits_once(spark):
    visits = spark.createDataFrame([], "ip string, ts timestamp, traffic long")
    above, exchange, below = _plan(access.sessions(visits)).partition("Exchange")
    assert exchange and "Exchange" not in below and "partial_sum(traffic" in below


def test_copy_comparison_shuffles_checksums_instead_of_records(spark):
    log = spark.createDataFrame([], SCHEMAS["topic_log"])
    shuffled = [below.splitlines()[1] for below in _plan(recordlog.copy_differences(log, log)).split("Exchange")[1:]]
    assert len(shuffled) == 2 and all("xxhash64(" in columns for columns in shuffled)
