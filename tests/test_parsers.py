"""Line parsers on made-up odd lines."""

from lograft.plans.access import parse_access_lines
from lograft.plans.clicks import parse_click_records

SITE = "http://www.coursesite.example/"


def _access(spark, values):
    # Made-up access-log lines for the test.
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "path string, line_no long, value string")
    return {r.line_no: r for r in parse_access_lines(df).collect()}


def test_access_line_rules(spark):
    rows = _access(spark, [
        f"2024-03-05 07:04:09\t{SITE}video/12\t100\t1.2.3.4",
        f"2024-3-5 7:4:9\t{SITE}Video/12\t5\t1.2.3.4",
        f"2024-02-30 07:04:09\t{SITE}video/12\t5\t1.2.3.4",
        f"2024-03-05 07:04:60\t{SITE}video/12\t5\t1.2.3.4",
        f"2024-03-05 07:04:09\t{SITE}video/12\t-\t1.2.3.4",
        f"2024-03-05 07:04:09\t{SITE}video/12?from=search\t5\t1.2.3.4",
        f"2024-03-05 07:04:09\t{SITE}video/12/chapter/3\t5\t1.2.3.4",
        f"2024-03-05 07:04:09\t{SITE}\t5\t1.2.3.4",
        "2024-03-05 07:04:09\thttp://m.coursesite.example/video/7\t5\t1.2.3.4",
        f"2024-03-05 07:04:09\t{SITE}video/12\t5\t",
        f"2024-03-05 07:04:09\t{SITE}video/12\t5\t1.2.3.4\textra",
        "",
        f"2024-03-05 07:04:09\t{SITE}video",
    ])
    assert (rows[0].reason, rows[0].cms_type, rows[0].cms_id, rows[0].traffic, rows[0].time, rows[0].day) == (
        None, "video", 12, 100, "2024-03-05 07:04:09", "20240305")
    assert (rows[1].reason, rows[1].cms_type, rows[1].time) == (None, "Video", "2024-03-05 07:04:09")
    assert rows[2].reason == "bad_time" and rows[3].reason == "bad_time"
    assert rows[4].reason == "bad_traffic"
    assert rows[5].reason == "bad_content_id"
    assert (rows[6].reason, rows[6].cms_id) == (None, 12)
    assert (rows[7].reason, rows[7].cms_type, rows[7].cms_id) == (None, "", 0)
    assert (rows[8].reason, rows[8].cms_type, rows[8].cms_id) == (None, "", 0)
    assert rows[9].reason == "too_few_fields"
    assert (rows[10].reason, rows[10].ip) == (None, "1.2.3.4")
    assert rows[11].reason == "too_few_fields" and rows[12].reason == "too_few_fields"


def _clicks(spark, values):
    # Made-up click-topic values for the test.
    df = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)],
                               "partition int, offset long, ts timestamp, value string")
    return {r.offset: r for r in parse_click_records(df).collect()}


def test_click_line_rules(spark):
    line = "9.9.9.9\t2024-03-05 07:04:09\t\"GET {} HTTP/1.1\"\t{}\t{}"
    rows = _clicks(spark, [
        line.format("/class/145.html", 200, "-"),
        line.format("/class/0.html", 200, "-"),
        line.format("/class/intro.html", 200, "-"),
        line.format("/course/list", 200, "-"),
        line.format("/class/7.html", "x", "-"),
        "9.9.9.9\t2024-3-5 07:04:09\t\"GET /class/7.html HTTP/1.1\"\t200\t-",
        "9.9.9.9\t2024-03-05 07:04:09\t\"GET /class/7.html HTTP/1.1\"\t200",
        line.format("/class/7.html", 404, "https://h.example/s?q=a b") + "\textra",
        line.format("/class/7.html", 404, "https://h.example/s?q=a b"),
        None,
    ])
    assert (rows[0].reason, rows[0].course_id, rows[0].time, rows[0].status_code) == (
        None, 145, "20240305070409", 200)
    assert rows[1].reason == "not_a_course" and rows[3].reason == "not_a_course"
    assert rows[2].reason == "bad_course_id"
    assert rows[4].reason == "bad_status"
    assert rows[5].reason == "bad_time"
    assert rows[6].reason == "field_count" and rows[7].reason == "field_count" and rows[9].reason == "field_count"
    assert (rows[8].reason, rows[8].refer) == (None, "https://h.example/s?q=a b")
