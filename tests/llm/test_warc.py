"""Web archives: exact round trips, copies stored once, and lookups that equal a scan."""

import base64
import hashlib

import pytest

from lograft.llm import warc
from lograft.llm.storage import shared_folder

URLS = [None, "", "http://www.site.example/a?x=1#top", "https://site.example:8080/a", "http://SITE.example/a", "no address",
        "http://[bad", "http://b.site.example/a b\nc"]


def pages(spark, count=60):
    rows = [(i * 2, URLS[i % len(URLS)], None if i % 9 == 4 else "" if i % 9 == 5 else f"<p>é {i % 13}</p>\r\n\r\n" * (i % 4 + 1),
             "x") for i in range(count)]
    return rows, spark.createDataFrame(rows, "page_id bigint, url string, html string, payload string")


def test_url_key():
    assert warc.url_key("HTTP://www.Site.example:80/a/b?q=1#f") == "example,site,www)/a/b?q=1"
    assert warc.url_key("https://site.example") == "example,site)/"


@pytest.mark.parametrize("least_bytes", [0, 20])
def test_round_trip(spark, least_bytes):
    rows, table = pages(spark)
    index = warc.write_archive(table, shared_folder(spark, "test"), least_bytes)
    found = {r.page_id: r for r in warc.read_captures(warc.captures(index)).collect()}
    assert len(found) == len(rows)
    first = {}
    for page_id, url, html, _ in rows:
        payload, row = (html or "").encode(), found[page_id]
        expected = first.setdefault(payload, page_id) if len(payload) >= least_bytes else page_id
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if expected == page_id else ("revisit", expected))
        assert row.payload == (payload if expected == page_id else None)


def test_lookup_equals_scan(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK", 3)
    rows, table = pages(spark)
    index = warc.write_archive(table, shared_folder(spark, "test"))
    wanted = ["http://site.example/a", "https://site.example/a", "http://nowhere.example/", "no address"]
    keys = {warc.url_key(u) for u in wanted}
    found = warc.read_captures(warc.captures(index, spark.createDataFrame([(u,) for u in wanted], "url string"))).collect()
    assert sorted(r.page_id for r in found) == [i for i, url, _, _ in rows if warc.url_key(url) in keys]


def test_blocks_of_one_key(tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK", 4)
    entries = [(key, i, "f", i, 1) for key in ("a", "b", "b!", "d") for i in range(11)]
    with (tmp_path / "index").open("wb") as out:
        assert warc.write_index(out, entries) == ("a", "d", 44)
    with (tmp_path / "index").open("rb") as source:
        index = warc.Index(source)
        for key in ("", "a", "b", "b!", "c", "d", "e"):
            assert [e[0] for e in index.entries(key, key)] == [e[0] for e in entries if e[0] == key]
        assert len(list(index.entries())) == 44


def test_no_pages(spark):
    _, table = pages(spark, 1)
    index = warc.write_archive(table.limit(0), shared_folder(spark, "test"))
    assert warc.read_captures(warc.captures(index)).count() == 0


def test_rows_of_one_page_keep_their_own_payloads(spark, scratch):
    rows = [(1, "A"), (5, "A"), (5, "B"), (2, "B"), (5, "C")]
    table = spark.createDataFrame([(i, "http://a.example/", html) for i, html in rows], "page_id bigint, url string, html string")
    found = warc.read_captures(warc.captures(warc.write_archive(table, scratch))).collect()
    assert sorted((r.page_id, r.refers_to or 0, bytes(r.payload or b"")) for r in found) == [
        (1, 0, b"A"), (2, 0, b"B"), (5, 0, b"C"), (5, 1, b""), (5, 2, b"")]


def test_addresses_with_unusual_line_separators(spark):
    urls = [f"http://site.example/a{c}b" for c in " \u0085\x0b\x1c"]
    table = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id bigint, url string, html string")
    found = warc.read_captures(warc.captures(warc.write_archive(table, shared_folder(spark, "test"))))
    assert sorted(r.page_id for r in found.collect()) == [0, 1, 2, 3]
