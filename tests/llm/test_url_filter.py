"""Dated list entries against captures, on made-up addresses."""

from __future__ import annotations

from datetime import datetime

from cellspark.llm.url_filter import filter_captures


def test_captures_meet_the_entries_of_their_time(spark):
    day = lambda month, n=1: datetime(2023, month, n)
    entries = spark.createDataFrame([
        ("spam", "bad.org", day(2), True), ("spam", "bad.org", day(4), False), ("spam", "bad.org", day(11), True),
        ("spam", "bad.org", day(3), True), ("adult", "site.com/x/", day(1), True), ("adult", None, day(1), True)],
        "list_name string, entry string, changed_at timestamp, listed boolean")
    captures = [
        (1, "http://bad.org/a", day(1), None), (2, "https://www.BAD.org:80/a?q", day(2), "bad.org"), (3, "http://bad.org", day(4), None),
        (4, "http://u@bad.org./", day(12), "bad.org"), (5, "http://notbad.org/", day(2), None), (6, "http://site.com/x/y#z", day(5), "site.com/x"),
        (7, "http://site.com/xy", day(5), None), (8, None, day(5), None), (9, "no address", day(5), None), (10, "http://bad.org/", None, None)]
    table = spark.createDataFrame([c[:3] for c in captures], "page_id long, url string, fetched_at timestamp")
    got = {r.page_id: (r.blocked, r.entry) for r in filter_captures(table, entries).collect()}
    assert got == {i: (entry is not None, entry) for i, _, _, entry in captures}
    assert filter_captures(table.limit(0), entries).count() == 0


def test_deep_paths_and_top_level_domains(spark):
    day = datetime(2023, 1, 1)
    entries = spark.createDataFrame([("a", "site.com/1/2/3/4/5/6", day, True), ("a", "zip", day, True)],
                                    "list_name string, entry string, changed_at timestamp, listed boolean")
    urls = ["http://site.com/1/2/3/4/5/6/7", "http://site.com/1/2/3/4/5", "http://www.some.zip/x", "http://zip.com/"]
    table = spark.createDataFrame([(i, url, day) for i, url in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    got = {r.page_id: r.entry for r in filter_captures(table, entries).collect()}
    assert got == {0: "site.com/1/2/3/4/5/6", 1: None, 2: "zip", 3: None}
