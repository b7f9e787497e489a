import hashlib

import pytest

from fleetlens.llm import warc
from fleetlens.sources.tables import workspace

# Made-up pages; two hold WARC records themselves, of which one is complete.
INNER = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:777>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
LONG = "<p>é</p>" * 200


@pytest.fixture
def pages():
    html = ["", None, "short", "short", LONG, LONG, LONG, f"<pre>{INNER}</pre>", INNER, "WARC/1.1\r\n", "WARC/1.1\r\n" * 300,
            "WARC/1.1\r\n" * 300, "\r\n\r\n", f"{LONG}{INNER * 40}", "x" * 999, "x" * 999, "y" * 1000, "y" * 1000]
    rows = [(i, f"http://a.example/{i}", h, "x") for i, h in enumerate(html)]
    rows += [(i, None, f"<p>{i}</p>" * (i % 90), "x") for i in range(100, 400)]
    return rows + [(6, "http://a.example/6", LONG, "x"), (50, "a b\r\nc", "url", "x")]


@pytest.mark.parametrize("split_bytes", ["128m", "3000"])
def test_round_trip(spark, pages, split_bytes):
    data = {i: (h or "").encode() for i, _, h, _ in pages}
    last = {}
    for i, body in data.items():
        if len(body) >= 1000:
            last[body] = max(i, last.get(body, i))
    expected = []
    for i, *_ in pages:
        body = data[i]
        first = last.get(body, i)
        expected.append((i, "response" if first == i else "revisit", None if first == i else first,
                         len(body), hashlib.sha1(body).hexdigest()))
    folder = workspace(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, refers_to string")
                        .coalesce(3), folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        out = warc.read_archives(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, out), key=str) == sorted(expected, key=str)


def test_no_pages_and_no_id(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    folder = workspace(spark, "archives")
    warc.write_archives(empty, folder)
    assert warc.read_archives(spark, folder).count() == 0
    folder = workspace(spark, "archives")
    warc.write_archives(spark.createDataFrame([(None, None, LONG), (None, "u", LONG)], empty.schema), folder)
    assert [(r.page_id, r.record_type) for r in warc.read_archives(spark, folder).collect()] == [(None, "response")] * 2


def test_ids_are_exact_over_the_whole_range(spark):
    largest, smallest = 2**63 - 1, -2**63
    held = f"{INNER}{LONG}"
    rows = [(largest, "u", LONG), (smallest, "u", LONG), (2**53 + 1, "u", "short"), (None, "u", "short"),
            (largest - 1, "u", held), (smallest + 1, "u", held), (10**18, "u", INNER), (None, "u", INNER)]
    folder = workspace(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), folder)
    out = [(r.page_id, r.refers_to) for r in warc.read_archives(spark, folder).collect()]
    assert sorted(out, key=str) == sorted([
        (largest, None), (smallest, largest), (2**53 + 1, None), (None, None),
        (largest - 1, None), (smallest + 1, largest - 1), (10**18, None), (None, None)], key=str)


def test_numbers_beyond_a_long_are_none():
    assert [warc._number(b"%d" % n) for n in (2**63 - 1, 2**63, -2**63, -2**63 - 1)] == [2**63 - 1, None, -2**63, None]
    assert warc.parse_record(b"Content-Length: %d\r\n\r\n" % (2**63 - 1)) == (None,) * 6 + (False,)
