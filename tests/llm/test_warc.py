"""Archives written and read back, checked against the rows themselves."""

from __future__ import annotations

import hashlib

from syncweave.llm import warc

LONG = "<p>é " + "x" * 200 + "\r\n\r\nWARC/1.1\r\n</p>"
# Made-up pages: copies, short and empty ones, odd URLs, nulls.
PAGES = [
    (5, "http://a.test/1", LONG),
    (2, "http://a.test/2 ü%20\r\nX: y", LONG),
    (9, None, LONG),
    (3, "http://a.test/3", "short"),
    (4, "http://a.test/4", "short"),
    (6, "http://a.test/6", None),
    (7, "http://a.test/7", ""),
    (8, "http://a.test/8", "z" * 3_000_000),
    (None, "http://a.test/9", "n" * 100),
]


def pages(spark):
    return spark.createDataFrame([(*p, "d", 1) for p in PAGES], "page_id long, url string, html string, digest string, size int")


def test_round_trip(spark, scratch_dir):
    index = warc.write_archives(warc.record_types(pages(spark).repartition(3)), scratch_dir)
    records = {r.page_id: r for r in warc.read_records(index, scratch_dir).collect()}
    assert len(records) == len(PAGES)
    for key, url, html in PAGES:
        record, payload = records[key], (html or "").encode()
        refers_to = 2 if key in (5, 9) else None
        assert record.url == (url or "")
        assert (record.record_type, record.refers_to) == ("revisit" if refers_to else "response", refers_to)
        assert record.payload == (None if refers_to else payload)
        assert (record.payload_bytes, record.digest) == (len(payload), hashlib.sha256(payload).hexdigest())


def test_only_chosen_records_are_read(spark, scratch_dir):
    index = warc.write_archives(warc.record_types(pages(spark)), scratch_dir)
    chosen = warc.read_records(index.where("page_id in (3, 8)"), scratch_dir).collect()
    assert sorted(r.page_id for r in chosen) == [3, 8]


def test_near_ranges_are_joined():
    places = [{"file": f, "offset": o, "length": 10} for f, o in [("a", 0), ("a", 10), ("a", 10**6), ("b", 10**6 + 10)]]
    assert [(name, len(run)) for name, run in warc._runs(places)] == [("a", 2), ("a", 1), ("b", 1)]


def test_no_pages(spark, scratch_dir):
    index = warc.write_archives(warc.record_types(pages(spark).where("false")), scratch_dir)
    assert warc.read_records(index, scratch_dir).collect() == []
