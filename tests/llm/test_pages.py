"""Web archives as an exact round trip, and URL rules."""

from __future__ import annotations

import hashlib

from tierlake.llm.url_filter import UrlFilter, labelled_by_terms
from tierlake.llm.warc import page_records, register
from tierlake.workspace import new_run_dir


def test_archive_round_trip_and_filters(spark):
    big = "é" * 600
    # Made-up pages.
    rows = [(1, "http://a.example/", big), (2, None, big), (3, "http://b.example/\r\nX: y", None), (4, "u", "small"), (5, "v", "small")]
    register(spark)
    path = new_run_dir(spark, "archive-test")
    page_records(spark.createDataFrame(rows, "page_id long, url string, html string")).write.format("warc").mode("append").save(path)
    archive = spark.read.format("warc").load(path)
    out = {r.record_id: r for r in archive.collect()}
    assert len(out) == 5
    for page, _, html in rows:
        r, data = out[f"urn:page:{page}"], (html or "").encode()
        assert (r.payload_digest, r.payload_bytes) == (hashlib.sha1(data).hexdigest(), len(data))
        assert (r.record_type, r.refers_to) == (("revisit", "urn:page:2") if page == 1 else ("response", None))
        assert r.payload == (None if page == 1 else data)
    assert [r.record_id for r in archive.where("record_type = 'revisit'").collect()] == ["urn:page:1"]


def test_appends_keep_earlier_records_and_overwrites_replace_them(spark):
    register(spark)
    path = new_run_dir(spark, "archive-append")

    def write(ids, mode):
        pages = spark.createDataFrame([(n, "u", f"page {n}") for n in ids], "page_id long, url string, html string")
        page_records(pages).write.format("warc").mode(mode).save(path)
        return sorted(int(r.record_id.split(":")[-1]) for r in spark.read.format("warc").load(path).collect())

    assert write(range(10), "append") == [*range(10)]
    assert write(range(10, 20), "append") == [*range(20)]
    assert write([], "append") == [*range(20)]
    assert write([7], "overwrite") == [7]
    assert write([8, 8], "append") == [7, 8, 8]
    assert write([], "overwrite") == []


def test_hosts_with_unwanted_words_are_labels(spark):
    urls = ["http://a.com/", "http://b-bets.net/fr/x", "http://alphabets.net/bets", None, "none", "http://" + "a" * 100_000 + ".com/"]
    pages = spark.createDataFrame([(n, u) for n, u in enumerate(urls)], "page_id long, url string")
    labels = labelled_by_terms(pages, ["bets"])
    assert {r.url: r.blocked for r in labels.collect()} == {u: int(u == urls[1]) for u in urls}
    found = UrlFilter(labels, trees=2).judge(pages, {})
    assert found.count() == len(urls)
    assert found.limit(0).count() == UrlFilter(labels.limit(0)).judge(pages.limit(0), {}).count() == 0


def test_rules_decide_before_the_trees(spark):
    urls = ["https://A.Example.com/en/1?x", "http://example.com/en/", "http://example.com", "no url", None, "http://x.net/fr/#a", "http://notexample.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([("http://x-y.example/", 1), ("http://xy.example/", 0)] * 20, "url string, blocked int")
    rules = {"com/": "allow", "example.com/en/": "block", "net/fr/": "block"}
    out = {r.page_id: r for r in UrlFilter(labelled, trees=2).judge(pages, rules).collect()}
    assert [out[n].rule for n in range(7)] == ["example.com/en/", "example.com/en/", None, None, None, "net/fr/", "com/"]
    assert (out[0].host, out[0].path, out[0].verdict) == ("a.example.com", "/en/1", "block")
    assert {out[n].host for n in (3, 4)} == {""} and all(r.verdict in ("allow", "block") for r in out.values())
