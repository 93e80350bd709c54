"""Web archives: round trips, revisits, pushed filters, and what other programs write."""

import base64
import gzip
import hashlib
import os

import pytest

from epicentre.llm import queries, warc

DATE = "2026-01-02T03:04:05Z"


def sha1(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def written(spark, rows, folder, **options):
    warc.register(spark)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    warc.archived(pages, DATE).write.format("warc").options(**options).mode("append").save(folder)
    return spark.read.format("warc").option("verify", "true").load(folder)


# Made-up pages: equal ones, no text, no address, line breaks where headers end, record marks in a payload.
PAGES = [(1, "http://a/", "<p>x</p>"), (2, "http://b/", "<p>x</p>"), (3, None, None), (4, "http://c/\r\nd", ""),
         (5, "é", "WARC/1.1\r\n\r\n" * 5), (6, "http://a/", "<p>x</p>"), (7, "u", "日本" * 90_000), (None, "u", "<p>x</p>")]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_pages_survive_and_equal_ones_revisit_the_newest(spark, scratch, compression):
    found = written(spark, [(*p, "x") for p in PAGES], f"{scratch}/archive", compression=compression)
    rows = {r["record_id"]: r for r in found.where("record_type != 'warcinfo'").collect()}
    newest = {1: 6, 2: 6, 3: 4}
    for page, url, html in PAGES:
        row = rows[page and f"urn:page:{page}"]
        revisit = page in newest
        assert row["record_type"] == ("revisit" if revisit else "response")
        assert row["refers_to"] == (f"urn:page:{newest[page]}" if revisit else None)
        assert row["payload_digest"] == sha1(html) and row["payload_bytes"] == len((html or "").encode())
        assert row["payload"] == (b"" if revisit else (html or "").encode())
        assert row["target_uri"] == (url and " ".join(url.split())) and row["date"] == DATE


def test_filters_reach_the_reader(spark, scratch):
    found = written(spark, [(*p, "x") for p in PAGES], f"{scratch}/archive").where("record_type = 'revisit'")
    assert {r["record_id"] for r in found.select("record_id").collect()} == {f"urn:page:{n}" for n in (1, 2, 3)}
    one = found.where("record_id in ('urn:page:1', 'urn:page:6') and payload_bytes > 1")
    assert [r["record_id"] for r in one.collect()] == ["urn:page:1"]
    plan = one._jdf.queryExecution().optimizedPlan().toString()
    assert "payload_bytes" in plan.split("RelationV2")[0] and "urn:page" not in plan


def test_only_complete_archives_are_read(spark, scratch):
    folder = f"{scratch}/archive"
    written(spark, [(1, "u", "a", "x")], folder)
    # Made up: what an interrupted task leaves behind.
    with open(f"{folder}/part-half.warc", "wb") as half:
        half.write(b"WARC/1.1\r\nWARC-Type: resp")
    assert written(spark, [(2, "u", "b", "x")], folder).where("record_type = 'response'").count() == 2
    assert written(spark, [], f"{scratch}/empty").count() == 0


def test_archives_of_other_programs(spark, scratch):
    warc.register(spark)
    os.makedirs(f"{scratch}/other")
    # A made-up record with headers in another order and case, without HTTP headers.
    data = b"WARC/1.0\r\ncontent-length: 5\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\n\r\nhello\r\n\r\n"
    with gzip.open(f"{scratch}/other/a.warc.gz", "wb") as out:
        out.write(data * 2)
    rows = spark.read.format("warc").load(f"{scratch}/other").collect()
    assert [(r["record_type"], r["record_id"], r["payload"], r["payload_bytes"]) for r in rows] == [
        ("resource", "urn:x", b"hello", 5)] * 2


def test_whole_pages_table(spark, sf01):
    pages = {r["page_id"]: r["html"] or "" for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    newest = {html: page for page, html in sorted(pages.items())}
    found = {r["page_id"]: tuple(r)[1:] for r in queries.web_archive(spark, sf01).collect()}
    assert found == {page: (len(html.encode()), sha1(html), "response" if newest[html] == page else "revisit",
                            None if newest[html] == page else newest[html]) for page, html in pages.items()}
