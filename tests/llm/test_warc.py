import gzip
import hashlib
import random
import zlib

from pyspark.sql import functions as F

from tests.llm.rows import as_tables
from tripkit.llm import jobs, warc


def plain(pages):
    latest = {}
    for page_id, html in pages:
        if len(html) >= 1000:
            latest[html] = max(page_id, latest.get(html, page_id), key=lambda x: (x is not None, x or 0))
    out = []
    for page_id, html in pages:
        to = latest.get(html, page_id)
        kind = ("response", None) if to == page_id else ("revisit", to)
        out.append((page_id or -1, len(html), hashlib.sha1(html).hexdigest(), *kind))
    return sorted(out, key=str)


def check(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()
    rows = jobs.archived_pages(spark, folder).collect()
    found = [(r.page_id or -1, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows]
    assert sorted(found, key=str) == plain([(p, (h or "").encode()) for p, h in pages])
    order = [(r.url_key, r.captured_at) for r in sorted(rows, key=lambda r: r.place)]
    assert order == sorted(order)


def test_whole_table(spark, sf001, monkeypatch):
    monkeypatch.setattr(warc, "RUN_ROWS", 40)
    check(spark, sf001)


def test_odd_pages(spark, tmp_path):
    # Made-up pages whose payloads look like parts of an archive.
    record = "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    html = [None, "", "\r\n", "\r\n\r\n", "\r\n\r\n\r\n", record * 40, record * 40, record, "é\n\r\n\r" * 300, "\n" * 5000, "x\r\n\r"]
    rows = [(i, f"http://Www.example.com/a?b={i % 3}#x", h) for i, h in enumerate(html)]
    rows += [(5, "http://example.com/a\r\nWARC-Type: x", html[5]), (None, None, html[5]), (None, "ftp://x:1", "y")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    pages = pages.selectExpr("*", "1 AS digest", "2 AS bytes", "'z' AS refers_to")
    check(spark, as_tables(pages, tmp_path / "a", pages=pages))
    none = as_tables(pages, tmp_path / "b", pages=pages.limit(0))
    assert jobs.archived_pages(spark, none).count() == 0


def test_every_odd_payload_alone_in_a_file(spark, tmp_path):
    # Made-up payloads that end or consist of line breaks, or look like gzip members.
    html = ["a\r\n", "a\r\n\r\n", "\r", "\n", "\r\n" * 700, "\x1f\x08\x00\x03\x00" * 300, "é\r\n\r", "x" * 3_000_000]
    for i, payload in enumerate(html):
        pages = spark.createDataFrame([(i, f"http://example.com/{i}", payload)], "page_id bigint, url string, html string")
        check(spark, as_tables(pages, tmp_path / str(i), pages=pages.coalesce(1)))


def test_archives_are_gzip_with_a_member_per_record(spark, tmp_path):
    pages = spark.range(5).selectExpr("id", "'http://example.com' AS url", "repeat('text ', 99) AS html")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "w"), "id", "url", "html", F.current_timestamp())
    data = b"".join(p.read_bytes() for p in (tmp_path / "w").glob("part-*"))
    records = gzip.decompress(data).split(b"WARC/1.1\r\n")[1:]
    assert len(records) == 5 and all(r.endswith(b"text \r\n\r\n") for r in records)
    first = zlib.decompressobj(31)
    assert first.decompress(data) == b"WARC/1.1\r\n" + records[0] and first.unused_data


def test_loser_tree_merges_runs():
    random.seed(2)
    for k in range(12):
        runs = [sorted(random.choices(range(50), k=random.randint(0, 9))) for _ in range(k)]
        assert list(warc.merge_runs(runs, lambda x: x)) == sorted(x for r in runs for x in r)
