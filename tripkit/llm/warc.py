"""WARC archives: write captures, read them back, and index them in capture order.

Archives hold WARC 1.1 records, each compressed as a gzip member of its own, as WARC
readers expect. An empty member follows every record: it means nothing to gzip, and serves
Spark's text source as line separator. So archives can lie in any store that Spark
reaches, long ones are read by many tasks, and lost tasks are written again. Their files
end in ``.txt``; other tools may want them renamed to ``.warc.gz``.
"""

from __future__ import annotations

import gzip
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n\r\n"
# The gzip member of no bytes. Members of UTF-8 text never hold these bytes by themselves.
EMPTY_MEMBER = bytes.fromhex("1f8b0800000000000003" "0300" "00000000" "00000000")
AS_LINES = {"encoding": "ISO-8859-1", "lineSep": EMPTY_MEMBER.decode("latin-1")}
RECORD = (
    "key string, url string, captured_at string, record_type string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)
RUN_ROWS = 100_000  # index rows merged by one task
KEY_URI = "urn:x-capture:"


def mark_revisits(df: DataFrame, key: str, payload: str, min_bytes: int = 1000) -> DataFrame:
    """Add ``digest`` (hex SHA-1), ``bytes`` and ``refers_to`` to ``df``.

    Of rows with equal payloads of at least ``min_bytes``, those with the largest ``key``
    are captures (``refers_to`` NULL) and the others refer to that key.
    """
    sized = df.withColumns(
        {"digest": F.sha1(payload), "bytes": F.octet_length(payload).cast("bigint")}
    )
    latest = (
        sized.where(F.col("bytes") >= min_bytes)
        .groupBy("digest")
        .agg(F.max(key).alias("latest"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "latest")
    )
    refers = F.when(~F.col(key).eqNullSafe(F.col("latest")), F.col("latest"))
    return sized.join(latest, "digest", "left").withColumn("refers_to", refers).drop("latest")


def write_archives(df: DataFrame, path: str, key: str, url: str, payload: str, captured_at: Column) -> None:
    """Write one record per row of ``df`` into compressed WARC files under ``path``.

    A NULL payload is empty; line breaks in a URL are percent-encoded. Repeated rows are
    written each. Copies of a large payload become revisit records without it.
    """
    rows = df.select(
        F.col(key).alias("key"),
        F.regexp_replace(F.regexp_replace(F.coalesce(F.col(url), F.lit("")), "\r", "%0D"), "\n", "%0A").alias("url"),
        F.coalesce(F.col(payload), F.lit("")).alias("payload"),
        F.coalesce(F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("1970-01-01T00:00:00Z")).alias("at"),
    )
    rows = mark_revisits(rows, "key", "payload")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit(BREAK)
    )
    body = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    uri = lambda c: F.concat(F.lit(f"<{KEY_URI}"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": uri(F.col("key")),
        "WARC-Target-URI": F.col("url"),
        "WARC-Date": F.col("at"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": F.when(revisit, uri(F.col("refers_to"))),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(body).cast("string"),
    }
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), v) for k, v in fields.items()])
    record = F.concat(head, F.lit(BREAK), body, F.lit(BREAK)).cast("binary")

    def compressed(records: pa.Array) -> pa.Array:
        return pa.array([gzip.compress(r.as_py(), 6, mtime=0) for r in records], pa.binary())

    member = F.arrow_udf(compressed, "binary")(record)
    rows.select(member.cast("string").alias("value")).write.options(**AS_LINES).text(path)


def _record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of the record in a gzip member."""
    head, _, rest = gzip.decompress(member).partition(BREAK.encode())
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files that ``write_archives`` left under ``path``, as
    ``RECORD`` columns.

    ``payload`` is the HTTP body, NULL in a revisit record; ``payload_bytes`` and
    ``payload_digest`` are those of the full payload in either case.
    """

    def key_of(uri: str | None) -> str | None:
        return (uri or "").strip("<>").removeprefix(KEY_URI) or None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for f, block in (_record(member) for b in batches for member in b.column(0).to_pylist()):
            head, _, payload = block.partition(BREAK.encode())
            sent = dict(x.split(": ", 1) for x in head.decode("latin-1").split("\r\n")[1:])
            row = (
                key_of(f["WARC-Record-ID"]), f.get("WARC-Target-URI"), f["WARC-Date"], f["WARC-Type"],
                key_of(f.get("WARC-Refers-To")), f["WARC-Payload-Digest"].removeprefix("sha1:"),
                int(sent["Content-Length"]), payload if f["WARC-Type"] == "response" else None,
            )
            rows.append(row)
            size += len(block)
            if size > 8 << 20:
                yield batch_of(rows)
                rows, size = [], 0
        if rows:
            yield batch_of(rows)

    text = pa.string()
    kinds = [text, text, text, text, text, text, pa.int64(), pa.binary()]
    names = [f.split()[0] for f in RECORD.split(", ")]
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
    parts = spark.read.options(**AS_LINES).schema("value string").text(path)
    return parts.select(F.col("value").cast("binary")).mapInArrow(parse, RECORD)


def merge_runs(runs: list[list], order: Callable) -> Iterator:
    """Merge sorted ``runs`` with a loser tree: each inner node keeps the loser of its
    match, so the next item costs one comparison per level."""
    k = len(runs)
    heads = [iter(r) for r in runs]
    item = [next(h, None) for h in heads]
    key = [(x is None, order(x) if x is not None else None) for x in item]
    beats = lambda a, b: not key[a][0] and (key[b][0] or key[a][1] <= key[b][1])
    losers = [-1] * k

    def play(run: int) -> int:
        """Take a run from its leaf to the root; the winner, or -1 where a match waits."""
        node = (run + k) // 2
        while node:
            if losers[node] < 0:
                losers[node] = run
                return -1
            if beats(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = max((play(r) for r in range(k)), default=-1)
    while winner >= 0 and not key[winner][0]:
        yield item[winner]
        item[winner] = x = next(heads[winner], None)
        key[winner] = (x is None, order(x) if x is not None else None)
        winner = play(winner)


def url_key(url: Column) -> Column:
    """A URL's sort key: host labels from the top domain down, then port, path and query."""
    plain = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(www\.)?|#.*$", "")
    host = F.regexp_extract(plain, r"^[^/:?]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substring(plain, F.length(host) + 1, F.length(plain)))


def capture_index(records: DataFrame, rows: int) -> DataFrame:
    """Records in the order of their URL key, capture time and key, with ``place``, a
    number that grows in that order across the whole result.

    Each archive's captures form a sorted run. Spark deals the runs out by ranges of the
    full order, which also splits a URL with very many captures, and every task merges
    the parts of its range. ``rows`` is the number of records, or about that.
    """
    keys = ["url_key", "captured_at", "key"]
    runs = records.withColumns({"url_key": url_key(F.col("url")), "run": F.spark_partition_id()})
    ranges = runs.repartitionByRange(max(1, math.ceil(rows / RUN_ROWS)), *keys).sortWithinPartitions("run", *keys)
    at = ranges.columns.index("run")
    by = [ranges.columns.index(k) for k in keys]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := list(batches)):
            return
        table = pa.Table.from_batches(held)
        run = table.column(at).to_pylist()
        order = list(zip(*([x or "" for x in table.column(k).to_pylist()] for k in by)))
        starts = [i for i, r in enumerate(run) if not i or r != run[i - 1]]
        parts = [list(range(a, b)) for a, b in zip(starts, [*starts[1:], len(run)])]
        merged = table.take(pa.array(merge_runs(parts, order.__getitem__), pa.int64()))
        yield from merged.to_batches(max_chunksize=10_000)

    merged = ranges.mapInArrow(merge, ranges.schema).drop("run")
    return merged.withColumn("place", F.monotonically_increasing_id())
