"""The CSV feed reader against an independent Python parse of the dirty feed lines."""

import csv
import datetime as dt
import gzip
import math
import os
import re
import tempfile
from collections import Counter, defaultdict

import duckdb
import pytest

from tripkit.sources.feeds import read_feed
from tripkit.sources.schemas import RAW_FEED_SCHEMA

INTS = {"passenger_count"}
TIMES = {"pickup_datetime", "dropoff_datetime"}
DOUBLES = {f.name for f in RAW_FEED_SCHEMA.fields if f.dataType.simpleString() == "double"}


def _cell(name, text):
    if text is None or text == "":
        return None
    if name in INTS:
        return int(text) if re.fullmatch(r"[+-]?\d+", text) and -(2**31) <= int(text) < 2**31 else None
    if name in DOUBLES:
        if text == "NaN":
            return "NaN"
        return float(text) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", text) else None
    if name in TIMES:
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    return text


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float) and math.isnan(v):
            v = "NaN"
        if isinstance(v, dt.datetime):
            v = v.replace(tzinfo=None)
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_scan_matches_python_parse(spark, data_root, folder):
    lines = duckdb.sql(
        f"SELECT file_name, line_no, line FROM '{data_root}/{folder}/trip_feed_lines.parquet' ORDER BY 1, 2"
    ).fetchall()
    by_file = defaultdict(list)
    for name, _, line in lines:
        by_file[name].append(line)
    out = tempfile.mkdtemp(prefix="feed-scan-")
    expected = Counter()
    headers = set()
    names = [f.name for f in RAW_FEED_SCHEMA.fields]
    for i, (name, file_lines) in enumerate(sorted(by_file.items())):
        with gzip.open(os.path.join(out, f"f{i:04d}.csv.gz"), "wt", encoding="utf-8") as f:
            f.write("\n".join(file_lines) + "\n")
        headers.add(file_lines[0])
        for line in file_lines[1:]:
            if line == "" or line == file_lines[0]:
                continue
            fields = next(csv.reader([line]))
            fields = (fields + [None] * 18)[:18]
            expected[tuple(_cell(n, v) for n, v in zip(names, fields))] += 1
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = Counter()
    for r in read_feed(spark, out).collect():
        row = _norm(r)
        got[row] += 1
    # A repeated header line may be read as a row; it is not compared.
    header_rows = {tuple(_cell(n, v) for n, v in zip(names, next(csv.reader([h])))) for h in headers}
    for h in header_rows:
        got.pop(h, None)
    assert got == expected
