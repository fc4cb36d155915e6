"""Whole results whatever the settings, and errors in place of partial ones."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tripkit.operators.graph import connected_components, pagerank
from tripkit.operators.lines import field_fits
from tripkit.operators.percentiles import nearest_rank_percentiles
from tripkit.operators.trips import zone_metrics
from tripkit.plans import reports
from tripkit.sources.feeds import read_feed, read_trips
from tripkit.sources.storage import shared_root


def test_long_chain_is_one_component(spark):
    nodes = spark.range(1500).withColumnRenamed("id", "node")
    chain = spark.range(1499).selectExpr("id AS a", "id + 1 AS b")
    found = connected_components(nodes, chain)
    assert [tuple(r) for r in found.groupBy("component").count().collect()] == [(0, 1500)]


def test_pagerank_rejects_a_damping_that_never_converges(spark):
    edges = spark.createDataFrame([(1, 2, 1.0)], "src int, dst int, weight double")
    with pytest.raises(ValueError):
        pagerank(edges, damping=1.0)


def test_percentiles_keep_the_null_group(spark):
    rows = [(None, float(v)) for v in range(1, 11)] + [(1, 5.0)]
    df = spark.createDataFrame(rows, "zone int, v double")
    found = nearest_rank_percentiles(df, ["zone"], "v", {"p50": 0.5}).collect()
    assert {r.zone: r.p50 for r in found} == {None: 5.0, 1: 5.0}


def test_caller_transform_replaces_the_default_filter(spark, sf0001):
    want = sorted(map(tuple, zone_metrics(read_trips(spark, sf0001), zone="dropoff_zip").collect()), key=str)
    for how in ({"fn": lambda trips: trips}, {"sql": "SELECT * FROM {trips}"}):
        found = reports.zone_metrics_refined(spark, sf0001, **how).collect()
        assert sorted(map(tuple, found), key=str) == want


def test_quotes_and_backslashes_in_feed_cells(spark, tmp_path):
    cells = ['"say ""hi"" now"', '"tail\\"', "plain"]
    path = tmp_path / "feed.csv"
    path.write_text("vendor,pickup_datetime,dropoff_datetime,passenger_count\n" + "".join(f"{c},,,2\n" for c in cells))
    rows = read_feed(spark, str(path)).collect()
    assert [(r.vendor, r.passenger_count) for r in rows] == [('say "hi" now', 2), ("tail\\", 2), ("plain", 2)]


def test_cluster_without_a_shared_folder_is_an_error():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda *_: None), sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(session)


def test_doubles_are_decimal_numbers_as_in_line_validation(spark, tmp_path):
    texts = ["1.5", "-.5", "2e3", "NaN", "1d", "0x1p3", "Infinity", "1.5f", " 1"]
    path = tmp_path / "feed.csv"
    path.write_text("vendor,fare\n" + "".join(f"{i},{t}\n" for i, t in enumerate(texts)))
    rows = read_feed(spark, str(path), schema="vendor string, fare double").orderBy("vendor").collect()
    assert [str(r.fare) for r in rows] == ["1.5", "-0.5", "2000.0", "nan", *["None"] * 5]
    cells = spark.createDataFrame([(t,) for t in texts], "t string").select(field_fits(F.col("t"), DoubleType()))
    assert [r[0] for r in cells.collect()] == [r.fare is not None for r in rows]
