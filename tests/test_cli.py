"""The command line runs jobs by name."""

import os
import tempfile

from tripkit.__main__ import main
from tripkit.plans.catalog import jobs


def test_catalogue_lists_report_and_feed_jobs():
    names = set(jobs())
    assert {"zone_metrics_dropoff", "clean_trips", "payment_type_mix", "zone_flow_pagerank", "fare_prediction"} <= names
    assert "use_utc" not in names and "attach_boundaries" not in names


def test_run_writes_parquet(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "zones")
    assert main(["run", "zone_metrics_dropoff", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_etl_command(spark, capsys):
    import gzip

    folder = tempfile.mkdtemp(prefix="cli-etl-")
    header = "vendor,pickup,dropoff,passengers,distance,a,b,c,d,e,f,g,fare,h,i,j,tolls,total"
    # Made-up feed lines: one clean trip per vendor and one with a zero distance.
    lines = [
        "1,2024-03-05 08:15:00,2024-03-05 08:30:00,1,2.0,-73.98,40.75,1,N,-73.97,40.76,CSH,9.2,0.5,0.5,0,0,10",
        "2,2024-03-05 09:15:00,2024-03-05 09:30:00,2,3.0,-73.98,40.75,1,N,-73.97,40.76,CRD,12,0.5,0.5,1,5.76,20",
        "2,2024-03-05 10:15:00,2024-03-05 10:30:00,1,0,-73.98,40.75,1,N,-73.97,40.76,CRD,12,0.5,0.5,1,0,14",
    ]
    paths = []
    for name in ("yellow", "green"):
        path = os.path.join(folder, f"{name}.csv.gz")
        with gzip.open(path, "wt") as f:
            f.write("\n".join([header] + lines) + "\n")
        paths.append(path)
    assert main(["etl", *paths, "--database", "cli_test"]) == 0
    assert "clean rows: 4" in capsys.readouterr().out
    assert spark.table("cli_test.green_trips").count() == 2
