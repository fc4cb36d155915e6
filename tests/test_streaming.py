"""Streaming jobs over small trip files delivered to a landing folder in rounds, with a
stop and restart after each round."""

import datetime as dt
import glob
import gzip
import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tripkit.operators import trips as ops
from tripkit.sources.schemas import TRIP_COLUMNS
from tripkit.streaming import jobs

UTC = dt.timezone.utc
SCHEMA = (
    "trip_id long, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, trip_distance double, "
    "fare_amount double, pickup_zip int, dropoff_zip int, received_at timestamp"
)


def _made_up_trips(spark):
    """Made-up trips: repeats, a correction, late rows, NULL zones and distances."""
    t0 = dt.datetime(2024, 3, 4, 8, tzinfo=UTC)
    rows = []
    for i in range(60):
        pu = t0 + dt.timedelta(minutes=17 * i)
        do = pu + dt.timedelta(minutes=5 + i % 40, seconds=i % 7)
        rec = do + dt.timedelta(minutes=3)
        rows.append((i, pu, do, None if i % 11 == 0 else 1.0 + i % 5, 10.0, 10000 + i % 4, None if i % 13 == 0 else 10000 + i % 3, rec))
    rows.append(rows[5])  # exact re-delivery
    c = rows[7]
    rows.append((c[0], c[1], c[2], c[3], 99.0, c[5], c[6], c[7] + dt.timedelta(hours=1)))  # correction
    c = rows[9]
    rows.append((1000, c[1], c[2], 2.0, 10.0, 10001, 10002, c[1] + dt.timedelta(hours=30)))  # > 24 h late
    rows.append((1001, t0 - dt.timedelta(hours=5), t0, 2.0, 10.0, 10001, 10002, t0 + dt.timedelta(hours=40)))  # very late
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def trip_files(spark):
    trips = _made_up_trips(spark)
    folder = tempfile.mkdtemp(prefix="trip-files-")
    trips.repartitionByRange(5, "received_at").sortWithinPartitions("received_at").write.parquet(folder + "/staged")
    files = sorted(glob.glob(folder + "/staged/part-*.parquet"))
    return trips, files


def _run_in_rounds(files, run_once):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    stamp = time.time() - 10_000
    for chunk in (files[:2], files[2:4], files[4:]):
        for f in chunk:
            target = os.path.join(landing, os.path.basename(f))
            shutil.copyfile(f, target)
            stamp += 10
            os.utime(target, (stamp, stamp))
        run_once(landing, root)
    return root


def test_stream_zone_metrics_equals_batch(spark, trip_files):
    trips, files = trip_files
    root = _run_in_rounds(files, lambda l, r: jobs.run_zone_metrics(spark, l, trips.schema, r + "/out", r + "/cp"))
    got = sorted(jobs.read_zone_metrics(spark, root + "/out").collect(), key=repr)
    expected = sorted(ops.zone_metrics(trips).collect(), key=repr)
    assert [(g.zip_code, g.trip_count) for g in got] == [(e.zip_code, e.trip_count) for e in expected]
    for g, e in zip(got, expected):
        assert abs(g.avg_trip_duration - e.avg_trip_duration) < 1e-9
        assert (g.avg_trip_distance is None) == (e.avg_trip_distance is None)


def test_each_part_of_the_zone_state_has_a_task_of_its_own(spark, trip_files, monkeypatch):
    trips, files = trip_files
    runs = []

    def run(writer, checkpoint):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        runs.append(str(query.runId))

    monkeypatch.setattr(jobs, "_run", run)
    root = _run_in_rounds(files, lambda l, r: jobs.run_zone_metrics(spark, l, trips.schema, r + "/out", r + "/cp"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tracker = spark.sparkContext.statusTracker()
    for run_id in runs:
        stages = {s for job in tracker.getJobIdsForGroup(run_id) for s in tracker.getJobInfo(job).stageIds}
        assert parts in {info.numTasks for info in map(tracker.getStageInfo, stages) if info}
    assert len(glob.glob(f"{root}/out/*/part-*.parquet")) == len(runs)


def test_stream_trip_dedup_first_arrival(spark, trip_files):
    trips, files = trip_files
    root = _run_in_rounds(files, lambda l, r: jobs.run_trip_dedup(spark, l, trips.schema, r + "/out", r + "/cp"))
    out = jobs.read_first_arrivals(spark, root + "/out", TRIP_COLUMNS)
    assert out.count() == trips.select("trip_id").distinct().count()
    fares = {r.trip_id: r.fare_amount for r in out.collect()}
    assert fares[7] == 10.0


def test_stream_late_split_is_a_partition(spark, trip_files):
    trips, files = trip_files
    root = _run_in_rounds(
        files, lambda l, r: jobs.run_late_split(spark, l, trips.schema, r + "/on_time", r + "/late", r + "/cp")
    )
    late = jobs.read_split(spark, root + "/late", TRIP_COLUMNS + ["lag_hours"])
    on_time = jobs.read_split(spark, root + "/on_time", TRIP_COLUMNS)
    assert sorted(r.trip_id for r in late.collect()) == [1000, 1001]
    assert late.count() + on_time.count() == trips.count()
    assert abs(late.where("trip_id = 1001").first().lag_hours - 45.0) < 1e-9


def test_stream_hourly_counts_bounds(spark, trip_files):
    trips, files = trip_files
    root = _run_in_rounds(files, lambda l, r: jobs.run_hourly_counts(spark, l, trips.schema, r + "/changes", r + "/cp"))
    got = {r.window_start: r.trip_count for r in jobs.read_hourly_counts(spark, root + "/changes").collect()}
    hour = F.date_trunc("hour", "tpep_pickup_datetime")
    total = {r[0]: r[1] for r in trips.groupBy(hour).count().collect()}
    on_time = {
        r[0]: r[1]
        for r in trips.where(F.col("received_at") < F.col("tpep_pickup_datetime") + F.expr("INTERVAL 2 HOURS"))
        .groupBy(hour)
        .count()
        .collect()
    }
    assert all(c > 0 for c in got.values())
    for w, n in on_time.items():
        assert on_time[w] <= got.get(w, 0) <= total[w]


def test_stream_feed_ingest_exactly_once(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    staged = os.path.join(root, "staged")
    os.makedirs(staged)
    header = "vendor,pickup,dropoff,passengers,distance,a,b,c,d,e,f,g,fare,h,i,j,k,total"
    names = []
    for i in range(5):
        name = f"feed_{i:02d}.csv.gz"
        lines = [header] + [f"{i},2024-03-0{1 + i} 08:00:00,,1,{k}.5,,,,,,,,3,,,,,4" for k in range(3)] + [""]
        with gzip.open(os.path.join(staged, name), "wt") as f:
            f.write("\n".join(lines) + "\n")
        names.append(name)
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    for chunk in (names[:2], names[2:3], names[3:]):
        for n in chunk:
            shutil.copyfile(os.path.join(staged, n), os.path.join(landing, n))
        jobs.run_feed_ingest(spark, landing, root + "/raw", root + "/cp")
    jobs.run_feed_ingest(spark, landing, root + "/raw", root + "/cp")
    raw = jobs.read_raw_table(spark, root + "/raw")
    assert raw.count() == 15
    assert sorted(r.vendor for r in raw.select("vendor").distinct().collect()) == ["0", "1", "2", "3", "4"]
