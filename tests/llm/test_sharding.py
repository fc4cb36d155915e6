import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.rows import as_tables, documents
from tripkit.llm import jobs, sharding


def check(rows, docs):
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in rows) == sorted(
        (d or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in docs
    )
    slots, by_key = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        by_key[r.doc_id].add((r.shard, r.grown_shard))
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in by_key.values()) and set(slots) <= set(range(8))


def test_whole_table(spark, sf001, monkeypatch):
    monkeypatch.setattr(sharding, "CHUNK_ROWS", 7)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    rows = jobs.sharded_documents(spark, sf001).collect()
    check(rows, docs)
    assert 0.05 < sum(r.grown_shard == 8 for r in rows) / len(rows) < 0.2


def test_odd_documents_and_empty_table(spark, tmp_path):
    df = documents(spark)
    check(jobs.sharded_documents(spark, as_tables(df, tmp_path / "a")).collect(), df.select("doc_id", "text").collect())
    assert jobs.sharded_documents(spark, as_tables(df.limit(0), tmp_path / "b")).count() == 0


def test_shares_follow_weights(spark, tmp_path):
    keys = spark.range(20_000)
    sharding.write_shards(keys, str(tmp_path / "shards"), "id", {0: 1.0, 1: 3.0})
    read = spark.read.parquet(str(tmp_path / "shards"))
    assert read.count() == 20_000
    assert 0.23 < read.where(F.col("shard") == 0).count() / 20_000 < 0.27
