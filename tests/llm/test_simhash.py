import random
import re
import time

import numpy as np
import xxhash

from tests.llm.rows import as_tables, documents
from tripkit.llm import jobs
from tripkit.llm.simhash import drop_near_duplicates, near_groups


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable over links of 3 bits or fewer, per fingerprint."""
    values = np.array(sorted(set(prints.values())), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 3
    label = np.arange(len(values))
    while True:
        new = np.where(near, label[None], len(values)).min(axis=1)
        if (new == label).all():
            break
        label = new
    smallest = {}
    for doc_id, value in prints.items():
        key = label[np.searchsorted(values, np.uint64(value))]
        smallest[key] = min(doc_id, smallest.get(key, doc_id))
    return {d: smallest[label[np.searchsorted(values, np.uint64(v))]] for d, v in prints.items()}


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs}
    groups = plain_groups(prints)
    rows = jobs.near_duplicate_groups(spark, sf001).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        d: (f"{v:016x}", groups[d]) for d, v in prints.items()
    }


def test_odd_documents(spark, tmp_path):
    df = documents(spark)
    rows = jobs.near_duplicate_groups(spark, as_tables(df, tmp_path)).collect()
    assert sorted((r.doc_id or -1, r.fingerprint) for r in rows) == sorted(
        (r.doc_id or -1, f"{plain_fingerprint(r.text):016x}") for r in df.collect()
    )
    assert {r.component_id for r in rows if r.fingerprint == "0" * 16} == {2}


def test_dense_cluster_and_chains(spark):
    random.seed(3)
    values = {0, (1 << 64) - 1}
    for centre in (random.getrandbits(64) for _ in range(4)):
        for _ in range(300):
            values.add(centre ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 4))))
        for _ in range(20):  # a chain that wanders off
            centre ^= sum(1 << b for b in random.sample(range(64), 3))
            values.add(centre)
    prints = dict(enumerate(sorted(values)))
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in prints.items()]
    df = spark.createDataFrame(signed, "doc_id bigint, fingerprint bigint")
    found = {r.doc_id: r.component_id for r in df.join(near_groups(df), "fingerprint").collect()}
    assert found == plain_groups(prints)


def test_crowded_cell(spark):
    """Fingerprints of equal bit counts all share one cell, though few of them are near."""
    random.seed(5)
    swapped = lambda: sum(random.choice((1, 2)) << 2 * k for k in range(32))
    values = {swapped() for _ in range(12_000)}
    values |= {v ^ 3 << 2 * random.randrange(32) for v in random.sample(sorted(values), 3000)}
    values |= {v ^ 1 << random.randrange(64) for v in random.sample(sorted(values), 500)}
    prints = dict(enumerate(sorted(values)))
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in prints.items()]
    df = spark.createDataFrame(signed, "doc_id bigint, fingerprint bigint")
    began = time.monotonic()
    found = {r.doc_id: r.component_id for r in df.join(near_groups(df), "fingerprint").collect()}
    assert time.monotonic() - began < 60
    assert found == plain_groups(prints)


def test_one_row_of_each_group_stays_however_files_are_split(spark, tmp_path):
    texts = [f"w{i % 40} w{i % 40 + 1} w{i % 40 + 2} w{i % 7} x" for i in range(400)]
    df = documents(spark, [(i // 2 if i % 3 else None, t, "en", str(i)) for i, t in enumerate(texts)] * 2)
    df.write.parquet(str(tmp_path / "d"))
    docs = spark.read.parquet(str(tmp_path / "d"))
    spark.conf.set("spark.sql.files.minPartitionNum", "2")
    try:
        kept = drop_near_duplicates(docs)
        spark.conf.set("spark.sql.files.minPartitionNum", "97")
        found = sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in kept.collect())
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    smallest = {}
    prints = {t: plain_fingerprint(t) for t in set(texts)}
    group = plain_groups(dict(enumerate(prints.values())))
    of_text = {t: group[k] for k, t in enumerate(prints)}
    for r in df.collect():
        key = (r.doc_id is None, r.doc_id or 0)
        smallest[of_text[r.text]] = min(key, smallest.get(of_text[r.text], key))
    assert [f[:2] for f in found] == sorted(smallest.values()) and kept.columns == df.columns


def test_empty_table(spark, tmp_path):
    assert jobs.near_duplicate_groups(spark, as_tables(documents(spark).limit(0), tmp_path)).count() == 0
