import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute

from tests.llm.rows import as_tables, documents
from tripkit.llm import jobs, suffix_dedup


def plain(docs, length=100):
    """The same removal, string by string."""
    docs = sorted(((d, (t or "").encode()) for d, t in docs), key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    seen, out = set(), []
    for doc_id, text in docs:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            key = hash(text[i : i + length])
            if key in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(key)
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id or -1, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def rows_of(df):
    return sorted((r.doc_id or -1, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in df.collect())


def test_whole_table(spark, sf001, monkeypatch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    want = plain(docs)
    assert rows_of(jobs.repeated_passages(spark, sf001)) == want
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 60_000)  # many blocks
    assert rows_of(jobs.repeated_passages(spark, sf001)) == want


def test_odd_documents(spark, tmp_path):
    df = documents(spark)
    want = plain(df.select("doc_id", "text").collect())
    assert rows_of(jobs.repeated_passages(spark, as_tables(df, tmp_path))) == want


def test_overlapping_and_periodic_passages(spark, tmp_path, monkeypatch):
    # Made-up texts cut from one source at random, and texts of short periods.
    random.seed(11)
    source = "".join(random.choice("abcdefgh ") for _ in range(3000))
    rows = []
    for i in range(300):
        parts = []
        for _ in range(random.randint(0, 4)):
            at = random.randrange(2900)
            parts.append(source[at : at + random.choice([60, 99, 100, 101, 150, 400])])
            parts.append(random.choice(["", "x", "ab" * random.randint(0, 130), "abc" * 70]))
        rows.append((i, "".join(parts), "en", "a"))
    df = documents(spark, rows)
    folder = as_tables(df, tmp_path)
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 5_000)
    assert rows_of(jobs.repeated_passages(spark, folder)) == plain([r[:2] for r in rows])


def test_empty_table(spark, tmp_path):
    assert jobs.repeated_passages(spark, as_tables(documents(spark).limit(0), tmp_path)).count() == 0


def test_equal_ranks_of_different_strings_do_not_match():
    ranks, second = np.array([3, 7, 1 << 63], np.uint64), np.array([1, 2, 3], np.uint32)
    sent = [suffix_dedup._messages(b, 2, 1, ranks, second + np.uint32(b) * (ranks == 7)) for b in (0, 1)]
    replies = suffix_dedup._compare(pa.concat_tables(sent))
    of = lambda block: replies.filter(pa.compute.equal(replies.column("to_part"), block))
    assert suffix_dedup._answers(of(0), 2).tolist() == [0, 0, 0]
    assert suffix_dedup._answers(of(1), 2).tolist() == [1, 0, 1]


def test_second_fingerprints_depend_on_the_string_alone():
    # Made-up text: one passage at three places, and once with two letters swapped.
    passage = "".join(random.Random(5).choices("abcdef ", k=100))
    swapped = passage[:40] + passage[41] + passage[40] + passage[42:]
    texts = pa.table({"id": [1, 2], "text": ["x" + passage + "yz" + passage, passage + ("" if swapped == passage else swapped)]})
    block = suffix_dedup._Block.of(texts, 100)
    data = "".join(t.decode() for t in block.texts)
    prints = block.second_prints(np.arange(len(block.place)), 100)
    strings = [data[p : p + 100] for p in block.place.tolist()]
    assert strings.count(passage) == 3
    assert len(set(prints.tolist())) == len(set(strings)) == len(set(zip(strings, prints.tolist())))
