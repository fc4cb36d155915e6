import hashlib
import re

from tests.llm.rows import PASSAGE, as_tables, documents
from tripkit.llm import decontamination, jobs


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(docs, items):
    windows = {}
    for item_id, text in items:
        w = words_of(text)
        for i in range(max(len(w) - 12, min(len(w), 1))):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(str(item_id))
    sizes = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if (key := tuple(words[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[key]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id or -1, len(words), len(hit), len(found), digest, len(hit) > 0 and 20 * len(hit) >= len(words)))
    return sorted(out)


def rows_of(df):
    return sorted((r.doc_id or -1, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in df.collect())


# Made-up benchmark items: long, repeated, overlapping, short, one word, blank and NULL.
ITEMS = [
    (1, PASSAGE),
    (1, PASSAGE),
    (2, PASSAGE[200:] + " after it"),
    (3, "two sentences"),
    (4, "same"),
    (5, " ,. "),
    (6, None),
    (7, "one two three " * 9),
    (8, "wörds with"),
]


def test_odd_documents_and_items(spark, tmp_path, monkeypatch):
    df = documents(spark)
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    folder = as_tables(df, tmp_path, benchmark=items)
    want = plain(df.select("doc_id", "text").collect(), items.collect())
    assert rows_of(jobs.contaminated_documents(spark, folder)) == want
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)  # several blocks
    assert rows_of(jobs.contaminated_documents(spark, folder)) == want


def test_whole_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").collect()
    want = plain(docs, items)
    assert any(r[2] for r in want)
    assert rows_of(jobs.contaminated_documents(spark, sf001)) == want


def test_longest_match_has_its_place(spark):
    docs = spark.createDataFrame([(f"so here it is: {PASSAGE} the end",)], "text string")
    items = spark.createDataFrame([("a", f"zero {PASSAGE}")], "item_id string, text string")
    (match,) = decontamination.find_benchmark_text(docs, items).first().overlap.matches
    assert (match.item_id, match.start, match.item_start, match.length) == ("a", 4, 1, 80)


def test_empty_tables(spark, tmp_path):
    df, items = documents(spark), spark.createDataFrame(ITEMS, "item_id int, text string")
    none = as_tables(df.limit(0), tmp_path / "a", benchmark=items)
    assert jobs.contaminated_documents(spark, none).count() == 0
    clean = as_tables(df, tmp_path / "b", benchmark=items.limit(0))
    assert {r.n_hit for r in jobs.contaminated_documents(spark, clean).collect()} == {0}
