import os
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import as_tables, documents
from tripkit.llm import jobs
from tripkit.llm.packing import plan_cuts


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def check_pieces(rows, docs, tokenizer, tasks):
    """Every token of every document lies in exactly one piece, sequences have no gaps."""
    left = defaultdict(list)
    for doc_id, text in docs:
        left[doc_id].append(tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
    sequences = defaultdict(list)
    pieces = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for doc_id, texts in left.items():
        want = sorted(len(t) for t in texts)
        assert sum(r.length for r in pieces[doc_id]) == sum(want)
        for r in pieces[doc_id]:
            assert any(
                len(t) == r.doc_tokens
                and zlib.crc32(np.array(t[r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32
                for t in texts
            )
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= 1024
    total = sum(r.length for r in rows)
    assert len(sequences) <= total / 1024 * 1.02 + tasks
    assert set(pieces) == set(left)


def test_odd_documents(spark, tmp_path, tokenizer):
    df = documents(spark)
    folder = as_tables(df, tmp_path)
    rows = jobs.packed_pieces(spark, folder).collect()
    check_pieces(rows, [(r.doc_id, r.text) for r in df.collect()], tokenizer, tasks=3)


def test_very_long_runs_of_one_character(spark, tmp_path, tokenizer):
    runs = [" " * 1_000_000 + "a", "\n" * 300_000, "b" * 300_000, "<|endoftext|>" * 5000, "x" + "\t \n" * 100_000 + "<|endoftext|>y"]
    df = documents(spark, [(i, t, "en", "a") for i, t in enumerate(runs)])
    rows = jobs.packed_pieces(spark, as_tables(df, tmp_path)).collect()
    check_pieces(rows, list(enumerate(runs)), tokenizer, tasks=3)


def test_whole_table(spark, sf0001, tokenizer):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    check_pieces(jobs.packed_pieces(spark, sf0001).collect(), docs, tokenizer, tasks=8)


def test_empty_table(spark, tmp_path):
    folder = as_tables(documents(spark).limit(0), tmp_path)
    assert jobs.packed_pieces(spark, folder).count() == 0


def test_plan_is_the_cheapest():
    random = np.random.default_rng(5)
    for _ in range(100):
        places = np.cumsum(random.integers(1, 6, 8))
        penalties = random.integers(0, 4, 8)

        def cost(cuts):
            sizes = np.diff(np.r_[0, places[list(cuts)]])
            return np.inf if sizes.max() > 10 else (10 - sizes).sum() + penalties[list(cuts)].sum()

        plans = [(*c, 7) for n in range(8) for c in combinations(range(7), n)]
        found = np.searchsorted(places, plan_cuts(places, penalties, 10))
        assert cost(found) == min(map(cost, plans))
