import random
import time

from tests.llm.rows import DOCUMENTS, documents
from tripkit.llm import periodic_runs


def plain_runs(words, min_length=6, exponent=4):
    """Every maximal stretch of each period, without those that have a smaller one."""
    found = {}
    for q in range(1, len(words) // exponent + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                length = i - start + q
                if length >= max(min_length, exponent * q):
                    found.setdefault((start, length), q)
                start = None
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def plain_kept(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return [w for i, w in enumerate(words) if i not in gone]


def test_random_texts_of_few_words():
    random.seed(4)
    texts = []
    for _ in range(600):
        letters = [b"a", b"b", b"c", b"d"][: random.randint(1, 4)]
        words = random.choices(letters, k=random.randint(0, 60))
        block = random.choices(letters, k=random.randint(1, 9))
        at = random.randint(0, len(words))
        texts.append(words[:at] + block * random.randint(0, 7) + words[at:])
    for limits in ((6, 4), (2, 2), (9, 3)):
        for words, runs in zip(texts, periodic_runs.runs_of(texts, *limits)):
            assert runs == plain_runs(words, *limits), (limits, words)
            assert periodic_runs.collapse(words, runs) == plain_kept(words, runs)


def test_long_periodic_texts_take_seconds():
    began = time.monotonic()
    tail = [b"%d" % i for i in range(30_000)]
    texts = [[b"x"] * 100_000, [b"one", b"two", b"three"] * 40_000, tail * 5 + tail[:7], random.choices([b"a", b"b"], k=50_000)]
    one, three, long, coin = periodic_runs.runs_of(texts)
    assert one == [(0, 100_000, 1)] and three == [(0, 120_000, 3)] and long == [(0, 150_007, 30_000)]
    assert coin == [r for r in plain_runs(texts[3][:2000]) if r[0] + r[1] < 1900] + [r for r in coin if r[0] + r[1] >= 1900]
    assert time.monotonic() - began < 60


def test_odd_rows(spark):
    rows = DOCUMENTS + [(60, "la " * 7 + "end", "en", "a")]
    df = documents(spark, rows).selectExpr("*", "1 AS periodic")
    found = periodic_runs.add_runs(df)
    assert found.columns == df.columns
    for r in found.collect():
        words = (r.text or "").encode().split()
        runs = plain_runs(words) if len(words) < 5000 else [(0, 9000, 3)]
        assert [tuple(x) for x in r.periodic.runs] == runs
        assert r.periodic.n_words == len(words)
        assert r.periodic.collapsed.encode() == b" ".join(plain_kept(words, runs))
    assert periodic_runs.add_runs(df.limit(0)).count() == 0
