import math
import re
import zlib
from itertools import pairwise

import numpy as np

from tests.llm.rows import DOCUMENTS, as_tables, documents
from tripkit.llm import jobs, quality_classifier
from tripkit.llm.quality_classifier import CLASSES, STATISTICS


def plain_statistics(text):
    data = (text or "").encode()
    words = re.findall(rb"[0-9a-z\x80-\xFF]+", data.lower())
    share = lambda part, whole: math.log((part + 0.5) / (whole + 1))
    of_class = [sum(data.count(c.encode()) for c in chars) for chars in CLASSES.values()]
    shares = [share(len(set(words)), len(words)), share(sum(a == b for a, b in pairwise(words)), len(words))]
    return [math.log1p(len(words)), *shares, *[share(n, len(data)) for n in (len(data) - sum(of_class), *of_class)]]


def test_statistics_of_texts_cut_into_pieces(spark, monkeypatch):
    rows = DOCUMENTS + [(70, "Many words, <b>many</b> | words! " * 60_000, "en", "a"), (71, "x" * 3_000_000, "en", "a")]
    df = documents(spark, rows)
    for r in quality_classifier.add_statistics(df).select("text", "statistics").collect():
        assert np.allclose(r.statistics, plain_statistics(r.text), rtol=1e-12) and len(r.statistics) == len(STATISTICS)


def test_score_is_the_share_of_two_normal_densities(spark):
    """Against densities from determinants and inverses, for made-up statistics."""
    random = np.random.default_rng(3)
    d = len(STATISTICS)
    x = np.r_[random.normal(0, 1, (300, d)), random.normal(0.3, 2, (100, d)) @ random.normal(0, 1, (d, d))]
    label = [0] * 300 + [1] * 100
    df = spark.createDataFrame([(k, v.tolist()) for k, v in zip(label, x)], "label int, statistics array<double>")
    got = [r.score for r in quality_classifier.add_score(df, quality_classifier.fit(df, "label", pooled=0.2, ridge=0.05)).collect()]
    own = [np.cov(x[:300].T, bias=True), np.cov(x[300:].T, bias=True)]
    density = []
    for k, (cov, part) in enumerate(zip(own, (x[:300], x[300:]))):
        cov = 0.8 * cov + 0.2 * (0.75 * own[0] + 0.25 * own[1])
        cov = 0.95 * cov + (0.05 * np.trace(cov) / d + 1e-9) * np.eye(d)
        away = x - part.mean(axis=0)
        far = np.einsum("ij,jk,ik->i", away, np.linalg.inv(cov), away)
        density.append(math.log((0.75, 0.25)[k]) - 0.5 * np.linalg.slogdet(cov)[1] - 0.5 * far)
    assert np.allclose(got, 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700))), atol=1e-9)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = jobs.quality_scores(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    tested = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    assert sum(a == b for a, b in tested) > 0.95 * len(tested)
    junk = [p for q, p in tested if q == 0]
    assert sum(junk) < 0.2 * len(junk)


def test_odd_tables(spark, tmp_path):
    df = documents(spark)
    some = spark.createDataFrame([(1, 1), (5, 0), (7, 0), (7, 1), (9, 1), (None, 1), (10, None)], "doc_id bigint, quality int")
    rows = jobs.quality_scores(spark, as_tables(df, tmp_path / "a", labels=some)).collect()
    assert len(rows) == df.count() and all(0 <= r.score <= 1 for r in rows)
    rows = jobs.quality_scores(spark, as_tables(df, tmp_path / "b", labels=some.limit(0))).collect()
    assert {r.score for r in rows} == {0.5}
    assert jobs.quality_scores(spark, as_tables(df.limit(0), tmp_path / "c", labels=some)).count() == 0
