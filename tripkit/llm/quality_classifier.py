"""Quality classifier: regularised quadratic discriminant over document statistics.

Each class is a normal distribution of a text's transformed statistics. Its covariance is
shrunk towards the pooled one and towards a multiple of the identity, and factored once;
a text's score is the probability that the two log densities and the class shares give.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.decontamination import word_hashes

# Characters by class; all others, and everything outside ASCII, count as letters.
CLASSES = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": "0123456789",
    "blank": " \t\r\x0b\x0c",
    "line": "\n",
    "sentence": ".,;:'\"()-",
    "exclamation": "!?",
    "symbol": "#$%&*+/<=>@\\^_`{}~[]",
    "separator": "|",
}
STATISTICS = ("words", "distinct", "repeats", "letters", *CLASSES)
LOT_BYTES = 1 << 20  # text whose characters are counted at once
NO_WORD = re.compile(rb"[^0-9A-Za-z\x80-\xFF]")
CLASS_OF = np.zeros(256, np.int64)
for _number, _chars in enumerate(CLASSES.values(), 1):
    CLASS_OF[list(_chars.encode())] = _number


def _pieces(texts: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """All texts, long ones cut between words, in lots of about ``LOT_BYTES``, each piece
    with the number of its text."""
    numbers, pieces, size = [], [], 0
    for n, text in enumerate(texts):
        at = 0
        while at < len(text) or not text:
            end = NO_WORD.search(text, at + LOT_BYTES - size)
            numbers.append(n)
            pieces.append(text[at : end.start() if end else len(text)])
            at += len(pieces[-1])
            size += len(pieces[-1])
            if size >= LOT_BYTES:
                yield numbers, pieces
                numbers, pieces, size = [], [], 0
            if not text:
                break
    if pieces:
        yield numbers, pieces


def _statistics(texts: list[bytes]) -> np.ndarray:
    """One row of transformed statistics per text: logarithms of its length in words and
    of the shares that distinct words, repeated neighbours and each character class have."""
    n = len(texts)
    kinds = len(CLASSES) + 1
    chars = np.zeros((n, kinds), np.int64)
    words = np.zeros(n, np.int64)
    parts = []
    for numbers, pieces in _pieces(texts):
        doc = np.repeat(numbers, [len(p) for p in pieces])
        data = np.frombuffer(b"".join(pieces), np.uint8)
        chars += np.bincount(doc * kinds + CLASS_OF[data], minlength=n * kinds).reshape(n, kinds)
        found, counts = word_hashes(pieces)
        words += np.bincount(numbers, counts, n).astype(np.int64)
        parts.append(found)
    hashes = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    doc = np.repeat(np.arange(n), words)
    same = np.bincount(doc[1:][(hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])], minlength=n)
    keys = np.sort(doc.astype(np.uint64) << np.uint64(44) | hashes >> np.uint64(20))
    distinct = np.bincount((keys[np.r_[True, keys[1:] != keys[:-1]][: len(keys)]] >> np.uint64(44)).astype(np.int64), minlength=n)
    share = lambda part, whole: np.log((part + 0.5) / (whole + 1.0))
    size = np.array([len(t) for t in texts], np.int64)
    return np.column_stack(
        [np.log1p(words), share(distinct, words), share(same, words), *share(chars, size[:, None]).T]
    )


def add_statistics(df: DataFrame, text: str = "text", into: str = "statistics") -> DataFrame:
    """Add ``into``, an array of the ``STATISTICS`` of each whole text; NULL counts as empty.

    Characters are counted a megabyte at a time, however long a text is; its words take
    a few bytes each until it is done."""

    def statistics(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            values = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
            lots = np.cumsum([len(t) for t in values]) // (4 * LOT_BYTES)
            cuts = [0, *(np.flatnonzero(np.diff(lots)) + 1).tolist(), len(values)]
            rows = [_statistics(values[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b]
            flat = np.concatenate(rows).ravel() if rows else np.zeros(0)
            yield pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS), flat)

    return df.withColumn(into, F.arrow_udf(statistics, "array<double>")(F.col(text)))


@dataclass
class Discriminant:
    """A fitted model: per class its share, mean and whitening matrix (the inverse of the
    covariance's Cholesky factor), with the factor's log determinant."""

    shares: np.ndarray
    means: list[np.ndarray]
    whiten: list[np.ndarray]
    log_det: list[float]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1. A class that training lacked has probability 0; without
        any training rows all scores are 0.5."""
        if not self.shares.all():
            return np.full(len(x), self.shares[1] if self.shares.any() else 0.5)
        logs = [
            np.log(p) - d - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1)
            for p, m, w, d in zip(self.shares, self.means, self.whiten, self.log_det)
        ]
        return 1.0 / (1.0 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(df: DataFrame, label: str, statistics: str = "statistics", pooled: float = 0.1, ridge: float = 0.01) -> Discriminant:
    """Fit on all rows whose ``label`` is 0 or 1.

    Spark computes each class's mean and covariance in one aggregate over the rows; only
    these two result rows reach the driver. ``pooled`` is the weight of the common
    covariance, ``ridge`` that of the mean variance times the identity.
    """
    d = len(STATISTICS)
    x = [F.get(statistics, F.lit(i)) for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    found = (
        df.where(F.col(label).isin(0, 1))
        .groupBy(F.col(label).cast("int").alias("label"))
        .agg(
            F.count("*").alias("n"),
            F.array(*map(F.avg, x)).alias("mean"),
            F.array(*[F.covar_pop(x[i], x[j]) for i, j in pairs]).alias("covariance"),
        )
        .collect()
    )
    n, means, spread = np.zeros(2), [np.zeros(d)] * 2, [np.eye(d)] * 2
    for r in found:
        full = np.zeros((d, d))
        full[tuple(zip(*pairs))] = r["covariance"]
        n[r.label], means[r.label], spread[r.label] = r.n, np.array(r["mean"]), full + np.tril(full, -1).T
    both = (n[0] * spread[0] + n[1] * spread[1]) / max(n.sum(), 1)
    whiten, log_det = [], []
    for own in spread:
        shrunk = (1 - pooled) * own + pooled * both
        shrunk = (1 - ridge) * shrunk + (ridge * np.trace(shrunk) / d + 1e-9) * np.eye(d)
        factor = np.linalg.cholesky(shrunk)
        whiten.append(np.linalg.inv(factor))
        log_det.append(float(np.log(np.diag(factor)).sum()))
    return Discriminant(n / max(n.sum(), 1), means, whiten, log_det)


def add_score(df: DataFrame, model: Discriminant, statistics: str = "statistics", into: str = "score") -> DataFrame:
    """Add ``into``, the model's probability of class 1 for each row's statistics."""

    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.score(column.flatten().to_numpy().reshape(len(column), len(STATISTICS))))

    return df.withColumn(into, F.arrow_udf(score, "double")(F.col(statistics)))
