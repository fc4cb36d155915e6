"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run with period ``q`` pairs its first word with the word ``q`` later: both start the same
words up to the run's end, and different words stand to their left. Such maximal pairs are
read off the tree of LCP intervals over the text's suffix array, from the leaves up. Every
interval lists its suffixes by place, each in the class of the word to its left; where two
lists meet, neighbours of different classes form a maximal pair. Where a pair's distance is
small against the words it shares, it is exactly one run, found at its full length.

Few words of ordinary text can start a run, so most suffixes are ruled out beforehand: the
shortest string that a pair must share has to recur nearby, after different words, inside a
stretch of such strings.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 4 << 20  # text that one suffix array covers, but for a longer single text
MIX = np.uint64(0x9E3779B97F4A7C15)
FOUND = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words as numbers, each text closed by a number of its own, and where the
    texts start. Texts share no numbers, so that nothing matches across them."""
    fresh = count()
    numbers: list[int] = []
    starts = []
    for words in texts:
        starts.append(len(numbers))
        known = defaultdict(fresh.__next__)
        numbers += map(known.__getitem__, words)
        numbers.append(next(fresh))
    return np.array(numbers, np.int64), np.array(starts, np.int64)


def _may_pair(word: np.ndarray, least: int, exponent: int) -> np.ndarray:
    """Places that can belong to a maximal pair close enough for a run, in order.

    Strings of ``least`` words are told apart by 64-bit hashes; a clash only keeps places
    that the suffix array rules out later.
    """
    n = max(len(word) - least + 1, 0)
    hashed = np.zeros(n, np.uint64)
    for k in range(least):
        hashed = (hashed ^ word[k : k + n].astype(np.uint64)) * MIX
        hashed ^= hashed >> np.uint64(29)
    order = np.sort(hashed)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(0, np.int64)
    bits = np.zeros(1 << 22, bool)
    bits[twice >> np.uint64(42)] = True
    place = np.flatnonzero(bits[hashed >> np.uint64(42)])
    recurs = np.zeros(n + 1, bool)
    recurs[place] = twice[np.minimum(np.searchsorted(twice, hashed[place]), len(twice) - 1)] == hashed[place]
    place = np.flatnonzero(recurs)
    # Words from each place on over which the strings keep recurring.
    ends = np.flatnonzero(~recurs)
    reach = ends[np.searchsorted(ends, place)] - place + least - 1
    while len(place):
        order = np.argsort(hashed[place], kind="stable")
        key, at, left = hashed[place[order]], place[order], word[place[order] - 1]
        new = np.r_[True, key[1:] != key[:-1]]
        group = np.cumsum(new) - 1
        varied = np.zeros(group[-1] + 1, bool)
        varied[group[1:][~new[1:] & (left[1:] != left[:-1])]] = True
        gap = np.where(new[1:], len(word), at[1:] - at[:-1])
        nearest = np.minimum(np.r_[len(word), gap], np.r_[gap, len(word)])
        keep = np.sort(order[varied[group] & (reach[order] >= (exponent - 1) * nearest)])
        if len(keep) == len(place):
            break
        place, reach = place[keep], reach[keep]
    return place


def _suffix_order(word: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``place`` in the order of the suffixes that start there, and how many words each
    shares with the one before it: prefix doubling, then down through the kept ranks."""
    ranks = [np.unique(word, return_inverse=True)[1].astype(np.int32)]
    step = 1
    while len(np.unique(ranks[-1][place])) < len(place):
        rank = ranks[-1].astype(np.int64)
        later = np.zeros_like(rank)
        later[: len(rank) - step] = rank[step:] + 1
        ranks.append(np.unique(rank * (len(rank) + 1) + later, return_inverse=True)[1].astype(np.int32))
        step *= 2
    place = place[np.argsort(ranks[-1][place])]
    a, b = place[:-1], place[1:]
    shared = np.zeros(len(a), np.int64)
    for rank in reversed(ranks):
        shared += step * (rank[a + shared] == rank[b + shared])
        step //= 2
    return place, np.r_[0, shared]


def _join(one: list[int], other: list[int], shared: int, left: list[int], exponent: int, found: list) -> list[int]:
    """The places of two parts of an interval whose suffixes share ``shared`` words, in
    order. Maximal pairs that are runs go to ``found``.

    A run's two places are neighbours in the joined list: one between them would start the
    same words even closer, and the run's period would not be its smallest.
    """
    large, small = (one, other) if len(one) >= len(other) else (other, one)
    if len(small) * 8 < len(large):
        for p in small:
            large.insert(bisect_left(large, p), p)
    else:
        large += small
        large.sort()
    for k, p in enumerate(small):
        at = bisect_left(large, p)
        if at and not (k and small[k - 1] == large[at - 1]):
            q = large[at - 1]
            if (exponent - 1) * (p - q) <= shared and left[q] != left[p]:
                found.append((q, shared + p - q, p - q))
        if at + 1 < len(large) and not (k + 1 < len(small) and small[k + 1] == large[at + 1]):
            q = large[at + 1]
            if (exponent - 1) * (q - p) <= shared and left[q] != left[p]:
                found.append((p, shared + q - p, q - p))
    return large


def _maximal_pairs(place: np.ndarray, shared: np.ndarray, word: np.ndarray, least: int, exponent: int) -> list:
    """``(start, length, period)`` of every run, from the LCP intervals bottom up."""
    found: list[tuple[int, int, int]] = []
    left = dict(zip(place.tolist(), word[place - 1].tolist()))
    intervals: list[tuple[int, list[int]]] = []  # open ones, the innermost last
    part: list[int] = []
    for p, common in zip([*place.tolist(), None], [*shared.tolist(), 0]):
        while intervals and intervals[-1][0] > common:
            size, places = intervals.pop()
            part = _join(places, part, size, left, exponent, found)
        if common >= least:
            if intervals and intervals[-1][0] == common:
                part = _join(intervals.pop()[1], part, common, left, exponent, found)
            intervals.append((common, part))
        part = [p]
    return found


def runs_of(texts: list[list[bytes]], min_length: int = 6, exponent: int = 4) -> list[list[tuple[int, int, int]]]:
    """Each text's runs as ``(start, length, period)``, by start, then period."""
    # Words that a run's first pair shares, at the least, over all periods.
    least = min(max(min_length - q, (exponent - 1) * q) for q in range(1, min_length + 1))
    word, starts = _numbered(texts)
    place = _may_pair(word, least, exponent)
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not len(place):
        return out
    # Only texts that have such places need a suffix array.
    text = np.searchsorted(starts, place, side="right") - 1
    size = np.diff(np.r_[starts, len(word)])
    used = np.unique(text)
    moved = np.cumsum(size[used]) - size[used]
    word = np.concatenate([word[starts[t] : starts[t] + size[t]] for t in used])
    order, shared = _suffix_order(word, place - starts[text] + moved[np.searchsorted(used, text)])
    for start, length, period in _maximal_pairs(order, shared, word, least, exponent):
        if length >= min_length:
            t = int(np.searchsorted(moved, start, side="right")) - 1
            out[used[t]].append((start - int(moved[t]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in out]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without those that a run holds after its first period."""
    kept, done = [], 0
    for start, end in sorted((s + q, s + n) for s, n, q in runs):
        if end > done:
            kept += words[done : max(start, done)]
            done = end
    return kept + words[done:]


def add_runs(df: DataFrame, text: str = "text", into: str = "periodic", min_length: int = 6, exponent: int = 4) -> DataFrame:
    """Add ``into``, a struct of the periodic runs of each whole text.

    Words are split at ASCII white space. A run is a stretch of at least ``min_length``
    words and ``exponent`` times its smallest period that no neighbouring word continues.
    Fields: ``n_words``; ``runs``, an array of ``start`` (word number from 0), ``length``
    and ``period`` in words, by start, then period; ``collapsed``, the words, joined by
    single spaces, without those that a run holds after its first period.

    A NULL or empty text has no words and no runs. Rows are judged each on their own, so
    repeated rows get equal results, and a column named ``into`` is replaced. Nothing is
    shuffled; a task holds a few megabytes of text at a time, or one longer text.
    """
    if min_length < 2 or exponent < 2:
        raise ValueError("min_length and exponent must be at least 2")
    runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def found(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            texts = column.cast(pa.binary())
            sizes, runs, kept = [], [], []
            for some in _parts(pa.compute.binary_length(texts).fill_null(0).to_pylist()):
                words = [(t or b"").split() for t in texts[some].to_pylist()]
                of_texts = runs_of(words, min_length, exponent)
                sizes += map(len, words)
                runs += [[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in of_texts]
                kept += [b" ".join(collapse(w, rs) if rs else w) for w, rs in zip(words, of_texts)]
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(runs, runs_type), pa.array(kept, pa.binary()).cast(pa.string())],
                ["n_words", "runs", "collapsed"],
            )

    return df.withColumn(into, F.arrow_udf(found, FOUND)(F.col(text)))


def _parts(sizes: list[int]) -> Iterator[slice]:
    """Slices of texts of about ``BATCH_BYTES`` in all."""
    start = total = 0
    for k, size in enumerate(sizes, 1):
        total += size
        if total >= BATCH_BYTES or k == len(sizes):
            yield slice(start, k)
            start, total = k, 0
