"""Benchmark decontamination: find benchmark passages in training texts.

Each task builds suffix arrays over shards of its training texts, word by word, and
looks up every benchmark suffix in them by binary search. A match is a window of
consecutive words that a benchmark item and a text share; runs of matching windows give
the longest verbatim matches and their places.

Words are compared by 64-bit hashes. Only words that the benchmark uses can start or
continue a match, so the suffix arrays leave out all stretches that hold too few of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SHARD_BYTES = 4 << 20  # text that one suffix array covers, but for a longer single text
BLOCK_BYTES = 16 << 20  # benchmark text that is broadcast at once
FOUND = (
    "struct<n_words: bigint, spans: array<struct<start: int, end: int>>, "
    "matches: array<struct<item_id: string, start: int, item_start: int, length: int>>>"
)

# Words are ASCII digits and letters and everything outside ASCII, in lower case.
WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[48:58] = WORD_BYTE[97:123] = WORD_BYTE[128:] = True
_random = np.random.default_rng(20240301)
BYTE_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
PLACE_VALUE = _random.integers(1, 1 << 63, 1 << 16, dtype=np.uint64) | np.uint64(1)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of ``texts`` in order, and each text's number of words."""
    joined = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    inside = WORD_BYTE[joined]
    first = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    last = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    size = last - first
    at = np.cumsum(size) - size
    place = np.arange(at[-1] + size[-1]) - np.repeat(at, size)
    values = BYTE_VALUE[joined[inside]] * PLACE_VALUE[place & 0xFFFF]
    hashes = np.add.reduceat(values, at)
    hashes ^= hashes >> np.uint64(32)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(first, ends), prepend=0)


@dataclass
class _Block:
    """Benchmark items ready for lookup: their words as numbers, and their windows."""

    items: list[str]
    vocabulary: np.ndarray  # sorted word hashes; word number k + 1 stands for entry k
    words: np.ndarray  # all items' word numbers, one after the other
    start: np.ndarray  # each window's first word in ``words``
    size: np.ndarray  # its number of words
    item: np.ndarray  # its item
    item_start: np.ndarray  # its first word within the item

    @classmethod
    def of(cls, items: list[str], texts: list[bytes], window: int) -> _Block:
        hashes, counts = word_hashes(texts)
        vocabulary, words = np.unique(hashes, return_inverse=True)
        windows = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
        item = np.repeat(np.arange(len(items)), windows)
        item_start = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
        start = (np.cumsum(counts) - counts)[item] + item_start
        size = np.minimum(counts, window)[item]
        words = np.r_[words + 1, np.zeros(window, words.dtype)].astype(np.int64)
        # An item's repeats of one window match the same places: keep the first.
        content = np.where(np.arange(window) < size[:, None], words[start[:, None] + np.arange(window)], 0)
        keep = np.sort(np.unique(np.c_[item, content], axis=0, return_index=True)[1]) if len(item) else slice(0)
        return cls(items, vocabulary, words, start[keep], size[keep], item[keep], item_start[keep])


def _suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``words`` in the order of the ``depth`` words that start there, by
    prefix doubling. Places that hold 0 are left out."""
    rank, covered = words, 1
    while covered < depth:
        step = min(covered, depth - covered)
        ahead = np.r_[rank[step:], np.zeros(step, rank.dtype)]
        rank = np.unique(rank * (rank.max() + 1) + ahead, return_inverse=True)[1]
        covered += step
    order = np.argsort(rank, kind="stable")
    return order[words[order] > 0]


def _bound(words: np.ndarray, suffixes: np.ndarray, block: _Block, upper: bool) -> np.ndarray:
    """Per window, the first suffix that is not below it; with ``upper``, the first that
    is above all suffixes starting with it."""
    low, high = np.zeros(len(block.start), np.int64), np.full(len(block.start), len(suffixes))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        at, start, size = suffixes[middle], block.start[open_], block.size[open_]
        before = np.full(len(open_), upper)  # whether the suffix lies before the bound
        undecided = np.arange(len(open_))
        for k in range(int(size.max())):
            undecided = undecided[size[undecided] > k]
            text, query = words[at[undecided] + k], block.words[start[undecided] + k]
            differs = text != query
            before[undecided[differs]] = (text < query)[differs]
            undecided = undecided[~differs]
        low[open_[before]] = middle[before] + 1
        high[open_[~before]] = middle[~before]
    return low


def _search(texts: list[bytes], block: _Block, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and all window matches: text, first word in it, window."""
    hashes, counts = word_hashes(texts)
    none = np.zeros(0, np.int64)
    if not len(block.start) or not len(hashes):
        return counts, none, none, none
    number = np.minimum(np.searchsorted(block.vocabulary, hashes), len(block.vocabulary) - 1)
    number = np.where(block.vocabulary[number] == hashes, number + 1, 0)
    # A 0 after each text keeps suffixes from running on into the next.
    text = np.repeat(np.arange(len(texts)), counts)
    spaced = np.zeros(len(hashes) + len(texts), np.int64)
    spaced[np.arange(len(hashes)) + text] = number
    known = np.diff((spaced > 0).astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(known == 1), np.flatnonzero(known == -1)
    long = ends - starts >= block.size.min()
    turns = np.zeros(len(spaced) + 1, np.int64)
    turns[starts[long]] += 1
    turns[ends[long] + 1] -= 1
    place = np.flatnonzero(np.cumsum(turns)[:-1])
    if not len(place):
        return counts, none, none, none
    words = np.r_[spaced[place], np.zeros(window, np.int64)]
    suffixes = _suffix_array(words, window)
    low, high = _bound(words, suffixes, block, False), _bound(words, suffixes, block, True)
    hits = high - low
    query = np.repeat(np.arange(len(hits)), hits)
    at = place[suffixes[np.arange(len(query)) + np.repeat(low - np.cumsum(hits) + hits, hits)]]
    text_end = np.cumsum(counts + 1)
    text = np.searchsorted(text_end, at, side="right")
    return counts, text, at - (text_end - counts - 1)[text], query


def _runs(group: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unions of overlapping or touching intervals within each group."""
    order = np.lexsort((start, group))
    group, start, end = group[order], start[order], end[order]
    if not len(group):
        return group, start, end
    wide = group * (end.max() + 2)  # groups apart on one line
    reach = np.maximum.accumulate(wide + end)
    new = np.r_[True, (wide + start)[1:] > reach[:-1]]
    firsts = np.flatnonzero(new)
    return group[firsts], start[firsts], (reach - wide)[np.r_[firsts[1:] - 1, len(group) - 1]]


def _found(texts: list[bytes], block: _Block, window: int, before: list | None) -> list[dict]:
    counts, text, at, query = _search(texts, block, window)
    out = [
        {"n_words": int(n), "spans": list(b["spans"]) if b else [], "matches": list(b["matches"]) if b else []}
        for n, b in zip(counts, before or [None] * len(texts))
    ]
    for t, a, b in zip(*(x.tolist() for x in _runs(text, at, at + block.size[query]))):
        out[t]["spans"].append({"start": a, "end": b})
    # Matches of one item on one diagonal that follow each other are one longer match.
    item, item_at, size = block.item[query], block.item_start[query], block.size[query]
    order = np.lexsort((at, at - item_at, item, text))
    text, item, at, item_at, size = (x[order] for x in (text, item, at, item_at, size))
    step = lambda x, by: np.diff(x) == by
    head = np.flatnonzero(np.r_[True, ~(step(text, 0) & step(item, 0) & step(at, 1) & step(item_at, 1))][: len(text)])
    length = size[head] + np.diff(np.r_[head, len(text)]) - 1
    longest = np.lexsort((at[head], -length, item[head], text[head]))
    head, length = head[longest], length[longest]
    best = np.r_[True, ~(step(text[head], 0) & step(item[head], 0))][: len(head)]
    for t, i, a, b, n in zip(*(x[best].tolist() for x in (text[head], item[head], at[head], item_at[head], length))):
        out[t]["matches"].append({"item_id": block.items[i], "start": a, "item_start": b, "length": n})
    if before:
        for x in out:
            spans = np.array([(s["start"], s["end"]) for s in x["spans"]], np.int64).reshape(-1, 2)
            _, a, b = _runs(np.zeros(len(spans), np.int64), spans[:, 0], spans[:, 1])
            x["spans"] = [{"start": s, "end": e} for s, e in zip(a.tolist(), b.tolist())]
    return out


def _blocks(benchmark: DataFrame, item_id: str, text: str, window: int) -> Iterator[_Block]:
    items, texts, size = [], [], 0
    for row in benchmark.select(F.col(item_id).cast("string"), F.col(text)).distinct().toLocalIterator():
        if row[1]:
            items.append(row[0])
            texts.append(row[1].encode())
            size += len(texts[-1])
        if size >= BLOCK_BYTES:
            yield _Block.of(items, texts, window)
            items, texts, size = [], [], 0
    yield _Block.of(items, texts, window)  # empty for an empty benchmark: words still count


def find_benchmark_text(
    df: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    into: str = "overlap",
    window: int = 13,
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add ``into``, a struct of what each whole text shares with the benchmark.

    A window is ``window`` consecutive words of an item; an item with fewer words, but
    not none, is one window. Fields: ``n_words``; ``spans``, the stretches of words
    covered by windows, in order and apart from each other; ``matches``, for each item
    with a window in the text the longest run of matching windows, with its first word
    in the text and in the item. NULL texts have no words; NULL and wordless items match
    nothing; repeated items count once. An existing column named ``into`` is replaced.

    The benchmark is broadcast in blocks of bounded size, and every text is held against
    each block in turn, without a shuffle.
    """
    df = df.drop(into)
    columns = df.schema.fields
    result = StructField(into, StructType.fromDDL(f"found {FOUND}")["found"].dataType)
    schema, again = StructType([*columns, result]), False
    for block in _blocks(benchmark, item_id, item_text, window):
        df, again = _scan(df, block, text, into, window, schema, again), True
    return df


def _scan(
    df: DataFrame, block: _Block, text: str, into: str, window: int, schema: StructType, again: bool
) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(block)
    at = df.columns.index(text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False)
            shard = (np.cumsum(sizes) - sizes) // SHARD_BYTES
            edges = np.r_[0, np.flatnonzero(np.diff(shard)) + 1, len(shard)] if len(shard) else [0]
            for a, b in zip(edges, edges[1:]):
                part = batch.slice(a, b - a)
                texts = [t or b"" for t in part.column(at).cast(pa.binary()).to_pylist()]
                columns = part.columns[:-1] if again else part.columns
                found = _found(texts, shared.value, window, part.columns[-1].to_pylist() if again else None)
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found, ARROW)], schema.names)

    return df.mapInArrow(scan, schema)


_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_MATCH = pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("item_start", pa.int32()), ("length", pa.int32())])
ARROW = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("matches", pa.list_(_MATCH))])
