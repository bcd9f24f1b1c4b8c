"""Periodic runs: stretches of text that repeat the same words over and over, found by internal pattern matching.

A run is a maximal stretch of words with smallest period ``q`` that holds at
least :data:`LEAST_REPEATS` periods and :data:`LEAST_WORDS` words. Every such run
contains a whole dyadic block (``2**k`` words from a multiple of ``2**k``) at
least as long as its period, and the block's next or last occurrence is exactly
one period away. So:

1. Prefix doubling sorts the suffixes of each document and gives every dyadic
   block its range in the suffix array.
2. A wavelet tree over the suffix array answers, for each range, which position
   follows or precedes the block's own. A neighbour within one block length is
   the first step of a progression of occurrences, and a candidate period.
3. Candidates grow to maximal stretches; the long enough ones are the runs.

Documents are worked on some :data:`CHUNK_WORDS` words at a time, in numpy arrays.
Null and empty texts have no words and no runs. Repeated rows give the same runs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.runtime import ship_package

LEAST_REPEATS = 4
LEAST_WORDS = 6
CHUNK_WORDS = 1 << 17

RESULT = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


class SuffixRanges:
    """Suffixes of several documents, sorted within each, and the ranges that dyadic blocks have among them."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray):
        """``ids``: the documents' words as numbers, end to end; ``sizes``: words of each document."""
        n = len(ids)
        ends = np.cumsum(sizes)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        self.start, end = (ends - sizes)[doc], ends[doc]
        self.at = np.arange(n) - self.start
        self.order = np.arange(n)
        rank = np.empty(n, np.int64)
        first, last = np.empty(n, np.int64), np.empty(n, np.int64)
        slots, moving = np.arange(n), np.arange(n)
        keys = doc * (int(ids.max(initial=0)) + 1) + ids
        found, length = [], 1
        while len(moving):
            by = np.argsort(keys, kind="stable")
            moving, keys = moving[by], keys[by]
            self.order[slots] = moving
            new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            shared = np.diff(np.append(new, len(keys)))
            shared_by = np.repeat(shared, shared)
            rank[moving] = first[moving] = np.repeat(slots[new], shared)
            last[moving] = first[moving] + shared_by
            # A run repeats its blocks, and holds LEAST_REPEATS periods of over half a block.
            fits = LEAST_REPEATS * (length // 2 + 1) <= (end - self.start)[moving]
            slots, moving = slots[(shared_by > 1) & fits], moving[(shared_by > 1) & fits]
            whole = moving[(self.at[moving] % length == 0) & (moving + length <= end[moving])]
            found.append((whole, np.full(len(whole), length), first[whole], last[whole]))
            ahead = moving + length
            keys = rank[moving] * (n + 1) + np.where(ahead < end[moving], rank[np.minimum(ahead, n - 1)] + 1, 0)
            length *= 2
        self.blocks = tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


class WaveletTree:
    """Counts and picks values of any range of an array by size, one bit a level."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            ones = (values >> bit & 1).astype(bool)
            zeros = np.concatenate([[0], np.cumsum(~ones)]).astype(np.int32)
            self.levels.append((bit, zeros, int(zeros[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def smaller(self, low: np.ndarray, high: np.ndarray, than: np.ndarray) -> np.ndarray:
        """How many values of each range are smaller than the range's bound."""
        total = np.zeros(len(low), np.int64)
        for bit, zeros, ones_from in self.levels:
            left, right = zeros[low], zeros[high]
            up = (than >> bit & 1).astype(bool)
            total += np.where(up, right - left, 0)
            low, high = np.where(up, ones_from + low - left, left), np.where(up, ones_from + high - right, right)
        return total

    def pick(self, low: np.ndarray, high: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """The value with ``nth`` smaller ones in each range."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros, ones_from in self.levels:
            left, right = zeros[low], zeros[high]
            up = nth >= right - left
            nth = np.where(up, nth - (right - left), nth)
            value |= up.astype(np.int64) << bit
            low, high = np.where(up, ones_from + low - left, left), np.where(up, ones_from + high - right, right)
        return value


def candidate_periods(suffixes: SuffixRanges) -> np.ndarray:
    """Rows ``(period, position)``: a block at the position occurs again one period away and no nearer on that side."""
    tree = WaveletTree(suffixes.at[suffixes.order])
    block, length, low, high = suffixes.blocks
    at = suffixes.at[block]
    own = tree.smaller(low, high, at)
    found = []
    for step in (1, -1):
        there = np.flatnonzero((own + step >= 0) & (own + step < high - low))
        away = step * (tree.pick(low[there], high[there], own[there] + step) - at[there])
        near = (away <= length[there]) & (2 * away > length[there])
        # A period before the block starts where the earlier occurrence does.
        found.append(np.stack([away[near], block[there][near] - (away[near] if step < 0 else 0)], 1))
    both = np.concatenate(found)
    return both[np.lexsort((both[:, 1], both[:, 0]))]


def _agreeing(ids: np.ndarray, at: int, period: int, bound: int, step: int) -> int:
    """The last position from ``at`` in direction ``step`` before words one period apart differ, or ``bound``."""
    width = 32
    while at != bound:
        to = min(at + width, bound) if step > 0 else max(at - width, bound)
        here = slice(at, to) if step > 0 else slice(to, at)
        differ = np.flatnonzero(ids[here] != ids[here.start + period : here.stop + period])
        if len(differ):
            return at + int(differ[0]) if step > 0 else to + int(differ[-1]) + 1
        at, width = to, 2 * width
    return bound


def find_runs(ids: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and period; ``start`` counts from the first document."""
    suffixes = SuffixRanges(ids, sizes)
    runs, done, last = [], 0, 0
    ends = np.repeat(np.cumsum(sizes), sizes)
    for period, at in candidate_periods(suffixes).tolist():
        if period == last and at < done:
            continue
        right = _agreeing(ids, at, period, int(ends[at]) - period, 1)
        left = _agreeing(ids, at, period, int(suffixes.start[at]), -1)
        last, done = period, right
        if right - left + period >= max(LEAST_WORDS, LEAST_REPEATS * period):
            runs.append((left, right - left + period, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _chunks(words: list[list[bytes]]) -> Iterator[np.ndarray]:
    """Documents of like length, :data:`CHUNK_WORDS` words or one document at a time."""
    sizes = np.array([len(w) for w in words], np.int64)
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] >= LEAST_WORDS]
    return iter(np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // CHUNK_WORDS)) + 1))


def runs_of_texts(texts: list[str | None]) -> tuple[list[list[dict[str, int]]], list[str]]:
    """The runs of every text, and its words with each run cut down to its first period."""
    words = [t.encode().split() if t else [] for t in texts]
    runs: list[list[dict[str, int]]] = [[] for _ in texts]
    for chunk in _chunks(words):
        number = defaultdict(count().__next__)
        ids = np.fromiter(map(number.__getitem__, chain.from_iterable(words[d] for d in chunk)), np.int64)
        sizes = np.array([len(words[d]) for d in chunk], np.int64)
        ends = np.cumsum(sizes)
        keep = np.ones(len(ids), bool)
        changed = set()
        for start, length, period in find_runs(ids, sizes):
            k = int(np.searchsorted(ends, start, "right"))
            runs[chunk[k]].append({"start": start - int(ends[k] - sizes[k]), "length": length, "period": period})
            keep[start + period : start + length] = False
            changed.add(k)
        for k in changed:
            kept = keep[ends[k] - sizes[k] : ends[k]].tolist()
            words[chunk[k]] = [w for w, stays in zip(words[chunk[k]], kept) if stays]
    return runs, [b" ".join(w).decode() for w in words]


def with_runs(docs: DataFrame, text_col: str, into: str) -> DataFrame:
    """Add a struct column ``into`` with ``runs`` and ``collapsed``, the text's words without what runs repeat.

    Other columns pass through; one already named ``into`` is an error.
    """
    if into in docs.columns:
        raise ValueError(f"the table has a column {into} already")
    ship_package(docs.sparkSession)

    @F.pandas_udf(RESULT)
    def found(texts: pd.Series) -> pd.DataFrame:
        runs, collapsed = runs_of_texts(texts.tolist())
        return pd.DataFrame({"runs": runs, "collapsed": collapsed})

    return docs.withColumn(into, found(F.col(text_col)))


def strongest(runs: Column) -> Column:
    """The run with most periods, exactly; ties go to the least start, then to the least period. Null without runs."""

    def better(best: Column, run: Column) -> Column:
        # Runs come by start and period, so a later one must have strictly more periods.
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"), better)
