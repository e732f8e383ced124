"""Periodic runs of words: texts that say the same few words over and over.

A run is a stretch of words that repeats with some period and can't be made longer.
All runs of a text are found with its suffix array:

1. Suffixes that share their first words are neighbours in the array, and the common
   prefix lengths between neighbours group them into nested intervals.
2. Two suffixes of an interval that lie exactly its depth apart are a square: the same
   words twice in a row. For each interval only the suffixes outside its largest part
   are tried, in both directions, against the inverse array. No tree is built, and each
   suffix is tried at most a logarithmic number of times.
3. A square found so can't move right. Moved left word by word for as long as it stays a
   square, it covers its whole run.

Most texts have no run. As a run repeats many words in a row, a text in which no stretch
of that many words recurs is done without a suffix array.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_REPEATS = 3

RUN = "struct<start: long, length: long, period: long>"


def recurs(codes: np.ndarray, size: int) -> bool:
    """False only if no stretch of ``size`` words occurs twice (tells by hashes of a shorter one)."""
    hashes, covered = codes.astype(np.uint64) + np.uint64(1), 1
    while 2 * covered <= size and len(hashes) > covered:
        factor = np.uint64(pow(0x9E3779B97F4A7C15, covered, 1 << 64))
        hashes = (hashes[:-covered] * factor + hashes[covered:]) * np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        covered *= 2
    ordered = np.sort(hashes)
    return bool((ordered[1:] == ordered[:-1]).any())


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the suffixes in order, and each suffix's place in that order."""
    n, step = len(codes), 1
    place = np.unique(codes, return_inverse=True)[1].astype(np.int64) + 1
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[: max(n - step, 0)] = place[step:]
        key = place * (n + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.empty(n, dtype=np.int64)
        new[order] = np.cumsum(np.concatenate(([1], np.diff(key[order]) != 0)))
        place, step = new, 2 * step
        if place[order[-1]] == n:
            return order, place - 1


def common_prefixes(codes: list[int], order: list[int], place: list[int]) -> list[int]:
    """For each suffix in order, how many first words it shares with the one before it."""
    shared, length, n = [0] * len(codes), 0, len(codes)
    for i, at in enumerate(place):
        if at == 0:
            length = 0
            continue
        j = order[at - 1]
        while i + length < n and j + length < n and codes[i + length] == codes[j + length]:
            length += 1
        shared[at] = length
        length = max(length - 1, 0)
    return shared


def _smaller_parts(shared: list[int], deepest: int) -> np.ndarray:
    """Rows of (first, last, depth, start, end): every interval with each part but its largest."""
    parts, stack = [], [(0, [0])]
    for at, depth in enumerate([*shared[1:], 0], 1):
        start = at - 1
        while stack[-1][0] > depth:
            above, starts = stack.pop()
            start = starts[0]
            if above <= deepest:
                bounds = [*starts, at]
                sizes = [b - a for a, b in zip(bounds, bounds[1:])]
                largest = sizes.index(max(sizes))
                parts += [
                    (start, at, above, a, a + size)
                    for i, (a, size) in enumerate(zip(bounds, sizes))
                    if i != largest
                ]
        if stack[-1][0] == depth:
            stack[-1][1].append(at)
        else:
            stack.append((depth, [start, at]))
    return np.array(parts, dtype=np.int64).reshape(-1, 5)


def last_squares(codes: np.ndarray, deepest: int) -> list[tuple[int, int]]:
    """(period, start) of every square that can't move right, with periods up to ``deepest``."""
    order, place = suffix_array(codes)
    shared = common_prefixes(codes.tolist(), order.tolist(), place.tolist())
    first, last, depth, start, end = _smaller_parts(shared, deepest).T
    sizes = end - start
    owner = np.repeat(np.arange(len(sizes)), sizes)
    suffix = order[np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + start[owner]]
    first, last, depth, n = first[owner], last[owner], depth[owner], len(codes)
    found = set()
    for square, other in ((suffix, suffix + depth), (suffix - depth, suffix - depth)):
        inside = (other >= 0) & (other < n)
        at = place[np.where(inside, other, 0)]
        inside &= (first <= at) & (at < last)
        square, period = square[inside], depth[inside]
        after = square + 2 * period
        stuck = (after >= n) | (codes[np.minimum(after, n - 1)] != codes[square + period])
        found.update(zip(period[stuck].tolist(), square[stuck].tolist()))
    return sorted(found)


def periodic_runs(
    words: list, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a word list, by start and period.

    ``period`` is the smallest one of the run. A run has at least ``min_words`` words and
    ``min_repeats`` (2 or more) times its period.
    """
    n, numbers = len(words), {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    if n < min_words or not recurs(codes, min_words - min_words // min_repeats):
        return []
    runs, by_end, word = [], defaultdict(list), codes.tolist()
    for period, square in last_squares(codes, n // min_repeats):
        end = square + 2 * period
        # A multiple of a shorter period, over the same words, is no run of its own.
        if any(period % shorter == 0 and start <= square for shorter, start in by_end[end]):
            continue
        start = square
        while start and word[start - 1] == word[start - 1 + period]:
            start -= 1
        by_end[end].append((period, start))
        if end - start >= max(min_words, min_repeats * period):
            runs.append((start, end - start, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, of each run only the first period."""
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept)] if runs else words)


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``doc_id, runs, strongest, collapsed`` for every row of ``docs``.

    ``runs`` holds start (a word number from 0), length and period of each run, by start
    and period. ``strongest`` is the one with the most repeats, the first if several have
    as many, and null without runs. ``collapsed`` is the text's words, joined by single
    spaces, with only the first period of each run. Words end at ASCII white space. Null
    and empty texts have no words. Rows are treated one by one, so repeated ones and null
    ids make no difference; columns other than ``doc_id`` and ``text`` are ignored.
    """

    @F.pandas_udf(f"runs array<{RUN}>, best int, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = text.split()
            runs = periodic_runs(words, min_words, min_repeats)
            repeats = [Fraction(length, period) for _, length, period in runs]
            best = repeats.index(max(repeats)) if runs else -1
            named = [{"start": start, "length": length, "period": period} for start, length, period in runs]
            rows.append((named, best, without_repeats(words, runs).decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["runs", "best", "collapsed"])

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    found = docs.select("doc_id", find(text).alias("found")).select("doc_id", "found.*")
    return found.select("doc_id", "runs", F.get("runs", "best").alias("strongest"), "collapsed")
