"""Periodic runs against a search of every period, on made-up word lists."""

from __future__ import annotations

import random

import pytest

from eventlake.llm.periodic import find_periodic_runs, periodic_runs


def plain_runs(words, min_words, min_repeats):
    smallest = {}
    for period in range(1, len(words) // min_repeats + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i - start + period >= max(min_words, min_repeats * period) and i > start:
                    smallest.setdefault((start, i - start + period), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in smallest.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words, size, letters = [], rng.randrange(70), rng.choice([1, 2, 3, 5])
    while len(words) < size:
        block = [rng.randrange(letters) for _ in range(rng.randrange(1, 9))]
        words += block * rng.choice([1, 1, 2, 3, 7])
    return words


@pytest.mark.parametrize(("min_words", "min_repeats"), [(24, 3), (2, 2), (6, 3), (9, 4)])
def test_runs_equal_a_search_of_every_period(min_words, min_repeats):
    rng = random.Random(min_words)
    for _ in range(500):
        words = made_up_words(rng)
        assert periodic_runs(words, min_words, min_repeats) == plain_runs(words, min_words, min_repeats)


def test_texts_with_and_without_runs(spark):
    texts = [None, "", "one  two\nthree", "x y " * 20 + "end", "no " * 50_000, "a b c " * 8 + "d e " * 12]
    rows = [(i, t, "c", 1) for i, t in enumerate(texts)] + [(3, texts[3], "c", 1), (None, "z " * 24, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start long")
    got = {r["doc_id"]: r for r in find_periodic_runs(docs).collect()}
    assert find_periodic_runs(docs).count() == len(rows)
    assert [got[i]["collapsed"] for i in range(6)] == ["", "", "one two three", "x y end", "no", "a b c d e"]
    assert [len(got[i]["runs"]) for i in range(6)] == [0, 0, 0, 1, 1, 2]
    assert tuple(got[5]["strongest"]) == (24, 24, 2) and got[2]["strongest"] is None
    assert tuple(got[None]["strongest"]) == (0, 24, 1)
    assert find_periodic_runs(docs.limit(0)).count() == 0
