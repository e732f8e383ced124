"""Removal of repeated passages against a plain search of every string of 50 bytes."""

from __future__ import annotations

import random

import pytest

from eventlake.llm.passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, core long, context string"  # with names that the operator uses itself


def plain_removal(rows):
    order = lambda r: (r[0] is None, r[0] or 0)
    first = {}
    for doc_id, text in sorted(rows, key=order):
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i : i + 50], order((doc_id,)))
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < order((doc_id,)):
                gone[i : i + 50] = [True] * 50
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((doc_id, len(data), sum(gone), spans, kept))
    return sorted(out, key=lambda r: (order(r), r))


def made_up_texts(seed, n=120):
    """Texts of few different words that share passages of 30 to 300 characters."""
    rng = random.Random(seed)
    words = [rng.choice("abcdeé漢") * rng.randrange(1, 4) + str(i) for i in range(12)]
    prose = lambda size: " ".join(rng.choice(words) for _ in range(size))
    shared = [prose(rng.randrange(8, 80)) for _ in range(8)]
    texts = [prose(rng.randrange(20)) + rng.choice(shared)[rng.randrange(9) :] + prose(rng.randrange(20)) for _ in range(n)]
    return [*texts, texts[0], None, "", "x" * 49, "x" * 50, "x" * 3000, "\0" * 60, "\0" * 61, "y" * 50]


@pytest.mark.parametrize("crowd", [50_000, 3])
def test_removal_equals_a_plain_search(spark, crowd):
    texts = made_up_texts(crowd)
    rows = [(i * 7 % 1000, t) for i, t in enumerate(texts)] + [(None, texts[3]), (None, "new " * 20), (0, texts[0])]
    docs = spark.createDataFrame([(i, t, 1, "c") for i, t in rows], SCHEMA)
    got = sorted((tuple(r) for r in remove_repeated_passages(docs, crowd).collect()), key=lambda r: ((r[0] is None, r[0] or 0), r))
    want = plain_removal(rows)
    assert [(*r[:4], bytes(r[4])) for r in got] == want
    assert 10 < sum(r[2] > 0 for r in want) < len(want) - 10


def test_no_documents(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
