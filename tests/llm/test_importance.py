"""The draw of target-like documents against a plain version of the same rule."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from eventlake.llm.importance import draw_like_target

# Made-up texts: odd separators, capitals, letters outside ASCII, repeats, null and empty ones.
TEXTS = [
    None, "", " \n-- ", "One", "one two", "ONE, two;three", "É é straße 漢字 x", "a_b\x00c\x7fd", "word " * 3000,
    *[" ".join(f"w{(i * j) % 17}" for j in range(10 + i)) for i in range(60)],
]
TARGET = ["w1 w2 w3 w4", "one two three", None, "w0 w0 w0"]


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def plain_draw(rows, target):
    s, t = (Counter(b for x in texts for b in features(x)[1]) for texts in ([x for _, x in rows], target))
    all_s, all_t = s.total() + 10000, t.total() + 10000
    out = []
    for doc_id, text in rows:
        n_words, buckets = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in buckets)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, n_words, len(buckets), weight, weight + noise, None])
    long_enough = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(long_enough[: 20 * len(long_enough) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, out))


def test_draw_equals_the_plain_rule(spark):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, x, "c", 1) for i, x in rows], "doc_id long, text string, features string, n long")
    target = spark.createDataFrame([(x,) for x in TARGET], "text string")
    got = sorted(tuple(r) for r in draw_like_target(docs, target, percent=20).collect())
    assert got == plain_draw(rows, TARGET)
    assert sum(r[5] is not None for r in got) > 5


def test_empty_tables_repeated_rows_and_missing_ids(spark):
    schema = "doc_id long, text string"
    none = spark.createDataFrame([], schema)
    text = "a b c d e " * 5
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], schema)
    assert draw_like_target(none, none).count() == 0
    drawn = draw_like_target(docs, none, percent=100).collect()
    assert sorted(r["rank"] for r in drawn if r["rank"]) == [1, 2, 3]
