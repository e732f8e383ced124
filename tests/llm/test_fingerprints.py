"""Likeness of fingerprints against plain multisets of paragraphs."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from eventlake.llm.fingerprints import CELLS, fingerprint_likeness, fingerprint_versions, paragraph_digests


def shared(a: str, b: str) -> tuple[float, int]:
    """The share of paragraphs in common, and how many are not; texts are cut as by the library."""
    one, other = (Counter(paragraph_digests([t])[1].tolist()) for t in (a, b))
    different = sum(((one - other) + (other - one)).values())
    return 1 - different / max(sum((one + other).values()), 1), different


def test_likeness_is_the_shared_part_of_all_paragraphs(spark):
    rng = random.Random(5)
    text = lambda n: [" ".join(rng.choice("abcdefgh") * 3 for _ in range(4)) + str(rng.random()) for _ in range(n)]
    rows = [(0, "", ""), (1, None, "one"), (2, "same\nsame", "same"), (3, "é\n\n\n", "é"), (4, None, None)]
    for i in range(5, 120):
        lines = text(rng.randrange(1, 60))
        edited = [line if rng.random() > i / 240 else text(1)[0] for line in lines] + text(i % 3)
        rows.append((i, "\n".join(lines), "\n".join(edited)))
    docs = spark.createDataFrame(rows, "doc_id long, a string, b string")
    out = fingerprint_versions(docs, "a", {"b": "b"})
    stored = out.withColumn("stored", fingerprint_likeness(F.col("fingerprint"), F.col("fingerprint_b"))).collect()
    told = 0
    for r in stored:
        want, different = shared(r.a or "", r.b or "")
        assert abs(r.near_b - want) < 1e-12
        assert r.stored is None or r.stored == r.near_b
        # One difference always peels; with more than there are cells nothing can.
        assert (r.stored is not None) if different <= 1 else True
        assert r.stored is None if different > CELLS else True
        told += r.stored is not None
    assert len(stored) == len(rows) and 30 < told < len(rows)
    missing = docs.limit(1).select(fingerprint_likeness(F.lit(None).cast("string"), F.lit("")).alias("x"))
    assert missing.first().x is None
