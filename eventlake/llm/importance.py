"""Drawing the documents that look most like a target set of texts.

This is importance resampling on hashed word n-grams (Xie et al., "Data Selection
for Language Models via Importance Resampling", NeurIPS 2023):

1. A text's separators collapse to single spaces. One overlapped regular
   expression scan then stops at every word and gives the runs of one, two and
   three words that start there, whose CRC-32 picks a bucket.
2. Bucket counts of the corpus and of the target set give every bucket a gain, the
   logarithm of how much likelier it is in the target set.
3. A document's weight is the sum of its features' gains. Gumbel noise, fixed by the
   document's id, turns "the greatest scores" into a random draw by weight.

Every text is scanned once: its bucket numbers are stored, two bytes each, and the
weights are read off them. Tasks count buckets before anything is shuffled, and the
draw sorts ids and scores only.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.corpus import documents, stored
from eventlake.operators.keys import assign_dense_keys
from eventlake.sources.tables import read_table

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 5
SEED = 42

_WORD_CHARS = b"0123456789abcdefghijklmnopqrstuvwxyz"
# Lower-cases A-Z and turns every other ASCII character outside words into a space.
_FOLD = bytes(b if b >= 128 or b in _WORD_CHARS else 32 for b in bytes(range(256)).lower())
_RUNS = rb"(?<![^ ])([^ ]+)( [^ ]+)?( [^ ]+)?"


def feature_buckets(text: bytes, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words of a UTF-8 text, and the bucket of each of its word runs."""
    import regex

    folded = b" ".join(text.translate(_FOLD).split())
    crc, hashes, words = zlib.crc32, [], 0
    for run in regex.finditer(_RUNS, folded, overlapped=True):
        first, second, third = run.groups()
        words += 1
        value = crc(first)
        hashes.append(value)
        if second:
            value = crc(second, value)
            hashes.append(value)
        if third:
            hashes.append(crc(third, value))
    return words, (np.array(hashes, dtype=np.uint32) % buckets).astype("<u2")


def _featured(texts: DataFrame, *kept: str) -> DataFrame:
    """``kept``, ``n_words`` and ``features``: the buckets as two-byte numbers in a row."""

    @F.pandas_udf("n_words long, features binary")
    def features(column: pd.Series) -> pd.DataFrame:
        found = [feature_buckets(t) for t in column]
        return pd.DataFrame({"n_words": [n for n, _ in found], "features": [b.tobytes() for _, b in found]})

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return texts.select(*kept, features(text).alias("f")).select(*kept, "f.*")


def _bucket_counts(featured: DataFrame) -> np.ndarray:
    """How often each bucket occurs; at most ``BUCKETS`` numbers leave a task or reach the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for features in batch["features"]:
                total += np.bincount(np.frombuffer(features, "<u2"), minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})

    counts = featured.select("features").mapInPandas(count, "bucket long, n long")
    total = np.zeros(BUCKETS, dtype=np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = (
        (t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))
        for s, t in zip(corpus.tolist(), target.tolist())
    )
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise from a hash of the seed and the id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    uniform = (h + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED
) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` for every row of ``docs``.

    ``rank`` is 1, 2, 3, ... for the drawn documents, which are ``percent`` of those
    with at least ``min_words`` words, by falling score and then by ``doc_id``; it is
    null for the others. Null and empty texts have no features and weight 0. Repeated
    rows count and are drawn each, a null ``doc_id`` gets noise of its own and comes
    first among ties. An empty target set gives gains that depend on the corpus alone.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    featured = stored(_featured(docs, "doc_id"), "text-features")
    gains = bucket_gains(_bucket_counts(featured), _bucket_counts(_featured(target)))

    @F.pandas_udf("long")
    def weight(column: pd.Series) -> pd.Series:
        return pd.Series([int(gains[np.frombuffer(f, "<u2")].sum()) for f in column], dtype="int64")

    long_enough = F.col("n_words") >= min_words
    scored = featured.select(
        "doc_id",
        "n_words",
        F.expr("octet_length(features) div 2").alias("n_features"),
        weight("features").alias("weight"),
    ).withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed))
    order = [F.desc(long_enough), F.desc("score"), F.asc("doc_id"), F.asc("n_features")]
    numbered = assign_dense_keys(scored, order, "place")
    drawn = percent * featured.where(long_enough).count() // 100
    return numbered.withColumn("rank", F.when(F.col("place") <= drawn, F.col("place"))).drop("place")


def run_draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents, with the rank of those drawn as most like the benchmark."""
    drawn = draw_like_target(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
