"""Quality scores of documents by their nearest labelled neighbours.

A text is described by the frequencies of its byte trigrams, hashed to a fixed
number of terms, and by how often it repeats words. Latent semantic analysis (a
truncated singular value decomposition of the labelled texts' weighted terms)
turns that into a short vector. The labelled vectors are broadcast; their number
is bounded by ``MAX_LABELLED``. Every document is then compared with all of them
in blocks of exact cosine products, and its nearest neighbours vote with weights
that grow with their similarity.

Labels, language, source and id of a document are never part of its vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.corpus import documents, sent_to_tasks, whole_text
from eventlake.sources.tables import read_table

MAX_LABELLED = 6000  # labelled documents that a model is fitted on
TERMS = 2048
DIMENSIONS = 64
NEIGHBOURS = 15
ACCEPTED_SCORE = 0.3
HELD_OUT_FOLDS = 5
_ROWS_AT_ONCE = 512


def terms(text: str) -> np.ndarray:
    """Square roots of the term frequencies; zero for an empty text."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8).astype(np.uint32)
    result = np.zeros(TERMS, dtype=np.float32)
    if len(raw) > 2:
        codes = (raw[:-2] * 961 + raw[1:-1] * 31 + raw[2:]) * np.uint32(2654435769) >> np.uint32(16)
        result[: TERMS - 1] = np.bincount(codes % (TERMS - 1), minlength=TERMS - 1)
        result /= len(raw) - 2
    words = text.split()
    result[-1] = sum(map(str.__eq__, words, words[1:])) / max(len(words), 1)
    return np.sqrt(result)


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Rows of unit length; rows of zeros stay."""
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length == 0, 1, length)


@dataclass
class NeighbourModel:
    weights: np.ndarray  # by term
    projection: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled documents x dimensions
    labels: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, seed: int = 0) -> NeighbourModel:
        """Latent vectors of labelled term rows, by a randomised decomposition."""
        if not len(rows):
            rows, labels = np.zeros((1, TERMS), np.float32), np.ones(1)
        weights = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))).astype(np.float32) + 1
        x = rows * weights
        probe = np.random.default_rng(seed).standard_normal((min(DIMENSIONS + 16, len(rows)), len(rows)))
        basis = probe.astype(np.float32) @ x
        for _ in range(3):
            basis = np.linalg.qr(basis.T)[0].T
            basis = (basis @ x.T) @ x
        axes = np.linalg.qr(basis.T)[0]
        _, _, turn = np.linalg.svd(x @ axes, full_matrices=False)
        projection = (axes @ turn.T)[:, :DIMENSIONS].astype(np.float32)
        return cls(weights, projection, scaled(x @ projection), labels.astype(np.float32))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest neighbours.

        A row of zeros is near nothing and gets the share among all labels.
        """
        cosines = scaled((rows * self.weights) @ self.projection) @ self.vectors.T
        k = min(NEIGHBOURS, cosines.shape[1])
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-3) ** 8
        shares = (votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1)
        return np.where(rows.any(axis=1), shares, self.labels.mean())


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are kept for testing: one fold of the ids' checksums."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> NeighbourModel:
    """Fit on at most ``MAX_LABELLED`` labelled documents outside the held-out fold.

    Which ones is decided by a hash of their ids. Rows without an id or a
    quality label are ignored; repeated ones count once.
    """

    @F.pandas_udf("binary")
    def term_rows(texts: pd.Series) -> pd.Series:
        return pd.Series([terms(t).astype(np.float16).tobytes() for t in texts])

    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out())
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MAX_LABELLED)
    )
    rows = (
        docs.select("doc_id", whole_text().alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", term_rows("text").alias("terms"))
        .dropDuplicates(["doc_id"])
        .toPandas()
        .sort_values("doc_id")
    )
    counts = np.frombuffer(b"".join(rows["terms"]), dtype=np.float16).reshape(-1, TERMS)
    return NeighbourModel.fit(counts.astype(np.float32), rows["quality"].to_numpy(dtype=np.float32))


def quality_score(docs: DataFrame, model: NeighbourModel) -> Column:
    """The score of the whole text, 0 to 1; an empty text gets the share of label 1."""
    shared = sent_to_tasks(docs.sparkSession, model)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        result = [np.zeros(0)]
        for at in range(0, len(texts), _ROWS_AT_ONCE):
            rows = np.stack([terms(t) for t in texts[at : at + _ROWS_AT_ONCE]])
            result.append(shared().score(rows))
        return pd.Series(np.clip(np.concatenate(result), 0, 1).astype(float))

    return scores(whole_text())


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``predicted`` is 1 from a score of ``ACCEPTED_SCORE``. Without any labels
    every document gets score 1. Columns other than id and text are ignored.
    """
    scored = docs.select(
        "doc_id", held_out().alias("held_out"), quality_score(docs, fit_quality_model(docs, labels)).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier rejects."""
    score = quality_score(docs, fit_quality_model(docs, labels))
    return docs.where(score >= ACCEPTED_SCORE)


def run_score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all stored documents."""
    return score_documents(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
