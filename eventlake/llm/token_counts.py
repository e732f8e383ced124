"""Token counts per document, looked up word by word.

The tokenizer is a SentencePiece BPE model. No piece of such a vocabulary
continues over the start of a new word, so merges never cross that point and a
text's token count is the sum over its pre-tokens (a run of spaces and the
characters up to the next space). Two tiers answer for a pre-token:

1. a table of the frequent ones, broadcast once. BPE merges a whole word into
   one piece only where it is frequent, so the vocabulary's own whole words are
   that table; its size is bounded by the vocabulary;
2. a cache in each task, filled by encoding what the table lacks.

Words are never shuffled, and the plan has no exchange at all.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.corpus import documents, whole_text

MODEL_FILE = "piece_bpe_32k.model"
MAX_TOKENS = 4096
CACHED_WORDS = 400_000  # entries of a task's cache before it starts afresh
TEXTS_AT_ONCE = 1000  # texts whose words are in memory together
CACHED_LENGTH = 64  # longer pre-tokens rarely recur and are not kept

SPACE_MARK = "▁"
_SPACED = re.compile(" +[^ ]*")


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def pre_tokens(text: str) -> list[str]:
    """The text cut before each new word, each part without its first space.

    The tokenizer puts one space before every text it encodes, so a part
    encoded alone gets that first space back. The empty text has no parts.
    """
    if not text:
        return []
    text = text.replace(SPACE_MARK, " ")
    words = text.split(" ")
    if "" in words:
        return [m[1:] for m in _SPACED.findall(" " + text)]
    return words


class PieceCounts:
    """Token counts of texts from two tiers: the shared table and this task's cache."""

    def __init__(self, frequent: dict[str, int], model) -> None:
        self.frequent, self.model = frequent, model
        self.known = dict(frequent)

    def __call__(self, texts: pd.Series) -> list[int]:
        runs = (texts[at : at + TEXTS_AT_ONCE] for at in range(0, len(texts), TEXTS_AT_ONCE))
        return [n for run in runs for n in self._count(run)]

    def _count(self, texts: pd.Series) -> list[int]:
        if len(self.known) > len(self.frequent) + CACHED_WORDS:
            self.known = dict(self.frequent)
        known, parts = self.known, [pre_tokens(t) for t in texts]
        missing = [w for w in set().union(*parts) if w not in known]
        known.update(zip(missing, map(len, self.model.encode(missing, num_threads=1))))
        counts = [sum(map(known.__getitem__, words)) for words in parts]
        for word in missing:
            if len(word) > CACHED_LENGTH:
                del known[word]
        return counts


def frequent_counts(model) -> dict[str, int]:
    """Token counts of the vocabulary's whole words (at most one per piece)."""
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    words = [p[1:] for p in pieces if p[0] == SPACE_MARK and SPACE_MARK not in p[1:] and len(p) > 1]
    counts = dict(zip(words, map(len, model.encode(words, num_threads=1))))
    return counts | {"": 1}  # a lone space mark is one piece


def count_tokens(
    docs: DataFrame, model_path: str | None = None, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Null and empty texts have no bytes and no tokens. Repeated rows are counted
    each; columns other than ``doc_id`` and ``text`` are ignored.
    """
    import sentencepiece

    with open(model_path or default_model_path(), "rb") as f:
        proto = f.read()
    frequent = frequent_counts(sentencepiece.SentencePieceProcessor(model_proto=proto))
    shared = docs.sparkSession.sparkContext.broadcast((proto, frequent))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import sentencepiece

        proto, frequent = shared.value
        counts = PieceCounts(frequent, sentencepiece.SentencePieceProcessor(model_proto=proto))
        for texts in batches:
            yield pd.Series(counts(texts), dtype="int64")

    text = whole_text()
    counted = docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        n_tokens(text).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def run_count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all stored documents."""
    return count_tokens(documents(spark, tables_dir))
