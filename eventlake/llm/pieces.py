"""Texts as sequences of subword pieces, and back.

Encoding finds the segmentation with the highest sum of log scores (the Viterbi
path of a unigram model). Pieces are looked up in a double-array trie: from
state ``s``, byte ``b`` leads to ``t = base[s] + b`` if ``check[t] == s``. A
character without a piece of its own falls back to one piece per byte. Spaces
are written as a marker, one is put before the text, and decoding reverses both.

No piece continues over the start of a new word, so the best path of a text is
made of the best paths of its words. A task encodes each distinct word once:
all new words of a batch lie end to end in one array, are matched against the
trie together, and their paths advance side by side, one position at a time.

The model file supplies the pieces. Its scores are merge ranks; by Zipf's law
they become log probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.corpus import documents, sent_to_tasks, whole_text
from eventlake.llm.token_counts import CACHED_WORDS, SPACE_MARK, default_model_path, pre_tokens

BYTE_PENALTY = 10.0  # log score of a byte piece below that of the rarest piece
TEXTS_AT_ONCE = 200  # texts whose pieces a task holds at a time
WORDS_AT_ONCE = 30_000
_MARK = SPACE_MARK.encode()


@dataclass
class DoubleArrayTrie:
    """Byte strings in two arrays; ``value`` is -1 where no string ends."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, words: dict[bytes, int]) -> DoubleArrayTrie:
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for word, number in words.items():
            at = 0
            for byte in word:
                if byte not in children[at]:
                    children[at][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                at = children[at][byte]
            ends[at] = number
        size = len(children) + 256 * sum(len(c) > 1 for c in children) + 512
        base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        used, queue = bytearray(size), [(0, 0)]
        used[0], value[0] = 1, ends[0]
        # Nodes with one branch fill the gaps; the search for wider ones never goes back.
        gap, wide, last = 1, 1, 0
        for node, state in queue:
            branches = children[node]
            if not branches:
                continue
            if len(branches) == 1:
                byte = next(iter(branches))
                gap = used.index(0, max(gap, byte + 1))
                at = gap - byte
            else:
                at = wide
                while any(used[at + b] for b in branches):
                    at += 1
                wide = at
            base[state] = at
            for byte, child in branches.items():
                used[at + byte], check[at + byte], value[at + byte] = 1, state, ends[child]
                last = max(last, at + 256)
                queue.append((child, at + byte))
        base, check, value = (x[: last + 256].copy() for x in (base, check, value))
        return cls(base, check, value)


@dataclass
class PieceModel:
    pieces: list[bytes]  # text of each piece; of a byte piece, the byte itself
    scores: np.ndarray
    byte_ids: np.ndarray  # id of the piece for each byte value
    trie: DoubleArrayTrie

    @classmethod
    def build(cls, scored: dict[str, tuple[int, float]], byte_ids: list[int], size: int) -> PieceModel:
        """``scored`` has id and log score by piece; ids run below ``size``."""
        pieces, scores = [b""] * size, np.zeros(size)
        for piece, (number, score) in scored.items():
            pieces[number], scores[number] = piece.encode(), score
        for byte, number in enumerate(byte_ids):
            pieces[number] = bytes([byte])
        trie = DoubleArrayTrie.build({p.encode(): n for p, (n, _) in scored.items()})
        return cls(pieces, scores, np.array(byte_ids), trie)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Pieces of a SentencePiece model file with byte pieces."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
        ranks = {i: -model.get_score(i) for i in range(size) if not special(i)}
        total = np.log(sum(1 / (r + 2) for r in ranks.values()))
        # Multiples of a power of two add up exactly, so equal paths have equal sums.
        score = lambda rank: round((-np.log(rank + 2) - total) * 4096) / 4096
        scored = {model.id_to_piece(i): (i, score(r)) for i, r in ranks.items()}
        return cls.build(scored, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], size)

    def matches(self, data: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) of all pieces in ``data``; none passes its position's ``stop``.

        Characters without a piece appear as piece -1.
        """
        heads = np.flatnonzero((data & 0xC0) != 0x80)  # not inside a character
        trie, found = self.trie, []
        start, at, state = heads, heads, np.zeros(len(heads), np.int32)
        while len(at):
            following = trie.base[state] + data[at]
            on = (trie.check[following] == state) & (trie.base[state] > 0)
            start, at, state = start[on], at[on] + 1, following[on]
            piece = trie.value[state]
            ends = piece >= 0
            found.append((start[ends], at[ends], piece[ends]))
            more = at < stop[start]
            start, at, state = start[more], at[more], state[more]
        starts, ends, pieces = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in zip(*found))
        next_head = np.minimum(np.append(heads[1:], len(data)), stop[heads]) if len(heads) else heads
        size = np.zeros(len(data) + 1, np.int64)
        size[heads] = next_head
        single = np.zeros(len(data) + 1, bool)
        single[starts[ends == size[starts]]] = True
        alone = heads[~single[heads]]
        return (
            np.concatenate((starts, alone)),
            np.concatenate((ends, size[alone])),
            np.concatenate((pieces, np.full(len(alone), -1))),
        )

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Piece ids of each word as packed 32-bit integers. Of equally good paths,
        the one with the longest last piece is taken."""
        if not words:
            return []
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.array([len(w) for w in words])
        word_end = np.cumsum(lengths)
        word_start = word_end - lengths
        begin = np.repeat(word_start, lengths)
        start, end, piece = self.matches(data, np.repeat(word_end, lengths))
        lowest = self.scores.min() - BYTE_PENALTY
        gain = np.where(piece >= 0, self.scores[piece], lowest * (end - start))
        # Ends are kept one place back, as the end of a word is the start of the next.
        depth = start - begin[start]
        order = np.argsort(depth, kind="stable")
        start, last, piece, gain = start[order], end[order] - 1, piece[order], gain[order]
        best, back = np.full(len(data), -np.inf), np.zeros(len(data), np.int64)
        cuts = np.concatenate(([0], np.cumsum(np.bincount(depth)))).tolist()
        for level, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a == b:
                continue
            total = gain[a:b] + (best[start[a:b] - 1] if level else 0)
            better = total > best[last[a:b]]
            best[last[a:b][better]] = total[better]
            back[last[a:b][better]] = np.arange(a, b)[better]
        path, at = [], word_end - 1
        while len(at):
            step = back[at]
            path.append(step)
            going = start[step] > begin[start[step]]
            at = start[step[going]] - 1
        steps = np.concatenate(path)
        steps = steps[np.argsort(start[steps])]
        size = np.where(piece[steps] >= 0, 1, last[steps] - start[steps] + 1)
        ids = np.repeat(piece[steps], size)
        first = np.repeat(np.cumsum(size) - size, size)
        place = np.repeat(start[steps], size) + np.arange(len(ids)) - first
        ids = np.where(ids >= 0, ids, self.byte_ids[data[place]]).astype("<i4").tobytes()
        counts = np.zeros(len(data) + 1, np.int64)
        np.add.at(counts, start[steps] + 1, size)
        total = np.cumsum(counts) * 4
        return [ids[a:b] for a, b in zip(total[word_start].tolist(), total[word_end].tolist())]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of pieces; invalid UTF-8 becomes U+FFFD."""
        data = b"".join(map(self.pieces.__getitem__, ids.tolist()))
        return data.decode("utf-8", "replace").replace(SPACE_MARK, " ")[1:]


class TextEncoder:
    """Encodes texts by way of their words, which it remembers for the task."""

    def __init__(self, model: PieceModel) -> None:
        self.model, self.known = model, {}

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        parts = [pre_tokens(t) for t in texts]
        missing = [w for w in set().union(*parts) if w not in self.known]
        for at in range(0, len(missing), WORDS_AT_ONCE):
            words = missing[at : at + WORDS_AT_ONCE]
            units = [_MARK + w.replace(" ", SPACE_MARK).encode("utf-8", "replace") for w in words]
            self.known.update(zip(words, self.model.encode_words(units)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, p)), "<i4") for p in parts]


def decode_pieces(ids: Column, docs: DataFrame, model: PieceModel) -> Column:
    """The text of each array of piece ids."""
    shared = sent_to_tasks(docs.sparkSession, model)

    @F.pandas_udf("string")
    def decoded(rows: pd.Series) -> pd.Series:
        return pd.Series([shared().decode(np.asarray(r, dtype=np.int64)) for r in rows], dtype=object)

    return decoded(ids)


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id, piece_ids, n_pieces, restored`` for every row of ``docs``.

    ``restored`` tells whether decoding gives back the text exactly. It does
    unless the text itself holds the space marker, which decodes as a space.
    Null and empty texts have no pieces. Other columns are ignored.
    """
    shared = sent_to_tasks(docs.sparkSession, PieceModel.load(model_path or default_model_path()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared()
        encoder = TextEncoder(model)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = part.column("text").to_pylist()
                rows = encoder(texts)
                sizes = np.array([len(ids) for ids in rows], np.int64)
                offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                columns = {
                    "doc_id": part.column("doc_id"),
                    "piece_ids": pa.ListArray.from_arrays(offsets, np.concatenate(rows)),
                    "n_pieces": pa.array(sizes),
                    "restored": pa.array([model.decode(ids) == text for ids, text in zip(rows, texts)]),
                }
                yield pa.RecordBatch.from_pydict(columns)

    named = docs.select("doc_id", whole_text().alias("text"))
    id_type = named.schema["doc_id"].dataType.simpleString()
    return named.mapInArrow(encoded, f"doc_id {id_type}, piece_ids array<int>, n_pieces long, restored boolean")


def run_encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents as pieces, each checked by decoding it."""
    return encode_documents(documents(spark, tables_dir))
