"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

1. Each text becomes a 64-bit fingerprint of its word shingles. Equal
   fingerprints are merged by a count per fingerprint, so that a text copied a
   million times costs as much as one.
2. Two fingerprints that differ in at most ``d`` bits agree on at least ``k`` of
   ``d + k`` blocks of bits. Distinct fingerprints are dealt out by each choice of
   ``k`` blocks and their values; a pair that is to be linked meets in at least one
   such cell. ``k`` grows with their number, so that cells don't fill up: one block
   has 12 bits, two have 21 and three have 27.
3. A cell is searched with a hierarchical index. Fingerprints are sorted by
   Gray rank, which puts those with long common patterns side by side. A node
   covers a run of them and stores the bits on which all of its members agree,
   as far as its parent doesn't hold them. On the way down, a query adds up its
   differences from these patterns, and drops a node, with all that is below,
   as soon as the sum exceeds ``d``.
4. A cell returns its links as stars (each fingerprint and the first one of its
   group), never all pairs, and the stars are merged into components.

A crowded cell is cut into chunks, and every pair of chunks is a task of its
own, so no task holds more than ``2 * CHUNK`` fingerprints and no link is lost.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.corpus import DOCUMENT_COLUMNS, documents, stored, whole_text
from eventlake.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
CHUNK = 4096
FANOUT = 16
_HASHES_AT_ONCE = 1 << 16


def shingle_fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, 0 for a text without words.

    A-Z are lower-cased, words end at ASCII white space. A bit is set if it is
    set in over half of the shingles' XXH64 values, repeats included.
    """
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = min(size, len(words)) - 1
    spans = zip(starts.tolist(), (ends[last:] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[at : at + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints in Gray order under nodes that hold their common bits."""

    def __init__(self, codes: np.ndarray, fanout: int = FANOUT) -> None:
        """``codes`` must be in Gray order."""
        self.fanout = fanout
        full = np.full(len(codes), ~np.uint64(0), dtype=np.uint64)
        levels = [(codes, full)]
        while len(levels[-1][0]) > fanout:
            pattern, mask = levels[-1]
            cuts = np.arange(0, len(pattern), fanout)
            ones = np.bitwise_and.reduceat(pattern & mask, cuts)
            zeros = np.bitwise_and.reduceat(~pattern & mask, cuts)
            levels.append((ones, ones | zeros))
        self.levels = []  # from the top; a mask without the bits its parent has
        above = None
        for pattern, mask in reversed(levels):
            own = mask if above is None else mask & ~np.repeat(above, fanout)[: len(mask)]
            self.levels.append((pattern, own))
            above = mask

    def within(self, queries: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (query, code) of at most ``bits`` differences, as positions."""
        top = len(self.levels[0][0])
        query = np.repeat(np.arange(len(queries)), top)
        node = np.tile(np.arange(top), len(queries))
        differences = np.zeros(len(query), dtype=np.uint8)
        for depth, (pattern, mask) in enumerate(self.levels):
            if depth:
                children = node[:, None] * self.fanout + np.arange(self.fanout)
                real = children < len(pattern)
                query = np.broadcast_to(query[:, None], children.shape)[real]
                differences = np.broadcast_to(differences[:, None], children.shape)[real]
                node = children[real]
            differences = differences + np.bitwise_count((queries[query] ^ pattern[node]) & mask[node])
            near = differences <= bits
            query, node, differences = query[near], node[near], differences[near]
        return query, node


def linked_groups(codes: np.ndarray, bits: int, at_once: int = 128) -> np.ndarray:
    """For each code, in Gray order, the position of the first code of its group."""
    index, group = GrayIndex(codes), np.arange(len(codes))
    for start in range(0, len(codes), at_once):
        query, other = index.within(codes[start : start + at_once], bits)
        query = query + start
        while True:  # hook the larger group under the smaller until all links agree
            a, b = group[query], group[other]
            apart = a != b
            if not apart.any():
                break
            query, other, a, b = query[apart], other[apart], a[apart], b[apart]
            np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
            while (group[group] != group).any():
                group = group[group]
    return group


def blocks_per_cell(n: int, bits: int) -> int:
    """How many blocks must agree for ``n`` fingerprints to fill cells with ``CHUNK`` at most, on average."""
    return next((k for k in (1, 2) if n <= CHUNK << (64 * k // (bits + k))), 3)


def _cells(distinct: DataFrame, bits: int) -> DataFrame:
    """Distinct fingerprints by cell and tile; a tile is a pair of a cell's chunks."""
    n = distinct.count()
    agreeing = blocks_per_cell(n, bits)
    edges = [64 * i // (bits + agreeing) for i in range(bits + agreeing + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    # Cells of several blocks may hold few fingerprints each. Leaving out high bits of the
    # last block joins them, up to a quarter of CHUNK, and saves calls.
    width = 64 * agreeing // (bits + agreeing)
    spare = 0 if agreeing == 1 else max(0, width - max(4 * n // CHUNK, 1).bit_length())
    choices = []
    for chosen in combinations(range(len(masks)), agreeing):
        last = edges[chosen[-1] + 1]
        kept = sum(masks[i] for i in chosen) & ((1 << max(last - spare, edges[chosen[-1]])) - 1)
        choices.append(kept - (1 << 64) if kept >> 63 else kept)
    blocks = F.array(
        *[F.struct(F.lit(i).alias("block"), F.col("code").bitwiseAND(F.lit(kept)).alias("value")) for i, kept in enumerate(choices)]
    )
    dealt = distinct.select("code", F.explode(blocks).alias("cell")).select("code", "cell.*")
    crowded = (
        dealt.groupBy("block", "value").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > CHUNK)
        .select("block", "value", F.ceil(F.col("n") / CHUNK).cast("int").alias("chunks"))
    )
    chunks = F.coalesce("chunks", F.lit(1))
    chunk = F.pmod(F.xxhash64("code"), chunks).cast("int")
    tiles = F.transform(
        F.sequence(F.lit(0), chunks - 1),
        lambda j: F.struct(F.least(chunk, j).alias("low"), F.greatest(chunk, j).alias("high")),
    )
    return dealt.join(crowded, ["block", "value"], "left").select(
        "block", "value", "code", F.explode(tiles).alias("tile")
    )


def fingerprint_components(distinct: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """``code, component`` for distinct ``code`` values linked at ``bits`` or fewer."""

    def search(cell: pa.Table) -> pa.Table:
        codes = np.unique(cell.column("code").to_numpy()).view(np.uint64)
        codes = codes[np.argsort(gray_rank(codes))]
        group = linked_groups(codes, bits)
        moved = np.flatnonzero(group != np.arange(len(codes)))
        return pa.table({"src": codes[group[moved]].view(np.int64), "dst": codes[moved].view(np.int64)})

    cells = _cells(distinct, bits)
    links = cells.groupBy("block", "value", "tile").applyInArrow(search, "src long, dst long")
    return connected_components(distinct.select(F.col("code").alias("node")), links).select(
        F.col("node").alias("code"), "component"
    )


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text as a 64-bit integer."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        codes = np.array([shingle_fingerprint(t) for t in texts], dtype=np.uint64)
        return pd.Series(codes.view(np.int64))

    return of(text)


def near_duplicates(docs: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links of at most ``bits``
    differing bits lead to, the row's own included. Null and empty texts have
    fingerprint zero and are linked like others. A null ``doc_id`` never names
    a component unless no other row is in it. Other columns are ignored.
    """
    coded = stored(docs.select("doc_id", fingerprint(whole_text()).alias("code")), "fingerprints")
    firsts = coded.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    firsts = stored(firsts, "distinct-fingerprints")
    groups = firsts.join(fingerprint_components(firsts.select("code"), bits), "code")
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(groups.join(smallest, "component").select("code", "component_id"), "components")
    return coded.join(named, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates.

    The document with the smallest ``doc_id`` stays; of rows that repeat an id,
    one stays. Rows without an id count as documents of their own.
    """
    firsts = near_duplicates(docs.where("doc_id is not null"), bits)
    kept = firsts.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicates(documents(spark, tables_dir).select(*DOCUMENT_COLUMNS))
