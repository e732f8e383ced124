"""Passages that an earlier document holds too, removed byte by byte.

A byte goes if it lies in a string of ``PASSAGE`` bytes that also starts in a document with
a smaller id. Such strings are neighbours in the corpus's suffix array. The array is built
by induced sorting (Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in
External Memory", 2013), as far as it is needed here:

1. *Sample.* Every window of ``PASSAGE`` bytes picks an anchor, its smallest ``ANCHOR``-byte
   string by hash. Equal windows pick equal anchors, and neighbouring windows mostly share
   one, so there are about as many anchors as the text has words / 3.
2. *Discard.* A suffix whose anchor no other document holds has no partner. Only the others
   go on, each with its context: the bytes of the windows that picked this anchor. Equal
   contexts have equal names (hashes); all but the first document's are repeats. A bitmap of
   fixed size tells most of the suffixes without a partner before they are shuffled.
3. *Sort and induce.* What is left to compare are different contexts of one anchor, each of
   them once. The suffixes at the anchors are sorted. The order of those one byte further
   left follows from the byte there and the order so far, and so do the common prefix
   lengths between neighbours. Where a length reaches ``PASSAGE``, windows are equal.
4. *Recurse.* An anchor with too many contexts for one task is replaced by longer strings
   around it, each for half of its windows, and they take the same way again.

Spark's shuffle holds the queue of suffixes between the steps, on disk where it has to. A
passage in a third of all documents is sorted once. No suffix array of the whole corpus is
stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.corpus import discard, documents, sent_to_tasks, stored

PASSAGE = 50
ANCHOR = 16
CROWD = 50_000  # contexts that one task sorts at once
SLOTS = 1 << 27  # bits that tell which anchors may be shared, 16 MB at any size of the corpus
_SLICE = 1 << 18
_LAST = (1 << 63) - 1

# ``start``, ``windows`` and ``at`` (both below 64) travel as one number, ``place``.
_ANCHORS = ("doc", "digest", "core", "name", "place")


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each string of ``size`` bytes, a power of two."""
    h, covered = data.astype(np.uint64) + np.uint64(1), 1
    while covered < size:
        h = h[:-covered] * np.uint64(0xD6E8FEB86659FD93) + h[covered:] * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(32)
        covered *= 2
    return h


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    covered = 1
    while 2 * covered <= size:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = size - covered
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def find_anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """``core, name, start, windows, at`` of each anchor of the texts that end at ``ends`` in ``data``.

    ``core`` is the hash of the anchor, ``name`` that of its context, ``start`` the first of
    the ``windows`` windows that picked it, and ``at`` how far behind ``start`` it begins.
    """
    if len(data) < PASSAGE:
        return (np.zeros(0, dtype=np.int64),) * 5
    hashes, low = _hashes(data, ANCHOR), np.uint64(0xFFFFFFFF)
    placed = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)  # the leftmost of equal ones
    picked = (_sliding_min(placed, PASSAGE - ANCHOR + 1) & low).astype(np.int64)
    end = np.repeat(ends, np.diff(ends, prepend=0))[: len(picked)]
    window = np.flatnonzero(np.arange(PASSAGE, PASSAGE + len(picked)) <= end)
    picked = picked[window]
    first = np.flatnonzero(np.diff(picked, prepend=-1))
    start, anchor, windows = window[first], picked[first], np.diff(first, append=len(picked))
    size, name = windows + PASSAGE - 1, windows.astype(np.uint64)
    pieces = -(-2 * PASSAGE // ANCHOR)
    for i in range(pieces + 1):  # overlapping strings that cover the context
        name = (name ^ hashes[start + (size - ANCHOR) * i // pieces]) * np.uint64(0x9E3779B97F4A7C15)
        name ^= name >> np.uint64(29)
    return hashes[anchor].view(np.int64), name.view(np.int64), start, windows, anchor - start


def _text_slices(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of texts, by number, of about ``_SLICE`` bytes."""
    first = 0
    while first < len(ends):
        begin = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, begin + _SLICE, side="right")), first + 1)
        yield first, last
        first = last


def _anchors(
    texts: DataFrame, columns: tuple[str, ...] = _ANCHORS, may_be_shared: Callable[[np.ndarray], np.ndarray] | None = None
) -> DataFrame:
    """The anchors of all texts (``doc, digest, text``), with the row they are from.

    With ``may_be_shared``, only those whose ``core`` it accepts.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text").cast(pa.large_binary())
            offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
            data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
            ends = offsets[1:] - offsets[0]
            for first, last in _text_slices(ends):
                begin = ends[first - 1] if first else 0
                inside = ends[first:last] - begin
                core, name, start, windows, at = find_anchors(data[begin : ends[last - 1]], inside)
                if may_be_shared:
                    kept = may_be_shared(core)
                    core, name, start, windows, at = (x[kept] for x in (core, name, start, windows, at))
                owner = np.searchsorted(inside, start, side="right")
                start = start - np.concatenate(([0], inside))[owner]
                row = batch.select(["doc", "digest"]).take(pa.array(first + owner))
                values = (core, name, start << 12 | windows << 6 | at)
                anchors = pa.RecordBatch.from_arrays([*row.columns, *map(pa.array, values)], list(_ANCHORS))
                yield anchors.select(list(columns))

    return texts.mapInArrow(scan, ", ".join(f"{name} long" for name in columns))


def _in_bitmap(shared: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test for tasks that accepts every ``core`` of ``shared``, and few others while these are few."""
    slot = F.col("core").bitwiseAND(F.lit(SLOTS - 1)) + 1
    slots = shared.select(F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("bit"))
    # Dealt by bucket first, so that not every task makes bitmaps of all buckets.
    parts = slots.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    bits = np.zeros(SLOTS // 8, np.uint8)
    for bucket, part in parts:
        bits[(bucket - 1) * len(part) : bucket * len(part)] = np.frombuffer(part, np.uint8)
    received = sent_to_tasks(shared.sparkSession, bits)

    def may_be_shared(core: np.ndarray) -> np.ndarray:
        slot = core & (SLOTS - 1)
        return (received()[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1

    return may_be_shared


def _unpacked(places: DataFrame) -> DataFrame:
    parts = ("place >> 12", "start"), ("place >> 6 & 63", "windows"), ("place & 63", "at")
    return places.selectExpr("doc", "digest", "core", "name", *[f"int({part}) AS {name}" for part, name in parts])


def _range_min(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first : last + 1]`` for each pair of bounds."""
    levels = [values]
    while 2 ** len(levels) <= len(values):
        half = 2 ** (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    level = np.log2(last - first + 1).astype(np.int64)
    out = np.empty(len(first), dtype=values.dtype)
    for i in np.unique(level):
        of = level == i
        out[of] = np.minimum(levels[i][first[of]], levels[i][last[of] + 1 - 2**i])
    return out


def earlier_windows(contexts: list[bytes], at: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each context a bit for each of its windows that a context of a smaller ``doc`` holds.

    Bit 0 is the first window. ``at`` is where the anchor begins in each context.
    """
    n, longest = len(contexts), 2 * PASSAGE
    padded = np.frombuffer(b"".join(c.ljust(longest, b"\0") for c in contexts), np.uint8).reshape(n, longest)
    size = np.array([len(c) for c in contexts])
    wide = np.pad(padded, ((0, 0), (0, PASSAGE)))
    right = np.take_along_axis(wide, at[:, None] + np.arange(56), axis=1)
    order = np.lexsort(np.ascontiguousarray(right).view(">u8").T[::-1])
    differ = right[order[1:]] != right[order[:-1]]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), 56)
    shared = np.concatenate(([0], shared))  # with the suffix before, in order
    found = np.zeros(n, dtype=np.int64)
    for back in range(PASSAGE - ANCHOR + 1):
        if back:  # suffixes one byte further left, ordered by that byte and the order so far
            there = np.flatnonzero(at[order] >= back)
            if not len(there):
                break
            byte = padded[order[there], at[order[there]] - back]
            by_byte = np.argsort(byte, kind="stable")
            there, byte = there[by_byte], byte[by_byte]
            same = np.flatnonzero(byte[1:] == byte[:-1])
            now = np.zeros(len(there), dtype=shared.dtype)
            now[same + 1] = 1 + _range_min(shared, there[same] + 1, there[same + 1])
            order, shared = order[there], now
        begin = at[order] - back
        real = begin + PASSAGE <= size[order]  # else this window picked another anchor
        group = np.flatnonzero(shared < PASSAGE)
        earliest = np.minimum.reduceat(np.where(real, doc[order], _LAST), group)
        earliest = np.repeat(earliest, np.diff(group, append=len(order)))
        hit = order[real & (earliest < doc[order])]
        found[hit] |= np.int64(1) << (at[hit] - back)
    return found


def _with_context(texts: DataFrame, places: DataFrame) -> DataFrame:
    """``places`` with ``context``, cut from their texts."""
    kept = [c for c in places.columns if c not in ("doc", "digest")]
    by_text = places.groupBy("doc", "digest").agg(F.collect_list(F.struct(*kept)).alias("places"))
    rows = texts.join(by_text, ["doc", "digest"]).select("doc", "digest", "text", F.explode("places").alias("p"))
    context = F.substring("text", F.col("p.start") + 1, F.col("p.windows") + PASSAGE - 1)
    return rows.select("doc", "digest", "p.*", context.alias("context"))


def _earlier(contexts: DataFrame, shards: int) -> DataFrame:
    """``core, name, earlier`` of contexts of which an earlier document holds a part."""

    def sort(shard: pa.Table) -> pa.Table:
        at, doc = shard.column("at").to_numpy(), shard.column("doc").to_numpy()
        found = earlier_windows(shard.column("context").to_pylist(), at.astype(np.int64), doc)
        return shard.select(["core", "name"]).append_column("earlier", pa.array(found))

    shard = F.pmod(F.xxhash64("core"), F.lit(shards))
    rows = contexts.select("core", "name", "at", "doc", "context", shard.alias("shard"))
    return rows.groupBy("shard").applyInArrow(sort, "core long, name long, earlier long").where("earlier <> 0")


def _halves(rows: DataFrame) -> DataFrame:
    """Each place cut in two, by how far its windows begin before the anchor.

    The windows of a half, ``low`` to ``high`` bytes before the anchor, have a longer
    string in common, which becomes its ``core``.
    """
    nearest = F.col("at") - F.col("windows") + 1
    middle = F.floor((F.col("low") + F.col("high") + 1) / 2).cast("int")

    def half(low: Column, high: Column) -> Column:
        at, last = F.least("at", high), F.greatest(nearest, low)
        begin, windows = F.col("at") - at, at - last + 1
        piece = F.struct(
            F.xxhash64(low, F.substring("context", F.col("at") - low + 1, low - high + PASSAGE)).alias("core"),
            F.xxhash64(F.substring("context", begin + 1, windows + PASSAGE - 1)).alias("name"),
            (F.col("start") + begin).alias("start"),
            windows.alias("windows"),
            at.alias("at"),
            low.alias("low"),
            high.alias("high"),
        )
        return F.when(at >= last, piece)

    pieces = F.array_compact(F.array(half(F.col("low"), middle - 1), half(middle, F.col("high"))))
    return rows.select("doc", "digest", F.explode(pieces).alias("piece")).select("doc", "digest", "piece.*")


def repeated_windows(texts: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``doc, digest, start, earlier``: where windows begin that an earlier document holds.

    Bit i of ``earlier`` stands for the window at ``start`` + i.
    """
    by_core = _anchors(texts, ("doc", "core")).groupBy("core").agg(F.min("doc").alias("a"), F.max("doc").alias("b"))
    shared = stored(by_core.where("a < b").select("core"), "shared-anchors")
    candidates = _anchors(texts, may_be_shared=_in_bitmap(shared))
    table = stored(_unpacked(candidates.join(shared.hint("shuffle_hash"), "core")), "anchor-places")
    discard(shared)
    places = table.withColumns({"low": F.lit(0), "high": F.lit(PASSAGE - ANCHOR)})
    found, key = [], ["core", "name"]
    while True:
        place = F.struct("doc", "digest", "start", "windows", "at")
        names = places.groupBy(*key).agg(F.min(place).alias("first"), F.max("doc").alias("last"))
        names = stored(names.select(*key, "first.*", "last"), "contexts")
        sizes = stored(names.groupBy("core").count().where("count > 1"), "contexts-per-anchor")
        crowded = sizes.where(F.col("count") > crowd).select("core")
        # A table of its own, so that this join's shuffle is gone when whole texts are shuffled.
        compared = names.drop("last").join(sizes.where(F.col("count") <= crowd).select("core"), "core")
        compared = stored(compared, "compared-contexts")
        shards = names.count() // CROWD + 1
        # Likewise, so that the shuffle of whole texts is gone when their contexts are shuffled.
        contexts = stored(_with_context(texts, compared).select("core", "name", "at", "doc", "context"), "context-bytes")
        discard(compared)
        earlier = stored(_earlier(contexts, shards), "earlier-windows")
        discard(contexts)
        settled = names.join(crowded, "core", "left_anti").join(earlier, key, "left")
        settled = settled.where("earlier is not null or last > doc").select(*key, F.col("doc").alias("first"), "earlier")
        every = F.expr("shiftleft(1L, windows) - 1")
        bits = F.when(F.col("doc") > F.col("first"), every).otherwise(F.col("earlier"))
        matched = places.join(settled.hint("shuffle_hash"), key).select("doc", "digest", "start", bits.alias("earlier"))
        found.append(stored(matched.where("earlier is not null"), "repeated-windows"))
        done = crowded.isEmpty()
        rest = None if done else stored(_halves(_with_context(texts, places.join(crowded, "core"))), "anchor-places")
        discard(table, names, sizes, earlier)
        if done:
            return reduce(DataFrame.unionByName, found)
        places = table = rest


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the repeated windows of each text."""
    bit = np.arange(PASSAGE - ANCHOR + 1)
    for batch in batches:
        out = []
        for text, places in zip(batch.column("text"), batch.column("places")):
            data = np.frombuffer(text.as_py(), np.uint8)
            edges = np.zeros(len(data) + 1, dtype=np.int64)
            if places.is_valid:
                start, earlier = (places.values.field(i).to_numpy()[:, None] for i in (0, 1))
                begin = (start + bit)[(earlier >> bit) & 1 == 1]
                edges += np.bincount(begin, minlength=len(edges))
                edges -= np.bincount(begin + PASSAGE, minlength=len(edges))
            gone = np.cumsum(edges[:-1]) > 0
            spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(),) * 3 + (pa.binary(),))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        )


def remove_repeated_passages(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    ``kept`` is what is left of the text's UTF-8 bytes, and ``n_spans`` counts the stretches
    that went. Null and empty texts stay empty. Rows with the same ``doc_id`` are one
    document and take nothing from each other. Rows without one count as the last document.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), text.alias("text"))
    texts = texts.withColumn("digest", F.xxhash64("text"))
    windows = repeated_windows(texts.select("doc", "digest", "text"), crowd)
    places = windows.groupBy("doc", "digest").agg(F.collect_list(F.struct("start", "earlier")).alias("places"))
    return texts.join(places, ["doc", "digest"], "left").select("doc_id", "text", "places").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def run_remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each stored document loses, and a digest of what it keeps."""
    cut = remove_repeated_passages(documents(spark, tables_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
