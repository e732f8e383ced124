"""Fingerprints that tell how much two versions of a document differ.

A text is cut into paragraphs: at line breaks, and within long lines at spaces
that the bytes before them select, so that an edit moves no other cut. The
digests of the paragraphs go into an invertible Bloom lookup table: each is
added to three of its cells, which hold a count, the sum of the digests and the
sum of their check values. A document's fingerprint is such a table.

Subtracting the tables of two versions cancels all that they share. From the
rest, *peeling* recovers the digests that differ: a cell that holds one digest
reveals it, and taking it out of its other cells reveals more. If the table is
too small for the differences, peeling stops early, and both versions are
sketched again in tables four times as large.

Fingerprints that were stored can be compared without their texts, by
``fingerprint_likeness``. Where they differ too much for that, it gives null.

The tables of all documents in a batch are laid end to end and peeled together,
so the work is array arithmetic, not a loop per document.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.corpus import whole_text

CELLS = 12  # of the stored fingerprint, and the first size that peeling tries
HASHES = 3
CUT_ONE_IN = 8  # spaces within a line that end a paragraph, on average
_AT_ONCE = 1 << 21  # characters that are cut and sketched together

_ODD_INT = 0x9E3779B97F4A7C15
_ODD = np.uint64(_ODD_INT)


def mix(x: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit hash of integers, different for each ``salt``."""
    x = x + np.uint64((salt + 1) * _ODD_INT % (1 << 64))
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def paragraph_digests(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, digest) of every paragraph; the n-th copy within a text has its own digest."""
    import xxhash

    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = b"\n".join([*encoded, b""])
    if not data:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    raw = np.frombuffer(data, dtype=np.uint8)
    cut = raw == 10
    spaces = np.flatnonzero(raw == 32)
    spaces = spaces[spaces >= 2]
    before = raw[spaces - 1].astype(np.uint32) * 31 + raw[spaces - 2]
    cut[spaces[(before * np.uint32(2654435769)) >> np.uint32(16) & np.uint32(0xFFFF) < 65536 // CUT_ONE_IN]] = True
    ends = np.flatnonzero(cut)
    starts = np.concatenate(([0], ends[:-1] + 1))
    real = ends > starts
    starts, ends = starts[real], ends[real]
    digest = xxhash.xxh64_intdigest
    found = [digest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
    digests = np.array(found, dtype=np.uint64)
    text = np.searchsorted(np.cumsum([len(e) + 1 for e in encoded]), starts, side="right")
    order = np.lexsort((digests, text))
    text, digests = text[order], digests[order]
    fresh = np.ones(len(text), dtype=bool)
    fresh[1:] = (text[1:] != text[:-1]) | (digests[1:] != digests[:-1])
    first = np.maximum.accumulate(np.where(fresh, np.arange(len(text)), 0))
    copy = (np.arange(len(text)) - first).astype(np.uint64)
    return text, np.where(copy == 0, digests, mix(digests + copy * _ODD, 7))


class Tables:
    """One lookup table of ``cells`` cells for each of ``n`` texts, end to end."""

    def __init__(self, n: int, cells: int) -> None:
        self.n, self.cells = n, cells
        self.count = np.zeros(n * cells, dtype=np.int64)
        self.keys = np.zeros(n * cells, dtype=np.uint64)
        self.checks = np.zeros(n * cells, dtype=np.uint64)

    def add(self, text: np.ndarray, digests: np.ndarray, sign: np.ndarray | int) -> np.ndarray:
        """Add digests (or take them out, by sign -1); returns the cells touched."""
        signs = np.broadcast_to(np.asarray(sign, dtype=np.int64), text.shape)
        keys = digests * signs.astype(np.uint64)
        checks = mix(digests, 99) * signs.astype(np.uint64)
        width, touched = self.cells // HASHES, []
        for j in range(HASHES):
            slot = (mix(digests, j + self.cells) % np.uint64(width)).astype(np.int64)
            at = text * self.cells + j * width + slot
            np.add.at(self.count, at, signs)
            np.add.at(self.keys, at, keys)
            np.add.at(self.checks, at, checks)
            touched.append(at)
        return np.concatenate(touched)

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """Take out all digests that can be recovered: (number per text, whether all were)."""
        found = np.zeros(self.n, dtype=np.int64)
        at = np.arange(len(self.count))
        while len(at):
            at = at[np.abs(self.count[at]) == 1]
            sign = self.count[at]
            key = self.keys[at] * sign.astype(np.uint64)
            pure = self.checks[at] * sign.astype(np.uint64) == mix(key, 99)
            text, key, sign = at[pure] // self.cells, key[pure], sign[pure]
            _, one = np.unique(mix(key, 5) + text.astype(np.uint64) * _ODD, return_index=True)
            found += np.bincount(text[one], minlength=self.n)
            at = np.unique(self.add(text[one], key[one], -sign[one])) if len(one) else one
        left = (self.count != 0) | (self.keys != 0)
        return found, ~left.reshape(self.n, self.cells).any(axis=1)

    def minus(self, other: Tables) -> Tables:
        """The tables of what only one side has; what both have cancels."""
        rest = Tables(self.n, self.cells)
        rest.count, rest.keys, rest.checks = self.count - other.count, self.keys - other.keys, self.checks - other.checks
        return rest

    def sizes(self) -> np.ndarray:
        """How many digests were added to each table."""
        return self.count.reshape(self.n, self.cells).sum(axis=1) // HASHES

    def strings(self) -> list[str]:
        """Each table as text: for every cell its count, digest sum and check sum."""
        parts = np.stack((self.count.view(np.uint64), self.keys, self.checks), axis=1).astype("<u8")
        return [base64.b64encode(table.tobytes()).decode() for table in parts.reshape(self.n, self.cells, 3)]

    @classmethod
    def read(cls, strings: list[str]) -> Tables:
        """The tables that ``strings`` wrote."""
        tables = cls(len(strings), CELLS)
        parts = np.frombuffer(b"".join(map(base64.b64decode, strings)), "<u8").astype(np.uint64).reshape(-1, 3)
        tables.count, tables.keys, tables.checks = parts[:, 0].copy().view(np.int64), parts[:, 1].copy(), parts[:, 2].copy()
        return tables


Digests = tuple[np.ndarray, np.ndarray]


def differing(a: Digests, b: Digests, first: Tables) -> np.ndarray:
    """How many paragraph digests each pair of texts doesn't share.

    ``first`` is the difference of their fingerprints, which is enough for most pairs.
    """
    n = first.n
    result, whole = first.peel()
    rest, cells = np.flatnonzero(~whole), CELLS * 4
    while len(rest):
        place = np.full(n, -1)
        place[rest] = np.arange(len(rest))
        tables = Tables(len(rest), cells)
        for (text, digests), sign in ((a, 1), (b, -1)):
            mine = place[text] >= 0
            tables.add(place[text[mine]], digests[mine], sign)
        found, whole = tables.peel()
        result[rest[whole]] = found[whole]
        rest, cells = rest[~whole], cells * 4
    return result


def shared_part(different: np.ndarray, a: Tables, b: Tables) -> np.ndarray:
    """Shared part of all paragraphs of each pair of texts, 1 if both have none."""
    return 1 - different / np.maximum(a.sizes() + b.sizes(), 1)


def fingerprint_likeness(a: Column, b: Column) -> Column:
    """How much the texts of two stored fingerprints share, 0 to 1, without the texts.

    Null if they differ in more paragraphs than fingerprints of ``CELLS`` cells can tell,
    which is at about half as many paragraphs as cells, or if one of the two is null.
    """

    @F.pandas_udf("double")
    def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
        result = np.full(len(one), np.nan)
        given = np.flatnonzero(one.notna() & other.notna())
        tables = [Tables.read(column.iloc[given].tolist()) for column in (one, other)]
        different, whole = tables[0].minus(tables[1]).peel()
        result[given[whole]] = shared_part(different, *tables)[whole]
        return pd.Series(result)

    return F.nanvl(likeness(a, b), F.lit(None).cast("double"))


def _chunks(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Rows in runs of about ``_AT_ONCE`` characters, one row at least."""
    size = sum(frame[c].str.len() for c in frame).cumsum() // _AT_ONCE
    for _, rows in frame.groupby(size.to_numpy(), sort=False):
        yield rows


def fingerprint_versions(docs: DataFrame, text: str, versions: dict[str, str]) -> DataFrame:
    """``docs`` with fingerprints of ``text`` and how near other texts are to it.

    ``versions`` maps a short name to a text column. Added are ``fingerprint``
    and, for every name, ``fingerprint_<name>`` and ``near_<name>``: the share
    of both texts' paragraphs that they have in common, 0 to 1. Equal texts
    have equal fingerprints and likeness 1. Null counts as the empty text.
    """
    names = list(versions)
    out = ["fingerprint", *(f"{p}_{n}" for n in names for p in ("fingerprint", "near"))]
    kinds = ", ".join(f"{c} {'double' if c.startswith('near_') else 'string'}" for c in out)

    @F.pandas_udf(kinds)
    def sketched(texts: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({c: [] for c in out})]
        for rows in _chunks(texts):
            result, tables = {}, {}
            digests = {c: paragraph_digests(rows[c].tolist()) for c in rows}
            for column, (text_no, values) in digests.items():
                tables[column] = Tables(len(rows), CELLS)
                tables[column].add(text_no, values, 1)
                result["fingerprint" if column == "own" else f"fingerprint_{column}"] = tables[column].strings()
            for name in names:
                different = differing(digests["own"], digests[name], tables["own"].minus(tables[name]))
                result[f"near_{name}"] = shared_part(different, tables["own"], tables[name])
            parts.append(pd.DataFrame(result)[out])
        return pd.concat(parts[1:] or parts, ignore_index=True)

    columns = [whole_text(text).alias("own"), *(whole_text(c).alias(n) for n, c in versions.items())]
    return docs.withColumn("_sketch", sketched(F.struct(*columns))).select(*docs.columns, "_sketch.*")
