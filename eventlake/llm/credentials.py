"""Secrets in documents, including credentials spread over several parts.

Three patterns report on their own: an assignment to a secret-sounding name, an
access identifier with its well-known prefix, and a long run of hex digits.

Other parts of a credential say little alone: a user or client identifier, a
bare high-entropy string, a service address. They are *weak* candidates. Within
a scope -- a stretch of text around an anchor -- identifiers, secrets and
endpoints are joined by interval, and a weak candidate is reported only if a
complementary part stands in its scope: a secret near an identifier or an
endpoint, an identifier or an endpoint near a secret.

Candidates lie in order of position, so the interval join is a bisection per
candidate; all of it happens in the task that read the document.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.corpus import documents, whole_text

SCOPE_CHARS = 200  # parts of one credential stand at most this far apart

ASSIGNED = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")  # a run of hex digits is matched whole or not at all

IDENTIFIER = re.compile(
    r"\b(?:access_?key_?id|client_?id|account_?id|user_?name|login)\b[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+_.@-]{4,})",
    re.IGNORECASE | re.ASCII,
)
BARE_SECRET = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{24,}={0,2}(?![A-Za-z0-9+/_=-])")
ENDPOINT = re.compile(r"\b[a-z][a-z0-9+.-]{1,15}://[A-Za-z0-9.-]+(?::[0-9]+)?", re.ASCII)

ADDRESS = re.compile(r"\b[a-z][a-z0-9+.-]{1,15}://[^\s\"'<>]+", re.ASCII)

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "identifier", "secret", "endpoint")
Span = tuple[int, int, int]  # start, index in KINDS, end


def strong_spans(text: str) -> list[Span]:
    """Spans that are reported by themselves, in order of start and kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def looks_random(word: str) -> bool:
    """Letters of both cases and digits, in many different characters."""
    kinds = any(c.islower() for c in word) + any(c.isupper() for c in word)
    return kinds == 2 and any(c.isdigit() for c in word) and len(set(word)) >= 12


def apart_from(spans: list[tuple[int, int]]) -> Callable[[int, int], bool]:
    """Tells whether a stretch from start to end overlaps none of ``spans``."""
    starts, ends = sorted(s for s, _ in spans), sorted(e for _, e in spans)
    return lambda start, end: bisect_left(starts, end) == bisect_right(ends, start)


def near(span: Span, starts: list[int], ends: list[int], scope: int) -> bool:
    """Whether any interval, given by sorted starts and ends, reaches into the scope."""
    return bisect_right(starts, span[2] + scope) > bisect_left(ends, span[0] - scope)


def linked_spans(text: str, strong: list[Span], scope: int = SCOPE_CHARS) -> list[Span]:
    """Weak candidates that have a complementary part in their scope."""
    identifiers = [(m.start(1), 3, m.end(1)) for m in IDENTIFIER.finditer(text)]
    endpoints = [(m.start(), 5, m.end()) for m in ENDPOINT.finditer(text)] if "://" in text else []
    if not (identifiers or endpoints or any(kind == 1 for _, kind, _ in strong)):
        return []  # nothing that a bare secret could belong to
    free = apart_from([(s, e) for s, _, e in strong])
    # An identifier or a web address must not be its own secret.
    addresses = [m.span() for m in ADDRESS.finditer(text)] if "://" in text else []
    named = apart_from([(s, e) for s, _, e in identifiers] + addresses)
    secrets = [
        (m.start(), 4, m.end())
        for m in BARE_SECRET.finditer(text)
        if looks_random(m[0]) and free(*m.span()) and named(*m.span())
    ]
    part = lambda spans: (sorted(s for s, _, _ in spans), sorted(e for _, _, e in spans))
    names = part(identifiers + endpoints + [x for x in strong if x[1] == 1])
    values = part(secrets + [x for x in strong if x[1] != 1])
    found = [x for x in secrets if near(x, *names, scope)]
    return found + [
        x for x in identifiers + endpoints if free(x[0], x[2]) and near(x, *values, scope)
    ]


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(text: str) -> tuple[int, int, int, str, str]:
    strong = strong_spans(text)
    kinds = [kind for _, kind, _ in strong]
    return (
        kinds.count(0),
        kinds.count(1),
        kinds.count(2),
        hashlib.sha256(joined(strong).encode()).hexdigest(),
        joined(sorted(strong + linked_spans(text, strong))),
    )


_COLUMNS = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]


def find_credentials(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with the secrets of its whole text.

    ``n_assign, n_access, n_hex`` count the patterns that report alone and
    ``base_sha256`` digests their spans. ``spans`` lists all spans, linked ones
    included, as ``kind:start:end`` in code points, by start. Null and empty
    texts have no spans. Columns besides ``doc_id`` and ``text`` are ignored.
    """

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan(t) for t in texts], columns=_COLUMNS)

    return docs.select("doc_id", scanned(whole_text()).alias("found")).select("doc_id", "found.*")


def run_find_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all stored documents."""
    return find_credentials(documents(spark, tables_dir))
