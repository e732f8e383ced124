"""Personal data in documents: e-mail and IP addresses, card and phone numbers.

Patterns find what is written in a standard way. A character tagger, trained on
spans that the patterns label in a bounded sample of documents, adds what is
written a little differently, such as a phone number without its plus sign.

The tagger reads overlapping windows. Every character takes its tag from the
window in which it lies farthest from an edge, so a text has one tag sequence
whatever the windows, and spans run across their borders. Each kind holds a
digit or an at sign; windows without either can't touch a span and are not
decoded. A span that the tagger adds must be free of others and pass its kind's
checks.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.corpus import documents, sent_to_tasks, whole_text
from eventlake.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
MAX_WINDOWS = 600  # labelled windows that the tagger is trained on
WINDOW, STEP = 64, 32
Span = tuple[int, int, int]  # index in KINDS, start, end

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Matches of a local part, an at sign and a dotted domain, found from the at sign."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((0, start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> list[Span]:
    """Spans of the standard forms, by kind, then start."""
    if not _TRIGGER.search(text):
        return []
    found = _emails(text)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = digits_of(m[0]) if m.end() - m.start() < 40 else ""
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(digits_of(m[0])) <= 15:
            found.append((3, m.start(), m.end()))
    return found


_PUNCTUATION = " .,;:@+-()_/\\|\"'=<>[]{}#*&%$!?\n\t"
_SYMBOLS = len(_PUNCTUATION) + 4


def symbols(text: str) -> np.ndarray:
    """Input classes: digits, upper-case and other letters, and each punctuation mark."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    table = np.full(128, len(_PUNCTUATION) + 3, dtype=np.int64)
    table[48:58], table[65:91], table[97:123] = (len(_PUNCTUATION) + k for k in range(3))
    table[[ord(c) for c in _PUNCTUATION]] = np.arange(len(_PUNCTUATION))
    return np.where(codes < 128, table[np.minimum(codes, 127)], len(_PUNCTUATION) + 2)


def labelled_windows(text: str) -> list[bytes]:
    """Training windows of a text around its spans: symbols, then tags (0, or the kind + 1).

    A phone number appears a second time without its plus sign.
    """
    spans, windows = pattern_spans(text), []
    for kind, start, end in spans:
        forms = [(text, spans)]
        if kind == 3:
            shift = lambda p: p - (p > start)
            forms.append((text[:start] + text[start + 1 :], [(k, shift(a), shift(b)) for k, a, b in spans]))
        for form, places in forms:
            low = max(0, min(start - (start * 7 + len(text)) % 24 - 4, len(form) - WINDOW))
            tags = np.zeros(max(len(form) - low, WINDOW), dtype=np.uint8)[:WINDOW]
            for k, a, b in places:
                tags[max(a - low, 0) : max(b - low, 0)] = k + 1
            part = symbols(form[low : low + WINDOW].ljust(WINDOW))
            windows.append(part.astype(np.uint8).tobytes() + tags.tobytes())
    return windows


def train_tagger(docs: DataFrame) -> Tagger | None:
    """A tagger fitted on at most ``MAX_WINDOWS`` windows, chosen by hash; None without any."""

    @F.pandas_udf("array<binary>")
    def windows(texts: pd.Series) -> pd.Series:
        return pd.Series([labelled_windows(t) for t in texts], dtype=object)

    with_digits = docs.select(whole_text().alias("text")).where(F.col("text").rlike("[0-9@]"))
    found = with_digits.select(F.explode(windows("text")).alias("w")).distinct()
    rows = found.orderBy(F.xxhash64("w"), "w").limit(MAX_WINDOWS).collect()
    if not rows:
        return None
    data = np.frombuffer(b"".join(r["w"] for r in rows), dtype=np.uint8).reshape(-1, 2, WINDOW).astype(np.int64)
    return Tagger(_SYMBOLS, len(KINDS) + 1).fit(data[:, 0], data[:, 1])


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans of equal tags in each text, from overlapping windows reconciled by position."""
    places, parts = [], []
    for number, text in enumerate(texts):
        triggers = np.array([m.start() for m in _TRIGGER.finditer(text)], dtype=np.int64)
        near = np.unique(np.concatenate([triggers // STEP - 1, triggers // STEP])) if len(triggers) else []
        padded = symbols(text) if len(triggers) else None
        for low in (int(k) * STEP for k in near):
            part = np.zeros(WINDOW, dtype=np.int64)
            own = padded[max(low, 0) : low + WINDOW]
            part[max(-low, 0) : max(-low, 0) + len(own)] = own
            places.append((number, low))
            parts.append(part)
    tags: dict[int, dict[int, np.ndarray]] = {}
    for at in range(0, len(parts), 1024):
        found = tagger.tag(np.stack(parts[at : at + 1024]))
        for (number, low), row in zip(places[at : at + 1024], found):
            # The middle half of a window is farther from its edges than from its neighbours'.
            middle = slice(WINDOW // 4, WINDOW - WINDOW // 4)
            if row[middle].any():
                tags.setdefault(number, {})[low + WINDOW // 4] = row[middle]
    spans: list[list[Span]] = [[] for _ in texts]
    for number, pieces in tags.items():
        kind, start, end = 0, 0, -1
        for low in sorted(pieces):
            for place in np.flatnonzero(pieces[low]).tolist():
                tag, here = int(pieces[low][place]), low + place
                if tag != kind or here != end:
                    if kind:
                        spans[number].append((kind - 1, start, end))
                    kind, start = tag, here
                end = here + 1
        spans[number].append((kind - 1, start, end))
    return spans


def plausible(kind: int, value: str) -> bool:
    """The checks of each kind, without those on its exact form."""
    digits = digits_of(value)
    if kind == 0:
        return bool(re.fullmatch(r"[^\s@]+@[^\s@]+", value))
    if kind == 1:
        return bool(re.fullmatch(r"[0-9]{1,3}([.:][0-9]{1,3}){3}", value)) and max(map(int, re.findall("[0-9]+", value))) <= 255
    if kind == 2:
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15 and bool(re.fullmatch(r"[0-9(][0-9().\x20-]+[0-9]", value)) and len(digits) < len(value)


def added_spans(text: str, known: list[Span], tagged: list[Span]) -> list[Span]:
    """Tagged spans, cut to whole words, that are free of known ones and plausible."""
    taken = sorted((a, b) for _, a, b in known)
    result = []
    for kind, start, end in tagged:
        start, end = max(start, 0), min(end, len(text))
        while start > 0 and text[start - 1].isalnum():
            start -= 1
        while end < len(text) and text[end].isalnum():
            end += 1
        while start < end and not (text[start].isalnum() or text[start] == "("):
            start += 1
        while start < end and not text[end - 1].isalnum():
            end -= 1
        if plausible(kind, text[start:end]) and not any(a < end and start < b for a, b in taken):
            result.append((kind, start, end))
            taken.append((start, end))
    return result


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


_COLUMNS = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with the personal data of its whole text.

    ``n_email, n_ip, n_card, n_phone`` count the standard forms, and
    ``base_sha256`` digests their spans. ``spans`` lists all spans, the tagger's
    included, as ``kind:start:end`` in code points, by kind, then start. Null
    and empty texts have none. Columns besides ``doc_id`` and ``text`` are ignored.
    """
    shared = sent_to_tasks(docs.sparkSession, train_tagger(docs))

    @F.pandas_udf(", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        texts, tagger, rows = texts.tolist(), shared(), []
        tagged = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
        for text, more in zip(texts, tagged):
            known = pattern_spans(text)
            kinds = [k for k, _, _ in known]
            digest = hashlib.sha256(joined(known).encode()).hexdigest()
            spans = sorted(known + added_spans(text, known, more))
            rows.append((*(kinds.count(k) for k in range(len(KINDS))), digest, joined(spans)))
        return pd.DataFrame(rows, columns=_COLUMNS)

    return docs.select("doc_id", scanned(whole_text()).alias("found")).select("doc_id", "found.*")


def run_find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all stored documents."""
    return find_personal_data(documents(spark, tables_dir))
