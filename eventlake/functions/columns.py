"""Column expressions shared by the jobs.

Every function here returns a built-in Spark ``Column`` so that it stays inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitude bins of the hourly frequency report: label, lower edge (inclusive),
# upper edge (exclusive). Magnitudes of 6 and above fall into ">6".
MAGNITUDE_BINS = (
    ("0-1", 0.0, 1.0),
    ("1-2", 1.0, 2.0),
    ("2-3", 2.0, 3.0),
    ("3-4", 3.0, 4.0),
    ("4-5", 4.0, 5.0),
    ("5-6", 5.0, 6.0),
)
TOP_BIN_LABEL = ">6"
TOP_BIN_EDGE = 6.0

# Midnight of 1970-01-01 without a time zone: the origin of epoch milliseconds.
_EPOCH_NTZ_TEXT = "1970-01-01 00:00:00"

# White space at either end of a text value, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds to a UTC ``TIMESTAMP_NTZ`` that keeps milliseconds.

    Adding milliseconds to the NTZ epoch never consults the session time zone,
    unlike ``timestamp_millis``.
    """
    epoch = F.lit(_EPOCH_NTZ_TEXT).cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", _col(c), epoch)


def epoch_ms(ts: Column | str) -> Column:
    """A UTC ``TIMESTAMP_NTZ`` as epoch milliseconds, rounded down."""
    epoch = F.lit(_EPOCH_NTZ_TEXT).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, _col(ts))
    return ((micros - F.pmod(micros, F.lit(1000))) / 1000).cast("long")


def hour_of_day(ts: Column | str) -> Column:
    """UTC hour 0-23 of a ``TIMESTAMP_NTZ`` (null stays null)."""
    return F.hour(_col(ts)).cast("int")


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a ``TIMESTAMP_NTZ``, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def split_wrapped_list(c: Column | str) -> Column:
    """Tokens of a comma-wrapped list such as ``,ak,us,``.

    Commas at both ends are stripped and empty tokens dropped; tokens keep
    their exact text. A null list gives a null array.
    """
    return F.array_remove(F.split(_col(c), ","), "")


def is_bad_number(c: Column | str) -> Column:
    """True for NaN or an infinite value."""
    c = _col(c)
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def magnitude_bin(mag: Column | str) -> Column:
    """Bin label of a magnitude; null for a negative, null or NaN magnitude.

    Bins include their lower edge; ">6" includes 6.0 itself. NaN is guarded
    explicitly because Spark orders NaN above every number.
    """
    m = _col(mag)
    expr = F.when(m.isNull() | F.isnan(m), F.lit(None).cast("string"))
    for label, lo, hi in MAGNITUDE_BINS:
        expr = expr.when((m >= lo) & (m < hi), F.lit(label))
    return expr.when(m >= TOP_BIN_EDGE, F.lit(TOP_BIN_LABEL))


def valid_magnitude(mag: Column | str) -> Column:
    """The magnitude, or null when it is NaN (so ``max`` ignores NaN)."""
    m = _col(mag)
    return F.when(~F.isnan(m), m)


def normalize_text(c: Column | str) -> Column:
    """Trim surrounding white space and lower-case (Unicode-aware)."""
    return F.lower(F.regexp_replace(_col(c), _EDGE_SPACE, ""))


def region_of_place(place: Column | str) -> Column:
    """Region named by a place text: the part after its last ``', '``.

    The part is trimmed and lower-cased so that case and white-space variants
    merge; an empty result becomes null.
    """
    tail = F.substring_index(_col(place), ", ", -1)
    region = normalize_text(tail)
    return F.when(region != "", region)
