"""Column expressions: time conversion, list splitting, bins and text cleaning."""

from eventlake.functions.columns import (
    MAGNITUDE_BINS,
    TOP_BIN_LABEL,
    epoch_ms_to_timestamp,
    hour_of_day,
    is_bad_number,
    magnitude_bin,
    month_start,
    normalize_text,
    region_of_place,
    split_wrapped_list,
    valid_magnitude,
)

__all__ = [
    "MAGNITUDE_BINS",
    "TOP_BIN_LABEL",
    "epoch_ms_to_timestamp",
    "hour_of_day",
    "is_bad_number",
    "magnitude_bin",
    "month_start",
    "normalize_text",
    "region_of_place",
    "split_wrapped_list",
    "valid_magnitude",
]
