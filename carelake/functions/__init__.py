"""Column expressions shared by the analyses, all built from Spark's own functions."""

from carelake.functions.columns import (
    clock,
    day_diff,
    encounter_class,
    epoch_instant,
    full_name,
    minute_diff,
    month_start,
    norm_key,
    prefixed_id,
    round4,
    strip_prefix,
    utc_instant,
    year_diff,
)
