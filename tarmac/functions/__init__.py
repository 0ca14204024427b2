"""Column expressions: missing values, typing rules, outcome labels and schedule features."""

from tarmac.functions.expressions import (
    completed,
    delay_label,
    distance_bucket,
    elapsed_overrun,
    flag_is,
    hhmm_hour,
    is_missing,
    is_missing_text,
    late_completed,
    null_if_nan,
    outcome_label,
    outcome_label3,
    percentage,
    strip_space,
    text_to_double,
    text_to_integral,
    total_delay,
    type_column,
)

__all__ = [
    "completed",
    "delay_label",
    "distance_bucket",
    "elapsed_overrun",
    "flag_is",
    "hhmm_hour",
    "is_missing",
    "is_missing_text",
    "late_completed",
    "null_if_nan",
    "outcome_label",
    "outcome_label3",
    "percentage",
    "strip_space",
    "text_to_double",
    "text_to_integral",
    "total_delay",
    "type_column",
]
