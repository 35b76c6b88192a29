"""Column-level functions shared by the operators."""

from martwright.functions.columns import (
    FREQUENCY_CUTS,
    FREQUENCY_LABELS,
    ORDER_STATUSES,
    PAYMENT_METHODS,
    VALUE_CUTS,
    VALUE_LABELS,
    all_divisible,
    cents_as_double,
    days_between,
    frequency_segment,
    greeting_message,
    increase_flag,
    money_from_cents,
    month_start,
    months_between_starts,
    round_half_even,
    safe_ratio,
    tiered_label,
    trig_feature,
    uniform_int,
    unit_random,
    value_segment,
    vector_length,
)

__all__ = [
    "FREQUENCY_CUTS", "FREQUENCY_LABELS", "ORDER_STATUSES", "PAYMENT_METHODS",
    "VALUE_CUTS", "VALUE_LABELS", "all_divisible", "cents_as_double", "days_between",
    "frequency_segment", "greeting_message", "increase_flag", "money_from_cents",
    "month_start", "months_between_starts", "round_half_even", "safe_ratio",
    "tiered_label", "trig_feature", "uniform_int", "unit_random", "value_segment",
    "vector_length",
]
