"""Column expressions shared by operators.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from tripmart.functions.columns import (
    amount_to_cents_decimal,
    duration_micros,
    duration_minutes,
    exact_mean,
    nan_to_null,
    normalize_name,
    parse_timestamp_text,
    percent_half_even,
    period_label,
    round_code,
    round_money,
    weekday_sunday0,
)

__all__ = [
    "amount_to_cents_decimal",
    "duration_micros",
    "duration_minutes",
    "exact_mean",
    "nan_to_null",
    "normalize_name",
    "parse_timestamp_text",
    "percent_half_even",
    "period_label",
    "round_code",
    "round_money",
    "weekday_sunday0",
]
