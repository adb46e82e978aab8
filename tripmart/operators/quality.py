"""Data-quality rules and period filters on raw trips.

Rules test the unrounded raw values.  Ranges include both ends and a NULL
operand fails its rule.  Each rule is a named boolean column that is never
NULL, so the same definitions drive filtering and rejection reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import MICROS_PER_MINUTE
from tripmart.model import (
    DEFAULT_PERIOD,
    DISTANCE,
    DO_LOCATION,
    DROPOFF,
    FARE,
    PASSENGERS,
    PICKUP,
    PU_LOCATION,
    TOTAL,
    Period,
)


def rule_sql() -> dict[str, str]:
    """Named quality rules as SQL text, each true when the row passes (never NULL)."""
    micros = f"timestampdiff(MICROSECOND, `{PICKUP}`, `{DROPOFF}`)"
    lo, hi = 1 * MICROS_PER_MINUTE, 300 * MICROS_PER_MINUTE
    return {
        "dropoff_after_pickup": f"coalesce(`{DROPOFF}` > `{PICKUP}`, false)",
        "duration_1_300": f"coalesce({micros} BETWEEN {lo} AND {hi}, false)",
        "distance_0_1_200": f"coalesce(`{DISTANCE}` BETWEEN 0.1D AND 200.0D, false)",
        "fare_1_1000": f"coalesce(`{FARE}` BETWEEN 1.0D AND 1000.0D, false)",
        "total_positive": f"coalesce(`{TOTAL}` > 0D, false)",
        "passengers_1_8": f"coalesce(`{PASSENGERS}` BETWEEN 1.0D AND 8.0D, false)",
        "locations_present": f"(`{PU_LOCATION}` IS NOT NULL AND `{DO_LOCATION}` IS NOT NULL)",
    }


def rule_columns() -> dict[str, Column]:
    """Named quality rules, each True when the row passes (never NULL)."""
    return {name: F.expr(text) for name, text in rule_sql().items()}


# Rule names in reporting order (the keys of rule_columns()).
RULE_NAMES = (
    "dropoff_after_pickup",
    "duration_1_300",
    "distance_0_1_200",
    "fare_1_1000",
    "total_positive",
    "passengers_1_8",
    "locations_present",
)


def passes_all() -> Column:
    """True when a row passes every quality rule (one SQL expression)."""
    return F.expr(" AND ".join(f"({text})" for text in rule_sql().values()))


def ts_between(c: Column, lo: dt.datetime, hi: dt.datetime, inclusive_end: bool = False) -> Column:
    """lo <= c < hi, or lo <= c <= hi when `inclusive_end`; literals are timestamp_ntz."""
    lo_lit = F.lit(lo).cast("timestamp_ntz")
    hi_lit = F.lit(hi).cast("timestamp_ntz")
    upper = c <= hi_lit if inclusive_end else c < hi_lit
    return (c >= lo_lit) & upper


def in_period(period: Period = DEFAULT_PERIOD, ts: str = PICKUP) -> Column:
    """Pickup within [period start, period end)."""
    return ts_between(F.col(ts), period.start, period.end)


def filter_date_range(
    df: DataFrame, period: Period = DEFAULT_PERIOD, ts: str = PICKUP, midnight_end: bool = False
) -> DataFrame:
    """Rows of the period; with `midnight_end` the bound is midnight of the last day, inclusive."""
    if midnight_end:
        return df.where(ts_between(F.col(ts), period.start, period.last_day, inclusive_end=True))
    return df.where(in_period(period, ts))


def filter_month(df: DataFrame, year: int, month: int, ts: str = PICKUP) -> DataFrame:
    """Rows whose timestamp lies in [month start, next month start)."""
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + 1, 1, 1) if month == 12 else dt.datetime(year, month + 1, 1)
    return df.where(ts_between(F.col(ts), start, end))


def apply_quality_rules(raw: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Raw rows of the period that pass every rule, unchanged and with repeats."""
    return raw.where(in_period(period) & passes_all())


def drop_nulls(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.dropna(subset=cols)
