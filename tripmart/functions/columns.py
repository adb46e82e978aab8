"""Scalar column functions of the trip model."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text timestamps are accepted only in this exact form; anything else becomes NULL.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

MICROS_PER_MINUTE = 60_000_000
# Smallest magnitude that rounds (15 significant digits, then cents) to 1,000,000.00.
_OVERFLOW_AT = "999999.9949999995"


def normalize_name(name: str) -> str:
    """Trim, lower-case and turn each blank into '_' (no camel-case split)."""
    return name.strip().lower().replace(" ", "_")


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass unchanged."""
    return F.nanvl(c, F.lit(None).cast("double"))


def parse_timestamp_text_sql(ref: str) -> str:
    """SQL text of :func:`parse_timestamp_text`."""
    return f"CASE WHEN {ref} RLIKE '{TIMESTAMP_TEXT}' THEN try_cast({ref} AS timestamp_ntz) END"


def parse_timestamp_text(c: Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' text as a wall-clock timestamp; other text is NULL.

    The result does not depend on the session time zone.
    """
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def _cents_sql(ref: str) -> str:
    """SQL: a double read to 15 significant digits, rounded half away from zero to cents, as decimal(18,2).

    The 15-digit reading is the value printed with 15 significant digits
    (half up on its decimal digits); that text is then rounded to cents.
    Magnitudes too large for decimal(18,2) give NULL.
    """
    reading = f"try_cast(format_string('%.14e', {ref}) AS decimal(38,18))"
    return f"try_cast(round({reading}, 2) AS decimal(18,2))"


def sql_ref(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def round_money_sql(ref: str) -> str:
    """SQL text of :func:`round_money` for a column reference or expression.

    Fast path: when the value lies at least 10^-6 cent away from a half cent
    (nearly every amount), the nearest cent of ``x * 100`` is the answer,
    because the 15-digit reading moves the value by far less than that; the
    cent count divided by 100 prints as exactly that decimal.  Values near a
    half cent take the exact 15-significant-digit path.  Both paths are kept
    short: ten of these share one generated method, which the JVM compiles
    only while it stays small.
    """
    scaled = f"({ref} * 100D)"
    clear_of_tie = f"abs(abs({scaled} - floor({scaled})) - 0.5D) >= 0.000001D"
    fast = f"cast(rint({scaled}) / 100D AS decimal(18,2))"
    return f"CASE WHEN abs({ref}) < 1000000D AND {clear_of_tie} THEN {fast} ELSE {_cents_sql(ref)} END"


def round_money(name: str) -> Column:
    """A double column read to 15 significant digits, then rounded half away from zero to cents.

    Returns decimal(18,2); NULL stays NULL.  Whether a value fits decimal(8,2)
    is decided by :func:`fits_decimal_8_2_sql`.  Built as one SQL
    expression so that constructing it costs a single call into the JVM.
    """
    return F.expr(round_money_sql(sql_ref(name)))


def fits_decimal_8_2_sql(ref: str) -> str:
    """SQL text: false when a present double would not fit decimal(8,2) after :func:`round_money`.

    Read to 15 significant digits and rounded to cents, a magnitude of at least
    999999.9949999995 becomes 1,000,000.00, so a plain comparison decides it.
    NaN and infinities count as out of range.
    """
    return f"({ref} IS NULL OR (NOT isnan({ref}) AND abs({ref}) < {_OVERFLOW_AT}D))"


def round_code(c: Column) -> Column:
    """A numeric code rounded to the nearest integer, halves to even, as int."""
    return F.rint(c).cast("int")


def duration_micros(start: Column, end: Column) -> Column:
    """Exact wall-clock microseconds from start to end (timestamp_ntz, no zone)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def duration_minutes(start: Column, end: Column) -> Column:
    """Exact minutes from start to end, rounded half away from zero to 2 places.

    Integer arithmetic on microseconds, so no floating-point step is involved.
    """
    micros = duration_micros(start, end)
    half = MICROS_PER_MINUTE // 200
    hundredths = F.abs(micros) + F.lit(half)
    hundredths = F.floor(hundredths / F.lit(MICROS_PER_MINUTE // 100)).cast("bigint")
    hundredths = F.when(micros < 0, -hundredths).otherwise(hundredths)
    return (hundredths.cast("decimal(16,0)") * F.lit(Decimal("0.01"))).cast("decimal(18,2)")


def amount_to_cents_decimal(c: Column) -> Column:
    """Identity for stored decimal(8,2) amounts; kept for explicit typing in sums."""
    return c.cast("decimal(18,2)")


def exact_mean(total: Column, count: Column, places: int) -> Column:
    """Exact mean sum/count rounded once, halves away from zero; NULL when count is 0."""
    return F.round(F.try_divide(total, count.cast("decimal(20,0)")), places)


def percent_half_even(part: Column, whole: Column, places: int = 1) -> Column:
    """100 * part / whole rounded to `places`, halves to even, as double; 0.0 when whole is 0."""
    ratio = F.try_divide(part.cast("decimal(20,0)") * F.lit(100), whole.cast("decimal(20,0)"))
    return F.coalesce(F.bround(ratio, places).cast("double"), F.lit(0.0))


def weekday_sunday0(date: Column) -> Column:
    """Day of week numbered 0 for Sunday to 6 for Saturday."""
    return F.dayofweek(date) - 1


def period_label(year: Column, month: Column) -> Column:
    """'YYYY-MM' label of a year and month."""
    return F.format_string("%04d-%02d", year, month)
