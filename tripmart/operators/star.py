"""Star schema: code dimensions, location and date dimensions, the trip fact and surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions import duration_minutes, period_label, round_code, weekday_sunday0
from tripmart.functions.columns import fits_decimal_8_2_sql, round_money_sql, sql_ref
from tripmart.model import (
    DEFAULT_PERIOD,
    DISTANCE,
    DO_LOCATION,
    DROPOFF,
    FACT_COLUMNS,
    FACT_MEASURES,
    FACT_PERIOD,
    FARE,
    OPTIONAL_CHARGES,
    PASSENGERS,
    PAYMENT,
    PAYMENT_SEED,
    PICKUP,
    PU_LOCATION,
    RATECODE,
    RATECODE_SEED,
    TOTAL,
    VENDOR,
    VENDOR_SEED,
    Period,
)
from tripmart.operators.quality import filter_date_range, in_period, passes_all

# Bit layout of trip keys: month index since 1970-01 (11 bits) | task partition (20 bits)
# | row within the task (32 bits): a million tasks of four billion rows each.
_ROW_BITS = 32
_PARTITION_BITS = 20
_MONTH_SHIFT = _ROW_BITS + _PARTITION_BITS
_EPOCH_MONTH = 1970 * 12

DATE_COLUMNS = ("fecha_id", "fecha", "anio", "mes", "dia", "dia_semana", "es_finde")


def seed_dimensions(spark: SparkSession) -> dict[str, DataFrame]:
    """The three code dimensions with their fixed members (code 0 is 'missing')."""
    return {
        "dim_vendor": spark.createDataFrame(VENDOR_SEED, "vendor_id int, vendor_nombre string"),
        "dim_payment_type": spark.createDataFrame(PAYMENT_SEED, "payment_id int, payment_nombre string"),
        "dim_ratecode": spark.createDataFrame(RATECODE_SEED, "ratecode_id int, ratecode_descripcion string"),
    }


def location_ids(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL pickup or dropoff ids of all raw rows (one scan, partial aggregation)."""
    ids = raw.select(F.explode(F.array(F.col(PU_LOCATION), F.col(DO_LOCATION))).alias("location_id"))
    return ids.where(F.col("location_id").isNotNull()).distinct()


def build_dim_location(raw: DataFrame) -> DataFrame:
    """Location dimension from every id seen in raw, rejected rows included; names left NULL."""
    return location_ids(raw).select(
        F.col("location_id").cast("int").alias("location_id"),
        F.lit(None).cast("string").alias("borough"),
        F.lit(None).cast("string").alias("zone"),
    )


def date_attributes(dates: DataFrame, date_col: str = "fecha") -> DataFrame:
    """Calendar attributes of a column of dates."""
    d = F.col(date_col)
    return dates.select(
        d.alias("fecha"),
        F.year(d).alias("anio"),
        F.month(d).alias("mes"),
        F.dayofmonth(d).alias("dia"),
        weekday_sunday0(d).alias("dia_semana"),
        weekday_sunday0(d).isin(0, 6).alias("es_finde"),
    )


def number_rows(df: DataFrame, name: str, order: Sequence[Column], offset: Column | int = 0) -> DataFrame:
    """Add a serial key 1, 2, 3 … in `order`, plus `offset`.

    A global ordering runs in one task, so this is for small tables whose size
    has a fixed bound (a period's dates, a month list, a load report).
    """
    w = Window.orderBy(*order)
    key = (F.row_number().over(w) + (F.lit(offset) if isinstance(offset, int) else offset)).cast("int")
    return df.withColumn(name, key)


def observed_dates(raw: DataFrame, period: Period = DEFAULT_PERIOD, midnight_end: bool = False) -> DataFrame:
    """Distinct pickup dates of the period (at most one row per day of the period)."""
    rows = filter_date_range(raw, period, midnight_end=midnight_end)
    return rows.select(F.col(PICKUP).cast("date").alias("fecha")).distinct()


def build_dim_fecha(raw: DataFrame, period: Period = DEFAULT_PERIOD, midnight_end: bool = False) -> DataFrame:
    """Date dimension: one row per observed pickup date of the period, keys in date order."""
    dates = date_attributes(observed_dates(raw, period, midnight_end))
    return number_rows(dates, "fecha_id", [F.col("fecha")]).select(*DATE_COLUMNS)


def fact_staging(kept: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    """Kept raw trips as fact rows before the range check: cents decimals plus `periodo` and `_fits`.

    `dim_fecha` has at most one row per day of the period, so it is broadcast.

    The rounded amounts and the codes are made in a step of their own.  Spark doesn't fuse a
    step that holds a lambda with its neighbours; fused, ten roundings give a
    method too large for the JVM to compile, which then runs several times slower.
    """
    money_cols = (DISTANCE, FARE, TOTAL, *OPTIONAL_CHARGES)
    codes = F.transform(F.array(*[F.col(c).cast("double") for c in (VENDOR, PAYMENT, RATECODE)]), lambda c: F.coalesce(round_code(c), F.lit(0)))
    rounded = kept.select("*", codes.alias("__codes"), *[F.expr(round_money_sql(sql_ref(c))).alias(f"__cents_{c}") for c in money_cols])
    dates = F.broadcast(dim_fecha.select("fecha_id", "fecha", period_label(F.year("fecha"), F.month("fecha")).alias(FACT_PERIOD)))
    joined = rounded.join(dates, F.col(PICKUP).cast("date") == F.col("fecha"), "inner")
    money = {c: F.col(f"__cents_{c}") for c in money_cols}
    vendor, payment, ratecode = [F.col("__codes")[i] for i in range(3)]
    duration = duration_minutes(F.col(PICKUP), F.col(DROPOFF))
    measures = {
        "trip_distance": money[DISTANCE],
        "fare_amount": money[FARE],
        **{c: F.coalesce(money[c], F.lit(0).cast("decimal(18,2)")) for c in OPTIONAL_CHARGES},
        "total_amount": money[TOTAL],
        "duracion_minutos": duration,
    }
    all_fit = F.expr(" AND ".join(fits_decimal_8_2_sql(sql_ref(m)) for m in money_cols))
    return joined.select(
        F.col("fecha_id").cast("int").alias("fecha_id"),
        vendor.alias("vendor_id"),
        F.col(PU_LOCATION).cast("int").alias("pickup_location_id"),
        F.col(DO_LOCATION).cast("int").alias("dropoff_location_id"),
        payment.alias("payment_id"),
        ratecode.alias("ratecode_id"),
        round_code(F.col(PASSENGERS)).alias("passenger_count"),
        *[measures[m].alias(m) for m in FACT_MEASURES],
        F.col(PICKUP).alias("pickup_datetime"),
        F.col(DROPOFF).alias("dropoff_datetime"),
        FACT_PERIOD,
        all_fit.alias("_fits"),
    )


def overflowing_periods(staging: DataFrame) -> DataFrame:
    """Pickup months holding a value beyond decimal(8,2): at most one row per month."""
    return staging.where(~F.col("_fits")).select(FACT_PERIOD).distinct()


def trip_keys_sql(pickup: str) -> str:
    """SQL: unique trip keys without a shuffle: pickup month, task partition and row within the task.

    Keys of different months never collide, so a month can be reloaded alone
    without touching the keys of other months.  A task with more rows, or a
    load with more tasks, than the layout holds fails instead of repeating keys.
    """
    month = f"(CAST(year({pickup}) * 12 + month({pickup}) - 1 - {_EPOCH_MONTH} AS BIGINT))"
    row = f"(monotonically_increasing_id() & {(1 << 33) - 1})"
    part = "CAST(spark_partition_id() AS BIGINT)"
    key = f"(shiftleft({month}, {_MONTH_SHIFT}) | shiftleft({part}, {_ROW_BITS}) | {row})"
    bad = (
        f"{row} >= {1 << _ROW_BITS} OR {part} >= {1 << _PARTITION_BITS} "
        f"OR {month} < 0 OR {month} >= {1 << (63 - _MONTH_SHIFT)}"
    )
    return f"CASE WHEN {bad} THEN raise_error('trip key out of range: too many rows per task or tasks') ELSE {key} END"


def trip_keys(pickup: str) -> Column:
    """Column of :func:`trip_keys_sql` for a pickup column name."""
    return F.expr(trip_keys_sql(sql_ref(pickup)))


def finish_fact(staging: DataFrame, keep_period: bool = True) -> DataFrame:
    """Fact rows in table order: keys assigned, measures as decimal(8,2)."""
    cols = [f"{trip_keys_sql('pickup_datetime')} AS viaje_id"]
    for c in FACT_COLUMNS[1:]:
        cols.append(f"CAST({c} AS decimal(8,2)) AS {c}" if c in FACT_MEASURES else c)
    if keep_period:
        cols.append(FACT_PERIOD)
    return staging.selectExpr(*cols)


def build_fact(
    kept: DataFrame,
    dim_fecha: DataFrame,
    failed_periods: Sequence[str] | DataFrame | None = None,
    keep_period: bool = False,
) -> DataFrame:
    """The 21-column trip fact from kept raw rows.

    A pickup month holding any value beyond decimal(8,2) yields no rows.  When
    the failing months are known as a list they are removed with a literal
    filter; given as a DataFrame (one row per month) or found here with a small
    aggregation, they are broadcast against the rows.
    """
    staging = fact_staging(kept, dim_fecha)
    if failed_periods is None:
        failed_periods = overflowing_periods(staging)
    if isinstance(failed_periods, DataFrame):
        staging = staging.join(F.broadcast(failed_periods), FACT_PERIOD, "left_anti")
    elif failed_periods:
        staging = staging.where(~F.col(FACT_PERIOD).isin(list(failed_periods)))
    return finish_fact(staging, keep_period)


def insert_missing(target: DataFrame, rows: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Rows with a key the target lacks, one per key; existing rows always win."""
    keys = [key] if isinstance(key, str) else list(key)
    return rows.dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")


def missing_dates(
    dim_fecha: DataFrame, raw: DataFrame, period: Period = DEFAULT_PERIOD, midnight_end: bool = False
) -> DataFrame:
    """Observed pickup dates of the period that the date dimension lacks, numbered after its largest key."""
    existing = dim_fecha.select("fecha")
    new = observed_dates(raw, period, midnight_end).join(F.broadcast(existing), "fecha", "left_anti")
    top = dim_fecha.agg(F.coalesce(F.max("fecha_id"), F.lit(0)).alias("m")).first()["m"]
    return number_rows(date_attributes(new), "fecha_id", [F.col("fecha")], int(top)).select(*DATE_COLUMNS)


def enrich_locations(dim_location: DataFrame, zones: DataFrame) -> DataFrame:
    """Borough and zone names from the zone lookup, copied as stored; unknown ids keep NULL."""
    lookup = zones.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
    ).dropDuplicates(["location_id"])
    return dim_location.select("location_id").join(lookup, "location_id", "left")


def join_location_roles(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Resolve pickup and dropoff through one location dimension playing two roles."""
    pu = dim_location.select(
        F.col("location_id").alias("pickup_location_id"),
        F.col("borough").alias("pickup_borough"),
        F.col("zone").alias("pickup_zone"),
    )
    do = dim_location.select(
        F.col("location_id").alias("dropoff_location_id"),
        F.col("borough").alias("dropoff_borough"),
        F.col("zone").alias("dropoff_zone"),
    )
    return fact.join(pu, "pickup_location_id", "left").join(do, "dropoff_location_id", "left")


def day_stats(raw: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Per pickup date of the period: raw rows, kept rows, and kept rows that overflow decimal(8,2).

    One scan with partial aggregation; the result has one row per day.
    """
    fits = F.expr(" AND ".join(fits_decimal_8_2_sql(sql_ref(c)) for c in (DISTANCE, FARE, TOTAL, *OPTIONAL_CHARGES)))
    kept = passes_all()
    rows = raw.where(in_period(period)).select(
        F.col(PICKUP).cast("date").alias("fecha"),
        F.col(PICKUP).alias("ts"),
        kept.alias("kept"),
        (kept & ~fits).alias("bad"),
    )
    return rows.groupBy("fecha").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if("kept").alias("kept"),
        F.count_if("bad").alias("bad"),
        F.min("ts").alias("first_ts"),
    )


def dim_fecha_from_stats(stats: DataFrame, period: Period, midnight_end: bool) -> DataFrame:
    """The date dimension from per-day stats; with `midnight_end` the last day counts only if a trip began at midnight."""
    days = stats
    if midnight_end:
        last = F.lit(period.last_day.date())
        days = days.where((F.col("fecha") < last) | (F.col("first_ts") == F.lit(period.last_day).cast("timestamp_ntz")))
    dates = date_attributes(days.select("fecha"))
    return number_rows(dates, "fecha_id", [F.col("fecha")]).select(*DATE_COLUMNS)


def failing_periods(stats: DataFrame, period: Period = DEFAULT_PERIOD, midnight_end: bool = False) -> DataFrame:
    """Pickup months with a kept value beyond decimal(8,2) on a date of the date dimension (one row per month)."""
    days = stats.where(F.col("bad") > 0)
    if midnight_end:
        last = F.lit(period.last_day.date())
        days = days.where((F.col("fecha") < last) | (F.col("first_ts") == F.lit(period.last_day).cast("timestamp_ntz")))
    return days.select(period_label(F.year("fecha"), F.month("fecha")).alias(FACT_PERIOD)).distinct()
