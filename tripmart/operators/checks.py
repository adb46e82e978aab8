"""Profiling, integrity and data-quality checks over the raw layer and the model.

Each check is one aggregation (partial aggregation on the map side), and
reports are returned as DataFrames; nothing is collected or printed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tripmart.functions import percent_half_even, period_label
from tripmart.model import (
    DEFAULT_PERIOD,
    DISTANCE,
    DO_LOCATION,
    DROPOFF,
    FILE_MONTH,
    FILE_YEAR,
    LINEAGE,
    PICKUP,
    PU_LOCATION,
    TOTAL,
    VENDOR,
    Period,
)
from tripmart.operators.quality import in_period, passes_all, rule_columns


def source_columns(raw: DataFrame) -> list[str]:
    """Raw columns without the lineage columns."""
    return [c for c in raw.columns if c not in LINEAGE]


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("filas"))


def raw_monthly_counts(raw: DataFrame) -> DataFrame:
    """Raw rows per pickup year and month, unfiltered; NULL pickups form one group, sorted NULL last."""
    rows = raw.select(F.year(PICKUP).alias("anio"), F.month(PICKUP).alias("mes"))
    counts = rows.groupBy("anio", "mes").agg(F.count(F.lit(1)).alias("viajes"))
    return counts.orderBy(F.col("anio").asc_nulls_last(), F.col("mes").asc_nulls_last())


def key_null_counts(raw: DataFrame) -> DataFrame:
    """Row count and NULL counts of pickup, dropoff, distance and total (NULL counts are NULL when empty)."""

    def nulls(c: str):
        return F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint")

    return raw.agg(
        F.count(F.lit(1)).alias("total"),
        nulls(PICKUP).alias("nulos_pickup"),
        nulls(DROPOFF).alias("nulos_dropoff"),
        nulls(DISTANCE).alias("nulos_dist"),
        nulls(TOTAL).alias("nulos_total"),
    )


def raw_extent(raw: DataFrame) -> DataFrame:
    """Row count and earliest and latest pickup."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_filas"),
        F.min(PICKUP).alias("fecha_min"),
        F.max(PICKUP).alias("fecha_max"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: Spark SQL type name, present values, and missing values (NULL or NaN).

    One aggregation over all columns, then unpivoted.
    """
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"m_{len(aggs)}"))
    counts = df.agg(F.count(F.lit(1)).alias("n"), *aggs)
    entries = [
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"), F.col(f"m_{i}").alias("nulls"))
        for i, f in enumerate(df.schema.fields)
    ]
    long = counts.select("n", F.explode(F.array(*entries)).alias("e"))
    return long.select(
        F.col("e.column").alias("column"),
        F.col("e.type").alias("type"),
        (F.col("n") - F.col("e.nulls")).cast("bigint").alias("non_null"),
        F.col("e.nulls").cast("bigint").alias("nulls"),
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, stacked by position (tabla, filas)."""
    frames = [t.agg(F.lit(name).alias("tabla"), F.count(F.lit(1)).alias("filas")) for name, t in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


def duplicate_row_report(raw: DataFrame) -> DataFrame:
    """Per file month: rows, distinct rows over the source columns, and repeats.

    Repeats are found by grouping on the whole row within its file; partial
    aggregation collapses repeats before the shuffle, so a row repeated many
    times never lands in one task as many rows.
    """
    cols = source_columns(raw)
    per_row = raw.groupBy(FILE_YEAR, FILE_MONTH, *cols).agg(F.count(F.lit(1)).alias("n"))
    out = per_row.groupBy(FILE_YEAR, FILE_MONTH).agg(
        F.sum("n").cast("bigint").alias("filas"),
        F.count(F.lit(1)).cast("bigint").alias("filas_distintas"),
    )
    return out.select(
        F.col(FILE_YEAR).alias("anio"),
        F.col(FILE_MONTH).alias("mes"),
        "filas",
        "filas_distintas",
        (F.col("filas") - F.col("filas_distintas")).alias("repetidas"),
    )


def drop_duplicate_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of source columns; the earliest file's lineage is kept."""
    cols = source_columns(raw)
    # One number instead of a pair lets Spark aggregate by hashing.
    first = F.min(F.col(FILE_YEAR) * 100 + F.col(FILE_MONTH)).alias("__first")
    out = raw.groupBy(*cols).agg(first)
    return out.select(*cols, F.floor(F.col("__first") / 100).cast("int").alias(FILE_YEAR), (F.col("__first") % 100).cast("int").alias(FILE_MONTH))


def late_filed_trips(raw: DataFrame) -> DataFrame:
    """Rows filed under a file month other than their pickup month, by both months."""
    rows = raw.select(
        F.col(FILE_YEAR).alias("anio_archivo"),
        F.col(FILE_MONTH).alias("mes_archivo"),
        F.year(PICKUP).alias("anio_viaje"),
        F.month(PICKUP).alias("mes_viaje"),
    ).where(F.col("anio_viaje").isNotNull())
    rows = rows.where(
        (F.col("anio_archivo") != F.col("anio_viaje")) | (F.col("mes_archivo") != F.col("mes_viaje"))
        | F.col("anio_archivo").isNull() | F.col("mes_archivo").isNull()
    )
    return rows.groupBy("anio_archivo", "mes_archivo", "anio_viaje", "mes_viaje").agg(
        F.count(F.lit(1)).alias("filas")
    )


def zone_coverage(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Per location id used by raw or known to the lookup: pickups, dropoffs, and whether the lookup has it."""
    roles = F.array(
        F.struct(F.col(PU_LOCATION).alias("id"), F.lit(1).alias("p"), F.lit(0).alias("d")),
        F.struct(F.col(DO_LOCATION).alias("id"), F.lit(0).alias("p"), F.lit(1).alias("d")),
    )
    uses = raw.select(F.explode(roles).alias("u")).where(F.col("u.id").isNotNull())
    usage = uses.groupBy(F.col("u.id").cast("bigint").alias("location_id")).agg(
        F.sum("u.p").cast("bigint").alias("pickups"), F.sum("u.d").cast("bigint").alias("dropoffs")
    )
    known = zones.select(F.col("LocationID").cast("bigint").alias("location_id")).distinct().withColumn("en_lookup", F.lit(True))
    both = usage.join(known, "location_id", "full")
    return both.select(
        "location_id",
        F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups"),
        F.coalesce("dropoffs", F.lit(0)).cast("bigint").alias("dropoffs"),
        F.coalesce("en_lookup", F.lit(False)).alias("en_lookup"),
    )


def _pickup_period() -> F.Column:
    return period_label(F.year(PICKUP), F.month(PICKUP))


def retention_by_vendor(raw: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Per pickup month of the period and raw vendor code: rows in, rows kept, percentage kept."""
    rows = raw.where(in_period(period)).select(_pickup_period().alias("periodo"), F.col(VENDOR), passes_all().alias("ok"))
    out = rows.groupBy("periodo", VENDOR).agg(
        F.count(F.lit(1)).alias("filas_raw"), F.count_if("ok").alias("filas_clean")
    )
    return out.select(
        "periodo",
        F.col(VENDOR).alias("vendorid"),
        "filas_raw",
        "filas_clean",
        percent_half_even(F.col("filas_clean"), F.col("filas_raw"), 1).alias("pct_retenido"),
    )


def rejection_reason_counts(raw: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Per pickup month of the period and rule, rows failing it (a row can fail several), and 'any'."""
    rules = rule_columns()
    fails = {name: ~c for name, c in rules.items()}
    rows = raw.where(in_period(period)).select(
        _pickup_period().alias("periodo"),
        *[c.alias(name) for name, c in fails.items()],
        (~passes_all()).alias("any"),
    )
    names = list(rules) + ["any"]
    counts = rows.groupBy("periodo").agg(*[F.count_if(F.col(f"`{n}`")).alias(n) for n in names])
    entries = [F.struct(F.lit(n).alias("regla"), F.col(f"`{n}`").cast("bigint").alias("filas")) for n in names]
    long = counts.select("periodo", F.explode(F.array(*entries)).alias("e"))
    return long.select("periodo", F.col("e.regla").alias("regla"), F.col("e.filas").alias("filas"))


def key_violations(df: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """NULL keys plus rows beyond the first per repeated key (one row, column `violaciones`)."""
    keys = [key] if isinstance(key, str) else list(key)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    nulls = df.agg(F.count_if(null_key).cast("bigint").alias("v"))
    per_key = df.where(~null_key).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    extra = per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("v"))
    return nulls.union(extra).agg(F.sum("v").cast("bigint").alias("violaciones"))
