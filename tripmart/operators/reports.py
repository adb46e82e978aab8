"""Reports over the trip fact and its dimensions.

Every report is a grouped aggregation with partial (map-side) aggregation, so
only per-group partial results cross the network.  Date and code dimensions
have small fixed bounds (days of the period, a few codes) and are broadcast.
Means are exact: sum over count, rounded once, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import exact_mean

_MONEY_SUMS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "total_amount",
)


def _dates(dim_fecha: DataFrame, *cols: str) -> DataFrame:
    return F.broadcast(dim_fecha.select("fecha_id", *cols))


def with_month(fact: DataFrame, dim_fecha: DataFrame, *extra: str) -> DataFrame:
    """Fact rows with anio and mes (and `extra`) of their date member; rows without one drop out."""
    return fact.join(_dates(dim_fecha, "anio", "mes", *extra), "fecha_id", "inner")


def _mean(c: str, places: int, type_: str = "decimal(10,2)"):
    return exact_mean(F.sum(c), F.count(c), places).cast(type_)


def fact_kpis(fact: DataFrame) -> DataFrame:
    """Pickup range, trip count, mean total (2), duration (1), distance (2) and revenue (0)."""
    return fact.agg(
        F.min("pickup_datetime").alias("fecha_min"),
        F.max("pickup_datetime").alias("fecha_max"),
        F.count(F.lit(1)).alias("total_viajes"),
        _mean("total_amount", 2, "decimal(18,2)").alias("tarifa_promedio"),
        _mean("duracion_minutos", 1, "decimal(18,1)").alias("duracion_prom_min"),
        _mean("trip_distance", 2, "decimal(18,2)").alias("distancia_prom"),
        F.round(F.sum("total_amount"), 0).cast("decimal(20,0)").alias("ingreso_total"),
    )


def clean_monthly_counts(fact: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    """Fact trips per calendar month of the date dimension."""
    rows = with_month(fact.select("fecha_id"), dim_fecha)
    return rows.groupBy("anio", "mes").agg(F.count(F.lit(1)).alias("viajes_clean")).orderBy("anio", "mes")


def vendor_monthly_trips(fact: DataFrame, dim_fecha: DataFrame, dim_vendor: DataFrame) -> DataFrame:
    """Trips and mean total per month and vendor; rows without a date or vendor member drop out."""
    rows = with_month(fact.select("fecha_id", "vendor_id", "total_amount"), dim_fecha)
    rows = rows.join(F.broadcast(dim_vendor), "vendor_id", "inner")
    return rows.groupBy("anio", "mes", "vendor_nombre").agg(
        F.count(F.lit(1)).alias("viajes"),
        _mean("total_amount", 2).alias("tarifa_prom"),
    )


def vendor_monthly_summary(
    fact: DataFrame, dim_fecha: DataFrame, dim_vendor: DataFrame, limit: int = 12
) -> DataFrame:
    """The first `limit` month-and-vendor groups in month, then vendor order (a top-k report)."""
    groups = vendor_monthly_trips(fact, dim_fecha, dim_vendor)
    return groups.orderBy("anio", "mes", "vendor_nombre").limit(limit)


def weekday_weekend_summary(fact: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    rows = with_month(fact.select("fecha_id", "total_amount", "duracion_minutos"), dim_fecha, "es_finde")
    return rows.groupBy("anio", "mes", "es_finde").agg(
        F.count(F.lit(1)).alias("viajes"),
        _mean("total_amount", 2).alias("tarifa_prom"),
        _mean("duracion_minutos", 2).alias("duracion_prom"),
    )


def payment_monthly_mix(fact: DataFrame, dim_fecha: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """Trips, revenue and share of the month's trips per payment code; unknown codes keep a NULL label."""
    rows = with_month(fact.select("fecha_id", "payment_id", "total_amount"), dim_fecha)
    groups = rows.groupBy("anio", "mes", "payment_id").agg(
        F.count(F.lit(1)).alias("viajes"),
        F.sum("total_amount").cast("decimal(18,2)").alias("ingreso"),
    )
    month_total = F.sum("viajes").over(Window.partitionBy("anio", "mes"))
    share = F.round(F.try_divide(F.col("viajes").cast("decimal(20,0)") * 100, month_total.cast("decimal(20,0)")), 2)
    groups = groups.join(F.broadcast(dim_payment), "payment_id", "left")
    return groups.select(
        "anio", "mes", "payment_id", "payment_nombre", "viajes", "ingreso",
        share.cast("decimal(5,2)").alias("pct_viajes"),
    )


def ratecode_monthly_summary(fact: DataFrame, dim_fecha: DataFrame, dim_ratecode: DataFrame) -> DataFrame:
    rows = with_month(fact.select("fecha_id", "ratecode_id", "fare_amount", "trip_distance"), dim_fecha)
    groups = rows.groupBy("anio", "mes", "ratecode_id").agg(
        F.count(F.lit(1)).alias("viajes"),
        _mean("fare_amount", 2).alias("tarifa_prom"),
        _mean("trip_distance", 2).alias("distancia_prom"),
    )
    groups = groups.join(F.broadcast(dim_ratecode), "ratecode_id", "left")
    return groups.select(
        "anio", "mes", "ratecode_id", "ratecode_descripcion", "viajes", "tarifa_prom", "distancia_prom"
    )


def zone_pair_trip_counts(fact: DataFrame) -> DataFrame:
    """Origin-destination matrix: trips, revenue and mean duration per ordered zone pair."""
    return fact.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("viajes"),
        F.sum("total_amount").cast("decimal(18,2)").alias("ingreso"),
        _mean("duracion_minutos", 2).alias("duracion_prom"),
    )


def borough_monthly_revenue(fact: DataFrame, dim_fecha: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips and revenue per month and pickup borough; ids without a name fall in the NULL borough.

    The per-zone totals are aggregated first (at most months x zones rows) and
    only then given their borough, so the trip rows never meet the zone table.
    """
    rows = with_month(fact.select("fecha_id", "pickup_location_id", "total_amount"), dim_fecha)
    per_zone = rows.groupBy("anio", "mes", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("viajes"), F.sum("total_amount").alias("ingreso")
    )
    names = locations.select(F.col("location_id").alias("pickup_location_id"), "borough")
    named = per_zone.join(names, "pickup_location_id", "left")
    return named.groupBy("anio", "mes", "borough").agg(
        F.sum("viajes").cast("bigint").alias("viajes"),
        F.sum("ingreso").cast("decimal(18,2)").alias("ingreso"),
    )


def top_pickup_zones_monthly(fact: DataFrame, dim_fecha: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest pickup zones of each month (ties to the smaller id), ranked 1..k."""
    rows = with_month(fact.select("fecha_id", "pickup_location_id"), dim_fecha)
    counts = rows.groupBy("anio", "mes", "pickup_location_id").agg(F.count(F.lit(1)).alias("viajes"))
    w = Window.partitionBy("anio", "mes").orderBy(F.desc("viajes"), F.asc("pickup_location_id"))
    ranked = counts.withColumn("rango", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rango") <= k).select("anio", "mes", "rango", "pickup_location_id", "viajes")


def hourly_pickup_profile(fact: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    rows = fact.select("fecha_id", F.hour("pickup_datetime").alias("hora"), "total_amount", "duracion_minutos")
    rows = rows.join(_dates(dim_fecha, "es_finde"), "fecha_id", "inner")
    return rows.groupBy("hora", "es_finde").agg(
        F.count(F.lit(1)).alias("viajes"),
        _mean("total_amount", 2).alias("tarifa_prom"),
        _mean("duracion_minutos", 2).alias("duracion_prom"),
    )


def airport_trip_summary(fact: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    """Trips charged an airport fee (above 0.00) per month: trips, revenue, mean fare."""
    rows = fact.where(F.col("airport_fee") > 0).select("fecha_id", "total_amount", "fare_amount")
    rows = with_month(rows, dim_fecha)
    return rows.groupBy("anio", "mes").agg(
        F.count(F.lit(1)).alias("viajes"),
        F.sum("total_amount").cast("decimal(18,2)").alias("ingreso"),
        _mean("fare_amount", 2).alias("tarifa_prom"),
    )


def tip_summary_by_payment(fact: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    rows = with_month(fact.select("fecha_id", "payment_id", "tip_amount"), dim_fecha)
    return rows.groupBy("anio", "mes", "payment_id").agg(
        F.count(F.lit(1)).alias("viajes"),
        F.count_if(F.col("tip_amount") > 0).alias("con_propina"),
        F.sum("tip_amount").cast("decimal(18,2)").alias("propina_total"),
        _mean("tip_amount", 2).alias("propina_prom"),
    )


def monthly_revenue_components(fact: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    rows = with_month(fact.select("fecha_id", *_MONEY_SUMS), dim_fecha)
    return rows.groupBy("anio", "mes").agg(
        F.count(F.lit(1)).alias("viajes"),
        *[F.sum(c).cast("decimal(18,2)").alias(f"suma_{c}") for c in _MONEY_SUMS],
    )


def daily_trip_summary(fact: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    """Per date member: trips, revenue, mean duration and distance.

    Aggregated by key first, then given the member's attributes (one row per day).
    """
    per_key = fact.groupBy("fecha_id").agg(
        F.count(F.lit(1)).alias("viajes"),
        F.sum("total_amount").cast("decimal(18,2)").alias("ingreso"),
        _mean("duracion_minutos", 2).alias("duracion_prom"),
        _mean("trip_distance", 2).alias("distancia_prom"),
    )
    days = per_key.join(_dates(dim_fecha, "fecha", "dia_semana", "es_finde"), "fecha_id", "inner")
    return days.select("fecha", "dia_semana", "es_finde", "viajes", "ingreso", "duracion_prom", "distancia_prom")


def orphan_key_check(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per named check: fact rows whose key is NULL or matches no member, and an alert text.

    `dims` maps a check name to (dimension, key column); fact and dimension
    share the key column name and each dimension is unique on its key.  Trips
    are counted per combination of keys first, so only those few groups meet
    the dimensions.  The run never fails on orphans.
    """
    groups = fact.groupBy(*{key: None for _, key in dims.values()}).agg(F.count(F.lit(1)).alias("__trips"))
    rows, flags = orphan_flags(groups, dims)
    totals = rows.agg(*[
        F.coalesce(F.sum(F.when(F.col(flag).isNull(), F.col("__trips"))), F.lit(0)).alias(name) for name, flag in flags.items()
    ])
    stack = ", ".join(f"'{name}', `{name}`" for name in dims)
    long = totals.selectExpr(f"stack({len(dims)}, {stack}) as (check, huerfanos)")
    return long.select(
        "check",
        F.col("huerfanos").cast("bigint").alias("huerfanos"),
        F.when(F.col("huerfanos") == 0, F.lit("OK"))
        .otherwise(F.concat(F.lit("ALERTA — "), F.format_number(F.col("huerfanos"), 0), F.lit(" huérfanos")))
        .alias("estado"),
    )


def orphan_flags(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> tuple[DataFrame, dict[str, str]]:
    """The fact with one boolean column per check that is True for an orphan row."""
    rows = fact
    flags = {}
    for i, (name, (dim, key)) in enumerate(dims.items()):
        flag = f"__member{i}"
        member = F.broadcast(dim.select(F.col(key).alias(f"__key{i}"), F.lit(True).alias(flag)))
        rows = rows.join(member, F.col(key) == F.col(f"__key{i}"), "left").drop(f"__key{i}")
        flags[name] = flag
    return rows, flags


def orphan_counts(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]], by: tuple[str, ...]) -> DataFrame:
    """Orphan counts per check (one column per check name) and group `by`."""
    rows, flags = orphan_flags(fact, dims)
    aggs = [F.count_if(F.col(flag).isNull()).cast("bigint").alias(name) for name, flag in flags.items()]
    return rows.groupBy(*by).agg(*aggs)


def service_zone_monthly_revenue(fact: DataFrame, dim_fecha: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly trips and revenue by the pickup zone's service zone (Airports, Core, Outer, …).

    Per-zone totals are aggregated first and then named, so trip rows never
    meet the lookup; ids the lookup lacks fall in the NULL service zone.
    """
    rows = with_month(fact.select("fecha_id", "pickup_location_id", "total_amount"), dim_fecha)
    per_zone = rows.groupBy("anio", "mes", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("viajes"), F.sum("total_amount").alias("ingreso")
    )
    names = zones.select(
        F.col("LocationID").cast("int").alias("pickup_location_id"), F.col("service_zone")
    ).dropDuplicates(["pickup_location_id"])
    named = per_zone.join(F.broadcast(names), "pickup_location_id", "left")
    return named.groupBy("anio", "mes", "service_zone").agg(
        F.sum("viajes").cast("bigint").alias("viajes"),
        F.sum("ingreso").cast("decimal(18,2)").alias("ingreso"),
    )


def load_log_history(log: DataFrame) -> DataFrame:
    """Every audit-log record of each month in run order, flagging a row count that differs from the record before.

    Copies of one record (same id) count once.  A failed load's 0 rows count like any other number.
    """
    w = Window.partitionBy("anio", "mes").orderBy("ejecutado_en", "id")
    records = log.dropDuplicates(["id"]).withColumn("filas_antes", F.lag("filas").over(w))
    return records.select(
        "anio", "mes", F.row_number().over(w).cast("int").alias("orden"), "id", "ejecutado_en", "filas", "estado", "filas_antes",
        F.coalesce(F.col("filas_antes") != F.col("filas"), F.lit(False)).alias("cambio"),
    )
