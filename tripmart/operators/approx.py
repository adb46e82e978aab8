"""Approximate reports for inputs too large for exact answers.

Sketches are merged in Spark's partial aggregation: HyperLogLog++ for
distinct counts and a quantile summary for percentiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.model import DO_LOCATION, PICKUP, PU_LOCATION


def approx_distinct_zones_monthly(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pickup and dropoff zones per pickup month (relative error about `rsd`)."""
    rows = raw.where(F.col(PICKUP).isNotNull())
    out = rows.groupBy(F.year(PICKUP).alias("anio"), F.month(PICKUP).alias("mes")).agg(
        F.approx_count_distinct(PU_LOCATION, rsd).cast("double").alias("zonas_pickup"),
        F.approx_count_distinct(DO_LOCATION, rsd).cast("double").alias("zonas_dropoff"),
    )
    return out


def approx_fare_quantiles_monthly(fact: DataFrame, dim_fecha: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated quartiles and 95th percentile of total_amount per calendar month of the fact."""
    rows = fact.select("fecha_id", F.col("total_amount").cast("double").alias("t"))
    rows = rows.join(F.broadcast(dim_fecha.select("fecha_id", "anio", "mes")), "fecha_id")
    q = F.percentile_approx("t", [0.25, 0.5, 0.75, 0.95], accuracy)
    out = rows.groupBy("anio", "mes").agg(q.alias("q"))
    return out.select("anio", "mes", *[F.col("q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p95"))])


def heavy_pickup_zones(raw: DataFrame, share: float = 0.05) -> DataFrame:
    """Pickup zones with at least `share` of their pickup month's raw rows, with their counts.

    Counts per (month, zone) come from partial aggregation, so a zone holding a
    large part of all rows is summed on the map side, never gathered in one task.
    """
    rows = raw.where(F.col(PICKUP).isNotNull()).select(
        F.year(PICKUP).alias("anio"), F.month(PICKUP).alias("mes"), F.col(PU_LOCATION).alias("pulocationid")
    )
    counts = rows.groupBy("anio", "mes", "pulocationid").agg(F.count(F.lit(1)).alias("n"))
    month_total = F.sum("n").over(Window.partitionBy("anio", "mes"))
    ranked = counts.withColumn("total", month_total)
    heavy = ranked.where(F.col("pulocationid").isNotNull() & (F.col("n") >= F.col("total") * share))
    return heavy.select("anio", "mes", "pulocationid", F.col("n").cast("double").alias("viajes_aprox"))
