"""Approximate reports stay within their stated error bounds of brute-force answers."""

import math

from pyspark.sql import functions as F

from tripmart.plans import imputation, reports
from tripmart.plans.model import model_from_tables


def test_distinct_zones_within_five_percent(spark, small):
    est = {(r["anio"], r["mes"]): r for r in reports.approx_distinct_zones_monthly(spark, small).collect()}
    raw = reports.raw_rows(spark, small).where(F.col("tpep_pickup_datetime").isNotNull())
    exact = raw.groupBy(F.year("tpep_pickup_datetime").alias("y"), F.month("tpep_pickup_datetime").alias("m")).agg(
        F.countDistinct("pulocationid").alias("p"), F.countDistinct("dolocationid").alias("d")
    ).collect()
    assert len(est) == len(exact)
    for r in exact:
        e = est[(r["y"], r["m"])]
        assert abs(e["zonas_pickup"] - r["p"]) <= 0.05 * r["p"]
        assert abs(e["zonas_dropoff"] - r["d"]) <= 0.05 * r["d"]


def test_fare_quantiles_rank_within_one_percent(spark, small):
    m = model_from_tables(spark, small)
    est = {(r["anio"], r["mes"]): r for r in reports.approx_fare_quantiles_monthly(spark, small).collect()}
    rows = m.fact.join(m.dim_fecha, "fecha_id").select("anio", "mes", F.col("total_amount").cast("double").alias("t"))
    by_month = {}
    for r in rows.collect():
        by_month.setdefault((r["anio"], r["mes"]), []).append(r["t"])
    assert set(by_month) == set(est)
    for key, values in by_month.items():
        values.sort()
        n = len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            target = math.ceil(q * n)
            got = est[key][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "estimate must be a value of the month"
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n


def test_heavy_pickup_zones(spark, small):
    est = {(r["anio"], r["mes"], r["pulocationid"]): r["viajes_aprox"] for r in reports.approx_top_pickup_zones(spark, small).collect()}
    raw = reports.raw_rows(spark, small).where(F.col("tpep_pickup_datetime").isNotNull())
    month = [F.year("tpep_pickup_datetime").alias("y"), F.month("tpep_pickup_datetime").alias("m")]
    totals = {(r["y"], r["m"]): r["count"] for r in raw.groupBy(*month).count().collect()}
    counts = raw.where(F.col("pulocationid").isNotNull()).groupBy(*month, "pulocationid").count().collect()
    for r in counts:
        key = (r["y"], r["m"], r["pulocationid"])
        share = r["count"] / totals[(r["y"], r["m"])]
        if share >= 0.05:
            assert key in est and abs(est[key] - r["count"]) <= 0.01 * totals[(r["y"], r["m"])]
        if share < 0.04:
            assert key not in est


def test_approximate_median_fill_rank(spark, small):
    out = imputation.approx_median_imputation(spark, small).collect()
    source = spark.read.parquet(f"{small}/passenger_manifest.parquet").select(*imputation.NUMERIC_COLUMNS).collect()
    assert len(out) == len(source)
    for i, col in enumerate(imputation.NUMERIC_COLUMNS):
        present = sorted(r[col] for r in source if r[col] is not None and not (isinstance(r[col], float) and math.isnan(r[col])))
        fills = {o[i] for o, s in zip(out, source) if s[col] is None or (isinstance(s[col], float) and math.isnan(s[col]))}
        for fill in fills:
            ranks = [k for k, v in enumerate(present) if v == fill]
            assert ranks and min(abs(k - len(present) // 2) for k in ranks) <= 0.01 * len(present)
