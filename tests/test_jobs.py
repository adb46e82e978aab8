"""Jobs over the smallest source tables: build, rerun, reload, adopt, transfer and streams."""

import os

import pytest
from pyspark.sql import functions as F
from tripmart.operators import checks
from tripmart.plans import clean, reports
from tripmart.plans.model import model_from_tables
from tripmart.streaming import jobs as streams

FACT_VALUES = [
    "fecha_id", "vendor_id", "pickup_location_id", "dropoff_location_id", "payment_id", "ratecode_id",
    "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "airport_fee", "total_amount", "duracion_minutos",
    "pickup_datetime", "dropoff_datetime",
]


def rows_of(df, cols=None):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def test_kept_plus_rejected_is_raw(spark, tiny):
    rejected = reports.rejection_reason_counts(spark, tiny).where("regla = 'any'")
    kept = reports.retention_by_vendor(spark, tiny)
    assert kept.agg(F.sum("filas_raw")).first()[0] == kept.agg(F.sum("filas_clean")).first()[0] + rejected.agg(F.sum("filas")).first()[0]


def test_stream_counts_equal_batch_counts(spark, tiny):
    assert rows_of(streams.stream_monthly_trip_counts(spark, tiny)) == rows_of(
        checks.raw_monthly_counts(reports.raw_rows(spark, tiny))
    )


def test_stream_fact_equals_batch_fact(spark, tiny):
    streamed = streams.stream_fact_load(spark, tiny)
    values = [c for c in FACT_VALUES if c != "fecha_id"]
    assert rows_of(streamed, values) == rows_of(model_from_tables(spark, tiny).fact, values)
    assert streamed.select("viaje_id").distinct().count() == streamed.count()


def test_zone_table_grows_by_appending_only(spark, tiny, tmp_path):
    zones = spark.read.parquet(os.path.join(tiny, "taxi_zones.parquet"))
    # A zone table that lacks two ids the trips use.
    partial = zones.where("LocationID NOT IN (132, 161)")
    partial.write.parquet(str(tmp_path / "zones"))
    raw = reports.raw_rows(spark, tiny)
    added = clean.append_missing_zones(spark, raw, str(tmp_path / "zones"))
    assert sorted(r["LocationID"] for r in added.collect()) == [132, 161]
    assert clean.append_missing_zones(spark, raw, str(tmp_path / "zones")).count() == 0
    after = spark.read.parquet(str(tmp_path / "zones"))
    assert rows_of(after.where("LocationID NOT IN (132, 161)")) == rows_of(partial)
