"""Boundary rows for the quality rules and the fact's stored values."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tripmart.model import Period
from tripmart.operators import star
from tripmart.operators.quality import apply_quality_rules

RAW_DDL = (
    "vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, ratecodeid double, store_and_fwd_flag string, "
    "pulocationid bigint, dolocationid bigint, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, "
    "congestion_surcharge double, airport_fee double, _anio int, _mes int"
)
PICKUP = dt.datetime(2023, 6, 15, 12, 0, 0)


def trip(**change):
    secs = change.pop("secs", 600)
    row = dict(
        vendorid=1, tpep_pickup_datetime=PICKUP,
        tpep_dropoff_datetime=None if secs is None else PICKUP + dt.timedelta(seconds=secs),
        passenger_count=1.0, trip_distance=2.0, ratecodeid=1.0, store_and_fwd_flag="N", pulocationid=1,
        dolocationid=1, payment_type=1, fare_amount=10.0, extra=1.0, mta_tax=1.0, tip_amount=1.0,
        tolls_amount=1.0, improvement_surcharge=1.0, total_amount=12.0, congestion_surcharge=1.0,
        airport_fee=1.0, _anio=2023, _mes=6,
    )
    row.update(change)
    return row


CASES = [
    ("E1", dict(secs=60), "duracion_minutos", Decimal("1.00")),
    ("E2", dict(secs=59), None, None),
    ("E3", dict(secs=18000), "duracion_minutos", Decimal("300.00")),
    ("E4", dict(secs=18001), None, None),
    ("E5", dict(secs=0), None, None),
    ("E6", dict(secs=None), None, None),
    ("E7", dict(trip_distance=0.1), "trip_distance", Decimal("0.10")),
    ("E8", dict(trip_distance=0.099), None, None),
    ("E9", dict(trip_distance=200.0), "trip_distance", Decimal("200.00")),
    ("E10", dict(trip_distance=200.001), None, None),
    ("E11", dict(fare_amount=0.99), None, None),
    ("E12", dict(fare_amount=1000.0), "fare_amount", Decimal("1000.00")),
    ("E13", dict(fare_amount=1.005), "fare_amount", Decimal("1.01")),
    ("E14", dict(total_amount=0.0), None, None),
    ("E15", dict(total_amount=0.004), "total_amount", Decimal("0.00")),
    ("E16", dict(passenger_count=None), None, None),
    ("E17", dict(passenger_count=8.0), "passenger_count", 8),
    ("E18", dict(passenger_count=9.0), None, None),
    ("E19", dict(passenger_count=1.5), "passenger_count", 2),
    ("E20", dict(vendorid=None), "vendor_id", 0),
    ("E21", dict(ratecodeid=99.0), "ratecode_id", 99),
    ("E22", dict(tip_amount=None), "tip_amount", Decimal("0.00")),
    ("E23", dict(dolocationid=None), None, None),
    ("nan total", dict(total_amount=float("nan")), None, None),
]


def fact_of(spark, rows, period=Period()):
    raw = spark.createDataFrame(rows, RAW_DDL)
    raw = raw.withColumn("total_amount", F.nanvl("total_amount", F.lit(None).cast("double")))
    kept = apply_quality_rules(raw, period)
    return star.build_fact(kept, star.build_dim_fecha(raw, period))


@pytest.mark.parametrize("case,change,column,expected", CASES, ids=[c[0] for c in CASES])
def test_boundary_rows(spark, case, change, column, expected):
    rows = fact_of(spark, [trip(**change)]).collect()
    if column is None:
        assert rows == []
    else:
        assert len(rows) == 1 and rows[0][column] == expected


def test_fact_methods_are_small_enough_to_be_compiled(spark, tmp_path, capsys):
    spark.createDataFrame([trip()], RAW_DDL).write.parquet(str(tmp_path / "raw"))
    raw = spark.read.parquet(str(tmp_path / "raw"))
    dates = star.build_dim_fecha(raw).localCheckpoint()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        star.build_fact(apply_quality_rules(raw), dates, failed_periods=["2023-07"], keep_period=True).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM compiles no larger method


def test_overflow_fails_only_its_month(spark):
    july = trip(tpep_pickup_datetime=dt.datetime(2023, 7, 1, 9), tpep_dropoff_datetime=dt.datetime(2023, 7, 1, 9, 10))
    rows = fact_of(spark, [trip(total_amount=1_000_000.0), trip(), july]).collect()
    assert [r["pickup_datetime"].month for r in rows] == [7]


def test_last_day_kept_by_default_and_dropped_at_midnight_end(spark):
    lone = trip(tpep_pickup_datetime=dt.datetime(2024, 12, 31, 10), tpep_dropoff_datetime=dt.datetime(2024, 12, 31, 10, 10))
    raw = spark.createDataFrame([lone], RAW_DDL)
    assert star.build_dim_fecha(raw).count() == 1
    assert star.build_dim_fecha(raw, midnight_end=True).count() == 0
    midnight = trip(tpep_pickup_datetime=dt.datetime(2024, 12, 31, 0), tpep_dropoff_datetime=dt.datetime(2024, 12, 31, 0, 10))
    both = spark.createDataFrame([lone, midnight], RAW_DDL)
    assert star.build_dim_fecha(both, midnight_end=True).count() == 1


def test_trip_keys_are_unique_and_month_scoped(spark, tiny):
    from tripmart.plans.model import model_from_tables

    fact = model_from_tables(spark, tiny).fact
    n = fact.count()
    assert fact.select("viaje_id").distinct().count() == n
    months = fact.select(F.shiftright("viaje_id", 52).alias("m"), F.date_format("pickup_datetime", "yyyy-MM").alias("p"))
    assert months.distinct().groupBy("p").count().where("count > 1").count() == 0
