"""Jobs over everything delivered: against their reference SQL, and on small rows made up here."""

import datetime as dt
import os
import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from tripmart.operators.accounting import account_for_rows
from tripmart.operators.occupancy import peak_trips_under_way
from tripmart.operators.refunds import AMOUNTS, RefundMatching
from tripmart.plans import deliveries, reports
from tripmart.streaming import jobs as streams

JOBS = {
    "load_fact_enforcing_keys": deliveries.load_fact_enforcing_keys,
    "account_for_delivered_rows": deliveries.account_for_delivered_rows,
    "cancel_refunded_trips": deliveries.cancel_refunded_trips,
    "fact_quarantine_report": streams.fact_quarantine_report,
    "peak_trips_under_way": reports.peak_trips_under_way,
    "load_log_history": reports.load_log_history,
}
TABLES = ("taxi_trips", "taxi_trips_drift", "taxi_trips_2022", "load_audit")


def peaks(trips):
    """The peak of each date by looking at every moment at which a trip starts or a date begins."""
    moments = {a for a, b in trips if a < b}
    for a, b in trips:
        day = dt.datetime.combine(a.date(), dt.time()) + dt.timedelta(days=1)
        while day < b:
            moments.add(day)
            day += dt.timedelta(days=1)
    found = {}
    for at in sorted(moments):
        under_way = sum(a <= at < b for a, b in trips)
        if under_way > found.get(at.date(), (0, None))[0]:
            found[at.date()] = (under_way, at)
    return sorted((day, n, at) for day, (n, at) in found.items())


def test_peaks_against_every_moment(spark):
    draw, start = random.Random(8), dt.datetime(2023, 12, 31, 20)
    trips = []
    for _ in range(300):
        a = start + dt.timedelta(minutes=draw.randrange(0, 4000, 10))
        trips.append((a, a + dt.timedelta(minutes=draw.choice([0, 10, 20, 60, 600, 3000, -30]))))
    trips += [(dt.datetime(2024, 1, 9, 5), dt.datetime(2024, 1, 9, 6))] * 500  # one very common trip
    trips += [(dt.datetime(2024, 2, 1, 23), dt.datetime(2024, 2, 2))]  # ends as the date does
    trips += [(dt.datetime(1969, 12, 30, 23), dt.datetime(1970, 1, 1, 1, 0, 0, 7))]
    schema = "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
    df = spark.createDataFrame(trips + [(None, trips[0][1])], schema)
    assert sorted(tuple(r) for r in peak_trips_under_way(df).collect()) == peaks(trips)
    assert peak_trips_under_way(df.where("false")).collect() == []


RAW = (
    "vendorid long, tpep_pickup_datetime timestamp_ntz, store_and_fwd_flag string, payment_type long, "
    + ", ".join(f"{c} double" for c in AMOUNTS) + ", _anio int, _mes int"
)


def record(amount, pickup=dt.datetime(2023, 5, 1), payment=1, month=5, tip=0.0, flag=None):
    amounts = {c: amount for c in AMOUNTS} | {"tip_amount": tip, "airport_fee": None}
    return (1, pickup, flag, payment, *amounts.values(), 2023, month)


def test_refunds_are_paired_one_to_one(spark):
    rows = [record(5.0)] * 4000 + [record(5.0, month=6)] * 10 + [record(-5.0, payment=4, tip=-0.0)] * 30 + [record(-5.0, payment=3)] * 3985
    rows += [record(7.0), record(-7.0, flag="N")]  # another flag: no pair
    rows += [record(9.0, None)] * 2 + [record(-9.0, None)] * 3 + [record(0.0)] * 2 + [record(None)]
    matching = RefundMatching(spark.createDataFrame(rows, RAW))
    found = {(r.anio, r.mes): tuple(r)[2:] for r in matching.monthly().collect()}
    assert found == {(2023, 5): (4011, 4016, 4010, 20050.0), (None, None): (2, 3, 2, 18.0)}
    left = Counter((r.total_amount, r.tpep_pickup_datetime, r.tip_amount) for r in matching.remaining().collect())
    day = dt.datetime(2023, 5, 1)
    assert left == {(-5.0, day, 0.0): 5, (7.0, day, 0.0): 1, (-7.0, day, 0.0): 1, (-9.0, None, 0.0): 1, (0.0, day, 0.0): 2, (None, day, 0.0): 1}


def test_a_fact_that_lost_rows_is_reported(spark, tiny):
    raw = reports.raw_rows(spark, tiny)
    fact = raw.select(F.lit("2023-01").alias("periodo")).limit(3)
    with pytest.raises(ValueError, match="2023-01: 3 in the fact"):
        account_for_rows(raw, fact)
