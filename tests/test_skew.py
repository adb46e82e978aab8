"""Hot keys: a third of all rows on one zone, and one row repeated a third of the time."""

import datetime as dt
import io
import re
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from tripmart.operators import checks, reports, star
from tripmart.operators.quality import apply_quality_rules
from tests.test_quality_and_fact import RAW_DDL, trip


def skewed_raw(spark, n=3000):
    rows = []
    for i in range(n):
        if i % 3 == 0:
            rows.append(trip(pulocationid=132, dolocationid=132))  # the same row, again and again
        else:
            pickup = dt.datetime(2023, 1 + i % 12, 1 + i % 28, i % 24, i % 60)
            rows.append(trip(
                tpep_pickup_datetime=pickup, tpep_dropoff_datetime=pickup + dt.timedelta(minutes=5 + i % 50),
                pulocationid=1 + i % 263, dolocationid=1 + (i * 7) % 263, total_amount=5.0 + i % 97,
                _mes=1 + i % 12,
            ))
    names = [c.split()[0] for c in RAW_DDL.split(", ")]
    spread = spark.sparkContext.parallelize([tuple(r[c] for c in names) for r in rows], 6)
    return spark.createDataFrame(spread, RAW_DDL)


def partial_before_every_shuffle(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    tree = buf.getvalue().split("\n\n")[0]
    # Each exchange sits directly on a partial aggregate.
    lines = [l.strip(" :+-*") for l in tree.splitlines()]
    for i, line in enumerate(lines):
        if line.startswith("Exchange") and i + 1 < len(lines):
            below = lines[i + 1]
            assert re.match(r"(HashAggregate|ObjectHashAggregate|SortAggregate)", below), tree
    return tree


def test_repeated_row_counts_exactly(spark):
    raw = skewed_raw(spark)
    report = checks.duplicate_row_report(raw)
    partial_before_every_shuffle(report)
    june = [r for r in report.collect() if r["mes"] == 6]
    assert sum(r["filas"] for r in june) == raw.where("_mes = 6").count()
    assert sum(r["repetidas"] for r in june) == raw.where("_mes = 6 AND pulocationid = 132 AND dolocationid = 132").count() - 1
    deduped = checks.drop_duplicate_rows(raw)
    assert deduped.count() == raw.distinct().count()


def test_hot_zone_reports_are_exact(spark):
    raw = skewed_raw(spark)
    kept = apply_quality_rules(raw)
    dim_fecha = star.build_dim_fecha(raw)
    fact = star.build_fact(kept, dim_fecha)
    pairs = reports.zone_pair_trip_counts(fact)
    partial_before_every_shuffle(pairs)
    hot = pairs.where("pickup_location_id = 132 AND dropoff_location_id = 132").first()
    assert hot["viajes"] == fact.where("pickup_location_id = 132 AND dropoff_location_id = 132").count()
    top = reports.top_pickup_zones_monthly(fact, dim_fecha).where("rango = 1").collect()
    assert all(r["pickup_location_id"] == 132 for r in top if r["mes"] == 6)
    assert fact.agg(F.countDistinct("viaje_id")).first()[0] == fact.count()
