"""Drifting monthly files loaded from a folder: layouts, bad files, empty months, late rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmart.model import Period
from tripmart.operators import checks
from tripmart.plans import ingest
from tripmart.sources.layers import Warehouse
from tripmart.sources.monthly import from_directory

PERIOD = Period((2023, 1), (2023, 8))
T = dt.datetime


@pytest.fixture(scope="module")
def drifted(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("drift")
    template = str(root) + "/trips_{year:04d}-{month:02d}.parquet"

    def put(month, df):
        df.coalesce(1).write.parquet(template.format(year=2023, month=month))

    base = "passenger_count double, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
    # 01: missing.  02: sets the layout, with a blank-padded, spaced column name.
    put(2, spark.createDataFrame(
        [(1, 1.0, T(2023, 2, 3, 10), T(2023, 2, 3, 10, 20), 0.5, 2.0)],
        f"VendorID long, {base}, airport_fee double, ` Trip Distance ` double"))
    # 03: narrower integer types and a differently cased fee column.
    put(3, spark.createDataFrame(
        [(2, 2, T(2023, 3, 3, 10), T(2023, 3, 3, 10, 20), 1.25, 3.0)],
        "VendorID int, passenger_count long, tpep_pickup_datetime timestamp_ntz, "
        "tpep_dropoff_datetime timestamp_ntz, Airport_fee double, `trip distance` double"))
    # 04: an extra column and no fee column.
    put(4, spark.createDataFrame(
        [(1, 1.0, T(2023, 4, 3, 10), T(2023, 4, 3, 10, 20), 4.0, "x")],
        f"VendorID long, {base}, trip_distance double, extra_col string"))
    # 05: timestamps as text, one unreadable.
    put(5, spark.createDataFrame(
        [(1, 1.0, "2023-05-03 10:00:00", "junk", 5.0), (1, 1.0, "05/03/2023 10:00", "2023-05-03 10:30:00", 5.0)],
        "VendorID long, passenger_count double, tpep_pickup_datetime string, tpep_dropoff_datetime string, trip_distance double"))
    # 06: not a Parquet file (made-up bytes for the test).
    (root / "trips_2023-06.parquet").write_bytes(b"this is not parquet")
    # 07: valid layout, no rows.
    put(7, spark.createDataFrame([], f"VendorID long, {base}, airport_fee double, trip_distance double"))
    # 08: a trip picked up in February, filed in August.
    put(8, spark.createDataFrame(
        [(1, 1.0, T(2023, 2, 27, 10), T(2023, 2, 27, 10, 20), 0.0, 1.0)],
        f"VendorID long, {base}, airport_fee double, trip_distance double"))
    files = from_directory(spark, template, PERIOD)
    wh = Warehouse(str(tmp_path_factory.mktemp("wh")))
    report = ingest.ingest_raw(spark, files, wh)
    return files, wh, {(r["anio"], r["mes"]): r for r in report.collect()}


def test_report_per_month(drifted):
    _, _, report = drifted
    assert report[(2023, 1)]["estado"].startswith("ERROR: ") and report[(2023, 1)]["filas"] == 0
    assert report[(2023, 6)]["estado"].startswith("ERROR: ") and report[(2023, 6)]["filas"] == 0
    assert report[(2023, 7)]["estado"] == "OK" and report[(2023, 7)]["filas"] == 0
    assert [report[(2023, m)]["filas"] for m in (2, 3, 4, 5, 8)] == [1, 1, 1, 2, 1]


def test_layout_of_first_readable_month(spark, drifted):
    _, wh, _ = drifted
    raw = spark.read.parquet(wh.raw)
    assert raw.columns == [
        "vendorid", "passenger_count", "tpep_pickup_datetime", "tpep_dropoff_datetime", "airport_fee",
        "trip_distance", "_anio", "_mes",
    ]
    assert dict(raw.dtypes)["passenger_count"] == "double" and dict(raw.dtypes)["vendorid"] == "bigint"
    rows = {r["_mes"]: r for r in raw.where("_mes <> 5").collect()}
    assert rows[3]["airport_fee"] == 1.25 and rows[3]["trip_distance"] == 3.0
    assert rows[4]["airport_fee"] is None and rows[4]["trip_distance"] == 4.0


def test_text_timestamps(spark, drifted):
    _, wh, _ = drifted
    may = spark.read.parquet(wh.raw).where("_mes = 5").orderBy("tpep_pickup_datetime").collect()
    assert len(may) == 2
    assert may[0]["tpep_pickup_datetime"] is None and may[0]["tpep_dropoff_datetime"] == T(2023, 5, 3, 10, 30)
    assert may[1]["tpep_pickup_datetime"] == T(2023, 5, 3, 10) and may[1]["tpep_dropoff_datetime"] is None


def test_late_row_belongs_to_its_pickup_month(spark, drifted):
    _, wh, _ = drifted
    late = checks.late_filed_trips(spark.read.parquet(wh.raw)).collect()
    assert [(r["anio_archivo"], r["mes_archivo"], r["mes_viaje"], r["filas"]) for r in late] == [(2023, 8, 2, 1)]


def test_validation_appends_audit_log(spark, drifted, tmp_path):
    files, wh, report = drifted
    log_wh = Warehouse(str(tmp_path))
    rep = spark.createDataFrame([tuple(report[k]) for k in sorted(report)], ingest.REPORT_SCHEMA)
    ingest.append_load_log(spark, rep, log_wh.load_log)
    ingest.append_load_log(spark, rep, log_wh.load_log)
    log = spark.read.parquet(log_wh.load_log)
    assert log.count() == 16 and log.select("id").distinct().count() == 16
    assert log.groupBy("ejecutado_en").count().count() == 2


def test_resume_after_partial_month_equals_full_load(spark, drifted, tmp_path):
    files, wh, _ = drifted
    full = sorted((tuple(r) for r in spark.read.parquet(wh.raw).collect()), key=repr)
    target = spark.read.parquet(wh.raw).schema
    stopped = Warehouse(str(tmp_path))
    ingest.ingest_raw(spark, files.restrict([(2023, 2), (2023, 3)]), stopped, target)
    partial = spark.read.parquet(wh.raw).where("_mes = 5").limit(1)
    partial.write.mode("append").partitionBy("_anio", "_mes").parquet(stopped.raw)
    ingest.resume_ingest(spark, files, stopped, target)
    again = ingest.resume_ingest(spark, files, stopped, target)
    assert again.count() == 0 or again.where(~F.col("estado").startswith("ERROR")).count() == 0
    assert sorted((tuple(r) for r in spark.read.parquet(stopped.raw).collect()), key=repr) == full


def test_nanosecond_timestamps_fail_only_their_month(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    template = str(tmp_path) + "/trips_{year:04d}-{month:02d}.parquet"
    good = spark.createDataFrame([(1, T(2023, 1, 5, 10))], "VendorID long, tpep_pickup_datetime timestamp_ntz")
    good.coalesce(1).write.parquet(template.format(year=2023, month=1))
    nanos = pa.table({
        "VendorID": pa.array([1], pa.int64()),
        "tpep_pickup_datetime": pa.array([T(2023, 2, 5, 10)], pa.timestamp("ns")),
    })
    pq.write_table(nanos, template.format(year=2023, month=2), coerce_timestamps=None)
    files = from_directory(spark, template, Period((2023, 1), (2023, 2)))
    wh = Warehouse(str(tmp_path / "wh"))
    report = {(r["anio"], r["mes"]): r for r in ingest.ingest_raw(spark, files, wh).collect()}
    assert report[(2023, 1)]["estado"] == "OK" and report[(2023, 1)]["filas"] == 1
    assert report[(2023, 2)]["estado"].startswith("ERROR: ") and report[(2023, 2)]["filas"] == 0


def test_failed_bulk_write_falls_back_to_one_month_at_a_time(spark, drifted, tmp_path, monkeypatch):
    files, wh, report = drifted
    real_write = ingest.write_table
    calls = {"n": 0}

    def failing_once(df, path, mode="overwrite", partition_by=()):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("executor lost during the bulk write")  # made up for the test
        return real_write(df, path, mode, partition_by)

    monkeypatch.setattr(ingest, "write_table", failing_once)
    target = spark.read.parquet(wh.raw).schema
    again = Warehouse(str(tmp_path))
    redo = {(r["anio"], r["mes"]): r for r in ingest.ingest_raw(spark, files, again, target).collect()}
    assert {k: (r["filas"], r["estado"][:5]) for k, r in redo.items()} == {
        k: (r["filas"], r["estado"][:5]) for k, r in report.items()
    }
    assert sorted(map(tuple, spark.read.parquet(again.raw).collect()), key=repr) == sorted(
        map(tuple, spark.read.parquet(wh.raw).collect()), key=repr
    )
