"""File-arrival raw ingest: waves of monthly files, a bad file, restarts."""

import os

from pyspark.sql import functions as F

from tripmart.model import Period
from tripmart.operators.conform import conformed_rows, target_schema
from tripmart.sources.tables import trip_files
from tripmart.streaming.raw_ingest import ingest_batch, run_raw_ingest


def test_stream_equals_batch_with_restarts(spark, tiny, tmp_path):
    landing, raw, report, ckpt = (str(tmp_path / n) for n in ("landing", "raw", "report", "ckpt"))
    trips = spark.read.parquet(os.path.join(tiny, "taxi_trips.parquet"))

    def land(label):
        name = f"trips_{label}.parquet"
        trips.where(F.col("source_file") == name).drop("source_file").coalesce(1).write.parquet(f"{landing}/{name}")

    target = target_schema(trip_files(spark, tiny))
    land("2023-03")
    run_raw_ingest(spark, landing, target, raw, report, ckpt)
    land("2023-01")
    # A file that is not Parquet, made up for the test.
    os.makedirs(f"{landing}/trips_2023-02.parquet")
    with open(f"{landing}/trips_2023-02.parquet/part-0.parquet", "wb") as fh:
        fh.write(b"not parquet")
    run_raw_ingest(spark, landing, target, raw, report, ckpt)
    run_raw_ingest(spark, landing, target, raw, report, ckpt)

    expected = conformed_rows(trip_files(spark, tiny, Period((2023, 1), (2023, 3))), target).where("_mes <> 2")
    got = spark.read.parquet(raw)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    states = {(r["mes"], r["estado"][:5]) for r in spark.read.parquet(report).collect()}
    assert (2, "ERROR") in states and (1, "OK") in states and (3, "OK") in states


def test_month_in_several_files_and_batches(spark, tiny, tmp_path):
    landing, raw, report, ckpt = (str(tmp_path / n) for n in ("landing", "raw", "report", "ckpt"))
    trips = spark.read.parquet(os.path.join(tiny, "taxi_trips.parquet"))
    month = trips.where(F.col("source_file") == "trips_2023-03.parquet").drop("source_file")
    target = target_schema(trip_files(spark, tiny))
    name = f"{landing}/delivery_2023-03.parquet"
    month.repartition(4).write.parquet(name)
    run_raw_ingest(spark, landing, target, raw, report, ckpt, files_per_batch=2)
    month.limit(5).coalesce(1).write.mode("append").parquet(name)
    run_raw_ingest(spark, landing, target, raw, report, ckpt, files_per_batch=2)
    states = spark.read.parquet(report)
    assert states.count() == 5 and states.where("estado = 'OK'").count() == 5
    assert spark.read.parquet(raw).count() == month.count() + 5

    last = states.agg(F.max("lote")).first()[0]
    replayed = [r["archivo"] for r in states.where(F.col("lote") == last).collect()]
    ingest_batch(spark, replayed, target, raw, report, last)
    assert spark.read.parquet(report).count() == 5
    assert spark.read.parquet(raw).count() == month.count() + 5


def test_damaged_file_leaves_the_rest_of_its_month(spark, tiny, tmp_path):
    landing, raw, report = (str(tmp_path / n) for n in ("landing", "raw", "report"))
    trips = spark.read.parquet(os.path.join(tiny, "taxi_trips.parquet"))
    month = trips.where(F.col("source_file") == "trips_2023-03.parquet").drop("source_file")
    name = f"{landing}/delivery_2023-03.parquet"
    month.repartition(3).write.parquet(name)
    sound = sorted(f"{name}/{f}" for f in os.listdir(name) if f.endswith(".parquet"))
    # A file that is not Parquet, made up for the test.
    damaged = f"{name}/damaged.parquet"
    with open(damaged, "wb") as fh:
        fh.write(b"not parquet")
    target = target_schema(trip_files(spark, tiny))
    ingest_batch(spark, sound[:1], target, raw, report, 0)
    ingest_batch(spark, [damaged, *sound[1:]], target, raw, report, 1)
    states = {r["archivo"]: r["estado"][:5] for r in spark.read.parquet(report).collect()}
    assert states == {damaged: "ERROR", **dict.fromkeys(sound, "OK")}
    assert spark.read.parquet(raw).count() == month.count()


def test_files_of_a_month_keep_their_own_columns(spark, tiny, tmp_path):
    landing, raw, report, ckpt = (str(tmp_path / n) for n in ("landing", "raw", "report", "ckpt"))
    trips = spark.read.parquet(os.path.join(tiny, "taxi_trips.parquet"))
    month = trips.where(F.col("source_file") == "trips_2023-03.parquet").drop("source_file")
    target = target_schema(trip_files(spark, tiny))
    early, late = month.where("tpep_pickup_datetime < '2023-03-15'"), month.where("tpep_pickup_datetime >= '2023-03-15'")
    older = early.drop("Airport_fee").withColumn("payment_type", F.col("payment_type").cast("int"))
    name = f"{landing}/delivery_2023-03.parquet"
    for batch in (older, late, late.limit(3)):  # the first and second differ in layout, the third comes in a later batch
        batch.coalesce(1).write.mode("append").parquet(name)
        if batch is not older:
            run_raw_ingest(spark, landing, target, raw, report, ckpt)
    fees = month.where("tpep_pickup_datetime >= '2023-03-15' and not isnan(Airport_fee)").count()
    got = spark.read.parquet(raw)
    assert fees and got.count() == month.where("tpep_pickup_datetime is not null").count() + 3
    assert fees <= got.where("airport_fee is not null").count() <= fees + 3
    assert got.where("payment_type is not null").count() >= month.where("payment_type is not null").count()
