"""Streaming jobs run over a folder of source tables.

The raw table is first loaded in batch from the folder; the streams then read
it (or the fact they produce) file by file, as they would read a growing table.
Each job is run twice against the same checkpoint, the second time finding
nothing new, which is how a restart behaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans.deliveries import full_warehouse
from tripmart.plans.runs import built_warehouse, loaded_warehouse
from tripmart.streaming.counts import run_monthly_counts
from tripmart.streaming.fact import quarantine_report, read_quarantine, read_stream_fact, run_daily_zone_revenue, run_fact_load
from tripmart.sources.tables import FULL_PERIOD


def stream_monthly_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = loaded_warehouse(spark, tables_dir)
    result, checkpoint = wh.report("conteos_mensuales"), wh.report("_checkpoint_conteos")
    for _ in range(2):
        run_monthly_counts(spark, wh.raw, result, checkpoint)
    return spark.read.parquet(result)


def stream_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = loaded_warehouse(spark, tables_dir)
    fact, dates = wh.clean("fact_viajes_stream"), wh.clean("dim_fecha_stream")
    quarantine, checkpoint = wh.clean("cuarentena_stream"), wh.report("_checkpoint_fact")
    for _ in range(2):
        run_fact_load(spark, wh.raw, fact, dates, quarantine, checkpoint)
    return read_stream_fact(spark, fact)


def stream_daily_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = built_warehouse(spark, tables_dir)
    result, checkpoint = wh.report("ingreso_diario_zona"), wh.report("_checkpoint_zonas")
    for _ in range(2):
        run_daily_zone_revenue(spark, wh.fact, result, checkpoint)
    return spark.read.parquet(result)


def fact_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that the streaming fact load set aside, per pickup month, out-of-range column and file."""
    wh = full_warehouse(spark, tables_dir)
    quarantine, checkpoint = wh.clean("cuarentena_stream"), wh.report("_checkpoint_fact")
    for _ in range(2):
        run_fact_load(spark, wh.raw, wh.clean("fact_viajes_stream"), wh.clean("dim_fecha_stream"), quarantine, checkpoint, period=FULL_PERIOD)
    return quarantine_report(read_quarantine(spark, quarantine, spark.read.parquet(wh.raw)))
