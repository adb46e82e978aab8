"""The source tables of a trip workload, read from one folder of Parquet tables.

The folder holds ``taxi_trips`` (monthly files, one schema, each row naming
its file in ``source_file``), ``taxi_trips_drift`` (a month delivered in an
older layout), ``taxi_trips_2022`` (the year before, delivered later), ``taxi_trips_reissue`` (a corrected re-delivery of a month),
``taxi_zones``, ``passenger_manifest``, ``load_log`` and ``load_audit`` (the log of a deployment that loads often).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tripmart.model import DEFAULT_PERIOD, Period
from tripmart.sources.monthly import MonthlyFiles, from_tables

TRIPS = "taxi_trips"
TRIPS_DRIFT = "taxi_trips_drift"
TRIPS_2022 = "taxi_trips_2022"
TRIPS_REISSUE = "taxi_trips_reissue"
ZONES = "taxi_zones"
MANIFEST = "passenger_manifest"
LOAD_LOG = "load_log"
LOAD_AUDIT = "load_audit"

#: All months delivered, the year before included.
FULL_PERIOD = Period((2022, 1), (2024, 12))


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_if_present(spark: SparkSession, tables_dir: str, name: str) -> DataFrame | None:
    """The table, or None when the folder has no such table (works for any Hadoop-compatible path)."""
    try:
        return read_table(spark, tables_dir, name)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def trip_files(spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD) -> MonthlyFiles:
    """All monthly trip files of the folder: the regular months and, when present, the drifted month."""
    frames = [read_table(spark, tables_dir, TRIPS)]
    drift = read_table_if_present(spark, tables_dir, TRIPS_DRIFT)
    if drift is not None:
        frames.append(drift)
    return from_tables(frames, period)


def all_trip_files(spark: SparkSession, tables_dir: str) -> MonthlyFiles:
    """The monthly trip files of the folder together with those of the year before."""
    files = trip_files(spark, tables_dir, FULL_PERIOD)
    earlier = from_tables([read_table(spark, tables_dir, TRIPS_2022)], FULL_PERIOD)
    return from_tables([p.frame for p in files.parts + earlier.parts], FULL_PERIOD)


def reissue_files(spark: SparkSession, tables_dir: str, period: Period) -> MonthlyFiles:
    """The re-delivered month(s) as a monthly source."""
    return from_tables([read_table(spark, tables_dir, TRIPS_REISSUE)], period)
