"""Jobs over everything delivered, the year before the modelled period included.

Each function loads the folder's monthly files into a fresh warehouse or reads
them directly, runs one job, and returns its report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.model import LINEAGE
from tripmart.operators.accounting import account_for_rows
from tripmart.operators.conform import conformed_rows
from tripmart.operators.refunds import RefundMatching
from tripmart.plans.clean import build_clean
from tripmart.plans.enforced import load_enforcing_keys
from tripmart.plans.ingest import ingest_raw
from tripmart.sources.layers import Warehouse, write_table
from tripmart.sources.tables import FULL_PERIOD, all_trip_files
from tripmart.workspace import new_workspace


def full_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """A new warehouse with the raw rows of all delivered months."""
    wh = Warehouse(new_workspace(spark, "warehouse"))
    ingest_raw(spark, all_trip_files(spark, tables_dir), wh)
    return wh


def load_fact_enforcing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the fact month by month, refusing months that hold a trip without a matching member or with a value out of range."""
    return load_enforcing_keys(spark, full_warehouse(spark, tables_dir), FULL_PERIOD)


def account_for_delivered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every delivered file, how many rows reached the fact and why the others did not."""
    wh = full_warehouse(spark, tables_dir)
    build_clean(spark, wh, FULL_PERIOD)
    return account_for_rows(spark.read.parquet(wh.raw), spark.read.parquet(wh.fact), FULL_PERIOD)


def cancel_refunded_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take refunds and the charges they reverse out of the raw trips; charges, refunds and pairs per pickup month."""
    wh = Warehouse(new_workspace(spark, "warehouse"))
    matching = RefundMatching(conformed_rows(all_trip_files(spark, tables_dir)))
    write_table(matching.remaining(), wh.settled, partition_by=LINEAGE)
    return matching.monthly()
