"""Median imputation of a passenger list delivered as CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.impute import approx_upper_median, fill_missing, impute_median
from tripmart.sources.files import scan_csv, write_csv
from tripmart.sources.tables import MANIFEST, read_table

NUMERIC_COLUMNS = ("Age", "Fare", "Parch", "Pclass", "SibSp", "Survived")


def impute_csv(
    spark: SparkSession, source: str, target: str, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Read a CSV, keep `columns`, fill each column's gaps with its exact upper median, write CSV.

    Returns the written file read back.
    """
    rows = scan_csv(spark, source).select(*[f"`{c}`" for c in columns])
    rows = rows.checkpoint(eager=True)
    write_csv(impute_median(rows, columns), target)
    return scan_csv(spark, target, rows.schema)


def approx_median_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger numeric columns with gaps filled by an approximate upper median (one pass)."""
    rows = read_table(spark, tables_dir, MANIFEST).select(*NUMERIC_COLUMNS)
    return fill_missing(rows, approx_upper_median(rows, NUMERIC_COLUMNS))
