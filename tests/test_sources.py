"""Monthly files in folders of their own, and damaged files among sound ones."""

import datetime as dt

from tripmart.model import Period
from tripmart.operators.impute import approx_upper_median
from tripmart.plans.ingest import ingest_raw
from tripmart.sources.layers import Warehouse
from tripmart.sources.monthly import from_directory

DDL = "VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"


def put(spark, path, vendor, rows=1):
    at = dt.datetime(2023, 1, 5, 10)
    spark.createDataFrame([(vendor, at, at)] * rows, DDL).coalesce(1).write.parquet(path)


def test_year_named_by_folder_only(spark, tmp_path):
    put(spark, f"{tmp_path}/2023/1.parquet", 1)
    put(spark, f"{tmp_path}/2024/1.parquet", 2)
    files = from_directory(spark, str(tmp_path) + "/{year}/{month}.parquet", Period((2023, 1), (2024, 1)))
    wh = Warehouse(str(tmp_path / "wh"))
    ingest_raw(spark, files, wh)
    rows = spark.read.parquet(wh.raw).select("_anio", "_mes", "vendorid").collect()
    assert sorted(map(tuple, rows)) == [(2023, 1, 1), (2024, 1, 2)]


def test_approximate_median_takes_the_upper_middle(spark):
    rows = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4)], "x double")
    assert approx_upper_median(rows, ["x"]) == {"x": 3.0}
