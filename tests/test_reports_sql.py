"""Every report with reference SQL returns what the SQL states, on the small tables and the odd rows."""

import decimal
import os

import duckdb
import pytest

from tripmart.plans import reports
from tripmart.plans.reports_sql import REFERENCE_SQL

REPORT_FUNCTIONS = {
    **{name: getattr(reports, name) for name in REFERENCE_SQL if hasattr(reports, name)},
    "apply_quality_rules": reports.apply_quality_rules_report,
}


def normalised(rows):
    def norm(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, decimal.Decimal):
            return v.normalize()
        return v

    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_matches_reference_sql(spark, folder, name):
    con = duckdb.connect()
    for t in ("taxi_trips", "taxi_trips_drift", "taxi_zones", "load_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(REFERENCE_SQL[name]).fetchall()
    got = [tuple(r) for r in REPORT_FUNCTIONS[name](spark, folder).collect()]
    assert normalised(got) == normalised(expected)
