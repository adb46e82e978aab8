"""Plan shape: filters reach the scan, dimensions are broadcast, no Python runs per row."""

import io
from contextlib import redirect_stdout

from tripmart.plans import reports


def plan_text(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_fact_report_plan(spark, tiny):
    text = plan_text(reports.vendor_monthly_summary(spark, tiny))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), In(source_file" in text
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_raw_report_reads_only_needed_columns(spark, tiny):
    text = plan_text(reports.raw_monthly_counts(spark, tiny))
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,source_file:string>" in text
