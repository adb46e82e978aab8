"""Raw-layer jobs: load monthly files, validate a load, keep the audit log.

A load conforms every readable monthly file to the first month's layout and
writes all months in one Spark job, partitioned by file year and month.  Only
per-month row counts and open errors reach the driver.  If the single job
fails, months are retried one at a time so that one bad file cannot stop the
others.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions import period_label
from tripmart.model import FILE_MONTH, FILE_YEAR, LINEAGE, PICKUP
from tripmart.operators import checks
from tripmart.operators.conform import conformed_rows, target_schema
from tripmart.operators.star import number_rows
from tripmart.sources.layers import (
    Warehouse,
    clear_partitions,
    overwrite_partitions,
    partition_counts,
    read_optional,
    write_table,
)
from tripmart.sources.monthly import MonthlyFiles, first_line

REPORT_SCHEMA = "anio int, mes int, filas bigint, estado string"
LOG_SCHEMA = "id int, ejecutado_en timestamp_ntz, anio int, mes int, filas bigint, estado string"


def _month_counts(spark: SparkSession, path: str) -> dict[tuple[int, int], int]:
    counts = partition_counts(spark, path)
    if counts is None:
        return {}
    return {(r[FILE_YEAR], r[FILE_MONTH]): r["count"] for r in counts.collect()}


def _report(
    spark: SparkSession,
    months: list[tuple[int, int]],
    counts: dict[tuple[int, int], int],
    errors: dict[tuple[int, int], str],
    files: MonthlyFiles,
) -> DataFrame:
    known = {m for p in files.parts if p.months is not None for m in p.months}
    rows = []
    for y, m in months:
        if (y, m) in errors:
            rows.append((y, m, 0, f"ERROR: {errors[(y, m)]}"))
        elif (y, m) in counts or (y, m) in known:
            rows.append((y, m, int(counts.get((y, m), 0)), "OK"))
        else:
            rows.append((y, m, 0, f"ERROR: no file delivered: {files.name_of(y, m)}"))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


INDEX_SCHEMA = "_anio int, _mes int, periodo string, filas bigint"


def refresh_pickup_index(spark: SparkSession, warehouse: Warehouse) -> dict[tuple[int, int], int]:
    """Rewrite the pickup-month index of the raw table; return the rows per file month.

    One aggregation (file month x pickup month, a few rows per file month)
    yields both the index and the per-month row counts.
    """
    raw = spark.read.parquet(warehouse.raw)
    label = period_label(F.year(PICKUP), F.month(PICKUP))
    cells = raw.groupBy(*LINEAGE, label.alias("periodo")).agg(F.count(F.lit(1)).alias("filas")).collect()
    counts: dict[tuple[int, int], int] = {}
    index = []
    for r in cells:
        key = (r[FILE_YEAR], r[FILE_MONTH])
        counts[key] = counts.get(key, 0) + r["filas"]
        if r["periodo"] is not None:
            index.append((r[FILE_YEAR], r[FILE_MONTH], r["periodo"], r["filas"]))
    write_table(spark.createDataFrame(index, INDEX_SCHEMA), warehouse.pickup_index)
    return counts


def raw_holding(spark: SparkSession, warehouse: Warehouse, labels: list[str]) -> DataFrame:
    """Raw rows of the file months that hold pickups of the given months (partition pruning).

    Falls back to the whole raw table when no index was written.
    """
    raw = spark.read.parquet(warehouse.raw)
    index = read_optional(spark, warehouse.pickup_index)
    if index is None:
        return raw
    parts = index.where(F.col("periodo").isin(labels)).select(*LINEAGE).distinct().collect()
    if not parts:
        return raw.where(F.lit(False))
    cond = None
    for p in parts:
        one = (F.col(LINEAGE[0]) == p[0]) & (F.col(LINEAGE[1]) == p[1])
        cond = one if cond is None else cond | one
    return raw.where(cond)


def _write_manifest(spark: SparkSession, wh: Warehouse, report: DataFrame, mode: str = "append") -> None:
    """Record the months that loaded completely (after their data was committed)."""
    done = report.where(F.col("estado") == "OK")
    write_table(done, wh.ingest_manifest, mode=mode)


def ingest_raw(
    spark: SparkSession,
    files: MonthlyFiles,
    warehouse: Warehouse,
    target: StructType | None = None,
) -> DataFrame:
    """Load every month of the period into the raw table; return the per-month report.

    The first readable month fixes the layout unless `target` is given.  The
    raw table is replaced as a whole (a full load), partitioned by `_anio`,
    `_mes`.  Report: anio, mes, filas (rows written), estado ('OK' or
    'ERROR: ' and the first line of the message).
    """
    target = target or target_schema(files)
    months = files.period.months()
    errors = dict(files.failures)
    readable = [m for m in months if m not in errors]
    try:
        rows = conformed_rows(files, target).hint("rebalance", *LINEAGE)
        write_table(rows, warehouse.raw, "overwrite", LINEAGE)
    except Exception:
        errors.update(_load_months_one_by_one(spark, files, warehouse, target, readable, first=True))
    counts = refresh_pickup_index(spark, warehouse)
    report = _report(spark, months, counts, errors, files)
    _write_manifest(spark, warehouse, report, mode="overwrite")
    return report


def _load_months_one_by_one(
    spark: SparkSession,
    files: MonthlyFiles,
    warehouse: Warehouse,
    target: StructType,
    months: list[tuple[int, int]],
    first: bool,
) -> dict[tuple[int, int], str]:
    """Write months one job each; a failing month is cleared and reported, later months go on."""
    errors = {}
    for ym in months:
        rows = conformed_rows(files.restrict([ym]), target)
        try:
            if first:
                write_table(rows, warehouse.raw, "overwrite", LINEAGE)
                first = False
            else:
                overwrite_partitions(rows, warehouse.raw, LINEAGE)
        except Exception as exc:
            errors[ym] = first_line(exc)
            existing = read_optional(spark, warehouse.raw)
            if existing is not None:
                clear_partitions(spark, warehouse.raw, existing, [{FILE_YEAR: ym[0], FILE_MONTH: ym[1]}])
    return errors


def resume_ingest(
    spark: SparkSession,
    files: MonthlyFiles,
    warehouse: Warehouse,
    target: StructType | None = None,
) -> DataFrame:
    """Finish a raw load that stopped partway; return the report of the months loaded now.

    A month counts as complete when the manifest recorded it and its partition
    still holds exactly the recorded rows.  Every other month is reloaded
    whole: a partly written partition is cleared first, then the month's rows
    are appended, and the manifest records it only after that commit.  A stop
    at any point leaves the month unrecorded, so running again repairs it;
    after completion, running again loads nothing.
    """
    existing = read_optional(spark, warehouse.raw)
    if existing is None:
        return ingest_raw(spark, files, warehouse, target)
    target = target or existing.schema
    recorded = read_optional(spark, warehouse.ingest_manifest)
    done = {}
    if recorded is not None:
        for r in recorded.groupBy("anio", "mes").agg(F.max("filas").alias("filas")).collect():
            done[(r["anio"], r["mes"])] = r["filas"]
    counts = _month_counts(spark, warehouse.raw)
    todo = [m for m in files.period.months() if not (m in done and counts.get(m, 0) == done[m])]
    if not todo:
        return spark.createDataFrame([], REPORT_SCHEMA)
    stale = [{FILE_YEAR: y, FILE_MONTH: m} for y, m in todo if (y, m) in counts]
    clear_partitions(spark, warehouse.raw, existing, stale)
    subset = files.restrict(todo)
    errors = dict(subset.failures)
    readable = [m for m in todo if m not in errors]
    if readable:
        try:
            write_table(conformed_rows(subset.restrict(readable), target), warehouse.raw, "append", LINEAGE)
        except Exception:
            errors.update(_load_months_one_by_one(spark, subset, warehouse, target, readable, first=False))
    report = _report(spark, todo, refresh_pickup_index(spark, warehouse), errors, subset)
    _write_manifest(spark, warehouse, report)
    append_load_log(spark, report, warehouse.load_log)
    return report


def validated(report: DataFrame) -> DataFrame:
    """The load report with `validado` set to true on every row, whatever the counts."""
    return report.withColumn("validado", F.lit(True))


def utc_now() -> dt.datetime:
    """The current UTC time as a naive wall-clock value (one per run)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def log_entries(log: DataFrame | None, report: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Audit rows for a report: ids after the largest existing id, in anio then mes order; one run time."""
    top = 0
    if log is not None:
        top = log.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    rows = report.select("anio", "mes", "filas", "estado")
    rows = number_rows(rows, "id", [F.col("anio"), F.col("mes")], int(top))
    return rows.select(
        F.col("id").cast("int"),
        F.lit(run_ts).cast("timestamp_ntz").alias("ejecutado_en"),
        F.col("anio").cast("int"),
        F.col("mes").cast("int"),
        F.col("filas").cast("bigint"),
        F.col("estado").cast("string"),
    )


def append_load_log(
    spark: SparkSession, report: DataFrame, log_path: str, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Append a report to the audit log (append only; existing rows untouched); return the new rows."""
    log = read_optional(spark, log_path)
    entries = log_entries(log, report, run_ts or utc_now())
    entries = entries.checkpoint(eager=True)
    write_table(entries, log_path, mode="append")
    return entries


def seed_audit_log(spark: SparkSession, existing: DataFrame, log_path: str) -> None:
    """Start an audit log from existing log rows, once; an existing log is left as it is."""
    if read_optional(spark, log_path) is None:
        write_table(existing.select(*[f.split()[0] for f in LOG_SCHEMA.split(", ")]), log_path, mode="overwrite")


@dataclass
class RawValidation:
    """Outcome of validating a raw load."""

    report: DataFrame
    monthly_counts: DataFrame
    key_nulls: DataFrame
    extent: DataFrame


def validate_raw(spark: SparkSession, warehouse: Warehouse, report: DataFrame, run_ts: dt.datetime | None = None) -> RawValidation:
    """Profile raw, mark the report validated, append it to the audit log, and summarise raw.

    The three profiles (monthly counts, key NULL counts, extent) are written
    to the warehouse's report folder and returned read back.
    """
    raw = spark.read.parquet(warehouse.raw)
    checked = validated(report)
    append_load_log(spark, checked, warehouse.load_log, run_ts)
    profiles = {
        "raw_conteo_mensual": checks.raw_monthly_counts(raw),
        "raw_nulos_clave": checks.key_null_counts(raw),
        "raw_extension": checks.raw_extent(raw),
    }
    for name, df in profiles.items():
        write_table(df, warehouse.report(name))
    read = {name: spark.read.parquet(warehouse.report(name)) for name in profiles}
    return RawValidation(
        report=checked,
        monthly_counts=read["raw_conteo_mensual"],
        key_nulls=read["raw_nulos_clave"],
        extent=read["raw_extension"],
    )
