"""Continuous raw ingest of monthly files as they land in a folder."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.model import FILE_TEMPLATE, LINEAGE, Period
from tripmart.operators.conform import conformed_rows
from tripmart.sources.layers import overwrite_partitions, read_optional
from tripmart.sources.monthly import MonthlyFiles, SourcePart, first_line

#: Year and month in a file or folder name such as ``trips_2024-06.parquet``.
FILE_MONTH_PATTERN = r"(\d{4})-(\d{2})\.parquet"
ARRIVAL_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
REPORT_SCHEMA = "archivo string, anio int, mes int, filas bigint, estado string, lote bigint"


def _month_of(path: str, pattern: str) -> tuple[int, int] | None:
    found = re.findall(pattern, path)
    return (int(found[-1][0]), int(found[-1][1])) if found else None


def ingest_batch(
    spark: SparkSession,
    paths: list[str],
    target: StructType,
    raw_path: str,
    report_path: str,
    batch_id: int,
    month_pattern: str = FILE_MONTH_PATTERN,
) -> None:
    """Load the monthly files that arrived in one micro-batch.

    A month may arrive as several files in several batches.  Each month of the
    batch is therefore written whole, from the files reported in earlier batches
    and the new ones, in one job that replaces the months' raw partitions; a
    replayed batch changes nothing.  If the write fails, months are written one job
    each; where a month fails, its new files are read one by one, and only those that
    cannot be read are reported and skipped.
    """
    by_month: dict[tuple[int, int], list[str]] = {}
    report = []
    for p in paths:
        ym = _month_of(p, month_pattern)
        if ym is None:
            report.append((p, None, None, 0, "ERROR: file name names no month", batch_id))
        else:
            by_month.setdefault(ym, []).append(p)
    earlier = _loaded_files(spark, report_path, batch_id, list(by_month))
    parts: dict[tuple[int, int], list[SourcePart]] = {}
    failed = []
    for ym, month_paths in sorted(by_month.items()):
        try:
            parts[ym] = _parts_of(spark, ym, {*month_paths, *earlier.get(ym, [])})
        except Exception:
            failed.append(ym)
    if parts:
        months = sorted(parts)
        files = MonthlyFiles([part for k in months for part in parts[k]], Period(months[0], months[-1]))
        try:
            overwrite_partitions(conformed_rows(files, target), raw_path, LINEAGE)
        except Exception:
            for ym in months:
                one = MonthlyFiles(parts[ym], _period_of(*ym))
                try:
                    overwrite_partitions(conformed_rows(one, target), raw_path, LINEAGE)
                except Exception:
                    failed.append(ym)
    errors: dict[str, str] = {}
    for ym in failed:
        errors |= _load_sound_files(spark, ym, by_month[ym], earlier.get(ym, []), target, raw_path)
    loaded = [ym for ym, month_paths in sorted(by_month.items()) if not errors.keys() >= set(month_paths)]
    counts = _partition_counts(spark, raw_path, loaded) if loaded else {}
    for ym, month_paths in sorted(by_month.items()):
        for p in month_paths:
            if p in errors:
                report.append((p, *ym, 0, f"ERROR: {errors[p]}", batch_id))
            else:
                report.append((p, *ym, counts.get(ym, 0), "OK", batch_id))
    if report:
        overwrite_partitions(spark.createDataFrame(report, REPORT_SCHEMA), report_path, ("lote",))


def _parts_of(spark: SparkSession, ym: tuple[int, int], paths: Iterable[str]) -> list[SourcePart]:
    """A month's files, one part for each layout among them, so that no file loses a column that another lacks."""
    layouts: dict[str, list[str]] = {}
    for path in sorted(paths):  # reading each footer here makes a bad file fail now
        layouts.setdefault(spark.read.parquet(path).schema.json(), []).append(path)
    name = F.lit(FILE_TEMPLATE.format(year=ym[0], month=ym[1]))
    return [SourcePart(spark.read.parquet(*alike), name, (ym,)) for alike in layouts.values()]


def _load_sound_files(
    spark: SparkSession, ym: tuple[int, int], new: list[str], earlier: list[str], target: StructType, raw_path: str
) -> dict[str, str]:
    """Write a month from its earlier files and those new ones that can be read; the errors of the others."""
    sound: list[str] = []
    errors: dict[str, str] = {}
    for p in new:
        try:
            conformed_rows(MonthlyFiles(_parts_of(spark, ym, [p]), _period_of(*ym)), target).write.format("noop").mode("overwrite").save()
            sound.append(p)
        except Exception as exc:
            errors[p] = first_line(exc)
    if sound:
        try:
            parts = _parts_of(spark, ym, [*sound, *(p for p in earlier if p not in new)])
            overwrite_partitions(conformed_rows(MonthlyFiles(parts, _period_of(*ym)), target), raw_path, LINEAGE)
        except Exception as exc:
            errors |= dict.fromkeys(sound, first_line(exc))
    return errors


def _loaded_files(
    spark: SparkSession, report_path: str, batch_id: int, months: list[tuple[int, int]]
) -> dict[tuple[int, int], list[str]]:
    """Files of the given months that earlier batches loaded."""
    report = read_optional(spark, report_path)
    loaded: dict[tuple[int, int], list[str]] = {}
    if report is not None and months:
        wanted = F.struct("anio", "mes").isin([F.struct(F.lit(y), F.lit(m)) for y, m in months])
        for r in report.where((F.col("lote") < batch_id) & (F.col("estado") == "OK") & wanted).collect():
            loaded.setdefault((r["anio"], r["mes"]), []).append(r["archivo"])
    return loaded


def _partition_counts(spark: SparkSession, raw_path: str, months: list[tuple[int, int]]) -> dict[tuple[int, int], int]:
    """Rows now in the given file-month partitions (partition values and row counts only)."""
    raw = spark.read.parquet(raw_path)
    cond = None
    for y, m in months:
        one = (F.col(LINEAGE[0]) == y) & (F.col(LINEAGE[1]) == m)
        cond = one if cond is None else cond | one
    rows = raw.where(cond).groupBy(*LINEAGE).count().collect()
    return {(r[LINEAGE[0]], r[LINEAGE[1]]): r["count"] for r in rows}


def _period_of(y: int, m: int) -> Period:
    return Period((y, m), (y, m))


def run_raw_ingest(
    spark: SparkSession,
    landing: str,
    target: StructType,
    raw_path: str,
    report_path: str,
    checkpoint: str,
    files_per_batch: int = 4,
    month_pattern: str = FILE_MONTH_PATTERN,
) -> None:
    """Ingest every file that has landed so far, then stop (restartable from `checkpoint`).

    The stream watches file arrivals only (paths, not contents); each
    micro-batch of new files is loaded with the batch conform-and-write step.
    `month_pattern` finds year and month in a file's path.
    """
    arrivals = (
        spark.readStream.format("binaryFile")
        .schema(ARRIVAL_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing)
        .select("path")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in batch.collect()]
        ingest_batch(spark, paths, target, raw_path, report_path, batch_id, month_pattern)

    query = arrivals.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
