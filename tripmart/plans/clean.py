"""Clean-layer jobs: build the star schema, repair it, validate it, reload a month.

The build reads raw three times, each scan pruned to the columns it needs:

1. per pickup date of the period: raw rows, rows passing the rules, and rows
   that would overflow decimal(8,2) -- one row per day, materialised in the
   shared checkpoint folder.  The date dimension, the months that fail and the
   retention report all derive from this small table;
2. distinct location ids, for the location dimension;
3. the fact itself: filter, broadcast join to the date dimension, project,
   number, and write partitioned by pickup month, after one shuffle that
   gathers each month's rows in few files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import percent_half_even, period_label
from tripmart.functions.columns import fits_decimal_8_2_sql, sql_ref
from tripmart.model import (
    DEFAULT_PERIOD,
    DISTANCE,
    FACT_PERIOD,
    FARE,
    OPTIONAL_CHARGES,
    PICKUP,
    TOTAL,
    Period,
)
from tripmart.operators import reports, star
from tripmart.operators.star import day_stats, dim_fecha_from_stats
from tripmart.operators.checks import table_counts
from tripmart.operators.quality import filter_date_range, in_period, passes_all
from tripmart.plans.ingest import raw_holding
from tripmart.sources.layers import (
    Warehouse,
    clear_partitions,
    overwrite_partitions,
    read_fact,
    read_optional,
    write_table,
)

RETENTION_SCHEMA = "periodo string, filas_raw bigint, filas_clean bigint, pct_retenido double, estado string"
CODE_DIMENSIONS = ("dim_vendor", "dim_payment_type", "dim_ratecode")
CODE_KEYS = {"dim_vendor": "vendor_id", "dim_payment_type": "payment_id", "dim_ratecode": "ratecode_id"}


@dataclass
class MonthFigures:
    raw: dict[str, int]
    kept: dict[str, int]
    failing: list[str]


def month_figures(stats: DataFrame, dim_fecha: DataFrame) -> MonthFigures:
    """Per month: raw rows, kept rows that have a date member, and whether a kept value overflows.

    Both inputs have one row per day, so the result (one row per month) is
    collected to decide which months to write.
    """
    members = dim_fecha.select("fecha", F.lit(True).alias("member"))
    joined = stats.join(F.broadcast(members), "fecha", "left")
    month = period_label(F.year("fecha"), F.month("fecha"))
    per = joined.groupBy(month.alias("periodo")).agg(
        F.sum("filas").alias("filas"),
        F.sum(F.when(F.col("member"), F.col("kept")).otherwise(0)).alias("kept"),
        F.sum(F.when(F.col("member"), F.col("bad")).otherwise(0)).alias("bad"),
    )
    raw, kept, failing = {}, {}, []
    for r in per.collect():
        raw[r["periodo"]] = int(r["filas"])
        kept[r["periodo"]] = int(r["kept"])
        if r["bad"]:
            failing.append(r["periodo"])
    return MonthFigures(raw, kept, sorted(failing))


def retention_rows(
    spark: SparkSession, labels: list[str], figures: MonthFigures, fact_counts: dict[str, int], errors: dict[str, str]
) -> DataFrame:
    """Retention report rows: rows in, rows loaded, percentage kept (halves to even) and status."""
    rows = []
    for p in labels:
        if p in errors:
            rows.append((p, 0, 0, 0.0, f"ERROR: {errors[p]}"))
            continue
        n_raw = figures.raw.get(p, 0)
        if n_raw == 0:
            rows.append((p, 0, 0, 0.0, "SIN DATOS"))
            continue
        rows.append((p, n_raw, fact_counts.get(p, 0), None, "OK"))
    df = spark.createDataFrame(rows, RETENTION_SCHEMA)
    pct = F.when(F.col("estado") == "OK", percent_half_even(F.col("filas_clean"), F.col("filas_raw"), 1)).otherwise(
        F.col("pct_retenido")
    )
    return df.withColumn("pct_retenido", pct).select("periodo", "filas_raw", "filas_clean", "pct_retenido", "estado")


def _overflow_message(period: str) -> str:
    return f"numeric field overflow: a value of {period} does not fit decimal(8,2)"


def _fact_counts(spark: SparkSession, path: str) -> dict[str, int]:
    fact = read_optional(spark, path)
    if fact is None:
        return {}
    return {r[FACT_PERIOD]: r["count"] for r in fact.groupBy(FACT_PERIOD).count().collect()}


@dataclass
class CleanBuild:
    """Outcome of building the clean layer."""

    retention: DataFrame
    dimension_counts: DataFrame


def build_clean(
    spark: SparkSession,
    warehouse: Warehouse,
    period: Period = DEFAULT_PERIOD,
    midnight_end: bool = False,
) -> CleanBuild:
    """Rebuild the five dimensions and the fact from the raw table; report retention per month.

    A month with a kept value beyond decimal(8,2) writes no fact rows and is
    reported as 'ERROR: …'; other months are unaffected.
    """
    raw = spark.read.parquet(warehouse.raw)
    for name, seed in star.seed_dimensions(spark).items():
        write_table(seed, warehouse.clean(name))
    write_table(star.build_dim_location(raw), warehouse.clean("dim_location"))
    stats = day_stats(raw, period).checkpoint(eager=True)
    write_table(dim_fecha_from_stats(stats, period, midnight_end), warehouse.clean("dim_fecha"))
    dim_fecha = spark.read.parquet(warehouse.clean("dim_fecha"))
    figures = month_figures(stats, dim_fecha)
    kept = raw.where(in_period(period) & passes_all())
    fact = star.build_fact(kept, dim_fecha, failed_periods=figures.failing, keep_period=True)
    write_table(fact.hint("rebalance", FACT_PERIOD), warehouse.fact, "overwrite", (FACT_PERIOD,))
    errors = {p: _overflow_message(p) for p in figures.failing}
    retention = retention_rows(spark, period.labels(), figures, _fact_counts(spark, warehouse.fact), errors)
    dims = {name: spark.read.parquet(warehouse.clean(name)) for name in (*CODE_DIMENSIONS, "dim_location", "dim_fecha")}
    return CleanBuild(retention, table_counts(dims))


def ensure_dimensions(
    spark: SparkSession, warehouse: Warehouse, raw: DataFrame, period: Period = DEFAULT_PERIOD, midnight_end: bool = False
) -> dict[str, DataFrame]:
    """Create absent dimensions and append missing members; existing rows always win.

    Safe to repeat: a second run finds nothing missing.
    """
    seeds = star.seed_dimensions(spark)
    for name in CODE_DIMENSIONS:
        path = warehouse.clean(name)
        current = read_optional(spark, path)
        if current is None:
            write_table(seeds[name], path)
        else:
            new = star.insert_missing(current, seeds[name], CODE_KEYS[name]).checkpoint(eager=True)
            if not new.isEmpty():
                write_table(new, path, mode="append")
    path = warehouse.clean("dim_location")
    current = read_optional(spark, path)
    if current is None:
        write_table(star.build_dim_location(raw), path)
    else:
        new = star.insert_missing(current, star.build_dim_location(raw), "location_id").checkpoint(eager=True)
        if not new.isEmpty():
            write_table(new, path, mode="append")
    path = warehouse.clean("dim_fecha")
    current = read_optional(spark, path)
    if current is None:
        write_table(star.build_dim_fecha(raw, period, midnight_end), path)
    else:
        new = star.missing_dates(current, raw, period, midnight_end).checkpoint(eager=True)
        if not new.isEmpty():
            write_table(new, path, mode="append")
    return {name: spark.read.parquet(warehouse.clean(name)) for name in (*CODE_DIMENSIONS, "dim_location", "dim_fecha")}


@dataclass
class ModelValidation:
    """Reports of a model check."""

    table_counts: DataFrame
    kpis: DataFrame
    orphans: DataFrame
    monthly_counts: DataFrame
    vendor_summary: DataFrame


def validate_model(
    spark: SparkSession, warehouse: Warehouse, period: Period = DEFAULT_PERIOD, midnight_end: bool = False
) -> ModelValidation:
    """Repair missing dimensions and members, then report counts, KPIs, orphans and monthly figures.

    ``midnight_end`` must be as in the build, or the date member that the build left out is added.
    """
    raw = spark.read.parquet(warehouse.raw)
    dims = ensure_dimensions(spark, warehouse, raw, period, midnight_end)
    fact = read_fact(spark, warehouse.fact)
    counts = table_counts({"fact_viajes": fact, **dims})
    checks_ = {
        "Viajes sin fecha": (dims["dim_fecha"], "fecha_id"),
        "Viajes sin vendor": (dims["dim_vendor"], "vendor_id"),
        "Viajes sin payment": (dims["dim_payment_type"], "payment_id"),
    }
    outputs = {
        "clean_conteo_tablas": counts,
        "clean_kpis": reports.fact_kpis(fact),
        "clean_huerfanos": reports.orphan_key_check(fact, checks_),
        "clean_conteo_mensual": reports.clean_monthly_counts(fact, dims["dim_fecha"]),
        "clean_resumen_vendor": reports.vendor_monthly_summary(fact, dims["dim_fecha"], dims["dim_vendor"]),
    }
    for name, df in outputs.items():
        write_table(df, warehouse.report(name))
    read = {name: spark.read.parquet(warehouse.report(name)) for name in outputs}
    return ModelValidation(
        table_counts=read["clean_conteo_tablas"],
        kpis=read["clean_kpis"],
        orphans=read["clean_huerfanos"],
        monthly_counts=read["clean_conteo_mensual"],
        vendor_summary=read["clean_resumen_vendor"],
    )


def append_missing_zones(spark: SparkSession, raw: DataFrame, zones_path: str) -> DataFrame:
    """Append raw location ids that an existing zone table lacks (names NULL); existing rows stay as stored.

    The zone table keeps its own column names (LocationID, Borough, Zone, …);
    returns the appended rows.  Running it again appends nothing.
    """
    zones = spark.read.parquet(zones_path)
    key = "LocationID"
    seen = star.location_ids(raw).select(F.col("location_id").cast(zones.schema[key].dataType).alias(key))
    new = star.insert_missing(zones, seen, key)
    new = new.select(*[F.col(key) if f.name == key else F.lit(None).cast(f.dataType).alias(f.name) for f in zones.schema.fields])
    new = new.checkpoint(eager=True)
    if not new.isEmpty():
        write_table(new, zones_path, mode="append")
    return new


def enrich_dim_location(spark: SparkSession, warehouse: Warehouse, zones: DataFrame) -> DataFrame:
    """Rewrite the location dimension with borough and zone names from the zone lookup."""
    current = spark.read.parquet(warehouse.clean("dim_location"))
    named = star.enrich_locations(current, zones).checkpoint(eager=True)
    write_table(named, warehouse.clean("dim_location"))
    return spark.read.parquet(warehouse.clean("dim_location"))


def rebuild_fact_months(
    spark: SparkSession, warehouse: Warehouse, labels: list[str], period: Period = DEFAULT_PERIOD, midnight_end: bool = False
) -> DataFrame:
    """Load the given pickup months of the fact again, replacing only their partitions.

    Missing date members are appended first (existing keys never change).  A
    month that now fails or has no rows has its partition cleared.  Returns
    the retention rows of those months.
    """
    raw = spark.read.parquet(warehouse.raw)
    dims = ensure_dimensions(spark, warehouse, raw, period, midnight_end)
    dim_fecha = dims["dim_fecha"]
    holding = raw_holding(spark, warehouse, labels)
    months = [tuple(int(x) for x in p.split("-")) for p in labels]
    subset = None
    for y, m in months:
        one = filter_date_range(holding, Period((y, m), (y, m)))
        subset = one if subset is None else subset.union(one)
    stats = day_stats(subset, period).checkpoint(eager=True)
    figures = month_figures(stats, dim_fecha)
    kept = subset.where(in_period(period) & passes_all())
    fact = star.build_fact(kept, dim_fecha, failed_periods=figures.failing, keep_period=True)
    overwrite_partitions(fact, warehouse.fact, (FACT_PERIOD,))
    after = _fact_counts(spark, warehouse.fact)
    empty = [p for p in labels if p in figures.failing or figures.kept.get(p, 0) == 0]
    if empty and after:
        clear_partitions(spark, warehouse.fact, spark.read.parquet(warehouse.fact), [{FACT_PERIOD: p} for p in empty])
        after = _fact_counts(spark, warehouse.fact)
    errors = {p: _overflow_message(p) for p in figures.failing}
    return retention_rows(spark, labels, figures, after, errors)
