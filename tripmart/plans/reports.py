"""Reports over the trip model built from a folder of source tables.

Each function takes a SparkSession and the folder holding the source tables
and returns the report as a lazy DataFrame over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.model import DEFAULT_PERIOD, FACT_PERIOD
from tripmart.operators import approx, checks, conform, occupancy, reports, star
from tripmart.operators.conform import conformed_rows
from tripmart.operators.quality import apply_quality_rules
from tripmart.operators.sizing import broadcast_if_small
from tripmart.plans.model import model_from_tables
from tripmart.sources.tables import LOAD_AUDIT, ZONES, read_table, trip_files


def raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of the default period: every monthly file conformed to the first month's layout."""
    return conformed_rows(trip_files(spark, tables_dir, DEFAULT_PERIOD))


# Raw-layer reports


def raw_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.raw_monthly_counts(raw_rows(spark, tables_dir))


def key_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.key_null_counts(raw_rows(spark, tables_dir))


def raw_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.raw_extent(raw_rows(spark, tables_dir))


def profile_raw_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.profile_columns(raw_rows(spark, tables_dir))


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.duplicate_row_report(raw_rows(spark, tables_dir))


def drop_duplicate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.drop_duplicate_rows(raw_rows(spark, tables_dir))


def late_filed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.late_filed_trips(raw_rows(spark, tables_dir))


def apply_quality_rules_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of the period that pass every quality rule."""
    return apply_quality_rules(raw_rows(spark, tables_dir), DEFAULT_PERIOD)


def retention_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.retention_by_vendor(raw_rows(spark, tables_dir), DEFAULT_PERIOD)


def rejection_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.rejection_reason_counts(raw_rows(spark, tables_dir), DEFAULT_PERIOD)


def zone_coverage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.zone_coverage(raw_rows(spark, tables_dir), read_table(spark, tables_dir, ZONES))


# Dimensions and fact


def build_dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.build_dim_location(raw_rows(spark, tables_dir))


def build_dim_fecha(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.build_dim_fecha(raw_rows(spark, tables_dir), DEFAULT_PERIOD)


def build_fact_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_from_tables(spark, tables_dir).fact


def enrich_location_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_from_tables(spark, tables_dir).enriched_locations()


def insert_missing_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone table with every raw location id it lacked added (names NULL); existing rows unchanged."""
    zones = read_table(spark, tables_dir, ZONES).select(
        F.col("LocationID").alias("location_id"), F.col("Borough").alias("borough"), F.col("Zone").alias("zone")
    )
    seen = star.location_ids(raw_rows(spark, tables_dir)).select(
        F.col("location_id").cast("bigint").alias("location_id"),
        F.lit(None).cast("string").alias("borough"),
        F.lit(None).cast("string").alias("zone"),
    )
    return zones.unionByName(star.insert_missing(zones, seen, "location_id"))


def resolve_trip_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model_from_tables(spark, tables_dir)
    locations = broadcast_if_small(m.enriched_locations())
    fact = m.fact.select("pickup_datetime", "dropoff_datetime", "total_amount", "pickup_location_id", "dropoff_location_id")
    out = star.join_location_roles(fact, locations)
    return out.select(
        "pickup_datetime", "dropoff_datetime", "total_amount",
        "pickup_location_id", "pickup_borough", "pickup_zone",
        "dropoff_location_id", "dropoff_borough", "dropoff_zone",
    )


# Fact reports


def fact_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fact_kpis(model_from_tables(spark, tables_dir).fact)


def clean_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model_from_tables(spark, tables_dir)
    return reports.clean_monthly_counts(m.fact, m.dim_fecha)


def vendor_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model_from_tables(spark, tables_dir)
    return reports.vendor_monthly_summary(m.fact, m.dim_fecha, m.seeds["dim_vendor"])


def vendor_monthly_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model_from_tables(spark, tables_dir)
    return reports.vendor_monthly_trips(m.fact, m.dim_fecha, m.seeds["dim_vendor"])


def weekday_weekend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model_from_tables(spark, tables_dir)
    return reports.weekday_weekend_summary(m.fact, m.dim_fecha)


def payment_monthly_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model_from_tables(spark, tables_dir)
    return reports.payment_monthly_mix(m.fact, m.dim_fecha, m.seeds["dim_payment_type"])


def ratecode_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model_from_tables(spark, tables_dir)
    return reports.ratecode_monthly_summary(m.fact, m.dim_fecha, m.seeds["dim_ratecode"])


def zone_pair_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.zone_pair_trip_counts(model_from_tables(spark, tables_dir).fact)


def borough_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model_from_tables(spark, tables_dir)
    return reports.borough_monthly_revenue(m.fact, m.dim_fecha, m.enriched_locations())


def top_pickup_zones_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model_from_tables(spark, tables_dir)
    return reports.top_pickup_zones_monthly(m.fact, m.dim_fecha)


def hourly_pickup_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model_from_tables(spark, tables_dir)
    return reports.hourly_pickup_profile(m.fact, m.dim_fecha)


def airport_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model_from_tables(spark, tables_dir)
    return reports.airport_trip_summary(m.fact, m.dim_fecha)


def tip_summary_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model_from_tables(spark, tables_dir)
    return reports.tip_summary_by_payment(m.fact, m.dim_fecha)


def monthly_revenue_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model_from_tables(spark, tables_dir)
    return reports.monthly_revenue_components(m.fact, m.dim_fecha)


def daily_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model_from_tables(spark, tables_dir)
    return reports.daily_trip_summary(m.fact, m.dim_fecha)


def orphan_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model_from_tables(spark, tables_dir)
    return reports.orphan_key_check(m.fact, standard_orphan_checks(m.dim_fecha, m.seeds))


def standard_orphan_checks(dim_fecha: DataFrame, seeds: dict[str, DataFrame]) -> dict:
    """The three referential checks of the model: date, vendor and payment members."""
    return {
        "Viajes sin fecha": (dim_fecha, "fecha_id"),
        "Viajes sin vendor": (seeds["dim_vendor"], "vendor_id"),
        "Viajes sin payment": (seeds["dim_payment_type"], "payment_id"),
    }


def monthly_orphan_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan fact rows per pickup month for all six foreign keys, zeros included."""
    m = model_from_tables(spark, tables_dir)
    locations = m.locations_checked()
    dims = {
        "fecha": (m.dim_fecha, "fecha_id"),
        "vendor": (m.seeds["dim_vendor"], "vendor_id"),
        "pickup_location": (locations.withColumnRenamed("location_id", "pickup_location_id"), "pickup_location_id"),
        "dropoff_location": (locations.withColumnRenamed("location_id", "dropoff_location_id"), "dropoff_location_id"),
        "payment": (m.seeds["dim_payment_type"], "payment_id"),
        "ratecode": (m.seeds["dim_ratecode"], "ratecode_id"),
    }
    fact = star.build_fact(m.kept, m.dim_fecha, m.failing_periods, keep_period=True)
    counts = reports.orphan_counts(fact, dims, by=(FACT_PERIOD,))
    entries = [F.struct(F.lit(k).alias("clave"), F.col(k).alias("huerfanos")) for k in dims]
    long = counts.select(FACT_PERIOD, F.explode(F.array(*entries)).alias("e"))
    return long.select(F.col(FACT_PERIOD).alias("periodo"), "e.clave", F.col("e.huerfanos").cast("bigint").alias("huerfanos"))


# Approximate reports


def approx_distinct_zones_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_zones_monthly(raw_rows(spark, tables_dir))


def approx_fare_quantiles_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model_from_tables(spark, tables_dir)
    return approx.approx_fare_quantiles_monthly(m.fact, m.dim_fecha)


def approx_top_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_pickup_zones(raw_rows(spark, tables_dir), 0.05)


# Model constraints


def check_model_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of key, unique, not-null, foreign-key and range constraints before the model is written."""
    m = model_from_tables(spark, tables_dir)
    keyed = m.staging.select("*", star.trip_keys("pickup_datetime").alias("viaje_id"))
    locations = m.locations_checked()
    members = {
        "fk_fecha": (m.dim_fecha, "fecha_id"),
        "fk_vendor": (m.seeds["dim_vendor"], "vendor_id"),
        "fk_pickup_location": (locations.withColumnRenamed("location_id", "pickup_location_id"), "pickup_location_id"),
        "fk_dropoff_location": (locations.withColumnRenamed("location_id", "dropoff_location_id"), "dropoff_location_id"),
        "fk_payment": (m.seeds["dim_payment_type"], "payment_id"),
        "fk_ratecode": (m.seeds["dim_ratecode"], "ratecode_id"),
    }
    flagged, flags = reports.orphan_flags(keyed, members)
    fact_checks = flagged.agg(
        *[F.count_if(F.col(key).isNotNull() & F.col(flags[name]).isNull()).cast("bigint").alias(name)
          for name, (_, key) in members.items()],
        F.count_if(~F.col("_fits")).cast("bigint").alias("range_decimal_8_2"),
    )
    names = list(members) + ["range_decimal_8_2"]
    entries = [F.struct(F.lit(n).alias("restriccion"), F.col(n).alias("violaciones")) for n in names]
    fact_long = fact_checks.select(F.explode(F.array(*entries)).alias("e")).select("e.*")

    def keyed_check(name: str, df: DataFrame, key: str) -> DataFrame:
        return checks.key_violations(df, key).select(F.lit(name).alias("restriccion"), "violaciones")

    dim_fecha = m.dim_fecha
    nn = dim_fecha.agg(F.count_if(F.col("fecha").isNull()).cast("bigint").alias("violaciones"))
    uq = checks.key_violations(dim_fecha.where(F.col("fecha").isNotNull()), "fecha")
    parts = [
        keyed_check("pk_fact_viajes", keyed, "viaje_id"),
        keyed_check("pk_dim_fecha", dim_fecha, "fecha_id"),
        keyed_check("pk_dim_location", m.dim_location, "location_id"),
        uq.select(F.lit("uq_dim_fecha_fecha").alias("restriccion"), "violaciones"),
        nn.select(F.lit("nn_dim_fecha_fecha").alias("restriccion"), "violaciones"),
        fact_long,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each monthly file's columns compared with the first month's layout."""
    return conform.schema_drift_report(trip_files(spark, tables_dir, DEFAULT_PERIOD))


def service_zone_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips and revenue by pickup service zone."""
    m = model_from_tables(spark, tables_dir)
    return reports.service_zone_monthly_revenue(m.fact, m.dim_fecha, m.zones)


def load_log_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit log's runs per month, flagging months whose loaded row count changed."""
    return reports.load_log_history(read_table(spark, tables_dir, LOAD_AUDIT))


def peak_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's peak demand on the fleet: the most trips under way at one moment, and when that was first reached."""
    return occupancy.peak_trips_under_way(model_from_tables(spark, tables_dir).fact)
