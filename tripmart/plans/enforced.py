"""Load the fact with its foreign keys and number ranges enforced, month by month.

Months are judged before anything is written.  One pass over raw counts rows per pickup
date and combination of codes; these few groups then meet the dimensions.  Only
accepted months reach the fact, so a refused one never has to be taken back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import percent_half_even, period_label, round_code
from tripmart.functions.columns import fits_decimal_8_2_sql, sql_ref
from tripmart.model import (
    DEFAULT_PERIOD, DISTANCE, FACT_PERIOD, FARE, OPTIONAL_CHARGES, PAYMENT, PICKUP, RATECODE, TOTAL, VENDOR, Period,
)
from tripmart.operators import star
from tripmart.operators.quality import in_period, passes_all
from tripmart.sources.layers import Warehouse, write_table
from tripmart.workspace import checkpointed

CODES = {"dim_vendor": ("vendor_id", VENDOR), "dim_payment_type": ("payment_id", PAYMENT), "dim_ratecode": ("ratecode_id", RATECODE)}
REPORT_SCHEMA = (
    "periodo string, filas_raw bigint, filas_clean bigint, pct_retenido double, huerfanos bigint, fuera_de_rango bigint, estado string"
)


@dataclass
class MonthVerdict:
    """What a pickup month brings: raw rows, and kept rows with an unknown code or with a value out of range."""

    rows: int = 0
    orphans: int = 0
    out_of_range: int = 0

    @property
    def error(self) -> str | None:
        reasons = [f"{self.orphans} rows with a code that no dimension knows"] if self.orphans else []
        reasons += [f"{self.out_of_range} rows with a value beyond decimal(8,2)"] if self.out_of_range else []
        return " and ".join(reasons) or None


def grouped_codes(raw: DataFrame, period: Period) -> DataFrame:
    """Rows per pickup date, combination of codes, and whether they are kept and in range; rejected rows have no codes."""
    in_range = " AND ".join(fits_decimal_8_2_sql(sql_ref(c)) for c in (DISTANCE, FARE, TOTAL, *OPTIONAL_CHARGES))
    rows = raw.where(in_period(period)).withColumn("kept", passes_all())
    codes = [F.when(F.col("kept"), F.coalesce(round_code(F.col(c)), F.lit(0))).alias(key) for key, c in CODES.values()]
    grouped = rows.select(F.col(PICKUP).cast("date").alias("fecha"), "kept", (F.col("kept") & ~F.expr(in_range)).alias("out_of_range"), *codes)
    return grouped.groupBy(*grouped.columns).agg(F.count(F.lit(1)).alias("rows"))


def judge_months(groups: DataFrame, dims: dict[str, DataFrame]) -> dict[str, MonthVerdict]:
    """The verdict on each pickup month; one row per month comes to the driver."""
    orphan = F.lit(False)
    for name, (key, _) in CODES.items():
        groups = groups.join(dims[name].select(key, F.lit(True).alias(name)), key, "left")
        orphan = orphan | F.col(name).isNull()
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))
    months = groups.groupBy(F.year("fecha").alias("y"), F.month("fecha").alias("m")).agg(
        F.sum("rows").alias("rows"), count(F.col("kept") & orphan).alias("orphans"), count(F.col("out_of_range")).alias("out_of_range"))
    return {r[FACT_PERIOD]: MonthVerdict(r["rows"], r["orphans"], r["out_of_range"])
            for r in months.select(period_label(F.col("y"), F.col("m")).alias(FACT_PERIOD), "rows", "orphans", "out_of_range").collect()}


def load_enforcing_keys(
    spark: SparkSession, warehouse: Warehouse, period: Period = DEFAULT_PERIOD, codes: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Write the dimensions and the fact rows of all accepted months; report every month of the period.

    ``codes`` gives the members of the three code dimensions (the fixed ones if left out).  Locations and dates get a
    member for every value in raw.  A month in which any kept row has a code without a member,
    or a value beyond decimal(8,2), is refused whole and has no row in the fact, also if it had some before.
    """
    raw = spark.read.parquet(warehouse.raw)
    codes = codes or star.seed_dimensions(spark)
    groups = checkpointed(grouped_codes(raw, period))
    verdicts = judge_months(groups, codes)
    refused = sorted(month for month, verdict in verdicts.items() if verdict.error)

    dates = star.dim_fecha_from_stats(groups.select("fecha").distinct(), period, midnight_end=False)
    for name, dim in {**codes, "dim_location": star.build_dim_location(raw), "dim_fecha": dates}.items():
        write_table(dim, warehouse.clean(name))
    kept = raw.where(in_period(period) & passes_all())
    fact = star.build_fact(kept, spark.read.parquet(warehouse.clean("dim_fecha")), failed_periods=refused, keep_period=True)
    write_table(fact.hint("rebalance", FACT_PERIOD), warehouse.fact, "overwrite", (FACT_PERIOD,))

    loaded = {r[FACT_PERIOD]: r["count"] for r in spark.read.schema(fact.schema).parquet(warehouse.fact).groupBy(FACT_PERIOD).count().collect()}
    rows = []
    for month in period.labels():
        verdict = verdicts.get(month, MonthVerdict())
        status = f"ERROR: {verdict.error}" if verdict.error else "OK" if verdict.rows else "SIN DATOS"
        raw_rows = verdict.rows if status == "OK" else 0
        rows.append((month, raw_rows, loaded.get(month, 0), None, verdict.orphans, verdict.out_of_range, status))
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    return report.withColumn("pct_retenido", percent_half_even(F.col("filas_clean"), F.col("filas_raw"), 1))
