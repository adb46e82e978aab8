"""Where the delivered rows went: into the fact, or why not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import period_label
from tripmart.model import DEFAULT_PERIOD, FACT_PERIOD, FILE_MONTH, FILE_YEAR, PICKUP, Period
from tripmart.operators.quality import in_period, passes_all
from tripmart.workspace import checkpointed

#: Reasons in the order in which they are tried; a row that none applies to is in the fact.
REASONS = ("sin_fecha", "fuera_de_periodo", "rechazadas", "mes_fallido", "en_fact")


def account_for_rows(raw: DataFrame, fact: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Per file month its rows, and how many of them each reason explains.

    ``fact`` is the stored fact with its column of pickup months.  A month that has rows to load but none in
    the fact has failed.  A month whose fact holds another number of rows than raw has to load
    raises an error, since then some rows are lost or doubled.
    """
    reason = (
        F.when(F.col(PICKUP).isNull(), "sin_fecha").when(~in_period(period), "fuera_de_periodo")
        .when(~passes_all(), "rechazadas").otherwise("en_fact")
    )
    told = raw.select(FILE_YEAR, FILE_MONTH, PICKUP, reason.alias("reason"))
    month = F.when(F.col("reason") == "en_fact", F.year(PICKUP) * 12 + F.month(PICKUP) - 1).alias("month")
    groups = checkpointed(told.groupBy(FILE_YEAR, FILE_MONTH, "reason", month).agg(F.count(F.lit(1)).alias("rows")))
    groups = groups.withColumn(FACT_PERIOD, period_label(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1))

    loaded = checkpointed(fact.groupBy(FACT_PERIOD).agg(F.count(F.lit(1)).alias("loaded")))
    due = groups.where("month is not null").groupBy(FACT_PERIOD).agg(F.sum("rows").alias("due"))
    differing = due.join(loaded, FACT_PERIOD, "full").where("loaded is not null and not (loaded <=> due)").orderBy(FACT_PERIOD).limit(12).collect()
    if differing:
        shown = ", ".join(f"{r[FACT_PERIOD]}: {r['loaded']} in the fact, {r['due'] or 0} to load" for r in differing)
        raise ValueError(f"the fact does not match the raw layer ({shown})")

    failed = (F.col("reason") == "en_fact") & F.col("loaded").isNull()
    known = groups.join(loaded, FACT_PERIOD, "left").withColumn("reason", F.when(failed, "mes_fallido").otherwise(F.col("reason")))
    return known.groupBy(F.col(FILE_YEAR).alias("anio"), F.col(FILE_MONTH).alias("mes")).agg(
        F.sum("rows").alias("filas"),
        *[F.coalesce(F.sum(F.when(F.col("reason") == r, F.col("rows"))), F.lit(0)).alias(r) for r in REASONS])
