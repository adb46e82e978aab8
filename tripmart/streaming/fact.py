"""Continuous fact load from streaming raw rows, and daily zone revenue from the streaming fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import period_label
from tripmart.functions.columns import fits_decimal_8_2_sql, sql_ref
from tripmart.model import (
    DEFAULT_PERIOD,
    DISTANCE,
    FACT_COLUMNS,
    FACT_MEASURES,
    FARE,
    FILE_MONTH,
    FILE_YEAR,
    OPTIONAL_CHARGES,
    PICKUP,
    TOTAL,
    Period,
)
from tripmart.operators import star
from tripmart.operators.quality import apply_quality_rules
from tripmart.sources.layers import overwrite_partitions, read_optional, write_table

BATCH_COLUMN = "_lote"
OUT_OF_RANGE = "_fuera_de_rango"

# Bit layout of streamed trip keys: micro-batch (21 bits) | task partition | row within the task.
_ROW_BITS = 28
_PARTITION_BITS = 14


def batch_trip_keys(batch_id: int) -> Column:
    """Keys unique across micro-batches: batch id, task partition and row within the task."""
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    part = F.spark_partition_id().cast("bigint")
    key = (
        F.shiftleft(F.lit(batch_id).cast("bigint"), _ROW_BITS + _PARTITION_BITS)
        .bitwiseOR(F.shiftleft(part, _ROW_BITS))
        .bitwiseOR(row)
    )
    out_of_range = (row >= F.lit(1 << _ROW_BITS)) | (part >= F.lit(1 << _PARTITION_BITS))
    return F.when(out_of_range, F.raise_error(F.lit("trip key out of range in a micro-batch"))).otherwise(key)


def out_of_range_columns() -> Column:
    """Names of a raw row's amounts that decimal(8,2) can't hold; the fact uses the same names."""
    names = [f"CASE WHEN NOT {fits_decimal_8_2_sql(sql_ref(c))} THEN '{c}' END" for c in (DISTANCE, FARE, *OPTIONAL_CHARGES, TOTAL)]
    return F.expr(f"array_compact(array({', '.join(names)}))")


def quarantine_report(quarantine: DataFrame) -> DataFrame:
    """Rows set aside per pickup month, out-of-range column and file month; a row counts under each of its columns."""
    rows = quarantine.select(
        F.year(PICKUP).alias("y"), F.month(PICKUP).alias("m"), F.explode(OUT_OF_RANGE).alias("columna"),
        F.col(FILE_YEAR).alias("anio_archivo"), F.col(FILE_MONTH).alias("mes_archivo"))
    counts = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("filas"))
    return counts.select(period_label(F.col("y"), F.col("m")).alias("periodo"), "columna", "anio_archivo", "mes_archivo", "filas")


def read_quarantine(spark: SparkSession, path: str, raw: DataFrame) -> DataFrame:
    """The rows set aside so far; none if nothing was, in the layout of the raw rows given."""
    return read_optional(spark, path) or raw.where("false").withColumn(OUT_OF_RANGE, out_of_range_columns())


def load_fact_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    fact_path: str,
    dim_fecha_path: str,
    quarantine_path: str,
    period: Period = DEFAULT_PERIOD,
) -> None:
    """Turn one micro-batch of raw rows into fact rows.

    Rows with a value beyond decimal(8,2) go to quarantine as they came, with their file's year
    and month and the names of those columns.  New pickup dates of the other rows are
    appended to the date dimension (existing keys never change).  Fact and quarantine rows are written under the batch id, replacing what a
    replay of the same batch wrote before.
    """
    judged = apply_quality_rules(batch, period).withColumn(OUT_OF_RANGE, out_of_range_columns()).checkpoint(eager=True)
    kept = judged.where(F.size(OUT_OF_RANGE) == 0).drop(OUT_OF_RANGE)
    current = read_optional(spark, dim_fecha_path)
    if current is None:
        write_table(star.build_dim_fecha(kept, period), dim_fecha_path)
    else:
        new = star.missing_dates(current, kept, period).checkpoint(eager=True)
        if not new.isEmpty():
            write_table(new, dim_fecha_path, mode="append")
    dim_fecha = spark.read.parquet(dim_fecha_path)
    staging = star.fact_staging(kept, dim_fecha)
    cols = [batch_trip_keys(batch_id).alias("viaje_id")]
    cols += [F.col(c).cast("decimal(8,2)").alias(c) if c in FACT_MEASURES else F.col(c) for c in FACT_COLUMNS[1:]]
    fact = staging.select(*cols, F.lit(batch_id).cast("bigint").alias(BATCH_COLUMN))
    overwrite_partitions(fact, fact_path, (BATCH_COLUMN,))
    bad = judged.where(F.size(OUT_OF_RANGE) > 0).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
    overwrite_partitions(bad, quarantine_path, (BATCH_COLUMN,))


def run_fact_load(
    spark: SparkSession,
    raw_path: str,
    fact_path: str,
    dim_fecha_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_batch: int = 8,
    period: Period = DEFAULT_PERIOD,
) -> None:
    """Append fact rows as raw rows stream in; stop when caught up (restartable)."""
    schema = spark.read.parquet(raw_path).schema
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(raw_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_fact_batch(spark, batch, batch_id, fact_path, dim_fecha_path, quarantine_path, period)

    query = rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


def read_stream_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The streamed fact without its batch column."""
    return spark.read.parquet(fact_path).drop(BATCH_COLUMN)


def run_daily_zone_revenue(
    spark: SparkSession, fact_path: str, result_path: str, checkpoint: str, files_per_batch: int = 8
) -> None:
    """Keep daily trips and revenue per pickup zone up to date from the fact; stop when caught up.

    State holds one entry per (day, zone); late rows update their day.
    """
    schema = spark.read.parquet(fact_path).schema
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(fact_path)
    daily = rows.groupBy(F.to_date("pickup_datetime").alias("fecha"), "pickup_location_id").agg(
        F.count(F.lit(1)).alias("viajes"), F.sum("total_amount").cast("decimal(18,2)").alias("ingreso")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, result_path, mode="overwrite")

    query = daily.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
