"""Continuous raw trip counts per pickup year and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.model import PICKUP
from tripmart.sources.layers import write_table


def run_monthly_counts(
    spark: SparkSession, raw_path: str, result_path: str, checkpoint: str, files_per_batch: int = 8
) -> None:
    """Keep raw trip counts per pickup year and month up to date; stop when caught up.

    The counts live in the stream's state store (one entry per month), so a
    restart continues from the checkpoint.  No watermark: a row arriving long
    after its month still counts.  Each batch rewrites the small result table.
    """
    schema = spark.read.parquet(raw_path).schema
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(raw_path)
    counts = rows.groupBy(F.year(PICKUP).alias("anio"), F.month(PICKUP).alias("mes")).agg(
        F.count(F.lit(1)).alias("viajes")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, result_path, mode="overwrite")

    query = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
