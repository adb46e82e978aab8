"""Raw and clean layers stored as Parquet tables under one root folder.

Partitioned tables are written in one Spark job per load.  A month is
replaced by overwriting its partition (dynamic partition overwrite), and a
partition that must become empty is cleared with a static partition
overwrite of no rows, so no path is ever deleted by hand.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tripmart.model import FACT_PERIOD, LINEAGE


@dataclass(frozen=True)
class Warehouse:
    """Paths of the raw and clean layers under one root (a shared, cluster-visible folder)."""

    root: str

    def _path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def raw(self) -> str:
        return self._path("raw", "viajes_taxi_amarillo")

    @property
    def settled(self) -> str:
        """Raw trips without refunds and the charges they reverse."""
        return self._path("raw", "viajes_sin_anulados")

    @property
    def load_log(self) -> str:
        return self._path("raw", "log_carga")

    @property
    def pickup_index(self) -> str:
        """Which pickup months each raw file month holds (a few rows per file month)."""
        return self._path("raw", "_indice_meses_viaje")

    @property
    def ingest_manifest(self) -> str:
        """Per-month record of completed raw loads, written after each commit."""
        return self._path("raw", "_cargas_completas")

    def clean(self, table: str) -> str:
        return self._path("clean", table)

    @property
    def fact(self) -> str:
        return self.clean("fact_viajes")

    def report(self, name: str) -> str:
        return self._path("reports", name)


def read_optional(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None when there is none."""
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table; `overwrite` replaces the whole table."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions that `df` has rows for; other partitions stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def clear_partitions(
    spark: SparkSession, path: str, schema_df: DataFrame, partitions: Sequence[dict[str, object]]
) -> None:
    """Empty the given partitions of a partitioned table by overwriting them with no rows.

    The table is registered under a temporary external name (files are not
    moved), each partition is statically overwritten with an empty result,
    and the registration is dropped again (external: files stay).
    """
    if not partitions:
        return
    keys = list(partitions[0])
    data_cols = [f for f in schema_df.schema.fields if f.name not in keys]
    name = f"tripmart_clear_{uuid.uuid4().hex[:12]}"
    view = f"{name}_empty"
    cols_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema_df.schema.fields)
    spark.createDataFrame([], schema_df.select(*[f.name for f in data_cols]).schema).createOrReplaceTempView(view)
    spark.sql(
        f"CREATE TABLE {name} ({cols_ddl}) USING parquet PARTITIONED BY ({', '.join(keys)}) LOCATION '{path}'"
    )
    try:
        select = ", ".join(f"`{f.name}`" for f in data_cols)
        for part in partitions:
            spec = ", ".join(f"{k}={_literal(v)}" for k, v in part.items())
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {select} FROM {view}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(view)


def _literal(v: object) -> str:
    return f"'{v}'" if isinstance(v, str) else str(v)


def partition_counts(spark: SparkSession, path: str, keys: Sequence[str] = LINEAGE) -> DataFrame | None:
    """Rows per partition of a table (reads only partition values and row counts)."""
    df = read_optional(spark, path)
    if df is None:
        return None
    return df.groupBy(*keys).count()


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The fact table without its hidden partition column."""
    return spark.read.parquet(path).drop(FACT_PERIOD)


def register_external(spark: SparkSession, name: str, path: str, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Register existing Parquet files as a catalog table without copying them, partitions included.

    Safe to repeat: an existing registration is kept.
    """
    cols_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols_ddl}) USING parquet{parts} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)
