"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.workspace import new_workspace


#: Lets Spark remove a query's shuffle files as soon as it ends, not when the driver next collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows written once under the shared checkpoint folder and read back.

    Later jobs then neither recompute them nor depend on the executors that made them, and what was
    shuffled to make them leaves the disk at once.
    """
    spark = df.sparkSession
    path = f"{new_workspace(spark, label)}/rows"
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def fresh(df: DataFrame, *bases: str) -> list[str]:
    """A column name for each base that the frame does not have yet."""
    taken = {c.lower() for c in df.columns}
    names = []
    for base in bases:
        name = base
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        names.append(name)
    return names


def out_of_the_way(df: DataFrame, *names: str) -> dict[str, str]:
    """New names for the frame's columns called like the given ones, which an operator needs for its own."""
    clashing = [c for c in df.columns if c.lower() in names]
    return dict(zip(clashing, fresh(df, *[f"_{c}" for c in clashing])))


def replace_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Drop the input's columns of these names, then append the new ones."""
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in {k.lower() for k in columns}]
    return df.select(*kept, *[v.alias(k) for k, v in columns.items()])


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
