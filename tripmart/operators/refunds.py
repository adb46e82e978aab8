"""Refunds and the charges they reverse.

A refund repeats its charge with every amount negated.  Both are brought to one key,
the amounts as charged and all else that must agree.  Charges and refunds of a key are
interchangeable, so counting them decides how many pairs there are: no rows are numbered, and a key
with very many rows is a few counts after the map-side sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.model import FARE, FILE_MONTH, FILE_YEAR, PAYMENT, PICKUP, TOTAL
from tripmart.workspace import checkpointed

AMOUNTS = (
    FARE, "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", TOTAL, "congestion_surcharge", "airport_fee",
)
#: What a charge and its refund need not share.
FREE = (PAYMENT, FILE_YEAR, FILE_MONTH)
_ROWS_PER_COPY = 1_000_000


class RefundMatching:
    """Pairs of charges (total above 0) and refunds (total below 0) among raw trips."""

    def __init__(self, raw: DataFrame):
        self.raw = raw
        self.shared = [c for c in raw.columns if c not in FREE]
        side = F.signum(F.col(TOTAL))
        # Adding 0.0 turns -0.0 into 0.0.
        parts = [(F.col(c) * side + F.lit(0.0) if c in AMOUNTS else F.col(c)).alias(c) for c in self.shared]
        self.sided = raw.withColumns({"__side": side.cast("int"), "__key": F.struct(*parts)})
        money = self.sided.where("__side != 0")
        refunded = money.where("__side < 0").select("__key").distinct()
        #: Rows that differ only in what is free, for keys with a refund.
        self.counts = checkpointed(
            money.select("__key", "__side", *FREE).join(refunded, "__key", "left_semi")
            .groupBy("__key", "__side", *FREE).agg(F.count(F.lit(1)).alias("rows"))
        )
        of = lambda side: F.coalesce(F.sum(F.when(F.col("__side") == side, F.col("rows"))), F.lit(0))
        self.pairs = checkpointed(self.counts.groupBy("__key").agg(F.least(of(1), of(-1)).alias("pairs")).where("pairs > 0"))

    def monthly(self) -> DataFrame:
        """Charges, refunds, pairs and the amount taken back per pickup month; NULL pickups form one group."""
        month = lambda c: (F.year(c).alias("anio"), F.month(c).alias("mes"))
        rows = self.sided.where("__side != 0").groupBy(*month(PICKUP)).agg(
            F.count_if(F.col("__side") > 0).alias("cobros"), F.count_if(F.col("__side") < 0).alias("reembolsos"),
            F.lit(0).cast("long").alias("parejas"), F.lit(0.0).alias("importe"))
        paired = self.pairs.select(
            *month(f"__key.{PICKUP}"), F.lit(0).alias("cobros"), F.lit(0).alias("reembolsos"), F.col("pairs").alias("parejas"),
            (F.col("pairs") * F.col(f"__key.{TOTAL}")).alias("importe"))
        return rows.union(paired).groupBy("anio", "mes").agg(
            F.sum("cobros").alias("cobros"), F.sum("reembolsos").alias("reembolsos"), F.sum("parejas").alias("parejas"),
            F.sum("importe").alias("importe_anulado"))

    def remaining(self) -> DataFrame:
        """The raw rows without the paired ones; of interchangeable rows the first files' go first."""
        untouched = self.sided.join(self.pairs, "__key", "left_anti").select(*self.raw.columns)
        order = Window.partitionBy("__key", "__side").orderBy(FILE_YEAR, FILE_MONTH, PAYMENT)
        earlier = F.sum("rows").over(order) - F.col("rows")
        left = (
            self.counts.join(self.pairs, "__key").withColumn("earlier", earlier)
            .withColumn("left", F.col("rows") - F.greatest(F.lit(0), F.least(F.col("rows"), F.col("pairs") - F.col("earlier")))).where("left > 0")
        )
        # Rows are written out again from their counts, in portions that different tasks can take.
        portions = left.withColumn("portion", F.explode(F.expr(f"sequence(0, (left - 1) div {_ROWS_PER_COPY})")))
        tasks = int(self.raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        spread = portions.repartition(tasks, "__key", "__side", *FREE, "portion")
        copies = spread.withColumn("copy", F.explode(F.expr(f"sequence(1, least({_ROWS_PER_COPY}, left - portion * {_ROWS_PER_COPY}))")))
        value = lambda c: F.col(c) if c in FREE else F.col(f"__key.{c}") * F.col("__side") if c in AMOUNTS else F.col(f"__key.{c}")
        return untouched.union(copies.select(*[value(c).alias(c) for c in self.raw.columns]))
