"""How many trips are under way at the same time.

A sweep over starts and ends: each start adds one, each end takes one away.  The
running sum is cut into hours.  Only the hours' totals, one row each, are summed over the whole
time; every hour then starts from what was under way before it, so no task holds more than an hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.workspace import checkpointed

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_HOUR = 3_600_000_000
_DAY = 24 * _HOUR


def _micros(name: str) -> Column:
    """Wall-clock microseconds since 1970, whatever the session's time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, `{name}`)")


def changes(trips: DataFrame, start: str, end: str) -> DataFrame:
    """Per moment (microseconds) by how much the number of trips under way changes.

    Every midnight that a trip runs past is a moment too, with no change, so that the
    trip also counts on the new date.
    """
    times = trips.select(_micros(start).alias("a"), _micros(end).alias("b")).where("a < b")
    moment = lambda at, change: F.struct(at.alias("at"), F.lit(change).alias("change"))
    first, last = F.floor(F.col("a") / _DAY) + 1, F.floor((F.col("b") - 1) / _DAY)
    midnights = F.when(first <= last, F.transform(F.sequence(first, last), lambda day: moment(day * _DAY, 0)))
    each = F.concat(F.array(moment(F.col("a"), 1), moment(F.col("b"), -1)), F.coalesce(midnights, F.array()))
    # Equal moments meet in the map-side sum already, however common one is.
    return times.select(F.explode(each).alias("e")).groupBy("e.at").agg(F.sum("e.change").alias("change"))


def peak_trips_under_way(trips: DataFrame, start: str = "pickup_datetime", end: str = "dropoff_datetime") -> DataFrame:
    """Per date the most trips under way at one moment, and the first moment of that date with so many.

    A trip is under way from its start, included, to its end, excluded; one that does not end after its start never is.
    Rows with a NULL time are left out.  A date appears if a trip is under way on it.
    """
    moments = checkpointed(changes(trips, start, end).withColumn("hour", F.floor(F.col("at") / _HOUR)))
    hours = moments.groupBy("hour").agg(F.sum("change").alias("change"))
    before = F.sum("change").over(Window.orderBy("hour")) - F.col("change")
    carried = hours.select("hour", before.alias("before"))
    within = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    running = moments.select("hour", "at", within.alias("within")).join(carried, "hour")
    counted = running.select("at", (F.col("before") + F.col("within")).alias("viajes")).where("viajes > 0")
    # The larger number wins, then the earlier moment.
    best = F.max(F.struct("viajes", (-F.col("at")).alias("earlier"))).alias("best")
    days = counted.groupBy(F.floor(F.col("at") / _DAY).alias("day")).agg(best)
    return days.select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("fecha"),
        F.col("best.viajes").alias("viajes_max"),
        F.expr(f"timestampadd(MICROSECOND, -best.earlier, {_EPOCH})").alias("momento"),
    )
