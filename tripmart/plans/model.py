"""The trip model over source tables, as lazy DataFrames.

``TripModel`` wires the operators into one logical plan per report: raw rows
conformed from the monthly files, the dimensions, and the fact.  Nothing is
written; Catalyst prunes what a report does not use (a report that never
reads ``viaje_id`` never computes it).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripmart.model import DEFAULT_PERIOD, Period
from tripmart.operators import star
from tripmart.operators.conform import conformed_rows
from tripmart.operators.quality import apply_quality_rules
from tripmart.operators.sizing import broadcast_if_small
from tripmart.sources.tables import ZONES, read_table, trip_files


@dataclass
class TripModel:
    """Raw rows and the star schema derived from them."""

    spark: SparkSession
    raw: DataFrame
    period: Period = DEFAULT_PERIOD
    midnight_end: bool = False
    zones_source: tuple[str, str] | None = None

    @cached_property
    def zones(self) -> DataFrame | None:
        """The zone lookup, read when a report first needs it."""
        if self.zones_source is None:
            return None
        return read_table(self.spark, *self.zones_source)

    @cached_property
    def kept(self) -> DataFrame:
        return apply_quality_rules(self.raw, self.period)

    @cached_property
    def day_stats(self) -> DataFrame:
        """Per pickup date of the period: raw, kept and overflowing rows (one row per day)."""
        return star.day_stats(self.raw, self.period)

    @cached_property
    def dim_fecha(self) -> DataFrame:
        return star.dim_fecha_from_stats(self.day_stats, self.period, self.midnight_end)

    @cached_property
    def dim_location(self) -> DataFrame:
        return star.build_dim_location(self.raw)

    @cached_property
    def seeds(self) -> dict[str, DataFrame]:
        return star.seed_dimensions(self.spark)

    @cached_property
    def staging(self) -> DataFrame:
        return star.fact_staging(self.kept, self.dim_fecha)

    @cached_property
    def failing_periods(self) -> DataFrame:
        return star.failing_periods(self.day_stats, self.period, self.midnight_end)

    @cached_property
    def fact(self) -> DataFrame:
        """The fact; the date dimension and failing months share one aggregation over raw."""
        return star.build_fact(self.kept, self.dim_fecha, self.failing_periods)

    def locations_checked(self) -> DataFrame:
        """The location dimension, materialised and broadcast only when its size is proven small."""
        return broadcast_if_small(self.dim_location)

    def enriched_locations(self) -> DataFrame:
        if self.zones is None:
            raise ValueError("no zone lookup given")
        return star.enrich_locations(self.dim_location, self.zones)


def model_from_tables(
    spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD, midnight_end: bool = False
) -> TripModel:
    """The trip model over the monthly trip files and zone lookup of a folder of tables."""
    raw = conformed_rows(trip_files(spark, tables_dir, period))
    return TripModel(spark, raw, period, midnight_end, (tables_dir, ZONES))
