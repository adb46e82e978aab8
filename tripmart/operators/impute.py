"""Filling missing values with a column's upper median, exactly or approximately.

The upper median of n present values is the value at zero-based position
floor(n / 2) of their sorted order (1, 2, 3, 4 gives 3).  The exact version
never sorts or ranks a column.  Each round asks one sketch per column for values
near the wanted position, counts exactly how many values lie below them, and goes on between two of
them.  All columns share the passes, so many need as few as one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Rank error of the sketches is at most 1/APPROX_ACCURACY of the values still in question.
APPROX_ACCURACY = 10_000


def present(df: DataFrame, name: str) -> Column:
    """The column with NaN treated as missing."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.nanvl(c, F.lit(None).cast(df.schema[name].dataType))
    return c


@dataclass
class _Search:
    """Where a column's median still may lie: strictly between low and high, which hold ``size`` values."""

    value: Column
    size: int
    position: int
    low: object = None
    high: object = None

    def open_values(self) -> Column:
        """The column's values between the bounds, others NULL."""
        inside = self.value.isNotNull()
        if self.low is not None:
            inside &= self.value > F.lit(self.low)
        if self.high is not None:
            inside &= self.value < F.lit(self.high)
        return F.when(inside, self.value)

    def probes(self, accuracy: int) -> Column:
        """Values about the wanted position.  The least and greatest are among them, so each round rules out at least these two."""
        target, margin = (self.position + 0.5) / self.size, 2.0 / accuracy
        shares = [max(0.0, target - margin), target, min(1.0, target + margin)]
        near = F.percentile_approx(self.open_values(), shares, accuracy)
        return F.array_sort(F.array_distinct(F.concat(near, F.array(F.min(self.open_values()), F.max(self.open_values())))))

    def counts(self, probes: list) -> Column:
        """For each probe how many open values lie below it and how many equal it."""
        v = self.open_values()
        return F.array(*[F.count_if(test) for p in probes for test in (v < F.lit(p), v == F.lit(p))])

    def narrow(self, probes: list, counts: list[int]) -> object:
        """The median if it is one of the probes; otherwise None, with the bounds moved to the probes around it."""
        passed, upto = 0, self.size
        for probe, below, equal in zip(probes, counts[::2], counts[1::2]):
            if below <= self.position < below + equal:
                return probe
            if self.position < below:
                self.high, upto = probe, below
                break
            self.low, passed = probe, below + equal
        self.position, self.size = self.position - passed, upto - passed
        return None


def _halved(probes: list) -> list:
    """The probes and, for whole numbers, the middle of their range: sketches can't tell neighbours above 2^53 apart."""
    return sorted({*probes, (probes[0] + probes[-1]) // 2}) if isinstance(probes[0], int) else probes


def upper_medians(df: DataFrame, names: Sequence[str], accuracy: int = APPROX_ACCURACY) -> dict[str, object]:
    """Exact upper medians of several columns' present values; an all-missing column is an error.

    Two passes a round for all columns together; the values in question shrink to a few
    ``accuracy``-ths each round, so three rounds do for a trillion rows.
    """
    if not names:
        return {}
    totals = df.agg(*[F.count(present(df, n)) for n in names]).first()
    for name, total in zip(names, totals):
        if not total:
            raise ValueError(f"column {name!r} has no value to take a median from")
    searches = {n: _Search(present(df, n), total, total // 2) for n, total in zip(names, totals)}
    found = {}
    while searches:
        probes = dict(zip(searches, map(_halved, df.agg(*[s.probes(accuracy) for s in searches.values()]).first())))
        counts = dict(zip(searches, df.agg(*[s.counts(probes[n]) for n, s in searches.items()]).first()))
        found |= {n: s.narrow(probes[n], counts[n]) for n, s in searches.items()}
        searches = {n: s for n, s in searches.items() if found[n] is None}
    return found


def upper_median(df: DataFrame, name: str, accuracy: int = APPROX_ACCURACY) -> object:
    """Exact upper median of one column's present values."""
    return upper_medians(df, [name], accuracy)[name]


def approx_upper_median(df: DataFrame, names: Sequence[str], accuracy: int = 10_000) -> dict[str, object]:
    """Approximate upper medians of several columns in one pass (rank error at most 1/accuracy of the count).

    The percentile takes the lower of two middle values; on negated values that is the upper one.
    """
    aggs = [(-F.percentile_approx(-present(df, n), 0.5, accuracy)).alias(f"m{i}") for i, n in enumerate(names)]
    aggs += [F.count(present(df, n)).alias(f"c{i}") for i, n in enumerate(names)]
    row = df.agg(*aggs).first()
    out = {}
    for i, n in enumerate(names):
        if row[f"c{i}"] == 0:
            raise ValueError(f"column {n!r} has no value to take a median from")
        out[n] = row[f"m{i}"]
    return out


def fill_missing(df: DataFrame, fills: dict[str, object]) -> DataFrame:
    """Replace NULL (and NaN) of each listed column by its fill value; present values stay."""
    cols = []
    for f in df.schema.fields:
        if f.name in fills:
            value = F.lit(fills[f.name]).cast(f.dataType)
            cols.append(F.coalesce(present(df, f.name), value).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def impute_median(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Fill each listed column's missing values with its exact upper median."""
    return fill_missing(df, upper_medians(df, names))
