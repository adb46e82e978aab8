"""Monthly trip files as a source.

A delivery is one file per month.  Files of different months may have
different layouts (column names, types), so a source is a list of *parts*:
each part is a DataFrame with one physical schema that holds one or more
monthly files, plus a column expression naming the file of each row.  Parts
are conformed to a target schema separately and then stacked by position,
which is what lets drifting layouts load in one Spark job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.model import DEFAULT_PERIOD, FILE_TEMPLATE, SOURCE_FILE, Period


@dataclass(frozen=True)
class SourcePart:
    """Rows of one or more monthly files that share one physical schema."""

    frame: DataFrame
    file_name: Column
    # Months known to be in this part without looking at the data (one-file parts).
    months: tuple[tuple[int, int], ...] | None = None


@dataclass
class MonthlyFiles:
    """The monthly files of a period: readable parts plus months that failed to open."""

    parts: list[SourcePart]
    period: Period = DEFAULT_PERIOD
    template: str = FILE_TEMPLATE
    failures: dict[tuple[int, int], str] = field(default_factory=dict)

    @property
    def names(self) -> dict[str, tuple[int, int]]:
        """Expected file name of each month of the period."""
        return self.period.file_names(self.template)

    def name_of(self, year: int, month: int) -> str:
        return self.template.format(year=year, month=month)

    def in_period(self, part: SourcePart) -> DataFrame:
        """Rows of the part whose file belongs to the period (pushed down to the scan)."""
        if part.months is not None:
            return part.frame if set(part.months) <= set(self.period.months()) else part.frame.where(F.lit(False))
        return part.frame.where(part.file_name.isin(list(self.names)))

    def lineage(self, part: SourcePart) -> tuple[Column, Column]:
        """File year and month of each row: known for one-file parts, else looked up by file name."""
        if part.months is not None and len(part.months) == 1:
            return F.lit(part.months[0][0]), F.lit(part.months[0][1])
        names = self.names

        def lookup(pick: int) -> Column:
            pairs = ", ".join(f"'{n}', {ym[pick]}" for n, ym in names.items())
            return F.expr(f"map({pairs})")[part.file_name].cast("int")

        return lookup(0), lookup(1)

    def holds(self, part: SourcePart, year: int, month: int) -> bool:
        """Whether the part holds any row of the month's file (a cheap, pushed-down probe)."""
        if part.months is not None:
            return (year, month) in part.months
        probe = part.frame.where(part.file_name == F.lit(self.name_of(year, month)))
        return len(probe.select(F.lit(1)).limit(1).collect()) > 0

    def first_month_part(self) -> tuple[tuple[int, int], SourcePart] | None:
        """The earliest month of the period that has a readable file, and its part."""
        for y, m in self.period.months():
            if (y, m) in self.failures:
                continue
            for part in self.parts:
                if self.holds(part, y, m):
                    return (y, m), part
        return None

    def restrict(self, months: list[tuple[int, int]]) -> "MonthlyFiles":
        """The same files limited to the given months (for reloads and resumes)."""
        wanted = set(months)
        names = [self.name_of(y, m) for y, m in months]
        parts = []
        for p in self.parts:
            if p.months is not None:
                if wanted.intersection(p.months):
                    parts.append(SourcePart(p.frame, p.file_name, tuple(x for x in p.months if x in wanted)))
            else:
                parts.append(SourcePart(p.frame.where(p.file_name.isin(names)), p.file_name))
        failures = {k: v for k, v in self.failures.items() if k in wanted}
        return MonthlyFiles(parts, self.period, self.template, failures)


def from_tables(
    frames: list[DataFrame],
    period: Period = DEFAULT_PERIOD,
    file_column: str = SOURCE_FILE,
    template: str = FILE_TEMPLATE,
) -> MonthlyFiles:
    """Monthly files stored as tables that name each row's file in `file_column`.

    Each table is one part; `file_column` is not a source column and is left
    out when the part is conformed.
    """
    parts = [SourcePart(f, F.col(file_column)) for f in frames]
    return MonthlyFiles(parts, period, template)


def source_columns(part: SourcePart, file_column: str = SOURCE_FILE) -> list[str]:
    """Delivered column names of a part, without the file-name column."""
    return [c for c in part.frame.columns if c != file_column]


def from_directory(
    spark: SparkSession,
    template: str,
    period: Period = DEFAULT_PERIOD,
) -> MonthlyFiles:
    """Monthly Parquet files at paths given by `template` (with {year} and {month}).

    Each month is opened on its own, because layouts drift between months and
    no single schema reads them all.  Opening reads only the file footer; a
    month whose file is missing or unreadable is recorded as a failure and the
    other months still load.
    """
    parts: list[SourcePart] = []
    failures: dict[tuple[int, int], str] = {}
    for y, m in period.months():
        path = template.format(year=y, month=m)
        try:
            frame = spark.read.parquet(path)
            frame.schema  # reading the footer here makes a bad file fail now
        except Exception as exc:  # any open failure is reported per month
            failures[(y, m)] = first_line(exc)
            continue
        name = path.rstrip("/").split("/")[-1]
        parts.append(SourcePart(frame, F.lit(name), ((y, m),)))
    base = template.rstrip("/").split("/")[-1]
    return MonthlyFiles(parts, period, base, failures)


def first_line(exc: BaseException) -> str:
    """First non-empty line of an exception's message."""
    text = str(exc).strip() or type(exc).__name__
    return text.splitlines()[0].strip()


def part_schema(part: SourcePart, file_column: str = SOURCE_FILE) -> StructType:
    """Physical schema of a part's source columns."""
    return StructType([f for f in part.frame.schema.fields if f.name != file_column])
