"""Column naming, schema alignment and stacking of monthly files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tripmart.functions import normalize_name
from tripmart.functions.columns import parse_timestamp_text_sql, sql_ref
from tripmart.model import FILE_MONTH, FILE_YEAR, SOURCE_FILE
from tripmart.sources.monthly import MonthlyFiles, SourcePart, part_schema

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_name`; two columns mapping to one name is an error."""
    names = [normalize_name(c) for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"columns collide after normalisation: {dupes}")
    return df.toDF(*names)


def normalized_schema(schema: StructType, exclude: Sequence[str] = (SOURCE_FILE,)) -> StructType:
    """The schema with normalised names, leaving out `exclude` (compared before normalising)."""
    fields = [StructField(normalize_name(f.name), f.dataType, True) for f in schema.fields if f.name not in exclude]
    names = [f.name for f in fields]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"columns collide after normalisation: {dupes}")
    return StructType(fields)


def convert_sql(ref: str, source: DataType, target: DataType) -> str:
    """SQL text converting a column to the target type the way a load does.

    Text becomes a timestamp only in the form 'YYYY-MM-DD HH:MM:SS'; other
    conversions use ``try_cast`` (a value that cannot convert becomes NULL);
    NaN becomes NULL in floating-point targets.
    """
    tname = target.simpleString()
    if isinstance(target, (TimestampNTZType, TimestampType)) and isinstance(source, StringType):
        out = parse_timestamp_text_sql(ref)
        if isinstance(target, TimestampType):
            out = f"cast({out} AS timestamp)"
    elif source == target:
        out = ref
    else:
        out = f"try_cast({ref} AS {tname})"
    if isinstance(target, (DoubleType, FloatType)):
        out = f"cast(nanvl({out}, CAST(NULL AS double)) AS {tname})"
    return out


def convert(c: str, source: DataType, target: DataType) -> Column:
    """:func:`convert_sql` applied to a column name."""
    return F.expr(convert_sql(sql_ref(c), source, target))


def conform_schema(
    df: DataFrame,
    target: StructType,
    match: Callable[[str], str] = normalize_name,
    exclude: Sequence[str] = (SOURCE_FILE,),
    keep: Sequence[Column] = (),
) -> DataFrame:
    """Keep the target's columns in its order; missing ones are NULL, extra ones dropped.

    Source columns are matched to target columns by ``match`` applied to both
    names, and values are converted with :func:`convert_sql`.  ``keep`` adds
    further columns after the target's.  One ``select``, so the scan reads only
    the matched columns.
    """
    by_key = {match(f.name): f for f in df.schema.fields if f.name not in exclude}
    cols = []
    for t in target.fields:
        s = by_key.get(match(t.name))
        if s is None:
            text = f"CAST(NULL AS {t.dataType.simpleString()})"
        else:
            text = convert_sql(sql_ref(s.name), s.dataType, t.dataType)
        cols.append(F.expr(f"{text} AS {sql_ref(t.name)}"))
    return df.select(*cols, *keep)


def _wall_clock_parse_sql(ref: str, fmt: str) -> str:
    """SQL: text parsed with a pattern as a wall-clock timestamp_ntz, NULL when it does not parse.

    The text is read as a UTC instant (an explicit +0000 offset is appended) and
    turned back into wall-clock time by whole microseconds, so the session time
    zone, including its daylight-saving gaps, plays no part.
    """
    pattern = fmt.replace("'", "''")
    instant = f"try_to_timestamp(concat({ref}, ' +0000'), '{pattern} Z')"
    return f"timestampadd(MICROSECOND, unix_micros({instant}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"


def coerce_timestamps(df: DataFrame, cols: Sequence[str], formats: Sequence[str] = ()) -> DataFrame:
    """Parse the listed text columns that are present as wall-clock timestamps; bad values become NULL.

    Text in the form 'YYYY-MM-DD HH:MM:SS' always parses; each of `formats`
    (Spark datetime patterns such as 'MM/dd/yyyy HH:mm') is tried after it.
    Columns that are already timestamps pass unchanged.
    """
    types = dict(df.dtypes)
    out = {}
    for c in cols:
        if c not in types or types[c] != "string":
            continue
        parsed = F.expr(parse_timestamp_text_sql(sql_ref(c)))
        for fmt in formats:
            parsed = F.coalesce(parsed, F.expr(_wall_clock_parse_sql(sql_ref(c), fmt)))
        out[c] = parsed
    return df.withColumns(out) if out else df


def target_schema(files: MonthlyFiles) -> StructType:
    """The raw layout: the first readable month's normalised columns, then the lineage columns."""
    first = files.first_month_part()
    if first is None:
        raise ValueError("no readable monthly file in the period")
    _, part = first
    fields = list(normalized_schema(part_schema(part)).fields)
    fields += [StructField(FILE_YEAR, IntegerType(), True), StructField(FILE_MONTH, IntegerType(), True)]
    return StructType(fields)


def data_fields(target: StructType) -> StructType:
    """The raw layout without its lineage columns."""
    return StructType([f for f in target.fields if f.name not in (FILE_YEAR, FILE_MONTH)])


def conform_part(files: MonthlyFiles, part: SourcePart, target: StructType) -> DataFrame:
    """One part aligned to the raw layout and tagged with its file's year and month."""
    year, month = files.lineage(part)
    return conform_schema(
        files.in_period(part),
        data_fields(target),
        keep=(year.alias(FILE_YEAR), month.alias(FILE_MONTH)),
    )


def conformed_rows(files: MonthlyFiles, target: StructType | None = None) -> DataFrame:
    """All files of the period in the raw layout, as one lazy DataFrame (no write)."""
    target = target or target_schema(files)
    frames = [conform_part(files, p, target) for p in files.parts]
    if not frames:
        raise ValueError("no readable monthly file in the period")
    return reduce(DataFrame.union, frames)


def add_lineage(df: DataFrame, year: int, month: int) -> DataFrame:
    """Tag rows with their source file's year and month."""
    return df.withColumns({FILE_YEAR: F.lit(year).cast("int"), FILE_MONTH: F.lit(month).cast("int")})


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by position, keeping duplicates."""
    return reduce(DataFrame.union, frames)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Stack two frames by position without duplicates."""
    return a.union(b).distinct()


def wider_type(a: DataType, b: DataType) -> DataType:
    """Common type of a column seen with two types: integers widen, text wins over timestamps."""
    if a == b:
        return a
    if isinstance(a, StringType) or isinstance(b, StringType):
        return StringType()
    if isinstance(a, _INTEGRAL) and isinstance(b, _INTEGRAL):
        return LongType()
    numeric = _INTEGRAL + (FloatType, DoubleType)
    if isinstance(a, numeric) and isinstance(b, numeric):
        return DoubleType()
    return StringType()


def concat_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by exact column name, keeping every column seen (first-seen order).

    A frame lacking a column gets NULL; a column seen with different types takes
    the wider type (see :func:`wider_type`).  Types are resolved here, so the
    session's implicit-coercion mode plays no part.
    """
    order: list[str] = []
    types: dict[str, DataType] = {}
    for f in frames:
        for fld in f.schema.fields:
            if fld.name not in types:
                order.append(fld.name)
                types[fld.name] = fld.dataType
            else:
                types[fld.name] = wider_type(types[fld.name], fld.dataType)
    aligned = []
    for f in frames:
        have = {fld.name: fld.dataType for fld in f.schema.fields}
        cols = []
        for n in order:
            if n in have:
                c = F.col(f"`{n}`")
                cols.append((c if have[n] == types[n] else c.cast(types[n])).alias(n))
            else:
                cols.append(F.lit(None).cast(types[n]).alias(n))
        aligned.append(f.select(*cols))
    return union_all(aligned)


def drift_entries(part_fields: StructType, target: StructType) -> list[tuple[str, str | None, str | None, str]]:
    """(column, file type, target type, estado) for every column of a file or of the target.

    estado is 'same', 'cast' (types differ), 'missing' (only the target has it,
    loaded as NULL) or 'extra' (only the file has it, dropped).
    """
    have = {f.name: f.dataType.simpleString() for f in part_fields.fields}
    want = {f.name: f.dataType.simpleString() for f in target.fields}
    out = []
    for name in list(want) + [n for n in have if n not in want]:
        ft, tt = have.get(name), want.get(name)
        estado = "extra" if tt is None else "missing" if ft is None else "same" if ft == tt else "cast"
        out.append((name, ft, tt, estado))
    return out


def schema_drift_report(files: MonthlyFiles) -> DataFrame:
    """Per monthly file and column: its type there, the target type, and how a load treats it.

    The target is the first readable month's normalised layout.  File names
    come from a one-column distinct over each part; the column comparison is
    attached to each file as a literal array, so no join is needed.
    """
    target = data_fields(target_schema(files))
    frames = []
    for part in files.parts:
        entries = drift_entries(normalized_schema(part_schema(part)), target)
        structs = [
            F.struct(
                F.lit(n).alias("column"),
                F.lit(ft).cast("string").alias("file_type"),
                F.lit(tt).cast("string").alias("target_type"),
                F.lit(e).alias("estado"),
            )
            for n, ft, tt, e in entries
        ]
        names = files.in_period(part).select(part.file_name.alias("source_file")).distinct()
        rows = names.select("source_file", F.explode(F.array(*structs)).alias("d"))
        frames.append(rows.select("source_file", "d.column", "d.file_type", "d.target_type", "d.estado"))
    return union_all(frames)
