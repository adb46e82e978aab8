"""Which labelled documents a model learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS, HELD_OUT = 4, 2


def held_out(id: Column) -> Column:
    """Whether a row is kept for evaluation: a quarter of the ids, by checksum."""
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def bounded_sample(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """All rows if there are at most ``most``, else about that many, chosen by a hash of the key."""
    share = min(1.0, most / max(rows.count(), 1))
    return rows if share == 1 else rows.where(F.pmod(F.xxhash64(key, F.lit(7)), F.lit(1 << 30)) < int(share * (1 << 30)))
