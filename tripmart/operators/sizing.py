"""Size-checked broadcasting of derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.workspace import checkpoint_root

# Largest derived dimension sent to every task; above it joins shuffle instead.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialise a derived table once and broadcast it only if its row count is within bounds.

    The table is written to the shared checkpoint folder (reliable, not
    executor-local), counted from there, and broadcast when it has at most
    `max_rows` rows.  A larger table is returned as is, leaving the join to a
    shuffle with adaptive skew handling.
    """
    checkpoint_root(df.sparkSession)
    materialised = df.checkpoint(eager=True)
    if materialised.count() <= max_rows:
        return F.broadcast(materialised)
    return materialised
