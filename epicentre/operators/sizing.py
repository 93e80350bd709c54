"""Measured broadcasts: a side is broadcast only after its size is known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest estimated size of a broadcast side; beyond it the join shuffles.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024
_ROW_BYTES = 64
_ENTRY_BYTES = 48


def maybe_broadcast(df: DataFrame, entries: Column | None = None,
                    limit_bytes: int = BROADCAST_LIMIT_BYTES) -> tuple[DataFrame, bool]:
    """Return (df marked for broadcast, True) when its estimate fits the limit.

    The estimate is one small aggregate: rows, plus ``entries`` (array
    elements a row holds, such as polygon edges) when given.  Otherwise the
    frame is returned unmarked and the planner shuffles both sides.
    """
    measures = [F.count(F.lit(1)).alias("rows")]
    if entries is not None:
        measures.append(F.sum(entries).alias("entries"))
    row = df.agg(*measures).first()
    size = (row["rows"] or 0) * _ROW_BYTES
    if entries is not None:
        size += (row["entries"] or 0) * _ENTRY_BYTES
    if size <= limit_bytes:
        return F.broadcast(df), True
    return df, False
