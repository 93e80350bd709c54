"""One row per key: the first version wins.

Implemented as ``groupBy(key).agg(min(struct(order..., payload...)))``: a
declarative aggregate with a map-side partial step, so a hot key that holds a
large share of the rows is reduced inside each task before the shuffle.  A
window with ``row_number`` would instead send every row of that key to one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicentre.operators.sizing import maybe_broadcast


def first_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep, per ``key``, the row with the smallest ``order`` tuple.

    Order columns should be non-null; the remaining columns break exact ties
    deterministically.  Output columns keep the input order.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("__first")
    kept = df.groupBy(key).agg(packed)
    return kept.select(*[F.col(key) if c == key else F.col(f"__first.{c}").alias(c)
                         for c in df.columns])


def new_rows(candidates: DataFrame, existing_keys: DataFrame, key: str) -> DataFrame:
    """Candidates whose key is absent from ``existing_keys`` (left anti join).

    A null key never matches, so such candidates always pass.  A load batch
    is usually far smaller than the stored table: when the batch's distinct
    keys measure small enough, they are broadcast and the stored keys are
    semi-joined against them inside each scan task, so the stored key column
    is never shuffled; only the few matching keys meet the batch.  Otherwise
    both sides shuffle on the key.
    """
    keys = existing_keys.select(F.col(key).alias("__k"))
    batch_keys = candidates.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    small, fits = maybe_broadcast(batch_keys)
    if fits:
        keys = keys.join(small, "__k", "left_semi")
    return candidates.join(keys, F.col(key) == F.col("__k"), "left_anti")
