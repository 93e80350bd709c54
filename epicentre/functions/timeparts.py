"""Epoch-millisecond times as whole-second UTC wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def whole_seconds(ms: Column) -> Column:
    """Seconds since the epoch, milliseconds truncated toward zero.

    Spark's ``%`` keeps the sign of the dividend, so subtracting it moves
    toward zero: -1500 ms gives -1 s and -1 ms gives 0 s.
    """
    ms = ms.cast("bigint")
    return ((ms - ms % 1000) / 1000).cast("bigint")


def epoch_ms_to_ntz(ms: Column | str) -> Column:
    """Timestamp without zone holding the UTC wall time of epoch milliseconds.

    Independent of the session time zone; 1704067199999 gives
    2023-12-31 23:59:59 and -1500 gives 1969-12-31 23:59:59.
    """
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_add("SECOND", whole_seconds(ms), _epoch())


def epoch_ms_to_date(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.to_date(epoch_ms_to_ntz(ms))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a zoned timestamp, whatever the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def with_event_times(df: DataFrame, event_ms: str = "event_time",
                     updated_ms: str = "updated_time") -> DataFrame:
    """Replace both epoch-ms columns by timestamps and add calendar parts.

    year, month, day and hour are the parts of the converted event time.
    """
    df = (df.withColumn(event_ms, epoch_ms_to_ntz(event_ms))
            .withColumn(updated_ms, epoch_ms_to_ntz(updated_ms)))
    return df.select(
        "*",
        F.year(event_ms).alias("year"),
        F.month(event_ms).alias("month"),
        F.dayofmonth(event_ms).alias("day"),
        F.hour(event_ms).alias("hour"),
    )
