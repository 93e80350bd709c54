"""Data-quality checks as table operators.

Each check returns the violating rows or counts; an empty result means the
check passes.  Checks over many columns run in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epicentre.schema import LENGTH_LIMITS, REQUIRED_RECORD_FIELDS


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, failures): null count of every listed column, one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures"))
                      for c in columns])
    return counts.select(F.explode(pairs).alias("p")).select("p.column_name", "p.failures")


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """(column_name, value, occurrences) of non-null values seen more than once."""
    return (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1)
              .select(F.lit(column).alias("column_name"), "value", "occurrences"))


def unaccepted_values(df: DataFrame, column: str, accepted: list) -> DataFrame:
    """(column_name, value, occurrences) of non-null values outside the set."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(accepted))
              .groupBy(c.cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("occurrences"))
              .select(F.lit(column).alias("column_name"), "value", "occurrences"))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
            keep: list[str]) -> DataFrame:
    """Child rows whose non-null key has no equal key in the parent."""
    keys = parent.select(F.col(parent_column).alias("__pk")).where(F.col("__pk").isNotNull())
    return (child.where(F.col(column).isNotNull())
                 .join(keys, F.col(column) == F.col("__pk"), "left_anti")
                 .select(*keep, F.col(column).alias("key_value")))


def schema_differences(actual: T.StructType, contract: list[tuple[str, T.DataType]]) -> list[tuple]:
    """(column_name, kind, expected_type, actual_type) differences.

    Names are compared case-sensitively; order and nullability are ignored.
    ``kind`` is 'missing', 'extra' or 'type'.
    """
    have = {f.name: f.dataType for f in actual.fields}
    want = dict(contract)
    out = []
    for name, dtype in contract:
        if name not in have:
            out.append((name, "missing", dtype.simpleString(), None))
        elif have[name] != dtype:
            out.append((name, "type", dtype.simpleString(), have[name].simpleString()))
    for f in actual.fields:
        if f.name not in want:
            out.append((f.name, "extra", None, f.dataType.simpleString()))
    return out


SCHEMA_DIFFERENCE_TYPE = T.StructType([
    T.StructField("column_name", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("expected_type", T.StringType()), T.StructField("actual_type", T.StringType()),
])


class ContractViolation(ValueError):
    """A table's columns differ from its declared contract."""


def require_contract(df: DataFrame, contract: list[tuple[str, T.DataType]], name: str) -> DataFrame:
    """Return ``df`` unchanged if it matches the contract, else raise."""
    diffs = schema_differences(df.schema, contract)
    if diffs:
        raise ContractViolation(f"{name} does not match its contract: {diffs}")
    return df


def constraint_reasons(df: DataFrame) -> Column:
    """Sorted names of violated landed-table rules: 'null:<f>', 'length:<f>'.

    Lengths count characters, not bytes.
    """
    rules = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in REQUIRED_RECORD_FIELDS]
    rules += [F.when(F.char_length(F.col(c)) > limit, F.lit(f"length:{c}"))
              for c, limit in LENGTH_LIMITS]
    return F.array_sort(F.filter(F.array(*rules), lambda r: r.isNotNull()))


def with_constraint_check(df: DataFrame) -> DataFrame:
    """Add ``reasons`` (sorted rule names) and ``accepted`` (no rule violated)."""
    return (df.withColumn("reasons", constraint_reasons(df))
              .withColumn("accepted", F.size("reasons") == 0))


def accepted_rows(df: DataFrame) -> DataFrame:
    """Rows that the landed table's constraints accept."""
    return with_constraint_check(df).where("accepted").drop("reasons", "accepted")


def rejected_rows(df: DataFrame) -> DataFrame:
    """Rows that the landed table's constraints reject, with their reasons."""
    return with_constraint_check(df).where(~F.col("accepted"))
