"""Tables whose current files a numbered list of commits names.

Every change writes complete new folders of Parquet files first and then one
small commit that names all folders of the table.  The highest commit is the
table: a reader never sees half a change, and what an interrupted write leaves
behind belongs to no commit.  One writer at a time is assumed; of two, the one
that finds its commit taken fails.

A table may keep the rows of each value of one column in folders of their own.
Then the rows of some values can be read, or exchanged for others, without
touching the rest.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epicentre.sources.tables import located


class CommitTaken(RuntimeError):
    """Another writer has changed the table meanwhile."""


# Folders of one value are named after it, as in ``value=2026-03-09``.
_VALUE = "value"


@dataclass(frozen=True)
class Commit:
    """What a table consists of: its folders, and the values withdrawn from it for good."""

    parts: tuple[str, ...] = ()
    withdrawn: tuple[str, ...] = ()


def value_of(part: str) -> str | None:
    """The value that all rows of a folder have; None for null, or if the table is not divided."""
    value = part.partition(f"/{_VALUE}=")[2]
    return value if value and value != "__HIVE_DEFAULT_PARTITION__" else None


@dataclass
class SnapshotTable:
    """A table of ``schema`` below ``folder``; without any commit it is empty.

    ``divided_by`` names a column whose values, such as dates, can stand in a
    folder's name as they are.
    """

    folder: str
    schema: StructType
    divided_by: str | None = None

    def commits(self, spark: SparkSession) -> list[int]:
        """The numbers of all commits, lowest first."""
        fs, path = located(spark, os.path.join(self.folder, "commits"))
        if not fs.exists(path):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(path)]
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))

    def content(self, spark: SparkSession, commit: int | None = None) -> Commit:
        """What makes up the table, now or as of a commit."""
        commits = self.commits(spark)
        if not commits:
            return Commit()
        fs, path = located(spark, self._commit_path(commits[-1] if commit is None else commit))
        stream = fs.open(path)
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return Commit(**{name: tuple(values) for name, values in json.loads(text).items()})

    def read(self, spark: SparkSession, commit: int | None = None,
             wanted: Callable[[str | None], bool] | None = None) -> DataFrame:
        """All rows, or those of a divided table whose value is ``wanted``."""
        parts = [p for p in self.content(spark, commit).parts if wanted is None or wanted(value_of(p))]
        if not parts:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*(os.path.join(self.folder, "parts", p) for p in parts))

    def append(self, rows: DataFrame) -> None:
        """Add ``rows``; they appear all at once."""
        before = self.content(rows.sparkSession)
        self._change(rows, before.parts, before.withdrawn)

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows``, which may be made from the table itself, its whole content."""
        self._change(rows, (), self.content(rows.sparkSession).withdrawn)

    def withdraw(self, value: str, instead: DataFrame) -> None:
        """Exchange all rows of ``value`` for the rows ``instead``, and note the value as withdrawn."""
        before = self.content(instead.sparkSession)
        self._change(instead, tuple(p for p in before.parts if value_of(p) != value),
                     tuple(sorted({*before.withdrawn, value})))

    def _change(self, rows: DataFrame, parts: tuple[str, ...], withdrawn: tuple[str, ...]) -> None:
        spark = rows.sparkSession
        number = max(self.commits(spark), default=0) + 1
        part = uuid.uuid4().hex
        target = os.path.join(self.folder, "parts", part)
        rows = rows.select(*self.schema.names)
        if self.divided_by is None:
            rows.write.parquet(target)
            added = [part]
        else:
            # Rebalanced, a value's rows lie in few files, and a value with very many rows in several.
            (rows.withColumn(_VALUE, F.col(self.divided_by)).hint("rebalance", _VALUE)
                 .write.partitionBy(_VALUE).parquet(target))
            fs, path = located(spark, target)
            names = [s.getPath().getName() for s in fs.listStatus(path)]
            added = [f"{part}/{n}" for n in sorted(names) if n.startswith(f"{_VALUE}=")]
        self._commit(spark, number, Commit((*parts, *added), withdrawn))

    def _commit_path(self, number: int) -> str:
        return os.path.join(self.folder, "commits", f"{number:08d}.json")

    def _commit(self, spark: SparkSession, number: int, content: Commit) -> None:
        """Write the commit under another name first, so that it appears whole or not at all."""
        fs, final = located(spark, self._commit_path(number))
        _, draft = located(spark, os.path.join(self.folder, "commits", f"{uuid.uuid4().hex}.draft"))
        out = fs.create(draft, False)
        out.write(json.dumps(asdict(content)).encode())
        out.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise CommitTaken(f"commit {number} of {self.folder} exists already")
