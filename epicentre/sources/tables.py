"""Named Parquet tables of a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, with an explicit schema if given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    fs, hpath = located(spark, path)
    return bool(fs.exists(hpath))


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a file, not a folder, on any Hadoop file system."""
    fs, hpath = located(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def located(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it knows it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath
