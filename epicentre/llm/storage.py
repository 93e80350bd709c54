"""Files on shared storage, opened from Python tasks."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame

from epicentre.session import fresh_work_dir

# Names that Hadoop and Arrow use for the same storage.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "abfss": "abfs"}


def located(path: str) -> tuple[FileSystem, str]:
    """The file system of ``path``, written as Spark writes it, and the path within."""
    scheme, colon, rest = path.partition(":")
    if colon and scheme in ARROW_SCHEMES:
        path = f"{ARROW_SCHEMES[scheme]}:{rest}"
    elif scheme == "file":
        path = f"file:///{rest.lstrip('/')}"
    return FileSystem.from_uri(path)


def write_blocks(rows: DataFrame, name: str) -> str:
    """Write ``rows`` with one folder for each value of their column ``block``; returns the place.

    Tasks that compare many pairs of blocks read them from there, so that a
    block lies on disk once, however many others it meets.
    """
    folder = fresh_work_dir(rows.sparkSession, name)
    rows.repartition("block").write.partitionBy("block").parquet(folder)
    return folder


def read_block(folder: str, block: int, columns: list[str]) -> pa.Table | None:
    """The rows of one block, read within a task; None if it has none."""
    files, root = located(folder)
    path = f"{root}/block={block}"
    if files.get_file_info(path).type == FileType.NotFound:
        return None
    return pq.read_table(path, columns=columns, filesystem=files, partitioning=None, use_threads=False).combine_chunks()
