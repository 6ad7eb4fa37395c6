"""Written tables that cut the lineage between the steps of a job."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from imbalab.sources.workspace import fresh_dir

_recordings: list[list[str]] = []


def landed(df: DataFrame, name: str) -> str:
    """Write ``df`` to a new folder under the shared checkpoint folder; returns the folder."""
    path = fresh_dir(df.sparkSession, name)
    for folders in _recordings:
        folders.append(path)
    df.write.parquet(path)
    return path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps then read stored rows: nothing is computed twice, and a lost
    executor costs only the tasks it was running.
    """
    return df.sparkSession.read.schema(df.schema).parquet(landed(df, name))


def stored_position(table: DataFrame) -> Column:
    """Each row's place in the order in which a table read from Parquet files was written."""
    place = table.metadataColumn("_metadata")
    # Names of equal length count the writing tasks in order.
    return F.struct(F.length(place["file_name"]), place["file_name"], place["row_index"])


@contextmanager
def recorded_folders() -> Iterator[list[str]]:
    """Lists the folders that :func:`landed` writes in the meantime."""
    folders: list[str] = []
    _recordings.append(folders)
    try:
        yield folders
    finally:
        _recordings.remove(folders)


def discard(spark: SparkSession, folders: Iterable[str], needed_by: DataFrame) -> None:
    """Delete recorded folders, except those that ``needed_by`` still reads."""
    read = {part for file in needed_by.inputFiles() for part in file.split("/")}
    for folder in folders:
        if folder.rsplit("/", 1)[-1] not in read:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
