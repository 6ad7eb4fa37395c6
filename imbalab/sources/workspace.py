"""Where jobs write intermediate and result tables.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system on a cluster).  Only in local mode, where all tasks share
the machine's disk, a fresh local folder is made and set if there is none.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; on a cluster it must be set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current and not (sc.master == "local" or sc.master.startswith("local[")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not current:
        current = tempfile.mkdtemp(prefix="imbalab-checkpoints-")
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/imbalab-{name}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str, base_dir: str) -> str:
    """A stable folder for one job's results over one folder of tables; a rerun writes to the same place."""
    source = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/imbalab-jobs/{name}-{source}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder once and read it back, so that every later step sees the same rows, also after a lost executor."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that are written between the steps of one job and deleted as soon as no step needs them.

    As a context, it also frees what each step shuffled once that step has ended.
    """

    _FREE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> Scratch:
        self._before = self._spark.conf.get(self._FREE)
        self._spark.conf.set(self._FREE, "true")
        return self

    def __exit__(self, *_: object) -> None:
        self._spark.conf.set(self._FREE, self._before)

    def written(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a new folder and read it back."""
        path = fresh_dir(self._spark, name)
        df.write.parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._made.append((table, path))
        return table

    def discard(self, table: DataFrame) -> None:
        """Delete the folder of a table that :meth:`written` returned; it can't be read any more."""
        for made in [m for m in self._made if m[0] is table]:
            self._made.remove(made)
            path = self._spark._jvm.org.apache.hadoop.fs.Path(made[1])
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
