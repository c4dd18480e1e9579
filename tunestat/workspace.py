"""Where jobs keep the tables they write: a folder under the shared checkpoint dir.

A cluster names a shared, fault-tolerant folder in ``spark.checkpoint.dir``;
jobs that need scratch tables, landing zones or streaming checkpoints create a
fresh sub-folder there, so that a lost executor never loses written state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the session: ``spark.checkpoint.dir`` or the context's checkpoint dir."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise ValueError(
        "No shared folder: set spark.checkpoint.dir to a folder every executor can reach"
    )


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/tunestat/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder if it is not set yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/tunestat/rdd-checkpoints")


def shuffle_partitions(spark: SparkSession) -> int:
    """Partitions for a shuffle whose tasks must stay small: the larger of the session's two settings.

    A cluster sizes ``spark.sql.shuffle.partitions`` (or the adaptive initial
    partition number) to its data; aim for roughly one to two million plays
    per partition.
    """
    counts = [int(spark.conf.get("spark.sql.shuffle.partitions"))]
    initial = spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
    if initial:
        counts.append(int(initial))
    return max(counts)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def holds_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds written rows: an entry not hidden by a leading ``_`` or ``.``.

    One metadata call on the folder itself; nothing below it is listed.
    """
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return False
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(hpath))


def read_folders(spark: SparkSession, path: str, column: str, values, schema: T.StructType | None = None) -> DataFrame | None:
    """The rows of the Parquet table at ``path``, partitioned by ``column``, for some of its values only.

    Only the folders of those values are listed, so the cost follows what is
    asked for rather than the whole table. None when none of them was written.
    """
    fs, _ = _hadoop_path(spark, path)
    jvm = spark.sparkContext._jvm
    folders = [f"{path}/{column}={v}" for v in values if v is not None]
    present = [f for f in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(f))]
    if not present:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.option("basePath", path).parquet(*present)


def read_dates(spark: SparkSession, path: str, dates, schema: T.StructType | None = None) -> DataFrame | None:
    """The rows of the date-partitioned Parquet table at ``path`` for ``dates`` only."""
    return read_folders(spark, path, "date", [d.isoformat() for d in dates if d is not None], schema)
