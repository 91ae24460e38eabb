"""Session helpers shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC.

    Every timestamp the jobs produce is an instant; pinning the zone makes the
    rendered text and the calendar days the same on every cluster.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_small_batches(spark: SparkSession) -> SparkSession:
    """Hand rows to Python workers a few MB at a time.

    By default a batch has up to 64 MB, and an executor holds several copies of
    one for each of its tasks. Long texts fill such batches; results are the same.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return spark


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep intermediate tables, streaming progress and outputs that must
    survive the loss of an executor there. On a cluster the setting must name
    a folder all nodes see; only a local session without the setting gets a
    private folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if folder:
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all nodes"
        )
    folder = tempfile.mkdtemp(prefix="plantline-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    return os.path.join(shared_folder(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Used where one intermediate feeds several later steps: they read the
    written copy instead of recomputing its shuffles, and the lineage is cut,
    so losing an executor later does not redo the work before this point.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, label: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared one and read it from there.

    Unlike after ``materialize``, later steps read only the columns and the
    partitions that they need.
    """
    folder = new_work_folder(df.sparkSession, label)
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(df.columns)
