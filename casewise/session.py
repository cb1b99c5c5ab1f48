"""Shared storage for stage tables, models and stream state.

Everything a job writes goes under the checkpoint folder the cluster names
(``spark.checkpoint.dir``, or the one set on the SparkContext), which must be
shared storage that every executor can reach.  Only a session that runs
wholly in this process (a ``local`` master) gets a temporary folder when none
is set.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()


def storage_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; an error when a cluster has none."""
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if context.master == "local" or context.master.startswith("local["):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="casewise-"))
        return context.getCheckpointDir()
    raise RuntimeError(
        "no shared checkpoint folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Settings for what is run or started inside, where the session has none of its own."""
    ours = {k: v for k, v in values.items() if spark.conf.get(k, None) is None}
    for key, value in ours.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in ours:
            spark.conf.unset(key)


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job step, under the shared root."""
    return os.path.join(storage_root(spark), "casewise", name, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage that Spark reaches."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def write_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file to any storage Spark reaches; returns its path."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    return path


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors' Python, once for each application."""
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    here = os.path.dirname(os.path.abspath(__file__))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, names in os.walk(here):
            for name in sorted(names):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(here)))
    context.addPyFile(write_file(spark, new_location(spark, "package") + "/casewise.zip",
                                 packed.getvalue()))
    _SHIPPED.add(context.applicationId)


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Write a stage table, replacing whatever a stopped earlier run left at the
    same path, and return it read back (which also cuts the lineage)."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)
