"""Structured Streaming over the case feed.

Deliveries arrive as Parquet files.  Each job reads them with the declared
case schema as a file stream, keeps the latest (or first) delivery of every
case in Spark's checkpointed state store (a streaming aggregation in update
mode), and writes what changed in each micro-batch with ``foreachBatch``.

Sinks are idempotent per micro-batch: batch ``e`` always writes to its own
``epoch=e`` folder in overwrite mode, and derives anything it needs from
folders of earlier epochs only.  A batch that is replayed after a failure
(Spark replays the last uncommitted batch from its checkpoint) rewrites the
same folder with the same content, so nothing is lost or counted twice.

Grouped counts over current records are kept as per-batch deltas: when a
case's current record changes, its old group loses it and its new group
gains it.  Reading a result folds the deltas (or, for upserted tables, keeps
the latest epoch of each key); both reads are ordinary aggregations.

The old records that a batch replaces come from the log of earlier batches.
Every ``COMPACT_EVERY`` batches the log is folded into one record per case, so
a batch reads that table and a few epochs, however long the stream has run.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.session import path_exists, settings
from casewise.sources.tables import CASE_REPORTS_SCHEMA

#: Batches after which the log of records is folded into one record per case.
COMPACT_EVERY = 20

#: State is kept on the executors' disks, since it holds a record for every case.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_path(path: str) -> str:
    """A file-stream path for a folder of delivery files, or for one file
    (a one-file glob, since the stream source lists folders)."""
    if path.endswith(".parquet") and not path.endswith("/"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_case_stream(spark: SparkSession, path: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Case deliveries as a stream, with the declared schema (no inference)."""
    reader = spark.readStream.schema(CASE_REPORTS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(path))


def current_per_case(stream: DataFrame, columns: Sequence[str], earliest: bool = False,
                     key: str = "case_id", order: str = "received_at") -> DataFrame:
    """Streaming aggregation: the latest (or earliest) delivery of each case.

    In update mode each micro-batch emits the cases whose pick changed or
    was touched, with their current pick over everything seen so far."""
    cols = [c for c in columns if c not in (key, order)]
    carried = F.struct(*[F.col(c) for c in cols], F.col(order))
    pick = F.min_by if earliest else F.max_by
    agg = stream.groupBy(key).agg(pick(carried, F.col(order)).alias("_r"))
    return agg.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols],
                      F.col(f"_r.{order}").alias(order))


# --------------------------------------------------------------------------- epoch logs

def write_epoch(df: DataFrame, root: str, epoch: int) -> DataFrame:
    """Write one micro-batch's output to its own folder, replacing a replay, and
    return it read back, so that further steps do not work the batch out again."""
    path = os.path.join(root, f"epoch={epoch}")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_epochs(spark: SparkSession, root: str, start: int = 0, stop: int | None = None) -> DataFrame | None:
    """The epoch folders under ``root`` from ``start`` up to but not including ``stop``
    (default: all), with an ``epoch`` column; None when nothing was written yet.
    Any other trouble with the log is an error, never an empty history."""
    if not path_exists(spark, root):
        return None
    log = spark.read.parquet(root).filter(F.col("epoch") >= start)
    return log if stop is None else log.filter(F.col("epoch") < stop)


def _newest(log: DataFrame, key: str) -> DataFrame:
    """Per key, the row of the latest epoch, with that epoch."""
    record = F.struct(*[F.col(c) for c in log.columns if c != key])
    return log.groupBy(key).agg(F.max_by(record, "epoch").alias("_r")).select(key, "_r.*")


def _folded(spark: SparkSession, log: str, folded: str, stop: int, key: str) -> DataFrame | None:
    """One record per key from all epochs before ``stop``, a multiple of
    ``COMPACT_EVERY``: stored once, from the fold before it and the epochs since."""
    if stop == 0:
        return None
    path = os.path.join(folded, f"before={stop}")
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        start = stop - COMPACT_EVERY
        rows, older = read_epochs(spark, log, start, stop), _folded(spark, log, folded, start, key)
        rows = rows if older is None else rows.unionByName(older)
        _newest(rows, key).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def replaced_records(batch: DataFrame, log: str, folded: str, epoch: int,
                     key: str = "case_id") -> DataFrame | None:
    """The records that the keys of ``batch`` had before ``epoch``; None without history."""
    spark, start = batch.sparkSession, epoch - epoch % COMPACT_EVERY
    parts = [_folded(spark, log, folded, start, key)]
    if epoch > start:
        parts.append(read_epochs(spark, log, start, epoch))
    parts = [p.join(batch.select(key), key, "left_semi") for p in parts if p is not None]
    if not parts:
        return None
    return _newest(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]), key).drop("epoch")


def latest_by_epoch(log: DataFrame, key: str = "case_id") -> DataFrame:
    """Per key, the row written by the latest epoch (the upserted table)."""
    cols = [c for c in log.columns if c not in (key, "epoch")]
    picked = log.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("epoch")).alias("_r"))
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def fold_deltas(deltas: DataFrame, groups: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Current group totals: the sum of all per-batch deltas (groups with no
    remaining case are dropped)."""
    out = deltas.groupBy(*groups).agg(*[F.sum(m).alias(m) for m in measures])
    return out.filter(F.col(measures[0]) > 0).select(
        *groups, *[F.col(m).cast("long").alias(m) for m in measures])


def membership_deltas(updates: DataFrame, previous: DataFrame | None,
                      groups: Sequence[str], measures: Sequence[str],
                      key: str = "case_id") -> DataFrame:
    """Group deltas caused by the changed current records of one batch.

    A record's ``member`` holds its groups and the counts it adds to them; it is
    null for records that belong to no group."""
    def member(records: DataFrame) -> DataFrame:
        return records.filter("member IS NOT NULL").select("member.*")

    plus = member(updates).select(*groups, *measures)
    if previous is None:
        return plus.groupBy(*groups).agg(*[F.sum(m).alias(m) for m in measures])
    old = previous.join(updates.select(key), key, "left_semi")
    minus = member(old).select(*groups, *[(-F.col(m)).alias(m) for m in measures])
    both = plus.unionByName(minus)
    return both.groupBy(*groups).agg(*[F.sum(m).alias(m) for m in measures])


def run_available(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "update") -> None:
    """Process everything available now, batch by batch, then stop.  A resumed
    query keeps the kind of state store that its checkpoint names."""
    with settings(df.sparkSession, STATE_SETTINGS):
        query = (df.writeStream.outputMode(output_mode).foreachBatch(handler)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def group_key_join(a: DataFrame, b: DataFrame, keys: Sequence[str], how: str = "full") -> DataFrame:
    """Join on group keys where a null key matches a null key."""
    cond: Column = F.lit(True)
    for k in keys:
        cond = cond & a[k].eqNullSafe(b[k])
    joined = a.join(b, cond, how)
    return joined.select(*[F.coalesce(a[k], b[k]).alias(k) for k in keys],
                         *[a[c] for c in a.columns if c not in keys],
                         *[b[c] for c in b.columns if c not in keys])
