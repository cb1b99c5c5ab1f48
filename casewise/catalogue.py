"""Stored tables that a rerun replaces and a stopped run resumes.

Every version of a table has a folder of its own.  A version counts once a small
marker file names it: the newest marker is the table.  So readers see the whole old
table or the whole new one, nothing is ever overwritten or removed, and a run that
stops half-way leaves what was published before as it is.

The marker also names the state of the sources the version was built from.  While
that state is the same, the stored table is used as it is.

Tables lie under ``spark.casewise.tables``, or without it under the cluster's shared
``spark.checkpoint.dir``.  After a change of the rules that build them, set another folder.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from casewise.session import storage_root
from casewise.sources.tables import table_path


def _opened(spark: SparkSession, path: str):
    """A path and its file system, whichever storage it is on."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:32]


@dataclass(frozen=True)
class Catalogue:
    """The stored tables built from the input tables in ``folder``."""

    spark: SparkSession
    folder: str

    def _place(self, name: str) -> str:
        root = (self.spark.conf.get("spark.casewise.tables", None) or self.spark.conf.get("spark.checkpoint.dir", None)
                or storage_root(self.spark))
        return os.path.join(root, "casewise", "tables", _digest(self.folder.rstrip("/")), name)

    def state(self, sources: Sequence[str]) -> str:
        """A digest of the sources' sizes, numbers of files and times of change."""
        parts = []
        for source in sorted(sources):
            path, files = _opened(self.spark, table_path(self.folder, source))
            held = files.getContentSummary(path)
            parts.append((source, held.getLength(), held.getFileCount(), files.getFileStatus(path).getModificationTime()))
        return _digest(repr(parts))

    def versions(self, name: str) -> list[tuple[str, str]]:
        """(version, state of its sources) of a table, oldest first."""
        path, files = _opened(self.spark, f"{self._place(name)}/published")
        if not files.exists(path):
            return []
        return [tuple(marker.split("-")[1:]) for marker in sorted(f.getPath().getName() for f in files.listStatus(path))]

    def read(self, name: str) -> DataFrame:
        """The newest published version of a table."""
        found = self.versions(name)
        if not found:
            raise LookupError(f"no version of {name} has been published")
        return self.spark.read.parquet(f"{self._place(name)}/{found[-1][0]}")

    def build(self, name: str, sources: Sequence[str], make: Callable[[], DataFrame]) -> DataFrame:
        """The stored table, made anew and published if its sources have changed."""
        found, state = self.versions(name), self.state(sources)
        if not found or found[-1][1] != state:
            version = uuid.uuid4().hex
            make().write.parquet(f"{self._place(name)}/{version}")
            marker, files = _opened(self.spark, f"{self._place(name)}/published/{len(found):012d}-{version}-{state}")
            files.createNewFile(marker)
        return self.read(name)
