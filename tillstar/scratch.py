"""Scratch storage for intermediate results, shared by all executors.

Results that are reused or that end an iteration step are written to Parquet and read back.
Unlike cached blocks, they survive executor loss, and Spark can plan subsequent queries using
their actual size.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstar.paths import SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_JOB_SCRATCH_KEY = "spark.tillstar.jobScratch"

# Much of the data is hex keys. zstd is as fast as Snappy and makes the fact table a third smaller.
CODEC = "zstd"


def get_scratch_root(spark: SparkSession) -> SharedPath:
    """Return the job scratch or checkpoint directory. Only local mode falls back to a temp dir."""
    sc = spark.sparkContext
    location = spark.conf.get(_JOB_SCRATCH_KEY, None) or spark.conf.get(
        CHECKPOINT_DIR_KEY, None
    )
    location = location or sc.getCheckpointDir()
    if not location and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return SharedPath(spark, location or _create_local_scratch_dir())


@cache
def _create_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="tillstar-")


class Workspace:
    """A uniquely named scratch directory, under the session's checkpoint directory by default.

    When used as a context manager, it deletes the directory on success. On failure the directory
    is kept, because a restarted job may need its contents for recovery.
    """

    def __init__(self, spark: SparkSession, parent: SharedPath | None = None):
        self.spark = spark
        self.folder = (parent or get_scratch_root(spark)) / f"work-{uuid4().hex}"

    def save(
        self, rows: DataFrame, name: str | None = None, **options: int
    ) -> DataFrame:
        """Write `rows` to Parquet with `options` and read them back to truncate lineage."""
        location = f"{self.folder}/{name or uuid4().hex}"
        rows.write.options(**options).parquet(location, compression=CODEC)
        return self.spark.read.schema(rows.schema).parquet(location)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.folder.file_system.delete(self.folder.hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and persist them in the checkpoint directory beyond this call."""
    return Workspace(rows.sparkSession).save(rows)


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect the session's scratch writes to one workspace, deleted when the block succeeds."""
    with Workspace(spark) as workspace:
        spark.conf.set(_JOB_SCRATCH_KEY, workspace.folder.uri)
        try:
            yield
        finally:
            spark.conf.unset(_JOB_SCRATCH_KEY)
