"""SparkSession creation and related utilities."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 4
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when lookup partitions are small, to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording a Python call site for every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for warehouse jobs. These settings do not affect results."""
    builder = SparkSession.builder.appName("tillstar")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override settings. Other threads see them, so they must not affect results."""
    original = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key, value in settings.items() if original[key] != value]
    try:
        for key in changed_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in changed_keys:
            if original[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original[key])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for stages that adaptive query execution will not coalesce.

    Uses the session's shuffle partition count. If that is unset in local mode, uses the default
    parallelism instead, because Spark's default partition count is sized for a cluster.
    """
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        return sc.defaultParallelism
    return get_shuffle_partitions(spark)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without launching a task."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
