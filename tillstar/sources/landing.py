"""The landing area, where stores deliver their exports as `STORE/DATE/NAME`.

It is either a directory tree or an archive of one: a Parquet table with one row per file. File
names repeat daily, so a file is identified by its `ledger_key`, the path relative to the root.

Content is returned in chunks split at record boundaries. Parsing is far more expensive than
reading, and chunking lets many tasks parse a single large export in parallel.
"""

from functools import partial
from typing import Protocol
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substr, unix_millis, when

from tillstar.paths import SharedPath
from tillstar.schemas import (
    BINARY_FILE,
    BYTES,
    DOUBLE,
    LANDING_ARCHIVE,
    LONG,
    TEXT,
    columns,
)
from tillstar.session import create_local_dataframe, get_task_count
from tillstar.sources import tasks

CHUNK_BYTES = 2**20

# By default, file streams ignore files a week older than the newest, which would drop late exports.
UNLIMITED_FILE_AGE = "36500d"

# Each file stream micro-batch lists its files, by default with one task per file, up to 10,000.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_FILE_METADATA_SCHEMA = columns(path=TEXT, file_mtime=DOUBLE, file_bytes=LONG)

# Matches `STORE/DATE/NAME` paths that are valid on every file system and not hidden by Spark.
_PATH_SEGMENT_PATTERN = r"[A-Za-z0-9][\w .()-]{0,200}"
_SAFE_PATH_PATTERN = (
    rf"\A{_PATH_SEGMENT_PATTERN}/{_PATH_SEGMENT_PATTERN}/{_PATH_SEGMENT_PATTERN}\z"
)


class Landing(Protocol):
    """The landing area interface used by the loaders."""

    def listing(self) -> DataFrame:
        """List each file's `ledger_key` and `file_mtime` (epoch seconds) without reading it."""

    def read(self, files_df: DataFrame) -> DataFrame:
        """Read the listed files as one row per chunk, with its `piece` index and `content`."""

    def stream(self, files_per_batch: int) -> DataFrame:
        """Stream the file listing, emitting each file once when it arrives."""


def open_landing(spark: SparkSession, location: str) -> Landing:
    """Open the landing area at `location`, treating a `.parquet` path as an archive."""
    if str(location).endswith(".parquet"):
        return LandingArchive(spark, location)
    restored = RestoredFolder(spark, location)
    return restored if restored.has_notes() else LandingFolder(spark, location)


class LandingArchive:
    """A landing area archived as a table of `file_path`, `file_mtime` and `content`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)

    def files(self) -> DataFrame:
        archive_df = self.spark.read.schema(LANDING_ARCHIVE).parquet(self.location)
        return archive_df.withColumnRenamed("file_path", "ledger_key")

    def listing(self) -> DataFrame:
        return self.files().drop("content")

    def read(self, files_df: DataFrame) -> DataFrame:
        # Text compresses so well that Spark might mistake the archive for the smaller join side.
        requested_df = files_df.hint("shuffle_hash")
        return split_into_chunks(
            self.files().drop("file_mtime").join(requested_df, "ledger_key")
        )

    def stream(self, files_per_batch: int) -> DataFrame:
        return (
            self.spark.readStream.schema(LANDING_ARCHIVE)
            .options(maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE)
            .parquet(self.location)
            .select(col("file_path").alias("ledger_key"), "file_mtime")
        )


class LandingFolder:
    """A directory tree of export files. A missing root is treated as an empty landing area.

    Executors list the store directories and open only the requested files. Spark's file sources
    would hold every path on the driver, and they skip zero-byte files, which still count as
    delivered.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = SharedPath(spark, location)

    def listing(self) -> DataFrame:
        expand = partial(tasks.expand_folders, file_system=self.root.for_tasks())
        return (
            create_local_dataframe(
                self.spark, [("", None, None)], _FILE_METADATA_SCHEMA
            )
            .mapInArrow(partial(expand, recursive=False), _FILE_METADATA_SCHEMA)
            .repartition(get_task_count(self.spark), "path")
            .mapInArrow(partial(expand, recursive=True), _FILE_METADATA_SCHEMA)
            .filter(col("file_mtime").isNotNull())
            .withColumnRenamed("path", "ledger_key")
        )

    def read(self, files_df: DataFrame) -> DataFrame:
        """Read files as chunks, skipping the content shuffle for files that fit in one chunk."""
        repartitioned_df = files_df.repartition(
            get_task_count(self.spark), "ledger_key"
        )
        is_single_chunk = coalesce(col("file_bytes") <= CHUNK_BYTES, lit(False))
        root = self.root.for_tasks()
        multi_chunk_df = _repartition_chunks(
            _read_chunks(repartitioned_df.filter(~is_single_chunk), root)
        )
        return _read_chunks(repartitioned_df.filter(is_single_chunk), root).union(
            multi_chunk_df
        )

    def stream(self, files_per_batch: int) -> DataFrame:
        files_df = (
            _create_listing_session(self.spark)
            .readStream.format("binaryFile")
            .schema(BINARY_FILE)
            .options(maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE)
            .load(self.root.uri, recursiveFileLookup=True)
        )
        # Coalesce, because Spark plans a task for every few files even though none are opened.
        files_df = _rebind_to_session(self.spark, files_df).coalesce(
            get_task_count(self.spark)
        )
        return files_df.select(
            substr("path", lit(len(self.root.uri) + 2)).alias("ledger_key"),
            (unix_millis("modificationTime") / 1000).alias("file_mtime"),
            col("length").alias("file_bytes"),
        )


class RestoredFolder(LandingFolder):
    """A directory tree restored from an archive onto any shared file system.

    Some file systems cannot set modification times, and none accepts every path. A sidecar table
    therefore stores each file's modification time, plus the content of files with unsafe paths.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._notes = LandingArchive(spark, f"{self.root}.notes.parquet")

    def has_notes(self) -> bool:
        return SharedPath(self.spark, self._notes.location).exists()

    def restore(self, files_df: DataFrame) -> None:
        """Restore the given rows of `LandingArchive.files` into the directory."""
        is_safe_path = col("ledger_key").rlike(_SAFE_PATH_PATTERN)
        extract_files(files_df.filter(is_safe_path), self.root.uri)
        sidecar_df = files_df.withColumn("content", when(~is_safe_path, col("content")))
        sidecar_df = sidecar_df.withColumnRenamed("ledger_key", "file_path")
        sidecar_df.write.parquet(self._notes.location, "append")

    def listing(self) -> DataFrame:
        files_df = super().listing().withColumnRenamed("file_mtime", "written")
        mtime = coalesce("file_mtime", "written").alias("file_mtime")
        joined_df = files_df.join(self._notes.listing(), "ledger_key", "full")
        return joined_df.select("ledger_key", mtime, "file_bytes")

    def read(self, files_df: DataFrame) -> DataFrame:
        inline_files_df = (
            self._notes.files()
            .select("ledger_key", col("content").cast(BYTES))
            .dropna()
        )
        return super().read(files_df.join(inline_files_df, "ledger_key", "left"))

    def stream(self, files_per_batch: int) -> DataFrame:
        sidecar_df = self._notes.stream(files_per_batch)
        inline_files_df = sidecar_df.filter(
            ~col("ledger_key").rlike(_SAFE_PATH_PATTERN)
        )
        return (
            super()
            .stream(files_per_batch)
            .unionByName(inline_files_df, allowMissingColumns=True)
        )


def split_into_chunks(files_df: DataFrame) -> DataFrame:
    """Split files with inline `content` into one row per chunk, indexed by `piece`."""
    files_df = files_df.select(
        *files_df.drop("content").columns, col("content").cast(BYTES)
    )
    return _repartition_chunks(_read_chunks(files_df, None))


def extract_files(files_df: DataFrame, folder: str) -> int:
    """Extract archived files into a shared directory and return the number written."""
    root = SharedPath(files_df.sparkSession, folder)
    root.make_folder()
    repartitioned_df = files_df.repartition(
        get_task_count(files_df.sparkSession), "ledger_key"
    )
    write = partial(tasks.write_files, root=root.for_tasks())
    return repartitioned_df.mapInArrow(write, columns(ledger_key=TEXT)).count()


def _create_listing_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config, defaulting listing parallelism to the task count."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in (
        {_LISTING_PARALLELISM_KEY: str(get_task_count(spark))} | spark.conf.getAll
    ).items():
        if inherited_conf.get(name) != value:
            session.conf.set(name, value)
    return session


def _rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind another session's DataFrame to `spark`. Its source keeps the original config."""
    view_name = f"landing_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _read_chunks(files_df: DataFrame, root: fs.FileSystem | None) -> DataFrame:
    read = partial(tasks.read_pieces, piece_bytes=CHUNK_BYTES, root=root)
    schema = columns(files_df.drop("content").schema, content=BYTES, piece=LONG)
    chunks_df = files_df.mapInArrow(read, schema)
    return chunks_df.withColumn("content", col("content").cast(TEXT))


def _repartition_chunks(chunks_df: DataFrame) -> DataFrame:
    return chunks_df.repartition(
        get_task_count(chunks_df.sparkSession), "ledger_key", "piece"
    )
