"""Paths on any file system accessible to the Spark session."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        self.file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.hadoop_path = self.file_system.makeQualified(path)
        self.uri: str = self.hadoop_path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def mounted_path(self) -> str | None:
        """The local file system path, or None on HDFS and object stores."""
        return self.uri.removeprefix("file:") if self.uri.startswith("file:") else None

    def for_tasks(self) -> fs.FileSystem:
        """Return a PyArrow file system rooted here for Python tasks, resolving Hadoop mounts."""
        resolved_path = (
            self.file_system.resolvePath(self.hadoop_path)
            if self.exists()
            else self.hadoop_path
        )
        uri = resolved_path.toString()
        if uri.startswith("file:"):
            return fs.SubTreeFileSystem(uri.removeprefix("file:"), fs.LocalFileSystem())
        file_system, path = fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
        return fs.SubTreeFileSystem(path, file_system)

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def child_names(self) -> list[str]:
        entries = self.file_system.listStatus(self.hadoop_path)
        return [entry.getPath().getName() for entry in entries]

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def move_to(self, target: SharedPath) -> None:
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"Could not move {self} to {target}")

    def copy_to(self, target: SharedPath) -> None:
        copy_args = (
            self.file_system,
            self.hadoop_path,
            target.file_system,
            target.hadoop_path,
        )
        self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
            *copy_args, False, self.file_system.getConf()
        )

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self.file_system.create(self.hadoop_path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
