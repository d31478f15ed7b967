"""Parquet table writes: full overwrite, batch append, partition overwrite and upsert by key.

Tables are plain Hive-style directories that any Parquet reader can open. Every write either uses
one of Spark's overwrite modes or moves finalized files into a new partition. A write that depends
on the table's own rows is staged and journaled first, so an interruption loses no data.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, broadcast, col, concat_ws, lit, xxhash64
from pyspark.sql.types import StructType

from tillstar.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    split_by_candidate_keys,
)
from tillstar.operators.rows import union_all
from tillstar.operators.skew import is_small
from tillstar.paths import SharedPath
from tillstar.schemas import BINARY_FILE, TEXT, columns
from tillstar.scratch import CODEC, Workspace
from tillstar.session import concurrently, create_local_dataframe, get_task_count, tuned
from tillstar.sinks.journal import Journal
from tillstar.sinks.transit import ShuffleCodec

Partition = tuple[str, ...]
"""Partition column values. A prefix denotes a parent directory, an empty tuple the whole table."""

WHOLE_TABLE: Partition = ()

_REBUILDING_STATE = {"rebuilding": True}

# Staging directory for pre-partitioned rows. Spark skips `_`-prefixed paths unless read explicitly.
_SETTLED_MARKER = "_settled"

# Staging directory for files that are already in the table's final format.
_FINISHED_MARKER = "_finished"

# Staged rows expand tenfold when sorted. Cap each task's input to avoid spilling.
SORTED_BYTES_PER_TASK = 16 * 2**20
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# Building a Bloom filter also shuffles, so it only pays off above this ratio of rows to keys.
_PREFILTER_RATIO = 2

# Concurrent writers let a task keep one file open per partition, which avoids a sort.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

# Parquet pages already have checksums, so skip Hadoop's `.crc` sidecar files on mounted paths.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class IncompleteWriteError(RuntimeError):
    """Raised when a table is read during a write or after an interrupted one."""


@dataclass(frozen=True)
class TableSpec:
    """Name, schema and physical layout of a table.

    `partition_by` maps each partition column to the SQL expression that computes it, as a string
    that needs no escaping. `cluster_by` is the sort order within files. `derived` and `hex_keys`
    name other columns, which `ShuffleCodec` encodes compactly for shuffling and staging.
    """

    layer: str
    name: str
    schema: StructType
    partition_by: Mapping[str, str] = field(default_factory=dict)
    cluster_by: tuple[str, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    hex_keys: tuple[str, ...] = ()

    def to_json(self) -> str:
        return json.dumps(vars(self) | {"schema": self.schema.jsonValue()})

    @staticmethod
    def from_json(text: str) -> TableSpec:
        fields = json.loads(text)
        tuple_fields = {
            name: tuple(value)
            for name, value in fields.items()
            if isinstance(value, list)
        }
        return TableSpec(
            **fields | tuple_fields | {"schema": StructType.fromJson(fields["schema"])}
        )


class StoredTable:
    """A table under the warehouse root, with data in `NAME.parquet` and its spec in `NAME.json`."""

    def __init__(self, root: SharedPath, spec: TableSpec):
        self.spark = root.spark
        self.spec = spec
        self.path = root / f"{spec.layer}/{spec.name}.parquet"
        self._spec_file = root / f"{spec.layer}/{spec.name}.json"
        self._journal = Journal(root / f"journal/{spec.layer}/{spec.name}")
        self._levels = list(spec.partition_by)
        self._layout = columns(spec.schema, **dict.fromkeys(self._levels, TEXT))
        self._transit = ShuffleCodec(spec.derived, spec.hex_keys)

    def exists(self) -> bool:
        """Return whether the table has been built. An interrupted rebuild counts as missing."""
        return self.path.exists() and self._journal.unfinished() != _REBUILDING_STATE

    def scan(self, partition: Partition = WHOLE_TABLE) -> DataFrame:
        """Read the table with its partition columns, so filters on them can prune partitions.

        Passing a `partition` also avoids listing the other partitions.
        """
        if self._journal.unfinished():
            raise IncompleteWriteError(
                f"{self.spec.name} is half written; rerun the job that writes it"
            )
        partition_dir = self._folder(partition)
        if partition and not partition_dir.exists():
            return create_local_dataframe(self.spark, [], self._layout)
        reader = self.spark.read.schema(self._layout).option("basePath", self.path.uri)
        return reader.parquet(partition_dir.uri)

    def top_partitions(self) -> list[str]:
        """Return the existing values of the first partition column, sorted."""
        prefix = f"{self._levels[0]}="
        names = self.path.child_names()
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def read(self) -> DataFrame:
        """Read the table, selecting only the columns in its schema."""
        return self.scan().select(*self.spec.schema.names)

    def placed(self, df: DataFrame) -> DataFrame:
        """Project `df` to the schema of `scan`: the table's columns plus the partition columns."""
        return df.selectExpr(*self.spec.schema.names, *self._folders_of(df))

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partitions (days, loads or buckets) that the rows of `df` map to."""
        return set(
            map(tuple, df.selectExpr(*self._folders_of(df)).distinct().collect())
        )

    def rows_per_partition(self, keys_df: DataFrame, *group_cols: str) -> DataFrame:
        """Return the `count` of table rows matching `keys_df`, by partition and `group_cols`.

        This scans the key columns of the whole table, but a Bloom filter drops nearly all
        non-matching rows before the shuffle.
        """
        table_df = self.scan()
        if is_small(keys_df):
            matched_df = table_df.join(broadcast(keys_df), keys_df.columns, "left_semi")
            return matched_df.groupBy(*self._levels, *group_cols).count()
        candidates_df = (
            prefilter_by_keys(table_df, keys_df)
            .groupBy(*keys_df.columns, *self._levels, *group_cols)
            .count()
        )
        matched_df = candidates_df.join(
            keys_df.distinct(), keys_df.columns, "left_semi"
        )
        return matched_df.groupBy(*self._levels, *group_cols).agg(
            F.sum("count").alias("count")
        )

    def partition_stamps(self) -> dict[Partition, int]:
        """Return a fingerprint per partition that changes on rewrite, without opening any files."""
        if not self.top_partitions():
            return {}
        listing_schema = columns(BINARY_FILE, **dict.fromkeys(self._levels, TEXT))
        files_df = self.spark.read.load(self.path.uri, "binaryFile", listing_schema)
        fingerprints_df = files_df.groupBy(*self._levels).agg(bit_xor(xxhash64("path")))
        return {
            tuple(partition): fingerprint
            for *partition, fingerprint in fingerprints_df.collect()
        }

    def within(self, partitions: set[Partition]) -> Column:
        """Build a predicate that filters `scan` to the given partitions."""
        predicate = lit(False)
        for depth in {len(partition) for partition in partitions}:
            values = [
                "/".join(partition)
                for partition in partitions
                if len(partition) == depth
            ]
            # Filtering on the bare column also enables file skipping on staged data.
            partition_path = concat_ws("/", *self._levels[:depth])
            predicate |= (col(self._levels[0]) if depth == 1 else partition_path).isin(
                values
            )
        return predicate

    def create_if_absent(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.overwrite(create_local_dataframe(self.spark, [], self._layout))

    def overwrite(self, df: DataFrame, *, settled: bool = False) -> None:
        """Overwrite the table with `df`, which must not be derived from it.

        Set `settled` to skip the shuffle if each task already holds only a few table partitions.
        """
        if self._journal.unfinished() != _REBUILDING_STATE:
            self._journal.begin(_REBUILDING_STATE)
        df = self._shortened(df)
        if settled:
            self._write(
                create_local_dataframe(self.spark, [], df.schema),
                WHOLE_TABLE,
                settled=[df],
            )
        else:
            self._write(df, WHOLE_TABLE)
        self._journal.finish()

    def append_once(self, df: DataFrame, batch_id: str) -> None:
        """Idempotently append `df` as the top-level partition `batch_id`."""
        self.create_if_absent()
        if not (self._folder((batch_id,)) / "_SUCCESS").exists():
            self._write(
                self._shortened(df.withColumn(self._levels[0], lit(batch_id))),
                (batch_id,),
            )

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from it."""
        self.replace_partitions(df, {WHOLE_TABLE})

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: set[Partition],
        settled: DataFrame | None = None,
    ) -> None:
        """Overwrite the given partitions with `df`, which may be derived from the table.

        Rows in `settled` are written too. They come straight from a `scan`, so they are
        pre-partitioned and need no shuffle.
        """
        if partitions:
            with self._journal.workspace() as work:
                self._save(work, df, settled)
                self._commit(work, partitions)

    def delete_insert(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        *,
        delete: DataFrame | None = None,
        search: set[Partition] | None = None,
        settled: bool = False,
    ) -> None:
        """Upsert by deleting rows whose keys are in `delete` (default: `df`), then inserting `df`.

        Null keys delete nothing, and `df` is not deduplicated. Only partitions with inserts or
        deletes are rewritten. Keys are looked up in the whole table, or only in `search` if the
        caller knows they cannot be anywhere else. For `settled`, see `overwrite`.
        """
        if not self.exists():
            self.overwrite(df, settled=settled)
            return
        with self._journal.workspace() as work, self._journal.workspace() as scratch:
            if settled and self._levels:
                incoming_df, insert_partitions, new_partitions = self._save_finished(
                    work, df
                )
            else:
                incoming_df = self._transit.restored(work.save(self._shortened(df)))
                insert_partitions, new_partitions = (
                    self.partitions_of(incoming_df),
                    set(),
                )
            keys_df = (incoming_df if delete is None else delete).select(*key_cols)
            delete_keys_df, delete_partitions = self.locate(keys_df, scratch, search)
            if affected_partitions := insert_partitions | delete_partitions:
                self._save(work, *self.without(delete_keys_df, affected_partitions))
            if affected_partitions or new_partitions:
                self._commit(work, affected_partitions, new_partitions)

    def locate(
        self, keys_df: DataFrame, work: Workspace, search: set[Partition] | None = None
    ) -> tuple[DataFrame, set[Partition]]:
        """Return the distinct keys that may be in the table and the partitions containing them.

        Most keys in a large batch are new. They are ruled out by hash, which is much cheaper to
        shuffle, and only the remaining candidates are staged in `work` and compared exactly.
        """
        table_df = (
            self.scan() if search is None else self.scan().filter(self.within(search))
        )
        if is_small(keys_df):
            keys_df = keys_df.distinct()
        else:
            key_hash = xxhash64(*keys_df.columns).alias("_digest")
            lookup_hashes = keys_df.select(key_hash)
            table_hashes = table_df.select(key_hash)
            if _PREFILTER_RATIO * keys_df.count() < table_df.count():
                table_hashes = prefilter_by_keys(table_hashes, lookup_hashes)
            matched_hashes = table_hashes.distinct().join(
                lookup_hashes.distinct(), "_digest", "left_semi"
            )
            candidates_df = prefilter_by_keys(
                keys_df.select("*", key_hash), work.save(matched_hashes)
            )
            keys_df = work.save(candidates_df.drop("_digest").distinct())
            table_df = prefilter_by_keys(table_df, keys_df)
        return keys_df, self.partitions_of(
            lookup_join(table_df, keys_df, keys_df.columns, "left_semi")
        )

    def without(
        self, keys_df: DataFrame, partitions: set[Partition]
    ) -> tuple[DataFrame, DataFrame]:
        """Anti-join `partitions` with `keys_df`, returning (shuffled, pre-partitioned) rows."""
        df = self.scan().filter(self.within(partitions))
        if is_small(keys_df):
            return df.limit(0), lookup_join(df, keys_df, keys_df.columns, "left_anti")
        candidates_df, unmatched_df = split_by_candidate_keys(df, keys_df)
        return (
            lookup_join(candidates_df, keys_df, keys_df.columns, "left_anti"),
            unmatched_df,
        )

    def recover(self) -> None:
        """Complete a change that an earlier run staged but did not fully publish."""
        change = self._journal.unfinished()
        if change and change != _REBUILDING_STATE:
            # Use copy: an interrupted object store move can leave a file at both source and target.
            self._publish(change, SharedPath.copy_to)

    def _shortened(self, df: DataFrame) -> DataFrame:
        return self._transit.shortened(self.placed(df))

    def _save(self, work: Workspace, df: DataFrame, settled: DataFrame | None) -> None:
        work.save(self._shortened(df))
        if settled is not None:
            self._save_settled(work, self._shortened(settled), "kept")

    def _save_settled(self, work: Workspace, df: DataFrame, name: str) -> DataFrame:
        row_group_options = {"parquet.block.size": SORTED_BYTES_PER_TASK // 2}
        return work.save(df, f"{_SETTLED_MARKER}/rows/{name}", **row_group_options)

    def _save_finished(
        self, work: Workspace, df: DataFrame
    ) -> tuple[DataFrame, set[Partition], set[Partition]]:
        """Stage pre-partitioned rows and return them with their existing and new target partitions.

        Files for a new partition only need to be moved into place, so its rows are written once.
        """
        staging_table = StoredTable(work.folder / _FINISHED_MARKER, self.spec)
        staging_table.overwrite(df, settled=True)
        df = staging_table.scan()
        partitions = self.partitions_of(df)
        if existing := {
            partition for partition in partitions if self._folder(partition).exists()
        }:
            self._save_settled(
                work, self._shortened(df.filter(self.within(existing))), "new"
            )
        return df, existing, partitions - existing

    def _commit(
        self,
        work: Workspace,
        partitions: set[Partition],
        new_partitions: Iterable[Partition] = (),
    ) -> None:
        # Dynamic partition overwrite only replaces leaf partitions that receive rows. Parent
        # directories and partitions that end up empty each need a separate static overwrite.
        dynamic_partitions = set()
        if self._levels:
            dynamic_partitions = partitions & self.partitions_of(
                union_all(self._saved(work.folder.uri))
            )
        change = {
            "saved": work.folder.uri,
            "together": sorted(dynamic_partitions),
            "singly": sorted(partitions - dynamic_partitions),
            "new": sorted(new_partitions),
        }
        self._journal.begin(change)
        self._publish(change, SharedPath.move_to)

    def _publish(
        self, change: dict, transfer: Callable[[SharedPath, SharedPath], None]
    ) -> None:
        staging_table = StoredTable(
            SharedPath(self.spark, change["saved"]) / _FINISHED_MARKER, self.spec
        )
        for partition in change.get("new", ()):
            source = staging_table._folder(partition)
            target = self._folder(partition)
            target.make_folder()
            for name in source.child_names() if source.exists() else ():
                transfer(source / name, target / name)
        staged_dfs = self._saved(change["saved"])

        def write_partitions(
            partitions: set[Partition], base_partition: Partition, mode: str = "static"
        ) -> None:
            df, *settled = (
                staged_df.filter(self.within(partitions)) for staged_df in staged_dfs
            )
            self._write(df, base_partition, mode, settled)

        needs_large_sort = self.spec.cluster_by and not all(
            map(is_small, staged_dfs[1:])
        )
        settings = (
            {_MAX_PARTITION_BYTES_KEY: str(SORTED_BYTES_PER_TASK)}
            if needs_large_sort
            else {}
        )
        if dynamic_partitions := set(map(tuple, change["together"])):
            with tuned(self.spark, settings):
                write_partitions(dynamic_partitions, WHOLE_TABLE, "dynamic")
        static_partitions = map(tuple, change["singly"])
        concurrently(
            self.spark,
            lambda partition: write_partitions({partition}, partition),
            static_partitions,
        )
        self._journal.finish()

    def _write(
        self,
        df: DataFrame,
        partition: Partition,
        mode: str = "static",
        settled: Sequence[DataFrame] = (),
    ) -> None:
        """Overwrite one directory of the table with rows encoded by `_shortened`.

        Rebalancing writes one file per small partition and splits large ones across tasks. Small
        inputs are repartitioned instead, as rebalancing would leave one task to write every file.
        """
        static_cols = self._levels[: len(partition)]
        dynamic_cols = self._levels[len(partition) :]
        if all(map(is_small, settled)):
            df, settled = union_all([df, *settled]), ()
        if dynamic_cols and is_small(df):
            df = df.repartition(get_task_count(self.spark), *dynamic_cols)
        elif dynamic_cols:
            df = df.hint("rebalance", *dynamic_cols)
        df = union_all([df, *settled]).drop(*static_cols)
        settings = {}
        if settled and not self.spec.cluster_by:
            settings = _CONCURRENT_WRITER_SETTINGS
        elif sort_cols := [*dynamic_cols, *self.spec.cluster_by]:
            df = df.sortWithinPartitions(*sort_cols)
        df = self._transit.restored(df)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
        if self.path.mounted_path:
            writer = writer.options(**_NO_CHECKSUM_OPTIONS)
        location = self._folder(partition).uri
        with tuned(df.sparkSession, settings):
            writer.parquet(
                location, partitionBy=dynamic_cols or None, compression=CODEC
            )
        if partition == WHOLE_TABLE and mode == "static":
            self._spec_file.write_text(self.spec.to_json())

    def _folders_of(self, df: DataFrame) -> list[str]:
        """Return SQL expressions for the partition columns, deriving any that `df` lacks."""
        return [
            col_name if col_name in df.columns else f"{expression} AS {col_name}"
            for col_name, expression in self.spec.partition_by.items()
        ]

    def _saved(self, location: str) -> list[DataFrame]:
        """Read a change's staged rows, followed by its pre-partitioned rows if there are any."""
        prepartitioned_dir = (
            SharedPath(self.spark, location) / f"{_SETTLED_MARKER}/rows"
        )
        paths = (
            [location, prepartitioned_dir.uri]
            if prepartitioned_dir.exists()
            else [location]
        )
        reader = self.spark.read.schema(self._transit.schema(self._layout))
        return [reader.parquet(path, recursiveFileLookup=True) for path in paths]

    def _folder(self, partition: Partition) -> SharedPath:
        return self.path / "/".join(map("=".join, zip(self._levels, partition)))
