"""A sandbox for running jobs that write tables without modifying the source data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tillstar.scratch import Workspace
from tillstar.session import concurrently
from tillstar.sinks.table import TableSpec
from tillstar.sinks.warehouse import INGESTION_LEDGER, Warehouse, raw_table
from tillstar.sources.feeds import FEEDS, Feed
from tillstar.sources.landing import LandingArchive, RestoredFolder
from tillstar.sources.raw import RawTables


class Sandbox:
    """A new, empty warehouse in the session's checkpoint directory, paired with a data directory.

    The data directory contains the raw tables, the ledger and `export_files` (an archive of the
    landing area), each stored as `<name>.parquet`. It is treated as read-only.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.raw = RawTables(spark, data_dir)
        self.archive = LandingArchive(spark, self.raw.location("export_files"))
        self.folder = Workspace(spark).folder
        self.warehouse_dir = f"{self.folder}/warehouse"
        self.warehouse = Warehouse(spark, self.warehouse_dir)

    def copy_raw(self, feeds: Sequence[Feed] = FEEDS) -> None:
        """Seed the warehouse with the source ledger and the raw tables of the given feeds."""
        tables = [(raw_table(feed), self.raw.rows(feed)) for feed in feeds]
        tables.append((INGESTION_LEDGER, self.raw.ledger()))

        def write_table(spec: TableSpec, df: DataFrame) -> None:
            self.warehouse.writable(spec).overwrite(df, settled=True)

        concurrently(self.spark, lambda table: write_table(*table), tables)

    def deliver(self, condition: Column | None = None) -> str:
        """Restore archived files, optionally filtered, to a landing directory; return its URI."""
        files = self.archive.files()
        landing = RestoredFolder(self.spark, f"{self.folder}/landing")
        landing.restore(files if condition is None else files.filter(condition))
        return landing.root.uri
