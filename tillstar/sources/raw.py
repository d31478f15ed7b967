"""Readers for the raw tables and the ingestion ledger."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillstar import schemas
from tillstar.functions.conversions import local_time_literal, to_day
from tillstar.sources.feeds import Feed


@dataclass(frozen=True)
class RawTables:
    """A directory with one `NAME.parquet` per raw table, such as a warehouse's `raw` layer.

    `loaded_from` (inclusive) and `loaded_before` (exclusive) filter rows by load time.
    """

    spark: SparkSession
    folder: str
    loaded_from: datetime | None = None
    loaded_before: datetime | None = None

    def loaded_between(self, start: datetime | None, end: datetime | None) -> RawTables:
        return replace(self, loaded_from=start, loaded_before=end)

    def rows(self, feed: Feed, dated_after: date | None = None) -> DataFrame:
        """Read a feed's rows, optionally filtered to business dates after `dated_after`."""
        df = self._scan(feed.table, feed.raw_schema)
        if self.loaded_from:
            df = df.filter(col("loaded_at") >= local_time_literal(self.loaded_from))
        if self.loaded_before:
            df = df.filter(col("loaded_at") < local_time_literal(self.loaded_before))
        if dated_after:
            # Valid dates sort lexicographically, and comparing strings allows predicate pushdown.
            df = df.filter(col("export_date") > dated_after.isoformat())
            if "export_month" in df.columns:
                df = df.filter(col("export_month") >= dated_after.isoformat()[:7])
            df = df.filter(to_day(col("export_date")) > dated_after)
        return df.select(*feed.raw_schema.names)

    def ledger(self) -> DataFrame:
        """Read the ingestion ledger, which has one row per loaded file."""
        return self._scan("ingested_files", schemas.LEDGER)

    def location(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _scan(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(table_name))
