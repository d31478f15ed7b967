"""Ingestion jobs exposed as queries over a data directory. All writes go to a sandbox."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tillstar.ingest.manifest import build_file_manifest, pending_files, with_load_order
from tillstar.operators.rows import union_all
from tillstar.quality.loads import compute_file_control_totals
from tillstar.sandbox import Sandbox
from tillstar.scratch import materialize
from tillstar.sinks.warehouse import INGESTION_LEDGER
from tillstar.sources.feeds import CATALOG, DAILY_FEEDS, resolve_raw_table
from tillstar.sources.landing import split_into_chunks


def pending_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landing file with its ingestion status and its position in the next load."""
    sandbox = Sandbox(spark, data_dir)
    return with_load_order(
        build_file_manifest(sandbox.archive.listing(), sandbox.raw.ledger())
    )
