"""Query entry points that build each model from a data directory, publish it and read it back."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.models import staging
from tillstar.models.star import Star
from tillstar.sandbox import Sandbox
from tillstar.scratch import Workspace
from tillstar.sinks import warehouse as tables
from tillstar.sinks.table import TableSpec
from tillstar.sources.raw import RawTables


def stage_item_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog snapshots with typed columns and surrogate keys."""
    return staging.STAGE_SNAPSHOTS.publish(RawTables(spark, data_dir))


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order headers with typed and renamed columns."""
    return staging.STAGE_ORDERS.publish(RawTables(spark, data_dir))


def stage_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines with typed and renamed columns."""
    return staging.STAGE_LINES.publish(RawTables(spark, data_dir))


def staging_conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that failed conversion for each converted staging column."""
    return staging.count_all_conversion_losses(RawTables(spark, data_dir))


def dim_item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item version with its effective date range."""
    return _read_mart(tables.DIM_ITEM_HISTORY, Sandbox(spark, data_dir))


def dim_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each item."""
    return _read_mart(tables.DIM_ITEM, Sandbox(spark, data_dir))


def dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every supplier that has appeared in the catalog."""
    return _read_mart(tables.DIM_VENDOR, Sandbox(spark, data_dir))


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every group and category pair that has appeared in the catalog."""
    return _read_mart(tables.DIM_CATEGORY, Sandbox(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with its cost, vendor and category as of the sale date."""
    sandbox = Sandbox(spark, data_dir)
    star = Star(sandbox.raw)
    with Workspace(spark) as work:
        sandbox.warehouse.publish(
            tables.FACT_SALES, star.sales_of(star.pos_order_lines, work)
        )
    return sandbox.warehouse.read(tables.FACT_SALES)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its store, opening time, guest count, revenue and margin."""
    return _read_mart(tables.FACT_ORDERS, Sandbox(spark, data_dir))


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and blended margin per day and category."""
    return _read_mart(tables.DAILY_SALES_SUMMARY, Sandbox(spark, data_dir))


def _read_mart(spec: TableSpec, sandbox: Sandbox) -> DataFrame:
    sandbox.warehouse.publish(spec, Star(sandbox.raw)[spec.name])
    return sandbox.warehouse.read(spec)
