"""The full star schema as DataFrames, derived on the fly or read from a warehouse.

Reports and checks take a `Star`, so the same code runs on both raw tables and published
marts. Tables are read and planned lazily, on first access.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstar.models import dimensions, orders, sales
from tillstar.models.dimensions import Calendar
from tillstar.models.staging import STAGE_LINES, STAGE_ORDERS, STAGE_SNAPSHOTS
from tillstar.operators.joins import prefilter_by_keys
from tillstar.operators.skew import is_small
from tillstar.scratch import Workspace, materialize
from tillstar.sinks import warehouse as tables
from tillstar.sinks.warehouse import Warehouse
from tillstar.sources.feeds import CATALOG, LINES, ORDERS
from tillstar.sources.raw import RawTables


class Star:
    """A star schema derived from raw tables. `star["dim_item"]` is the same as `star.dim_item`."""

    _has_stored_history = False

    def __init__(self, raw: RawTables, calendar: Calendar = Calendar()):
        self.spark = raw.spark
        self.raw = raw
        self.calendar = calendar

    @staticmethod
    def over(spark: SparkSession, raw_dir: str) -> Star:
        """Create a star schema from the raw tables in `raw_dir`."""
        return Star(RawTables(spark, raw_dir))

    def __getitem__(self, table_name: str) -> DataFrame:
        return getattr(self, table_name)

    def with_raw(self, raw: RawTables) -> Star:
        """Return a star schema of the same type backed by different raw tables."""
        return Star(raw, self.calendar)

    def with_saved_history(self) -> Star:
        """Materialize the item history so that several downstream tables can reuse it."""
        self.dim_item_history = materialize(self.dim_item_history)
        self.item_versions = dimensions.get_versions_from_history(self.dim_item_history)
        self._has_stored_history = True
        return self

    def sales_of(
        self,
        raw_lines: DataFrame,
        work: Workspace | None = None,
        by_month: bool = False,
    ) -> DataFrame:
        """Derive labelled sales from raw lines using this schema's order headers and item versions.

        Jobs that write the result should pass a workspace, which avoids one shuffle for most lines.
        Setting `by_month` avoids another; see `derive_sales`.
        """
        lines = STAGE_LINES.apply(raw_lines)
        return sales.derive_sales(
            lines, self.stage_orders, self.item_versions, work, by_month
        )

    def sales_of_batch(
        self,
        raw_lines: DataFrame,
        work: Workspace | None = None,
        by_month: bool = False,
    ) -> DataFrame:
        """Like `sales_of` for a materialized batch, shuffling only its own headers and versions."""
        headers = self.stage_orders
        item_ids = raw_lines.select("item_id")
        if is_large := not is_small(raw_lines):
            headers = prefilter_by_keys(headers, raw_lines.select("order_id"))
        if self._has_stored_history or is_small(self.item_snapshots):
            versions = (
                prefilter_by_keys(self.item_versions, item_ids)
                if is_large
                else self.item_versions
            )
        else:
            versions = dimensions.get_versions_from_snapshots(
                self.stage_item_snapshots, item_ids
            )
        return sales.derive_sales(
            STAGE_LINES.apply(raw_lines), headers, versions, work, by_month
        )

    def summed_sales(self, predicate: Column | None = None) -> DataFrame:
        """Return pre-aggregated non-voided sales, optionally filtering the lines by `predicate`."""
        lines = (
            self.counted_lines
            if predicate is None
            else self.counted_lines.filter(predicate)
        )
        return sales.summed_sales(lines, self.item_versions)

    @cached_property
    def item_snapshots(self) -> DataFrame:
        return self.raw.rows(CATALOG)

    @cached_property
    def pos_orders(self) -> DataFrame:
        return self.raw.rows(ORDERS)

    @cached_property
    def pos_order_lines(self) -> DataFrame:
        return self.raw.rows(LINES)

    @cached_property
    def stage_item_snapshots(self) -> DataFrame:
        return STAGE_SNAPSHOTS.apply(self.item_snapshots)

    @cached_property
    def stage_orders(self) -> DataFrame:
        return STAGE_ORDERS.apply(self.pos_orders)

    @cached_property
    def stage_order_lines(self) -> DataFrame:
        return STAGE_LINES.apply(self.pos_order_lines)

    @cached_property
    def dim_item_history(self) -> DataFrame:
        return dimensions.build_item_history(self.stage_item_snapshots)

    @cached_property
    def dim_item(self) -> DataFrame:
        return dimensions.get_current_items(self.dim_item_history)

    @cached_property
    def dim_vendor(self) -> DataFrame:
        return dimensions.build_dim_vendor(self.stage_item_snapshots)

    @cached_property
    def dim_category(self) -> DataFrame:
        return dimensions.build_dim_category(self.stage_item_snapshots)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.calendar_days(self.spark, self.calendar)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return sales.select_fact_columns(self.labelled_sales)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return orders.build_fact_orders(
            self.pos_orders, self.stage_order_lines, self.item_versions
        )

    @cached_property
    def daily_sales_summary(self) -> DataFrame:
        return sales.build_summary_from_sums(self.summed_sales())

    @cached_property
    def item_versions(self) -> DataFrame:
        """Key, tracked attributes and validity range of versions effective for at least a day."""
        return dimensions.get_versions_from_snapshots(self.stage_item_snapshots)

    @cached_property
    def current_versions(self) -> DataFrame:
        """The current tracked attributes of each item."""
        return self.item_versions.filter(col("valid_to").isNull())

    @cached_property
    def labelled_sales(self) -> DataFrame:
        """Sales fact rows with their `category_group` and `category`."""
        return self.sales_of(self.pos_order_lines)

    @cached_property
    def counted_sales(self) -> DataFrame:
        """Labelled sales, excluding rows where `is_voided` is true or null."""
        return sales.filter_non_voided(self.labelled_sales)

    @cached_property
    def counted_lines(self) -> DataFrame:
        """The same rows as `counted_sales`, for queries that need no catalog columns."""
        flagged = sales.with_order_voids(self.stage_order_lines, self.stage_orders)
        return sales.filter_non_voided(flagged).withColumnRenamed(
            "export_date", "date_key"
        )


class PublishedStar(Star):
    """A star schema backed by warehouse marts. Create a new instance after a mart is rewritten."""

    _has_stored_history = True

    def __init__(
        self,
        warehouse: Warehouse,
        raw: RawTables | None = None,
        calendar: Calendar = Calendar(),
    ):
        super().__init__(raw or warehouse.raw, calendar)
        self.warehouse = warehouse

    def with_raw(self, raw: RawTables) -> PublishedStar:
        return PublishedStar(self.warehouse, raw, self.calendar)

    def summed_sales(self, predicate: Column | None = None) -> DataFrame:
        lines = (
            self.counted_sales
            if predicate is None
            else self.counted_sales.filter(predicate)
        )
        return lines.withColumn("lines", lit(1))

    @cached_property
    def dim_item_history(self) -> DataFrame:
        return self.warehouse.read(tables.DIM_ITEM_HISTORY)

    @cached_property
    def dim_item(self) -> DataFrame:
        return self.warehouse.read(tables.DIM_ITEM)

    @cached_property
    def dim_vendor(self) -> DataFrame:
        return self.warehouse.read(tables.DIM_VENDOR)

    @cached_property
    def dim_category(self) -> DataFrame:
        return self.warehouse.read(tables.DIM_CATEGORY)

    @cached_property
    def dim_date(self) -> DataFrame:
        return self.warehouse.read(tables.DIM_DATE)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self.warehouse.read(tables.FACT_SALES)

    @cached_property
    def daily_sales_summary(self) -> DataFrame:
        return self.warehouse.read(tables.DAILY_SALES_SUMMARY)

    @cached_property
    def item_versions(self) -> DataFrame:
        return dimensions.get_versions_from_history(self.dim_item_history)

    @cached_property
    def labelled_sales(self) -> DataFrame:
        return sales.with_category_labels(
            self.fact_sales, self.dim_category, self.item_versions
        )

    @cached_property
    def counted_lines(self) -> DataFrame:
        return sales.filter_non_voided(self.fact_sales)
