"""Staging layer: cast and rename raw columns, with one output row per input row.

A value that cannot be converted becomes null, so a malformed row never fails a build.
`conversion_losses` counts these failed conversions.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    map_from_arrays,
    struct,
)

from tillstar.functions.conversions import (
    to_day,
    to_flag,
    to_fraction,
    to_local_time,
    to_money,
)
from tillstar.functions.keys import surrogate_key
from tillstar.operators.rows import union_all
from tillstar.sources.feeds import CATALOG, LINES, ORDERS, Feed
from tillstar.sources.raw import RawTables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConvertedColumn:
    """A staged column produced by converting a raw column."""

    source: str
    convert: Callable[[Column], Column]

    def value(self) -> Column:
        return self.convert(col(self.source))


@dataclass(frozen=True)
class StagingSpec:
    """Staging configuration for one feed.

    `columns` maps each staged column to the raw column that it copies or converts, and `keys`
    maps each surrogate key to the raw columns that it hashes.
    """

    name: str
    feed: Feed
    columns: Mapping[str, str | ConvertedColumn]
    keys: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def apply(self, raw_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
        """Select the staged columns, then the raw columns or expressions in `extra_columns`."""
        return raw_df.select(*self._expressions, *extra_columns)

    @cached_property
    def _expressions(self) -> list[Column]:
        staged = [
            (col(spec) if isinstance(spec, str) else spec.value()).alias(name)
            for name, spec in self.columns.items()
        ]
        keys = [
            surrogate_key(*map(col, parts)).alias(name)
            for name, parts in self.keys.items()
        ]
        return staged + keys

    def conversion_losses(self, raw_df: DataFrame) -> DataFrame:
        """Count the non-null raw values and failed conversions for each converted column."""
        counts = [
            struct(
                lit(self.name).alias("table_name"),
                lit(name).alias("column_name"),
                count(spec.source).alias("raw_values"),
                (count(spec.source) - count(spec.value())).alias("lost_values"),
            )
            for name, spec in self.columns.items()
            if isinstance(spec, ConvertedColumn)
        ]
        return raw_df.agg(array(*counts).alias("counts")).select(inline("counts"))

    def intake(self, raw_df: DataFrame) -> DataFrame:
        """Return one row of load metrics: `rows`, `last_load` and `lost`.

        `lost` maps each converted raw column to its number of failed conversions.
        """
        converted = {
            c.source: c for c in self.columns.values() if isinstance(c, ConvertedColumn)
        }
        names = lit([f"{self.feed.table}.{source}" for source in converted])
        losses = array(
            *[count(source) - count(c.value()) for source, c in converted.items()]
        )
        return raw_df.agg(
            count("*").alias("rows"),
            F.max("loaded_at").alias("last_load"),
            map_from_arrays(names, losses).alias("lost"),
        )

    def publish(self, raw: RawTables) -> DataFrame:
        """Register the staged rows as a temp view named `self.name` and log failed conversions."""
        raw_df = raw.rows(self.feed)
        self.apply(raw_df).createOrReplaceTempView(self.name)
        for table, column, total, failed in self.conversion_losses(raw_df).collect():
            level = logging.WARNING if failed else logging.INFO
            log.log(
                level,
                "%s.%s: %d of %d values not converted",
                table,
                column,
                failed,
                total,
            )
        return raw.spark.table(self.name)


STAGE_SNAPSHOTS = StagingSpec(
    "stage_item_snapshots",
    CATALOG,
    columns={
        "item_id": "item_id",
        "export_ts": ConvertedColumn("export_date", to_local_time),
        "export_date": ConvertedColumn("export_date", to_day),
        "export_filename": "export_filename",
        "item_name": "name",
        "category_group": "category_group",
        "category": "category",
        "supplier": "supplier",
        "price": ConvertedColumn("price", to_money),
        "cost": ConvertedColumn("cost", to_money),
        "gross_margin": ConvertedColumn("gross_margin", to_fraction),
        "barcode": "barcode",
    },
    keys={"item_snapshot_key": ("item_id", "export_date")},
)

STAGE_ORDERS = StagingSpec(
    "stage_orders",
    ORDERS,
    columns={
        "order_id": "order_id",
        "export_date": ConvertedColumn("export_date", to_day),
        "opened_at": ConvertedColumn("opened", to_local_time),
        "guest_count": "guest_count",
        "discount_amount": ConvertedColumn("discount_amount", to_money),
        "order_total": ConvertedColumn("total", to_money),
        "is_voided": ConvertedColumn("voided", to_flag),
    },
)

STAGE_LINES = StagingSpec(
    "stage_order_lines",
    LINES,
    columns={
        "item_selection_id": "item_selection_id",
        "order_id": "order_id",
        "export_date": ConvertedColumn("export_date", to_day),
        "sent_at": ConvertedColumn("sent_date", to_local_time),
        "item_id": "item_id",
        "item_name_at_sale": "menu_item",
        "sales_category": "sales_category",
        "gross_price": ConvertedColumn("gross_price", to_money),
        "discount": ConvertedColumn("discount", to_money),
        "net_price": ConvertedColumn("net_price", to_money),
        "qty": "qty",
        "is_voided": ConvertedColumn("void_flag", to_flag),
    },
)

STAGES = (STAGE_SNAPSHOTS, STAGE_ORDERS, STAGE_LINES)


def count_all_conversion_losses(raw: RawTables) -> DataFrame:
    """Union the `conversion_losses` of all three staging tables."""
    return union_all(stage.conversion_losses(raw.rows(stage.feed)) for stage in STAGES)
