"""Definitions of the export feeds that stores deliver."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, substring_index, when
from pyspark.sql.types import StructType

from tillstar import schemas


@dataclass(frozen=True)
class Feed:
    """An export feed: its target raw table, file name and schema."""

    table: str
    file_name: str
    export_schema: StructType

    @property
    def raw_schema(self) -> StructType:
        return schemas.columns(self.export_schema, schemas.PROVENANCE)

    @property
    def id_column(self) -> str:
        return self.export_schema.names[0]


# Raw table names and the corresponding POS export file names.
CATALOG = Feed("item_snapshots", "retail_items_export.csv", schemas.CATALOG_EXPORT)
ORDERS = Feed("pos_orders", "OrderDetails.csv", schemas.ORDER_EXPORT)
LINES = Feed("pos_order_lines", "ItemSelectionDetails.csv", schemas.LINE_EXPORT)

DAILY_FEEDS = (ORDERS, LINES)
FEEDS = (CATALOG, *DAILY_FEEDS)


def resolve_raw_table(path: Column, feeds: Sequence[Feed] = FEEDS) -> Column:
    """Map a path to its raw table by exact file name, or to null if no feed matches."""
    file_name = substring_index(path, "/", -1)
    return coalesce(*[when(file_name == feed.file_name, feed.table) for feed in feeds])
