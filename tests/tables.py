"""Builders for small raw tables. Rows have valid defaults that tests can override."""

import csv
import io
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.schemas import LANDING_ARCHIVE, LEDGER
from tillstar.sources.feeds import CATALOG, LINES, ORDERS

FIRST_LOAD = datetime(2026, 3, 2, 6)


def snapshot(item_id="mug", export_date="2026-01-01 09:00:00", **values):
    return {
        "item_id": item_id,
        "export_date": export_date,
        "export_filename": "catalog.csv",
        "name": "Blue Mug",
        "category_group": "Kitchen",
        "category": "Cups",
        "supplier": "Clay Works",
        "price": 10.0,
        "cost": 4.0,
        "gross_margin": 0.6,
        "barcode": f"code-{item_id}",
        "ledger_key": "s1/2026-01-01/retail_items_export.csv",
        "loaded_at": datetime(2026, 1, 2, 6),
    } | values


def make_order(order_id="o1", export_date="2026-03-01", **values):
    return {
        "order_id": order_id,
        "export_date": export_date,
        "export_filename": "OrderDetails.csv",
        "opened": "2026-03-01 12:00:00",
        "guest_count": 1,
        "discount_amount": 0.0,
        "total": 10.0,
        "voided": 0,
        "ledger_key": "s1/20260301/OrderDetails.csv",
        "loaded_at": FIRST_LOAD,
    } | values


def make_line(line_id="l1", export_date="2026-03-01", **values):
    return {
        "item_selection_id": line_id,
        "export_date": export_date,
        "export_filename": "ItemSelectionDetails.csv",
        "order_id": "o1",
        "sent_date": "2026-03-01 12:00:00",
        "item_id": "mug",
        "menu_item": "Blue Mug",
        "sales_category": "Cups",
        "gross_price": 10.0,
        "discount": 0.0,
        "net_price": 10.0,
        "qty": 1,
        "void_flag": 0,
        "ledger_key": "s1/20260301/ItemSelectionDetails.csv",
        "loaded_at": FIRST_LOAD,
    } | values


def render_export(feed, rows, **csv_options):
    """Serialize rows as CSV text in the feed's export format."""
    buffer = io.StringIO(newline="")
    writer = csv.DictWriter(
        buffer, feed.export_schema.names, extrasaction="ignore", **csv_options
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def write_tables(
    folder, snapshots=(), orders=(), lines=(), files=(), ledger=(), base=None
):
    """Write Parquet tables to `folder`, prepending the rows in the `base` directory if given."""
    tables = {
        CATALOG.table: (CATALOG.raw_schema, snapshots),
        ORDERS.table: (ORDERS.raw_schema, orders),
        LINES.table: (LINES.raw_schema, lines),
        "export_files": (LANDING_ARCHIVE, files),
        "ingested_files": (LEDGER, ledger),
    }
    for name, (schema, rows) in tables.items():
        base_rows = pq.read_table(base / f"{name}.parquet").to_pylist() if base else []
        table = pa.Table.from_pylist([*base_rows, *rows], to_arrow_schema(schema))
        pq.write_table(table, Path(folder) / f"{name}.parquet")
    return str(folder)
