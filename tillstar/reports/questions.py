"""Read-only ad hoc SQL queries over warehouse tables."""

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.models.staging import STAGES
from tillstar.models.star import Star
from tillstar.sinks.table import TableSpec
from tillstar.sinks.warehouse import Warehouse
from tillstar.sources.raw import RawTables

# Tables in these layers are exposed without a prefix. All others are named `<layer>_<name>`.
_UNPREFIXED_LAYERS = ("raw", "marts")


def run_query(
    spark: SparkSession, warehouse_dir: str, query: str, raw_dir: str | None = None
) -> DataFrame:
    """Run a single Spark SQL query against the tables exposed by `get_table_readers`.

    Only tables named in the query are read. Statements other than queries fail to parse.
    """
    tokens = set(re.findall(r"\w+", query.lower()))
    readers = get_table_readers(Warehouse(spark, warehouse_dir), raw_dir)
    tables = {name: reader() for name, reader in readers.items() if name in tokens}
    wrapped_query = f"(\n{query.strip().rstrip(';')}\n)"
    if not tables:
        return spark.sql(wrapped_query)
    ctes = ", ".join(f"`{name}` AS (SELECT * FROM {{table_{name}}})" for name in tables)
    escaped_query = wrapped_query.replace("{", "{{").replace("}", "}}")
    table_bindings = {f"table_{name}": df for name, df in tables.items()}
    return spark.sql(f"WITH {ctes} {escaped_query}", **table_bindings)


def get_table_readers(
    warehouse: Warehouse, raw_dir: str | None = None
) -> dict[str, Callable[[], DataFrame]]:
    """Return a lazy reader for every warehouse table and staging view, keyed by name.

    Raw tables and marts are unprefixed. Other tables have a layer prefix: `quarantine_pos_orders`.
    """
    readers = {}
    for layer in warehouse.root.child_names():
        for entry in (warehouse.root / layer).child_names():
            if re.fullmatch(r"\w+\.parquet", entry):
                name = entry.removesuffix(".parquet")
                alias = name if layer in _UNPREFIXED_LAYERS else f"{layer}_{name}"
                readers[alias.lower()] = partial(_read_table, warehouse, layer, name)
    star = Star(RawTables(warehouse.spark, raw_dir) if raw_dir else warehouse.raw)
    for stage in STAGES:
        readers[stage.name] = partial(getattr, star, stage.name)
        if raw_dir:
            readers[stage.feed.table] = partial(getattr, star, stage.feed.table)
    return readers


def _read_table(warehouse: Warehouse, layer: str, name: str) -> DataFrame:
    spec_file = warehouse.root / f"{layer}/{name}.json"
    if spec_file.exists():
        return warehouse.read(TableSpec.from_json(spec_file.read_text()))
    return warehouse.spark.read.parquet(f"{warehouse.root}/{layer}/{name}.parquet")
