"""Building the star schema from the raw tables, with or without checks as gates."""

import logging
from collections.abc import Iterable
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstar.models import dimensions, sales
from tillstar.models.dimensions import Calendar
from tillstar.models.star import PublishedStar, Star
from tillstar.plans.audit import BadValueCounts, extend_fact_with_audit
from tillstar.quality.checks import run_checks
from tillstar.quality.suite import CHECKS
from tillstar.schemas import LONG, TEXT, columns
from tillstar.session import concurrently, create_local_dataframe
from tillstar.sinks.warehouse import INGESTION_LEDGER, MARTS, Warehouse
from tillstar.sources.raw import RawTables

log = logging.getLogger(__name__)

# Each table maps to its upstream dependencies. Tables in the same layer are independent.
RAW_LAYER = {"item_snapshots": (), "pos_orders": (), "pos_order_lines": ()}
MODEL_LAYERS = (
    {
        "stage_item_snapshots": ("item_snapshots",),
        "stage_orders": ("pos_orders",),
        "stage_order_lines": ("pos_order_lines",),
    },
    {
        "dim_item_history": ("stage_item_snapshots",),
        "dim_vendor": ("stage_item_snapshots",),
        "dim_category": ("stage_item_snapshots",),
        "dim_date": (),
    },
    {
        "dim_item": ("dim_item_history",),
        "fact_sales": (
            "stage_orders",
            "stage_order_lines",
            "dim_item_history",
            "dim_vendor",
            "dim_category",
        ),
    },
    {"daily_sales_summary": ("fact_sales", "dim_category")},
)
TABLE_NAMES = tuple(name for layer in (RAW_LAYER, *MODEL_LAYERS) for name in layer)

_REPORT_SCHEMA = columns(table_name=TEXT, status=TEXT, row_count=LONG, failures=LONG)


@dataclass(frozen=True)
class BuildOptions:
    """The date dimension's range (None to use `infer_calendar`) and the fact table refresh mode."""

    calendar: Calendar | None = Calendar()
    full_refresh: bool = False


INCREMENTAL = BuildOptions()
FULL_REFRESH = BuildOptions(full_refresh=True)


@dataclass(frozen=True)
class TableBuildResult:
    """The result for one table in a gated build: passed, failed or skipped."""

    status: str
    row_count: int | None = None
    failures: int | None = None


@dataclass(frozen=True)
class BuildReport:
    """Per-table results of a gated build, plus bad value counts if the fact table was built."""

    outcomes: dict[str, TableBuildResult]
    bad_values: BadValueCounts

    def tables(self, status: str) -> list[str]:
        return [
            name for name, outcome in self.outcomes.items() if outcome.status == status
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(name, *astuple(outcome)) for name, outcome in self.outcomes.items()]
        return create_local_dataframe(spark, rows, _REPORT_SCHEMA)


class BuildFailed(RuntimeError):
    """Raised when checks fail in a gated build. `report` lists the failed and skipped tables."""

    def __init__(self, report: BuildReport):
        super().__init__(f"Checks failed on {', '.join(report.tables('failed'))}")
        self.report = report


def infer_calendar(warehouse: Warehouse) -> Calendar:
    """Return a calendar covering the months with ingested files, or the default if none."""
    ledger = warehouse.table(INGESTION_LEDGER)
    return Calendar.of_deliveries(ledger.read()) if ledger.exists() else Calendar()


def build_marts(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    options: BuildOptions = FULL_REFRESH,
) -> BadValueCounts:
    """Publish the staging views and all seven marts, each from its stored inputs.

    The dimensions and summary are always overwritten; `options` controls whether the fact table is
    too. Returns counts of unparseable values in the raw rows loaded since the last build.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    star = Star(
        RawTables(spark, raw_dir), options.calendar or infer_calendar(warehouse)
    )
    bad_values: BadValueCounts = {}
    for layer in MODEL_LAYERS:
        bad_values |= _build_tables(layer, star, warehouse, options)
    return bad_values


def build_with_gates(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    options: BuildOptions = FULL_REFRESH,
) -> BuildReport:
    """Like `build_marts`, but build a table only if all of its dependencies passed their checks.

    Tables that are not downstream of a failure are still built. Raises `BuildFailed` at the end
    if any check failed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    star = Star(
        RawTables(spark, raw_dir), options.calendar or infer_calendar(warehouse)
    )
    report = BuildReport({}, {})
    for layer in (RAW_LAYER, *MODEL_LAYERS):
        passed_tables = set(report.tables("passed"))
        ready_tables = [
            name
            for name, dependencies in layer.items()
            if passed_tables.issuperset(dependencies)
        ]
        if layer is not RAW_LAYER:
            report.bad_values.update(
                _build_tables(ready_tables, star, warehouse, options)
            )
        checks = [check for check in CHECKS if check.table in ready_tables]
        check_results = run_checks(PublishedStar(warehouse, star.raw), checks)
        report.outcomes.update(dict.fromkeys(layer, TableBuildResult("skipped")))
        for name in ready_tables:
            failures = check_results.failures_in(name)
            status = "failed" if failures else "passed"
            report.outcomes[name] = TableBuildResult(
                status, check_results.row_counts[name], failures
            )
    if report.tables("failed"):
        raise BuildFailed(report)
    return report


def _build_tables(
    names: Iterable[str], star: Star, warehouse: Warehouse, options: BuildOptions
) -> BadValueCounts:
    results = concurrently(
        star.spark, lambda name: _build_table(name, star, warehouse, options), names
    )
    return {
        column: count for bad_values in results for column, count in bad_values.items()
    }


def _build_table(
    name: str, star: Star, warehouse: Warehouse, options: BuildOptions
) -> BadValueCounts:
    published = PublishedStar(warehouse, star.raw)
    bad_values = {}
    if name not in MARTS:
        star[name].createOrReplaceTempView(name)
    elif name == "fact_sales":
        bad_values = extend_fact_with_audit(
            warehouse, published, full_refresh=options.full_refresh
        )
    elif name == "dim_item":
        warehouse.publish(
            MARTS[name], dimensions.get_current_items(published.dim_item_history)
        )
    elif name == "daily_sales_summary":
        warehouse.publish(
            MARTS[name], sales.build_daily_summary(published.labelled_sales)
        )
    else:
        warehouse.publish(MARTS[name], star[name])
    log.info("Published %s", name)
    return bad_values
