"""Load, build, test and query a retail sales warehouse.

The exit status is 1 when data checks fail, so that a scheduler can retry or raise an alert.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillstar.ingest.loader import load_pending
from tillstar.ingest.manifest import build_file_manifest, with_load_order
from tillstar.insights import (
    baskets,
    categorize,
    forecast,
    lineage,
    segments,
    successors,
    voids,
)
from tillstar.models.dimensions import Calendar
from tillstar.models.staging import count_all_conversion_losses
from tillstar.models.star import PublishedStar, Star
from tillstar.plans.build import (
    BuildFailed,
    BuildOptions,
    build_marts,
    build_with_gates,
    infer_calendar,
)
from tillstar.plans.fact import (
    BACKFILL_DAYS,
    backfill_fact,
    compact_fact,
    merge_new_lines,
)
from tillstar.plans.history import apply_catalog_corrections, update_history
from tillstar.plans.inference import infer_missing_versions
from tillstar.plans.nightly import run_warehouse
from tillstar.plans.rollback import roll_back_load
from tillstar.plans.summary import refresh_summary
from tillstar.quality import consistency, loads, profile
from tillstar.quality.quarantine import clean_raw_tables
from tillstar.quality.suite import check_warehouse
from tillstar.reports import (
    catalog,
    estimates,
    items,
    lookups,
    margins,
    revenue,
    stores,
)
from tillstar.reports.questions import run_query, get_table_readers
from tillstar.reports.tie_out import tie_out
from tillstar.scratch import job_scratch
from tillstar.session import build_session
from tillstar.sinks.warehouse import FACT_ORDERS, Warehouse
from tillstar.sources.landing import open_landing
from tillstar.sources.raw import RawTables
from tillstar.streaming import ingest, lines, marts, orphans

log = logging.getLogger(__name__)

MAINTENANCE = {
    "backfill": lambda star, options: backfill_fact(star.warehouse, star, options.days),
    "merge-lines": lambda star, _: merge_new_lines(star.warehouse, star),
    "merge-history": lambda star, _: update_history(star.warehouse, star.raw),
    "restate": lambda star, _: apply_catalog_corrections(star.warehouse, star.raw),
    "infer-versions": lambda star, _: infer_missing_versions(star.warehouse),
    "refresh-orders": lambda star, _: star.warehouse.publish(
        FACT_ORDERS, star.fact_orders
    ),
    "refresh-summary": lambda star, _: refresh_summary(star.warehouse, Star(star.raw)),
    "refresh-sketches": lambda star, _: estimates.publish_sketches(
        star.warehouse, star
    ),
    "compact": lambda star, _: compact_fact(star.warehouse),
}

STREAMS = {
    "fact": marts.start_fact,
    "summary": marts.start_summary,
    "history": marts.start_history,
    "distinct-lines": lines.start_deduplication,
    "hourly-revenue": lines.start_hourly_revenue,
    "orphan-alerts": orphans.start_orphan_alerts,
}

REPORTS = {
    "monthly-rollup": revenue.monthly_rollup,
    "weekly-growth": revenue.weekly_growth,
    "rolling-revenue": revenue.rolling_revenue,
    "revenue-anomalies": revenue.revenue_anomalies,
    "margin-bridge": margins.monthly_bridge,
    "vendor-ranking": margins.vendor_ranking,
    "current-catalog-shift": margins.current_catalog_shift,
    "price-change-effects": margins.price_change_effects,
    "prices-below-cost": margins.versions_below_cost,
    "price-elasticity": margins.category_elasticity,
    "top-items": items.top_items,
    "abc-classes": items.abc_classes,
    "unsold-items": items.unsold_items,
    "catalog-changes": catalog.change_log,
    "assortment-changes": catalog.assortment_changes,
    "month-end-prices": catalog.month_end_price_lists,
    "vendor-spellings": catalog.vendor_spellings,
    "baskets-by-hour": stores.baskets_by_hour,
    "leakage": stores.leakage,
    "distinct-orders": lambda star: estimates.rollup_distinct_counts(star.warehouse),
    "margin-quantiles": estimates.margin_quantiles,
    "best-sellers": estimates.best_sellers,
    "column-profile": lambda star: profile.profile_exports(star.raw),
    "conversion-losses": lambda star: count_all_conversion_losses(star.raw),
    "order-discrepancies": consistency.order_discrepancies,
    "uncovered-sales": consistency.uncovered_sales,
    "till-mismatches": consistency.till_mismatches,
    "ledger-reconciliation": lambda star: loads.reconcile_ledger(star.raw),
    "tie-out": lambda star: tie_out(star.spark, star.warehouse.root.uri),
    "missing-days": lambda star: loads.find_missing_days(star.raw.ledger()),
    "freshness": lambda star: loads.compute_freshness(star.raw.ledger()),
    "reexports": lambda star: loads.diff_reexports(star.pos_order_lines),
    "late-lines": lambda star: loads.summarize_late_lines(star.pos_order_lines),
    "item-sets": baskets.item_sets,
    "pair-affinity": baskets.pair_affinity,
    "basket-suggestions": baskets.suggestions,
    "product-lineage": lineage.product_lineage,
    "likely-successors": successors.likely_successors,
    "demand-backtest": forecast.backtest_demand,
    "demand-forecast": forecast.forecast_demand,
    "category-suggestions": categorize.suggest_categories,
    "void-risk": voids.score_void_risk,
    "item-segments": lambda star: segments.segment_items(
        segments.build_sales_profiles(star)
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    spark = build_session()
    raw = RawTables(spark, options.raw) if options.raw else None
    star = PublishedStar(Warehouse(spark, options.warehouse), raw)
    with job_scratch(spark):
        return 1 if options.action(star, options) is False else 0


def _run(star: PublishedStar, options: argparse.Namespace) -> bool:
    """Load pending files, build the marts, and test them."""
    report = run_warehouse(
        star.spark, options.landing, options.warehouse, _build_options(options)
    )
    return report.succeeded


def _pending(star: PublishedStar, options: argparse.Namespace) -> None:
    """List the files that a load would take."""
    listing = open_landing(star.spark, options.landing).listing()
    manifest = with_load_order(build_file_manifest(listing, star.raw.ledger()))
    _write_or_show(manifest.dropna(subset="load_order").orderBy("load_order"), options)


def _load(star: PublishedStar, options: argparse.Namespace) -> None:
    """Load new and changed export files into the raw tables."""
    load_pending(
        star.spark, options.landing, options.warehouse, replace=options.replace
    )


def _build(star: PublishedStar, options: argparse.Namespace) -> bool:
    """Build the marts from the raw tables."""
    raw = clean_raw_tables(star.raw, star.warehouse) if options.clean else star.raw
    build_fn = build_with_gates if options.gated else build_marts
    try:
        build_fn(star.spark, raw.folder, options.warehouse, _build_options(options))
    except BuildFailed as exc:
        log.error("%s; held back: %s", exc, ", ".join(exc.report.tables("skipped")))
        return False
    return True


def _test(star: PublishedStar, options: argparse.Namespace) -> bool:
    """Run all data checks."""
    return check_warehouse(star.spark, options.warehouse, star.raw.folder).passed


def _maintain(star: PublishedStar, options: argparse.Namespace) -> None:
    """Run upkeep jobs, in the order given, and show or save the rows that they changed."""
    for job in options.jobs:
        if isinstance(changes := MAINTENANCE[job](star, options), DataFrame):
            _write_or_show(changes, options, subfolder=job)


def _rollback(star: PublishedStar, options: argparse.Namespace) -> None:
    """Withdraw the loads of one day from the ledger, the raw tables and the marts."""
    _write_or_show(roll_back_load(star.spark, options.warehouse, options.day), options)


def _watch(star: PublishedStar, options: argparse.Namespace) -> None:
    """Load export files as a stream, instead of with the ledger."""
    ingest.start_ingest(
        options.landing, star.warehouse, options.every
    ).awaitTermination()


def _stream(star: PublishedStar, options: argparse.Namespace) -> None:
    """Keep a live table current as the raw tables grow."""
    STREAMS[options.job](star.raw, star.warehouse, options.every).awaitTermination()


def _report(star: PublishedStar, options: argparse.Namespace) -> None:
    """Compute a report from the published marts."""
    star.calendar = _get_calendar(options) or infer_calendar(star.warehouse)
    _write_or_show(REPORTS[options.name](star), options)


def _category(star: PublishedStar, options: argparse.Namespace) -> None:
    """Look up one category's daily totals in the month of a day."""
    _write_or_show(
        lookups.get_category_daily_totals(
            star.warehouse, star, options.day, *options.labels
        ),
        options,
    )


def _tables(star: PublishedStar, options: argparse.Namespace) -> None:
    """List the tables that SQL can name."""
    print("\n".join(sorted(get_table_readers(star.warehouse))))


def _sql(star: PublishedStar, options: argparse.Namespace) -> None:
    """Run a Spark SQL query over any stored tables and the staging views."""
    _write_or_show(
        run_query(star.spark, options.warehouse, options.statement, options.raw),
        options,
    )


def _get_calendar(options: argparse.Namespace) -> Calendar | None:
    return Calendar(*options.calendar) if options.calendar else None


def _build_options(options: argparse.Namespace) -> BuildOptions:
    return BuildOptions(_get_calendar(options), options.full_refresh)


def _write_or_show(
    df: DataFrame, options: argparse.Namespace, subfolder: str = ""
) -> None:
    if options.output:
        df.write.parquet(f"{options.output}/{subfolder}")
    else:
        df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "--warehouse": dict(
            required=True, metavar="DIR", help="the warehouse's root folder"
        ),
        "--landing": dict(
            required=True, metavar="DIR", help="where stores drop their exports"
        ),
        "--raw": dict(
            metavar="DIR", help="raw tables to use instead of the warehouse's own"
        ),
        "--calendar": dict(
            nargs=2,
            type=date.fromisoformat,
            metavar=("FIRST", "LAST"),
            help="the days to cover; by default the months for which files were loaded",
        ),
        "--full-refresh": dict(
            action="store_true", help="rebuild the fact from all lines"
        ),
        "--days": dict(
            type=int, default=BACKFILL_DAYS, help="how far back a backfill reaches"
        ),
        "--replace": dict(
            action="store_true", help="let a file replace its earlier rows"
        ),
        "--gated": dict(
            action="store_true", help="build nothing downstream of a failed check"
        ),
        "--clean": dict(action="store_true", help="quarantine unfit raw rows first"),
        "--every": dict(
            metavar="INTERVAL", help="keep running, for example every '5 minutes'"
        ),
        "--output": dict(
            metavar="DIR", help="write the whole result to this new folder"
        ),
        "--rows": dict(type=int, default=20, help="how many rows to print otherwise"),
        "jobs": dict(nargs="+", choices=MAINTENANCE),
        "job": dict(choices=STREAMS),
        "name": dict(choices=REPORTS),
        "day": dict(type=date.fromisoformat, help="a date, as YYYY-MM-DD"),
        "labels": dict(nargs=2, help="the category's group and its name"),
        "statement": dict(help="a SELECT statement"),
    }
    commands: dict[Callable, Sequence[str]] = {
        _run: ("--landing", "--full-refresh", "--calendar"),
        _pending: ("--landing", "--output", "--rows"),
        _load: ("--landing", "--replace"),
        _build: ("--raw", "--full-refresh", "--gated", "--clean", "--calendar"),
        _test: ("--raw",),
        _maintain: ("jobs", "--raw", "--days", "--output", "--rows"),
        _rollback: ("day", "--output", "--rows"),
        _watch: ("--landing", "--every"),
        _stream: ("job", "--raw", "--every"),
        _report: ("name", "--raw", "--calendar", "--output", "--rows"),
        _category: ("labels", "day", "--output", "--rows"),
        _tables: (),
        _sql: ("statement", "--raw", "--output", "--rows"),
    }
    parser = argparse.ArgumentParser(prog="tillstar", description=__doc__)
    parser.set_defaults(raw=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for action, arg_names in commands.items():
        summary = action.__doc__
        subparser = subparsers.add_parser(
            action.__name__[1:], help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        for name in ("--warehouse", *arg_names):
            subparser.add_argument(name, **arg_specs[name])
    return parser
