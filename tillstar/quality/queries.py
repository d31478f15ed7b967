"""Data quality checks and audits exposed as queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.models.sales import select_fact_columns
from tillstar.models.star import Star
from tillstar.operators.rows import union_all
from tillstar.quality import consistency, loads, suite
from tillstar.quality.checks import find_failing_rows
from tillstar.quality.profile import profile_exports
from tillstar.quality.quarantine import clean_raw_tables, list_quarantined_rows
from tillstar.sandbox import Sandbox
from tillstar.sources.feeds import LINES
from tillstar.sources.raw import RawTables


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of rows that fail a not-null check, once per failed check."""
    id_columns = ("item_id", "order_id", "item_selection_id")
    return find_failing_rows(
        Star.over(spark, data_dir).with_saved_history(),
        suite.NOT_NULL_CHECKS,
        id_columns,
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail a uniqueness check, with their occurrence counts."""
    star = Star.over(spark, data_dir).with_saved_history()
    return union_all(
        check.violations(star).select(
            *check.labels(), col("value").cast("string"), "occurrences"
        )
        for check in suite.UNIQUE_CHECKS
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that reference a nonexistent order, item version or calendar day."""
    star = Star.over(spark, data_dir).with_saved_history()
    return union_all(
        check.violations(star).select(
            *check.labels(),
            col(check.column).cast("string").alias("value"),
            "item_selection_id"
        )
        for check in suite.RELATIONSHIP_CHECKS
    )


def check_margin_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-voided sales with a margin below -100% or above 100%."""
    return suite.MARGIN_BOUNDS_CHECK.violations(Star.over(spark, data_dir))


def check_negative_net_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with a negative net price, including voided sales."""
    star = Star.over(spark, data_dir)
    # A staged amount is negative only if the raw one is, so filter early for predicate pushdown.
    candidate_sales = star.sales_of(star.pos_order_lines.filter(col("net_price") < 0))
    return select_fact_columns(candidate_sales).filter(
        suite.NEGATIVE_NET_PRICE_CHECK.fails_when
    )


def quarantine_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows quarantined during cleaning, with their rejection reasons."""
    sandbox = Sandbox(spark, data_dir)
    clean_raw_tables(sandbox.raw, sandbox.warehouse)
    return list_quarantined_rows(sandbox.warehouse)


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's ledger row count with its actual raw row count."""
    return loads.reconcile_ledger(RawTables(spark, data_dir))


def missing_daily_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges for which a store's header or line file is missing."""
    return loads.find_missing_days(RawTables(spark, data_dir).ledger())


def export_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freshness and timeliness metrics for each store's daily exports."""
    return loads.compute_freshness(RawTables(spark, data_dir).ledger())


def reexport_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return added and dropped line counts and the revenue change per re-exported line file."""
    return loads.diff_reexports(RawTables(spark, data_dir).rows(LINES))


def late_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per load, the late-arriving lines that a high-water mark would skip."""
    return loads.summarize_late_lines(RawTables(spark, data_dir).rows(LINES))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose header and lines do not reconcile."""
    return consistency.order_discrepancies(Star.over(spark, data_dir))


def history_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why sales have no matching item version and how much revenue has no cost."""
    return consistency.uncovered_sales(Star.over(spark, data_dir))


def till_catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose POS price or category differs from the catalog."""
    return consistency.till_mismatches(Star.over(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, lengths and distinct values for every export column."""
    return profile_exports(RawTables(spark, data_dir))
