"""The pipeline that a scheduler runs every morning: load, build and test."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillstar.ingest.loader import LoadReport, load_pending
from tillstar.plans.audit import BadValueCounts
from tillstar.plans.build import INCREMENTAL, BuildOptions, build_marts
from tillstar.quality.checks import CheckReport
from tillstar.quality.suite import check_warehouse
from tillstar.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """A run's load report, counts of unparseable values, and data quality check results."""

    load: LoadReport
    bad_values: BadValueCounts
    checks: CheckReport

    @property
    def succeeded(self) -> bool:
        return self.checks.passed


def run_warehouse(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    options: BuildOptions = INCREMENTAL,
) -> RunReport:
    """Ingest pending files from the landing area, build the marts and run data quality checks.

    In an empty directory this builds a warehouse from scratch. Marts are published before they are
    tested, so failed checks mark the run as failed without rolling it back; `build_with_gates` is
    the strict alternative. It is safe to rerun after an interruption in any stage.
    """
    raw_dir = Warehouse(spark, warehouse_dir).raw.folder
    with _log_stage_failure("load"):
        load_report = load_pending(spark, landing_dir, warehouse_dir)
    with _log_stage_failure("build"):
        bad_values = build_marts(spark, raw_dir, warehouse_dir, options)
    with _log_stage_failure("test"):
        check_report = check_warehouse(spark, warehouse_dir)
    if check_report.passed:
        log.info("Run succeeded")
    else:
        log.error(
            "Run failed in stage test: %s", ", ".join(map(str, check_report.failed))
        )
    return RunReport(load_report, bad_values, check_report)


@contextmanager
def _log_stage_failure(name: str) -> Iterator[None]:
    log.info("Starting stage %s", name)
    try:
        yield
    except Exception:
        log.exception("Run failed in stage %s", name)
        raise
