"""Data quality check types and the functions that run them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillstar.models.star import Star
from tillstar.operators.rows import union_all
from tillstar.operators.violations import (
    find_orphan_rows,
    find_overlapping_intervals,
    find_duplicate_values,
)
from tillstar.schemas import BOOLEAN, LONG, TEXT, columns
from tillstar.session import create_local_dataframe

_REPORT_SCHEMA = columns(
    table_name=TEXT, column_name=TEXT, check_name=TEXT, failures=LONG, passed=BOOLEAN
)


@dataclass(frozen=True)
class Check:
    """A named data quality rule for one column of a table."""

    table: str
    column: str
    name: str

    def violations(self, star: Star) -> DataFrame:
        """Return one row per violation."""
        raise NotImplementedError

    def labels(self) -> list[Column]:
        return [
            lit(self.table).alias("table_name"),
            lit(self.column).alias("column_name"),
        ]

    def __str__(self) -> str:
        return f"{self.name}({self.table}.{self.column})"


@dataclass(frozen=True)
class RowCheck(Check):
    """Fails for every row on which the SQL condition `fails_when` is true."""

    fails_when: str

    def violations(self, star: Star) -> DataFrame:
        return star[self.table].filter(self.fails_when)


@dataclass(frozen=True)
class Unique(Check):
    """Fails once for every duplicated non-null value."""

    name: str = "unique"

    def violations(self, star: Star) -> DataFrame:
        return find_duplicate_values(star[self.table], self.column)


@dataclass(frozen=True, kw_only=True)
class Relationship(Check):
    """Fails for every row whose non-null foreign key is missing from the parent column."""

    parent: str
    parent_column: str
    name: str = "relationships"

    def violations(self, star: Star) -> DataFrame:
        return find_orphan_rows(
            star[self.table], self.column, star[self.parent], self.parent_column
        )


@dataclass(frozen=True)
class NoOverlap(Check):
    """Fails for every pair of versions of the same key with overlapping validity intervals."""

    name: str = "version_overlap"

    def violations(self, star: Star) -> DataFrame:
        return find_overlapping_intervals(
            star[self.table], [self.column], "valid_from", "valid_to"
        )


def not_null(table: str, column: str) -> RowCheck:
    return RowCheck(table, column, "not_null", f"{column} IS NULL")


@dataclass(frozen=True)
class CheckReport:
    """The failure count of each check, and the row count of each table that has a row check."""

    failures: dict[Check, int]
    row_counts: dict[str, int]

    @property
    def failed(self) -> list[Check]:
        return [check for check, count in self.failures.items() if count]

    @property
    def passed(self) -> bool:
        return not self.failed

    def failures_in(self, table: str) -> int:
        return sum(
            count for check, count in self.failures.items() if check.table == table
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (check.table, check.column, check.name, count, count == 0)
            for check, count in self.failures.items()
        ]
        return create_local_dataframe(spark, rows, _REPORT_SCHEMA)


def run_checks(star: Star, checks: Sequence[Check]) -> CheckReport:
    """Count the failures of all checks in one query. A table's row checks share a single scan."""
    count_dfs = []
    row_checks = _group_row_checks_by_table(checks)
    for table, table_checks in row_checks.items():
        count_exprs = [_count_struct(table, F.count("*"))]
        count_exprs += [
            _count_struct(str(check), count_if(expr(check.fails_when)))
            for check in table_checks
        ]
        count_dfs.append(star[table].agg(array(*count_exprs).alias("counts")))
    for check in checks:
        if not isinstance(check, RowCheck):
            count_expr = _count_struct(str(check), F.count("*"))
            count_dfs.append(
                check.violations(star).agg(array(count_expr).alias("counts"))
            )
    counts = (
        dict(union_all(count_dfs).select(inline("counts")).collect())
        if count_dfs
        else {}
    )
    return CheckReport(
        {check: counts[str(check)] for check in checks},
        {table: counts[table] for table in row_checks},
    )


def find_failing_rows(
    star: Star, checks: Sequence[RowCheck], output_columns: Sequence[str]
) -> DataFrame:
    """Return one row per check and failing row, with nulls for `output_columns` a table lacks."""
    failure_dfs = []
    for table, table_checks in _group_row_checks_by_table(checks).items():
        failing_rows = star[table].filter(
            " OR ".join(f"({check.fails_when})" for check in table_checks)
        )
        failure_labels = [
            when(expr(check.fails_when), struct(*check.labels()))
            for check in table_checks
        ]
        output_exprs = [
            (
                col(name)
                if name in failing_rows.columns
                else lit(None).cast(TEXT).alias(name)
            )
            for name in output_columns
        ]
        failure_dfs.append(
            failing_rows.select(
                inline(array_compact(array(*failure_labels))), *output_exprs
            )
        )
    return union_all(failure_dfs)


def _group_row_checks_by_table(checks: Iterable[Check]) -> dict[str, list[RowCheck]]:
    checks_by_table = defaultdict(list)
    for check in checks:
        if isinstance(check, RowCheck):
            checks_by_table[check.table].append(check)
    return checks_by_table


def _count_struct(label: str, count_expr: Column) -> Column:
    return struct(lit(label).alias("subject"), count_expr.alias("number"))
