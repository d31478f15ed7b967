"""Test helpers for inspecting query results and stored tables."""

import math
import os
from contextlib import contextmanager
from pathlib import Path

import duckdb

from tests.tables import render_export
from tillstar.definitions import expand_definitions

INPUTS = (
    "item_snapshots",
    "pos_orders",
    "pos_order_lines",
    "export_files",
    "ingested_files",
)


class SimulatedCrash(Exception):
    """Raised to simulate an abrupt job failure."""


def stop(*_args, **_kwargs):
    raise SimulatedCrash


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_rows(df, *columns):
    """Collect rows as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def collect_values(df, column):
    return [value for (value,) in collect_rows(df, column)]


def run_sql(sql, data_dir):
    """Run a DuckDB query and return its column names and sorted rows.

    Any `{definition}` placeholders in the query are expanded first.
    """
    with duckdb.connect() as conn:
        for name in INPUTS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.sql(expand_definitions(sql))
        return result.columns, sorted(result.fetchall(), key=_sort_key)


def assert_matches_sql(df, sql, data_dir):
    columns, expected = run_sql(sql, data_dir)
    actual = collect_rows(df)
    assert df.columns == columns, f"{df.columns} are not {columns}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert _row_matches(got, wanted), f"{got} is not {wanted}"


def rows_approx_equal(left, right):
    """Return whether two sorted lists of rows are equal within floating-point tolerance."""
    return len(left) == len(right) and all(map(_row_matches, left, right))


def list_data_files(table):
    """Return a table's data file names by directory. Rewritten files get new names."""
    root = Path(table.path.mounted_path)
    files_by_dir = {}
    for path in root.rglob("part-*.parquet"):
        files_by_dir.setdefault(path.parent.relative_to(root).as_posix(), set()).add(
            path.name
        )
    return files_by_dir


def get_rewritten_partitions(before, after):
    """Return the leaf partition values whose files differ between two `list_data_files` results."""
    changed = {
        name
        for name in before.keys() | after.keys()
        if before.get(name) != after.get(name)
    }
    return sorted(name.rsplit("=", 1)[-1] for name in changed)


def write_landing_file(landing_dir, folder, feed, rows, mtime=1_800_000_000.25):
    """Write an export file to the landing directory from rows or raw text."""
    path = landing_dir / folder / feed.file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        (rows if isinstance(rows, str) else render_export(feed, rows)).encode()
    )
    os.utime(path, (mtime, mtime))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_rows(df):
    """Execute the DataFrame and return the number of rows written by each shuffle."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return counts


def measure_shuffle_bytes(spark, job):
    """Run the job and return its total shuffle write size in bytes."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


def _sort_key(row):
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values + [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _row_matches(got, wanted):
    return all(map(_value_matches, got, wanted))


def _value_matches(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
