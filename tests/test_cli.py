"""End-to-end CLI tests, from ingesting export files to running reports."""

import pytest
from pyspark.errors import ParseException

from tests.support import write_landing_file, collect_rows, collect_values
from tests.tables import make_line, make_order, snapshot
from tillstar import cli
from tillstar.models.star import PublishedStar, Star
from tillstar.reports.questions import run_query
from tillstar.scratch import get_scratch_root
from tillstar.session import concurrently
from tillstar.sinks.warehouse import Warehouse
from tillstar.sources.feeds import CATALOG, LINES, ORDERS


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build a warehouse from cleaned tables. Its raw order lines contain a duplicate row."""
    landing_dir = tmp_path_factory.mktemp("landing")
    warehouse_dir = str(tmp_path_factory.mktemp("built"))
    write_landing_file(
        landing_dir, "s1/2026-01-01", CATALOG, [snapshot("mug"), snapshot("pot")]
    )
    write_landing_file(
        landing_dir, "s1/2026-03-01", CATALOG, [snapshot("mug", "2026-03-01", price=12)]
    )
    write_landing_file(landing_dir, "s1/20260301", ORDERS, [make_order()])
    write_landing_file(
        landing_dir,
        "s1/20260301",
        LINES,
        [make_line("a"), make_line("a"), make_line("b", "2026-02-20")],
    )
    assert (
        cli.main(["load", "--landing", str(landing_dir), "--warehouse", warehouse_dir])
        == 0
    )
    assert cli.main(["build", "--gated", "--warehouse", warehouse_dir]) == 1
    assert cli.main(["build", "--gated", "--clean", "--warehouse", warehouse_dir]) == 0
    return warehouse_dir


def test_failed_checks_return_nonzero_exit_code(built):
    assert cli.main(["test", "--warehouse", built]) == 1
    assert cli.main(["test", "--warehouse", built, "--raw", f"{built}/cleaned"]) == 0


def test_pending_excludes_ingested_files(built, tmp_path, capsys):
    for day in ("20260301", "20260302"):
        write_landing_file(tmp_path, f"s1/{day}", ORDERS, [make_order()])
    assert cli.main(["pending", "--landing", str(tmp_path), "--warehouse", built]) == 0
    stdout = capsys.readouterr().out
    assert "20260302" in stdout and "20260301" not in stdout


def test_sql_after_maintenance(built, capsys):
    assert (
        cli.main(["maintain", "compact", "refresh-summary", "--warehouse", built]) == 0
    )
    assert (
        cli.main(["sql", "SELECT sum(net_price) FROM fact_sales", "--warehouse", built])
        == 0
    )
    assert "20.00" in capsys.readouterr().out
    query = "SELECT sum(total_margin) FROM incremental_sales_summary;"
    assert cli.main(["sql", query, "--warehouse", built]) == 0
    assert "12.00" in capsys.readouterr().out


def test_all_stored_tables_are_queryable_and_read_only(spark, built, capsys):
    assert cli.main(["tables", "--warehouse", built]) == 0
    table_names = capsys.readouterr().out.split()
    assert {"ingested_files", "quarantine_pos_orders", "run_log", "stage_orders"} < set(
        table_names
    )
    count_queries = [
        f"SELECT '{{{name}}}', count(*) FROM {name}" for name in table_names
    ]
    union_query = " UNION ALL ".join(count_queries)
    assert (
        dict(run_query(spark, built, union_query).collect())[
            "{quarantine_pos_order_lines}"
        ]
        == 1
    )
    with pytest.raises(ParseException):
        run_query(spark, built, "INSERT INTO dim_vendor SELECT * FROM dim_vendor")


def test_commands_clean_up_scratch_directories(spark, built, capsys):
    before = set(get_scratch_root(spark).child_names())
    assert cli.main(["report", "abc-classes", "--warehouse", built]) == 0
    assert (
        cli.main(["category", "Kitchen", "Cups", "2026-02-01", "--warehouse", built])
        == 0
    )
    assert "2026-02-20" in capsys.readouterr().out
    assert set(get_scratch_root(spark).child_names()) == before


def test_dim_date_range_is_derived_from_loaded_data(spark, built):
    query = "SELECT string(date(date_day)) AS day FROM dim_date"
    days = collect_values(run_query(spark, built, query), "day")
    assert (days[0], days[-1]) == ("2026-01-01", "2026-03-31")


def test_repair_jobs_print_or_save_changes(spark, built, tmp_path, capsys):
    jobs = ["restate", "infer-versions", "refresh-orders"]
    assert (
        cli.main(["maintain", *jobs, "--warehouse", built, "--output", str(tmp_path)])
        == 0
    )
    assert "old_margin_amount" in spark.read.parquet(str(tmp_path / "restate")).columns
    assert collect_rows(
        run_query(spark, built, "SELECT store, item_count FROM fact_orders")
    ) == [("s1", 1)]
    assert cli.main(["rollback", "2000-01-01", "--warehouse", built]) == 0
    assert "rows_removed" in capsys.readouterr().out


def test_report_writes_parquet_output(spark, built, tmp_path):
    output_path = str(tmp_path / "classes")
    assert (
        cli.main(
            ["report", "abc-classes", "--warehouse", built, "--output", output_path]
        )
        == 0
    )
    assert collect_rows(spark.read.parquet(output_path)) == [("mug", 20, 1, 1.0, "A")]


def test_published_marts_match_derived_marts(spark, built):
    derived = Star.over(spark, f"{built}/cleaned")
    published = PublishedStar(Warehouse(spark, built), derived.raw)
    for name in (
        "item_versions",
        "counted_sales",
        "counted_lines",
        "daily_sales_summary",
    ):
        common_columns = [
            column
            for column in published[name].columns
            if column in derived[name].columns
        ]
        assert (
            collect_rows(published[name], *common_columns)
            == collect_rows(derived[name], *common_columns)
            != []
        )


def test_every_report_runs_on_published_marts(spark, built):
    assert (
        cli.main(
            ["maintain", "refresh-sketches", "refresh-summary", "--warehouse", built]
        )
        == 0
    )
    star = PublishedStar(Warehouse(spark, built))
    results = concurrently(
        spark, lambda report: report(star).collect(), cli.REPORTS.values()
    )
    assert sum(map(bool, results)) > len(results) / 2
