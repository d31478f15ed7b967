"""Tests for warehouse jobs: partition-level rewrites, idempotency and crash recovery."""

import logging
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    SimulatedCrash,
    list_data_files,
    write_landing_file,
    get_executed_plan,
    get_rewritten_partitions,
    collect_rows,
    measure_shuffle_rows,
    stop,
    collect_values,
)
from tests.tables import make_line, make_order, snapshot
from tillstar.plans.build import BuildFailed, build_with_gates
from tillstar.plans.fact import (
    backfill_fact,
    compact_fact,
    extend_fact,
    get_high_water_mark,
    merge_new_lines,
)
from tillstar.plans.history import apply_catalog_corrections, update_history
from tillstar.plans.nightly import run_warehouse
from tillstar.plans.summary import INCREMENTAL_SUMMARY, refresh_summary
from tillstar.reports.lookups import get_category_daily_totals
from tillstar.reports.queries import category_month_lookup
from tillstar.sinks.table import StoredTable
from tillstar.sinks.warehouse import (
    DAILY_SALES_SUMMARY,
    DIM_ITEM_HISTORY,
    FACT_SALES,
    MARTS,
    raw_table,
)
from tillstar.sources.feeds import CATALOG, LINES, ORDERS

LATER_LOAD = datetime(2026, 4, 5, 6)
FIRST_LINES = [
    make_line("a", "2026-02-10"),
    make_line("b", "2026-02-11"),
    make_line("c", "2026-03-01"),
]
LATER_LINES = [
    make_line("a", "2026-04-01", loaded_at=LATER_LOAD),
    make_line("late", "2026-03-01", loaded_at=LATER_LOAD),
]


@pytest.fixture
def shop(star_of):
    """Return a factory that builds a star schema with one item, one order and the given lines."""
    return lambda lines: star_of(
        snapshots=[snapshot()], orders=[make_order()], lines=lines
    )


@pytest.fixture
def fact(warehouse):
    return warehouse.table(FACT_SALES)


def stored_ids(fact):
    return collect_values(fact.read(), "item_selection_id")


def test_incremental_load_skips_late_lines_until_full_refresh(shop, warehouse, fact):
    extend_fact(warehouse, shop(FIRST_LINES))
    star = shop(FIRST_LINES + LATER_LINES)
    files_before = list_data_files(fact)
    extend_fact(warehouse, star)
    files_after = list_data_files(fact)
    assert stored_ids(fact) == ["a", "b", "c"]
    assert get_rewritten_partitions(files_before, files_after) == [
        "2026-02-10",
        "2026-04-01",
    ]
    extend_fact(warehouse, star)
    assert list_data_files(fact) == files_after
    extend_fact(warehouse, star, full_refresh=True)
    assert stored_ids(fact) == ["a", "a", "b", "c", "late"]


def test_key_reloaded_after_a_year_is_not_duplicated(
    spark, shop, warehouse, fact, as_if_large
):
    other_lines = [make_line(f"other {i}") for i in range(500)]
    existing_lines = [
        make_line("old", "2025-01-31"),
        make_line("undated", None),
        *other_lines,
    ]
    updated_lines = [make_line(line_id, "2026-03-02") for line_id in ("old", "undated")]
    extend_fact(warehouse, shop(existing_lines))
    keys_df = spark.sql(
        "SELECT md5(col) AS sales_key FROM explode(array('old', 'undated'))"
    )
    assert max(measure_shuffle_rows(fact.rows_per_partition(keys_df))) < 10
    extend_fact(warehouse, shop(existing_lines + updated_lines))
    assert [line_id for line_id in stored_ids(fact) if "other" not in line_id] == [
        "old",
        "undated",
    ]


def test_backfill_loads_late_lines_without_restoring_superseded_rows(
    shop, warehouse, fact
):
    initial_lines = [
        make_line("across", "2026-01-20"),
        make_line("before", "2026-01-20"),
        make_line("inside"),
    ]
    updated_lines = [
        make_line("across", "2026-03-05"),
        make_line("inside", "2026-03-05"),
    ]
    late_lines = [
        make_line("before", "2026-03-02"),
        make_line("too old", "2026-02-28"),
        *[make_line("late")] * 2,
    ]
    extend_fact(warehouse, shop(initial_lines))
    extend_fact(warehouse, shop(initial_lines + updated_lines))
    backfill_fact(warehouse, shop(initial_lines + updated_lines + late_lines), days=3)
    assert collect_rows(fact.scan(), "item_selection_id", "day") == [
        ("across", "2026-03-05"),
        ("before", "2026-03-02"),
        ("inside", "2026-03-05"),
        ("late", "2026-03-01"),
        ("late", "2026-03-01"),
    ]


def test_history_merge_rewrites_only_changed_item_bucket(star_of, warehouse):
    january_snapshots = [snapshot(item) for item in "abcdefgh"]
    april_snapshots = [
        row | {"export_date": "2026-04-01", "loaded_at": LATER_LOAD}
        for row in january_snapshots
    ]
    april_snapshots[0]["price"] = 11
    history = warehouse.table(DIM_ITEM_HISTORY)
    star = star_of(snapshots=january_snapshots + april_snapshots)
    update_history(warehouse, star_of(snapshots=january_snapshots).raw)
    files_before = list_data_files(history)
    update_history(warehouse, star.raw)
    assert (
        len(files_before) > 4
        and len(get_rewritten_partitions(files_before, list_data_files(history))) == 1
    )
    assert collect_rows(history.read()) == collect_rows(star.dim_item_history)


def test_incremental_load_into_empty_fact_includes_all_dated_lines(
    shop, warehouse, fact
):
    extend_fact(warehouse, shop([]))
    assert get_high_water_mark(warehouse) == date(1900, 1, 1)
    assert compact_fact(warehouse) == []
    extend_fact(warehouse, shop([make_line("dated"), make_line("undated", None)]))
    assert stored_ids(fact) == ["dated"]


def test_merge_recovers_from_crash_before_recording_progress(
    shop, warehouse, fact, monkeypatch
):
    merge_new_lines(warehouse, shop(FIRST_LINES))
    star = shop(FIRST_LINES + LATER_LINES)
    files_before = list_data_files(fact)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "append_once", stop)
        merge_new_lines(warehouse, star)
    merge_new_lines(warehouse, star)
    files_after = list_data_files(fact)
    assert stored_ids(fact) == ["a", "b", "c", "late"]
    assert get_rewritten_partitions(files_before, files_after) == [
        "2026-02-10",
        "2026-03-01",
        "2026-04-01",
    ]
    merge_new_lines(warehouse, star)
    assert list_data_files(fact) == files_after


def test_summary_matches_fact_after_merge_and_compaction(shop, warehouse, fact):
    initial_star = shop(FIRST_LINES)
    updated_star = shop(FIRST_LINES + LATER_LINES[:1])
    summary = warehouse.table(INCREMENTAL_SUMMARY)
    expected = collect_rows(shop(FIRST_LINES[1:] + LATER_LINES[:1]).daily_sales_summary)
    extend_fact(warehouse, initial_star)
    refresh_summary(warehouse, initial_star)
    files_before = list_data_files(summary)

    extend_fact(warehouse, updated_star)
    refresh_summary(warehouse, updated_star)
    assert get_rewritten_partitions(files_before, list_data_files(summary)) == [
        "2026-02-10",
        "2026-04-01",
    ]
    assert collect_rows(summary.read()) == expected
    assert not refresh_summary(warehouse, updated_star)

    compact_fact(warehouse)
    assert refresh_summary(warehouse, updated_star) == {("2026-02",), ("2026-03",)}
    assert collect_rows(summary.read()) == expected


def test_compaction_recovers_from_crash_and_supports_later_upserts(
    shop, warehouse, fact, monkeypatch
):
    extend_fact(warehouse, shop([*FIRST_LINES, make_line("undated", None)]))
    rows_before = collect_rows(fact.read())
    files_before = list_data_files(fact)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "_write", stop)
        compact_fact(warehouse)
    assert compact_fact(warehouse) == []
    assert collect_rows(fact.read()) == rows_before
    assert get_rewritten_partitions(files_before, list_data_files(fact)) == [
        "2026-02-10",
        "2026-02-11",
        "all",
    ]
    extend_fact(warehouse, shop(FIRST_LINES + LATER_LINES))
    assert stored_ids(fact) == ["a", "b", "c", "undated"]


def test_files_stay_sorted_by_category_after_loads_and_compaction(
    star_of, warehouse, fact
):
    def build_star_for_days(*days):
        catalog = [snapshot(item, category=item) for item in "abcdefgh"]
        lines = [
            make_line(item + day, day, item_id=item)
            for day in days
            for item in "abcdefgh"
        ]
        return star_of(snapshots=catalog, lines=lines)

    def assert_sorted():
        for path in Path(fact.path.mounted_path).rglob("part-*.parquet"):
            keys = pq.ParquetFile(path).read()["category_key"].to_pylist()
            assert len(keys) >= 8 and keys == sorted(keys)

    extend_fact(warehouse, build_star_for_days("2026-02-01"))
    extend_fact(
        warehouse, build_star_for_days("2026-02-01", "2026-02-02", "2026-03-01")
    )
    assert_sorted()
    compact_fact(warehouse)
    assert_sorted()


def test_catalog_correction_restates_only_affected_partitions_after_crash(
    star_of, warehouse, monkeypatch
):
    lines = [*FIRST_LINES, make_line("other", item_id="pot")]
    catalog = [snapshot("mug"), snapshot("pot")]
    late_snapshot = snapshot("mug", "2026-03-01", cost=7, loaded_at=LATER_LOAD)
    initial_star, corrected_star = (
        star_of(snapshots=s, lines=lines) for s in (catalog, [*catalog, late_snapshot])
    )
    update_history(warehouse, initial_star.raw)
    extend_fact(warehouse, initial_star)
    fact = warehouse.table(FACT_SALES)
    files_before = list_data_files(fact)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("tillstar.plans.history.restate_fact", stop)
        apply_catalog_corrections(warehouse, corrected_star.raw)
    changes_df = apply_catalog_corrections(warehouse, corrected_star.raw)
    assert collect_rows(changes_df, "old_extended_cost", "new_extended_cost") == [
        (4, 7)
    ]
    assert get_rewritten_partitions(files_before, list_data_files(fact)) == [
        "2026-03-01"
    ]
    assert collect_rows(fact.read()) == collect_rows(corrected_star.fact_sales)
    assert apply_catalog_corrections(warehouse, corrected_star.raw).isEmpty()


def test_reads_prune_month_partitions(shop, warehouse):
    star = shop(FIRST_LINES)
    warehouse.publish(raw_table(LINES), star.pos_order_lines)
    new_lines_df = warehouse.raw.rows(LINES, dated_after=date(2026, 2, 11))
    assert "PartitionFilters: [isnotnull(export_month" in get_executed_plan(
        new_lines_df
    )
    assert collect_values(new_lines_df, "item_selection_id") == ["c"]

    extend_fact(warehouse, star)
    february_df = get_category_daily_totals(
        warehouse, star, date(2026, 2, 1), "Kitchen", "Cups"
    )
    assert not any("month=2026-03" in path for path in february_df.inputFiles())
    assert "EqualTo(category_key" in get_executed_plan(february_df)
    assert february_df.count() == 2


def test_category_lookup_reads_only_target_month_and_category_dimension(spark, shop):
    result_df = category_month_lookup(
        spark, shop(FIRST_LINES).raw.folder, "Kitchen", "Cups"
    )
    assert all(
        "month=2026-02" in path or "dim_category" in path
        for path in result_df.inputFiles()
    )
    assert collect_values(result_df, "net_revenue") == [10, 10]


def test_failed_quality_gate_skips_only_downstream_tables(spark, shop, warehouse):
    with pytest.raises(BuildFailed) as exc_info:
        build_with_gates(
            spark, shop([make_line(order_id="lost")]).raw.folder, warehouse.root.uri
        )
    report = exc_info.value.report
    assert report.tables("failed") == ["stage_order_lines"]
    unpublished = [
        name for name, spec in MARTS.items() if not warehouse.table(spec).exists()
    ]
    assert (
        report.tables("skipped") == unpublished == ["fact_sales", "daily_sales_summary"]
    )


def test_run_logs_failed_stage_and_resumes(
    spark, tmp_path, warehouse, monkeypatch, caplog
):
    caplog.set_level(logging.INFO, "tillstar")
    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir, "s1/2026-01-01", CATALOG, [snapshot()])
    write_landing_file(landing_dir, "s1/20260301", ORDERS, [make_order()])
    write_landing_file(landing_dir, "s1/20260301", LINES, [make_line()])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("tillstar.plans.audit.extend_fact", stop)
        run_warehouse(spark, str(landing_dir), warehouse.root.uri)
    assert "Run failed in stage build" in caplog.text

    assert run_warehouse(spark, str(landing_dir), warehouse.root.uri).succeeded
    assert "Run succeeded" in caplog.text

    refund = make_line("refund", "2026-03-02", net_price=-10, qty=-1, sent_date="noon")
    write_landing_file(landing_dir, "s1/20260302", LINES, [refund])
    report = run_warehouse(spark, str(landing_dir), warehouse.root.uri)
    assert [check.name for check in report.checks.failed] == ["negative_net_price"]
    assert collect_values(warehouse.read(DAILY_SALES_SUMMARY), "net_revenue") == [
        -10,
        10,
    ]
    assert report.bad_values == {"pos_order_lines.sent_date": 1}
