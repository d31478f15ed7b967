"""Tests for the run log, inferred versions and rollbacks: row counts, rewrite scope and recovery."""

from datetime import date, datetime

import pytest

from tests.support import (
    SimulatedCrash,
    list_data_files,
    get_rewritten_partitions,
    collect_rows,
    stop,
)
from tests.tables import make_line, make_order, snapshot
from tillstar.models.star import PublishedStar
from tillstar.plans.audit import RUN_LOG, extend_fact_with_audit
from tillstar.plans.build import build_marts
from tillstar.plans.fact import compact_fact, extend_fact
from tillstar.plans.inference import infer_missing_versions
from tillstar.plans.rollback import roll_back_load
from tillstar.sandbox import Sandbox
from tillstar.sinks.table import StoredTable
from tillstar.sinks.warehouse import DIM_ITEM_HISTORY, FACT_SALES, MARTS

BAD_LOAD_TIME = datetime(2026, 4, 5, 6)


def test_interrupted_run_is_logged_once_with_original_counts(
    star_of, warehouse, monkeypatch
):
    first_batch = [make_line("a", "2025-01-01"), make_line("b", None, net_price=1e12)]
    second_batch = [
        make_line(key, "2026-04-04", loaded_at=BAD_LOAD_TIME, sent_date="noon")
        for key in ("a", None)
    ]
    assert extend_fact_with_audit(warehouse, star_of(lines=first_batch)) == {
        "pos_order_lines.net_price": 1
    }
    star = star_of(lines=first_batch + second_batch)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "append_once", stop)
        extend_fact_with_audit(warehouse, star)
    assert extend_fact_with_audit(warehouse, star) == {"pos_order_lines.sent_date": 2}
    assert extend_fact_with_audit(warehouse, star) == {}
    assert collect_rows(warehouse.read(RUN_LOG).drop("seen_before")) == [
        (1, 2, 1, "warned", 2, 0, 2, 2, date(2025, 1, 1)),
        (2, 2, 2, "warned", 2, 1, 2, 3, date(2026, 4, 4)),
        (3, 0, 0, "ok", 0, 0, 0, 3, date(2026, 4, 4)),
    ]


def test_infers_versions_for_early_sales_and_unknown_items(
    star_of, warehouse, monkeypatch
):
    early_lines = [
        make_line("a", "2025-12-20"),
        make_line("b", "2025-12-24", void_flag=1),
    ]
    other_lines = [
        make_line("covered"),
        make_line("undated", None),
        make_line("c", "2026-02-02", item_id="ghost"),
    ]
    star = star_of(
        snapshots=[snapshot()], orders=[make_order()], lines=early_lines + other_lines
    )
    warehouse.publish(DIM_ITEM_HISTORY, star.dim_item_history)
    extend_fact(warehouse, PublishedStar(warehouse, star.raw))
    fact = warehouse.table(FACT_SALES)
    history = warehouse.table(DIM_ITEM_HISTORY)
    files_before = list_data_files(fact)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("tillstar.plans.inference.restate_fact", stop)
        infer_missing_versions(warehouse)

    report_columns = (
        "item_id",
        "valid_from",
        "valid_to",
        "cost",
        "line_count",
        "recovered_margin",
    )
    expected = [
        ("ghost", date(2026, 2, 2), None, None, 1, None),
        ("mug", date(2025, 12, 20), date(2026, 1, 1), 4, 2, 6),
    ]
    assert collect_rows(infer_missing_versions(warehouse), *report_columns) == expected
    files_after = list_data_files(fact)
    assert get_rewritten_partitions(files_before, files_after) == [
        "2025-12-20",
        "2025-12-24",
        "2026-02-02",
    ]
    expected_origins = [("ghost", "inferred"), ("mug", "exported"), ("mug", "inferred")]
    assert collect_rows(history.scan(), "item_id", "origin") == expected_origins
    assert collect_rows(infer_missing_versions(warehouse), *report_columns) == expected
    assert list_data_files(fact) == files_after


def test_rollback_restates_sales_from_other_loads_and_recovers_from_crash(
    spark, star_of, monkeypatch
):
    good_load = {
        "snapshots": [snapshot("mug"), snapshot("pot")],
        "orders": [make_order("o1"), make_order("o2")],
        "lines": [
            make_line("repriced", "2026-02-10"),
            make_line("beside it", "2026-02-11", item_id="pot"),
            make_line("unvoided", "2026-04-01", item_id="pot", order_id="o2"),
            make_line("spared", "2026-04-02", item_id="pot"),
        ],
    }
    bad_load = {
        "snapshots": [
            snapshot(
                "mug", "2026-02-01", cost=9, supplier="Typo", loaded_at=BAD_LOAD_TIME
            )
        ],
        "orders": [make_order("o2", voided=1, loaded_at=BAD_LOAD_TIME)],
        "lines": [make_line("withdrawn", None, loaded_at=BAD_LOAD_TIME)],
    }
    sandbox = Sandbox(
        spark,
        star_of(
            **{name: good_load[name] + bad_load[name] for name in good_load}
        ).raw.folder,
    )
    sandbox.copy_raw()
    build_marts(spark, sandbox.raw.folder, sandbox.warehouse_dir)
    compact_fact(sandbox.warehouse)
    files_before = list_data_files(sandbox.warehouse.table(FACT_SALES))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("tillstar.plans.rollback._restate_sales", stop)
        roll_back_load(spark, sandbox.warehouse_dir, BAD_LOAD_TIME.date())

    report = collect_rows(
        roll_back_load(spark, sandbox.warehouse_dir, BAD_LOAD_TIME.date())
    )
    assert {("fact_sales", 5, 4, 3, 2), ("pos_orders", 3, 2, 1, 0)} < set(report)
    assert get_rewritten_partitions(
        files_before, list_data_files(sandbox.warehouse.table(FACT_SALES))
    ) == [
        "2026-04-01",
        "all",
        "undated",
    ]
    expected = star_of(**good_load)
    for name, spec in MARTS.items():
        assert collect_rows(sandbox.warehouse.read(spec)) == collect_rows(
            expected[name]
        )
    rerun_report_df = roll_back_load(spark, sandbox.warehouse_dir, BAD_LOAD_TIME.date())
    assert collect_rows(rerun_report_df, "rows_removed", "rows_added") == [(0, 0)] * 11
