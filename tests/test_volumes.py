"""Shuffle volume tests. Large values make each full-row shuffle visible in the byte metrics."""

from datetime import date, datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, md5, spark_partition_id, trunc, when

from tests.support import (
    SimulatedCrash,
    configured,
    list_data_files,
    collect_rows,
    measure_shuffle_bytes,
    stop,
)
from tests.tables import make_line, make_order, snapshot
from tillstar.models import queries as models
from tillstar.operators.violations import find_orphan_rows, find_duplicate_values
from tillstar.plans.audit import RUN_LOG, extend_fact_with_audit
from tillstar.plans.build import build_marts, build_with_gates
from tillstar.plans.fact import (
    backfill_fact,
    compact_fact,
    extend_fact,
    merge_new_lines,
    restate_fact,
)
from tillstar.plans.inference import infer_missing_versions
from tillstar.plans.rollback import roll_back_load
from tillstar.plans.summary import INCREMENTAL_SUMMARY, refresh_summary
from tillstar.quality.quarantine import (
    clean_raw_tables,
    cleaned_table,
    list_quarantined_rows,
)
from tillstar.sandbox import Sandbox
from tillstar.scratch import materialize
from tillstar.sinks.table import StoredTable
from tillstar.sinks.warehouse import DAILY_SALES_SUMMARY, DIM_ITEM_HISTORY, FACT_SALES
from tillstar.sources.feeds import LINES

pytestmark = pytest.mark.usefixtures("as_if_large")

ROW_COUNT = 200
ALL_ROWS_BYTES = ROW_COUNT * 4_000
LATER_LOAD = datetime(2026, 7, 2, 6)
AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "10m"}


def bulky(number):
    """Return a large synthetic string, randomized so that shuffle compression cannot shrink it."""
    return Random(number).randbytes(ALL_ROWS_BYTES // ROW_COUNT // 2).hex()


def make_large_lines():
    return [
        make_line(bulky(n), order_id=f"o{n}", item_id=f"i{n}") for n in range(ROW_COUNT)
    ]


@pytest.fixture
def fact(spark, star_of, warehouse):
    """Return a stored fact table with the large lines and one regular line, all on the same day."""
    with configured(spark, AUTO_BROADCAST_CONF):
        extend_fact(warehouse, star_of(lines=[*make_large_lines(), make_line()]))
    return warehouse.writable(FACT_SALES)


def test_header_join_shuffles_only_lines_of_irregular_orders(spark, star_of, warehouse):
    headers = [make_order(f"o{n}") for n in range(2, ROW_COUNT)]
    headers += [
        make_order("o1", voided=None),
        make_order("o2", voided=1),
        make_order(None, voided=1),
    ]
    lines = [
        *make_large_lines(),
        make_line("a", order_id=None),
        make_line("b", order_id="o0", void_flag=1),
    ]
    star = star_of(snapshots=[snapshot()], orders=headers, lines=lines)
    assert (
        measure_shuffle_bytes(spark, lambda: extend_fact(warehouse, star))
        < 2.5 * ALL_ROWS_BYTES
    )
    assert collect_rows(warehouse.read(FACT_SALES)) == collect_rows(star.fact_sales)


def test_rollback_shuffles_only_affected_sales(spark, star_of):
    retained = {
        "snapshots": [snapshot()],
        "orders": [make_order()],
        "lines": [*make_large_lines(), make_line()],
    }
    rolled_back = {
        "snapshots": [
            snapshot(export_date="2026-02-01 09:00:00", cost=9.0, loaded_at=LATER_LOAD)
        ],
        "orders": [make_order("o5", voided=1, loaded_at=LATER_LOAD)],
        "lines": [make_line("stray", order_id=None, loaded_at=LATER_LOAD)],
    }
    sandbox = Sandbox(
        spark, star_of(**{k: retained[k] + rolled_back[k] for k in retained}).raw.folder
    )
    with configured(spark, AUTO_BROADCAST_CONF):
        sandbox.copy_raw()
        build_marts(spark, sandbox.raw.folder, sandbox.warehouse_dir)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: roll_back_load(spark, sandbox.warehouse_dir, LATER_LOAD.date())
    )
    assert shuffle_bytes < ALL_ROWS_BYTES / 2
    for spec in (FACT_SALES, DAILY_SALES_SUMMARY):
        assert collect_rows(sandbox.warehouse.read(spec)) == collect_rows(
            star_of(**retained)[spec.name]
        )


def test_upsert_does_not_shuffle_retained_rows(spark, star_of, fact):
    new_lines = [make_line("l1", "2026-03-02"), make_line("l2"), make_line(None)]
    sales = star_of(lines=new_lines).fact_sales
    assert (
        measure_shuffle_bytes(spark, lambda: fact.delete_insert(sales, ["sales_key"]))
        < ALL_ROWS_BYTES / 2
    )
    assert collect_rows(fact.read()) == collect_rows(
        star_of(lines=make_large_lines() + new_lines).fact_sales
    )


def test_recovery_preserves_retained_rows_after_interrupted_upsert(
    star_of, fact, monkeypatch
):
    new_lines = [make_line("l1", "2026-03-02")]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "_write", stop)
        fact.delete_insert(star_of(lines=new_lines).fact_sales, ["sales_key"])
    fact.recover()
    assert collect_rows(fact.read()) == collect_rows(
        star_of(lines=make_large_lines() + new_lines).fact_sales
    )


def test_publish_shuffles_compact_rows_and_writes_full_clustered_rows(
    spark, star_of, warehouse
):
    snapshots = [snapshot(f"i{n}", category=f"c{n}") for n in range(3)]
    lines = [make_line(f"l{n}", item_id=f"i{n % 3}") for n in range(3_000)]
    sales = star_of(snapshots=snapshots, lines=lines).fact_sales
    # Synthetic keys that cannot be derived from the other columns.
    key_overrides = {
        "l1": ("sales_key", None),
        "l2": ("vendor_key", "AB"),
        "l3": ("vendor_key", "x"),
    }
    for line_id, (name, value) in key_overrides.items():
        is_other_line = col("item_selection_id") != line_id
        sales = sales.withColumn(name, when(is_other_line, col(name)).otherwise(value))
    sales = materialize(sales)
    assert measure_shuffle_bytes(
        spark, lambda: warehouse.publish(FACT_SALES, sales)
    ) < 32 * len(lines)
    assert collect_rows(warehouse.read(FACT_SALES)) == collect_rows(sales)
    [file] = Path(warehouse.table(FACT_SALES).path.mounted_path).rglob("part-*.parquet")
    keys = pq.ParquetFile(file).read()["category_key"].to_pylist()
    assert keys == sorted(keys)


def test_restatement_does_not_shuffle_sales_of_unaffected_items(
    spark, star_of, warehouse, fact
):
    star = star_of(snapshots=[snapshot()], lines=[*make_large_lines(), make_line()])
    warehouse.publish(DIM_ITEM_HISTORY, star.dim_item_history)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: restate_fact(warehouse, star.item_snapshots)
    )
    assert shuffle_bytes < ALL_ROWS_BYTES / 2
    assert collect_rows(fact.read()) == collect_rows(star.fact_sales)


def test_merge_deduplication_shuffles_only_duplicate_lines(spark, star_of, warehouse):
    latest_lines = [
        make_line(f"m{n}", order_id=f"o{n}", menu_item=bulky(n))
        for n in range(ROW_COUNT)
    ]
    latest_lines.append(make_line(qty=2, loaded_at=LATER_LOAD))
    headers = [make_order(f"o{n}") for n in range(ROW_COUNT)]
    star = star_of(
        orders=headers, lines=[*latest_lines, make_line(qty=3), make_line(None)]
    )
    assert (
        measure_shuffle_bytes(spark, lambda: merge_new_lines(warehouse, star))
        < ALL_ROWS_BYTES / 2
    )
    expected = star_of(orders=headers, lines=latest_lines).fact_sales
    assert collect_rows(warehouse.read(FACT_SALES)) == collect_rows(expected)


def test_backfill_does_not_shuffle_old_days_with_deleted_rows(
    spark, star_of, warehouse, fact
):
    recent_lines = [make_line("l2", "2026-09-01"), make_line("l1", "2026-08-30")]
    with configured(spark, AUTO_BROADCAST_CONF):
        extend_fact(warehouse, star_of(lines=recent_lines[:1]))
    star = star_of(lines=[*make_large_lines(), make_line(), *recent_lines])
    assert (
        measure_shuffle_bytes(spark, lambda: backfill_fact(warehouse, star))
        < ALL_ROWS_BYTES / 2
    )
    assert collect_rows(fact.read()) == collect_rows(
        star_of(lines=make_large_lines() + recent_lines).fact_sales
    )


def test_compaction_merges_files_without_a_shuffle(spark, star_of, warehouse, fact):
    days = ("2026-03-05", "2026-04-01", "2026-04-02", "2026-05-01")
    with configured(spark, AUTO_BROADCAST_CONF):
        extend_fact(warehouse, star_of(lines=[make_line(day, day) for day in days]))
    before = collect_rows(fact.read())
    assert (
        measure_shuffle_bytes(spark, lambda: compact_fact(warehouse))
        < ALL_ROWS_BYTES / 2
    )
    assert collect_rows(fact.read()) == before
    assert [len(files) for files in list_data_files(fact).values()] == [1, 1, 1]


def test_cleaning_shuffles_only_duplicate_and_orphan_rows(spark, star_of, warehouse):
    lines = [make_line(f"l{n}", menu_item=bulky(n)) for n in range(ROW_COUNT)]
    lines += [make_line("l1", loaded_at=LATER_LOAD), make_line("stray", order_id="o2")]
    raw = star_of(orders=[make_order()], lines=lines).raw
    assert (
        measure_shuffle_bytes(spark, lambda: clean_raw_tables(raw, warehouse))
        < ALL_ROWS_BYTES / 2
    )
    quarantined = collect_rows(list_quarantined_rows(warehouse), "record_id", "reason")
    assert quarantined == [("l1", "superseded"), ("stray", "orphan")]
    assert warehouse.read(cleaned_table(LINES)).count() == ROW_COUNT


def test_published_fact_shuffles_lines_twice(spark, star_of):
    headers = [make_order(f"o{n}") for n in range(ROW_COUNT)]
    star = star_of(snapshots=[snapshot()], orders=headers, lines=make_large_lines())
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: models.fact_sales(spark, star.raw.folder)
    )
    assert shuffle_bytes < 2.5 * ALL_ROWS_BYTES


def test_order_aggregation_scales_partitions_with_row_count(
    spark, star_of, monkeypatch
):
    monkeypatch.setattr("tillstar.models.orders.ROWS_PER_TASK", 20)
    inputs = {
        "snapshots": [snapshot()],
        "orders": [make_order(f"o{n}") for n in range(ROW_COUNT)],
    }
    lines = [make_line(f"l{n}", order_id=f"o{n}") for n in range(ROW_COUNT)]
    assert (
        star_of(lines=lines, **inputs).fact_orders.rdd.getNumPartitions()
        == 2 * ROW_COUNT // 20
    )

    lines += [make_line(f"m{n}", item_id=f"i{n % 7}") for n in range(ROW_COUNT)]
    with configured(spark, AUTO_BROADCAST_CONF):
        expected_with_skew = collect_rows(star_of(lines=lines, **inputs).fact_orders)
    assert (
        collect_rows(star_of(lines=lines, **inputs).fact_orders) == expected_with_skew
    )


def test_raw_tables_are_copied_into_month_partitions_without_a_shuffle(spark, star_of):
    raw = star_of(
        lines=[
            *make_large_lines(),
            make_line("l2", "2026-05-01"),
            make_line("l3", None),
        ]
    ).raw
    sandbox = Sandbox(spark, raw.folder)
    original_conf = spark.conf.getAll
    assert measure_shuffle_bytes(spark, sandbox.copy_raw) < ALL_ROWS_BYTES / 2
    assert spark.conf.getAll == original_conf
    for day in (None, date(2026, 4, 1)):
        assert collect_rows(sandbox.warehouse.raw.rows(LINES, day)) == collect_rows(
            raw.rows(LINES, day)
        )


def make_matching_orders():
    return [make_order(f"o{n}") for n in range(ROW_COUNT)]


def test_fact_build_and_version_inference_shuffle_lines_once(spark, star_of, warehouse):
    snapshots = [snapshot(f"i{n}") for n in range(1, ROW_COUNT)]
    star = star_of(
        snapshots=snapshots, orders=make_matching_orders(), lines=make_large_lines()
    )
    warehouse.publish(DIM_ITEM_HISTORY, star.dim_item_history)
    shuffle_bytes = measure_shuffle_bytes(spark, lambda: extend_fact(warehouse, star))
    shuffle_bytes += measure_shuffle_bytes(
        spark, lambda: infer_missing_versions(warehouse)
    )
    assert shuffle_bytes < 1.75 * ALL_ROWS_BYTES
    assert (
        warehouse.read(FACT_SALES).dropna(subset="item_history_key").count()
        == ROW_COUNT
    )


def test_month_partitioning_preserves_sales_and_splits_skewed_item(
    star_of, monkeypatch
):
    monkeypatch.setattr("tillstar.operators.joins.ROWS_PER_MONTH_TASK", 50)
    days = ("2026-01-31", "2026-02-01", "2026-02-28", "2026-03-02", "2026-06-01")
    snapshots = [
        snapshot(export_date=f"{d} 09:00:00", cost=n + 1.0) for n, d in enumerate(days)
    ]
    sale_dates = (*days, "2026-01-30", "2026-05-31", "1970-01-01", "2099-12-31", None)
    lines = [
        make_line(day, day, item_id=item)
        for day in sale_dates
        for item in ("mug", "unlisted", None)
    ]
    star = star_of(
        snapshots=snapshots,
        orders=[make_order()],
        lines=lines + [make_line()] * ROW_COUNT,
    )
    sales = star.sales_of(star.pos_order_lines, by_month=True)
    assert collect_rows(sales) == collect_rows(star.labelled_sales)
    partition_counts = (
        sales.groupBy(spark_partition_id(), trunc("date_key", "month"))
        .count()
        .collect()
    )
    assert len({partition_id for partition_id, _, _ in partition_counts}) == len(
        partition_counts
    )
    assert max(count for _, _, count in partition_counts) < 0.6 * ROW_COUNT


def test_retained_rows_are_sorted_in_size_limited_tasks(fact, monkeypatch):
    monkeypatch.setattr(
        "tillstar.sinks.table.SORTED_BYTES_PER_TASK", ALL_ROWS_BYTES // 8
    )
    before = collect_rows(fact.read())
    fact.replace_partitions(
        fact.scan().limit(0), fact.partitions_of(fact.scan()), fact.scan()
    )
    files = Path(fact.path.mounted_path).rglob("part-*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 0.6 * ROW_COUNT
    assert collect_rows(fact.read()) == before


def test_incremental_run_shuffles_new_lines_once(spark, star_of, warehouse):
    with configured(spark, AUTO_BROADCAST_CONF):
        extend_fact(warehouse, star_of(lines=[make_line(bulky(0), "2026-02-01")]))
    star = star_of(
        snapshots=[snapshot()], orders=make_matching_orders(), lines=make_large_lines()
    )
    assert (
        measure_shuffle_bytes(spark, lambda: extend_fact(warehouse, star))
        < 1.5 * ALL_ROWS_BYTES
    )
    assert collect_rows(warehouse.read(FACT_SALES)) == collect_rows(star.fact_sales)


def test_checks_shuffle_hex_keys_as_bytes_and_compare_them_exactly(spark):
    key_count = 20_000
    keys = spark.range(key_count).select(md5(col("id").cast("string")).alias("key"))
    # Synthetic keys that would collide if they were all decoded as hex.
    colliding_keys = ["0a", "0A", "a", "\n", "h\n", "", "é"]
    df = keys.union(
        spark.createDataFrame(
            [[key] for key in [*colliding_keys, None] * 2], "key string"
        )
    )
    duplicates = find_duplicate_values(df, "key")
    orphans = find_orphan_rows(df, "key", keys, "key")
    assert measure_shuffle_bytes(spark, duplicates.collect) < 32 * key_count
    assert sorted(map(tuple, duplicates.collect())) == [
        (key, 2) for key in sorted(colliding_keys)
    ]
    assert sorted(row.key for row in orphans.collect()) == sorted(colliding_keys * 2)


def test_fact_and_summary_together_shuffle_lines_once(spark, star_of, warehouse):
    star = star_of(
        snapshots=[snapshot("i1")],
        orders=make_matching_orders(),
        lines=make_large_lines(),
    )
    shuffle_bytes = measure_shuffle_bytes(spark, lambda: extend_fact(warehouse, star))
    shuffle_bytes += measure_shuffle_bytes(
        spark, lambda: refresh_summary(warehouse, star)
    )
    assert shuffle_bytes < 1.5 * ALL_ROWS_BYTES
    assert collect_rows(warehouse.read(INCREMENTAL_SUMMARY)) == collect_rows(
        star.daily_sales_summary
    )


def test_audited_run_shuffles_lines_once(spark, star_of, warehouse):
    star = star_of(
        snapshots=[snapshot("i1")],
        orders=make_matching_orders(),
        lines=make_large_lines(),
    )
    assert (
        measure_shuffle_bytes(spark, lambda: extend_fact_with_audit(warehouse, star))
        < 1.5 * ALL_ROWS_BYTES
    )
    assert collect_rows(warehouse.read(RUN_LOG), "inserted_rows", "fact_rows") == [
        (ROW_COUNT, ROW_COUNT)
    ]


def test_gated_build_shuffles_lines_once(spark, star_of, tmp_path):
    item_id = "".join(map(bulky, range(20)))
    lines = [make_line(f"l{n}", item_id=item_id) for n in range(ROW_COUNT)]
    raw = star_of(
        snapshots=[snapshot(item_id, barcode="b")], orders=[make_order()], lines=lines
    ).raw
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: build_with_gates(spark, raw.folder, str(tmp_path))
    )
    assert shuffle_bytes < 1.5 * ROW_COUNT * len(item_id)


def test_incremental_run_shuffles_only_snapshots_of_referenced_items(
    spark, star_of, warehouse
):
    catalog = [snapshot(f"i{n}", name=bulky(n)) for n in range(ROW_COUNT)]
    catalog += [snapshot(), snapshot(export_date="2026-06-01 09:00:00", cost=9.0)]
    lines = [make_line(), make_line("l2", "2026-07-01", loaded_at=LATER_LOAD)]
    with configured(spark, AUTO_BROADCAST_CONF):
        extend_fact_with_audit(
            warehouse,
            star_of(snapshots=catalog, orders=[make_order()], lines=lines[:1]),
        )
    star = star_of(snapshots=catalog, orders=[make_order()], lines=lines)
    assert (
        measure_shuffle_bytes(spark, lambda: extend_fact_with_audit(warehouse, star))
        < ALL_ROWS_BYTES / 2
    )
    assert collect_rows(warehouse.read(FACT_SALES)) == collect_rows(star.fact_sales)
