"""Tests for the data quality checks and row quarantine."""

from collections import Counter
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, length, sha2

from tests.messy import generate_messy_tables
from tests.support import collect_rows, rows_approx_equal, measure_shuffle_bytes
from tests.tables import make_line, make_order, snapshot
from tillstar.models.dimensions import Calendar
from tillstar.operators.rows import union_all
from tillstar.operators.violations import find_duplicate_values
from tillstar.plans.build import TABLE_NAMES
from tillstar.quality.checks import run_checks
from tillstar.quality.quarantine import (
    clean_raw_tables,
    list_quarantined_rows,
    quarantine_table,
)
from tillstar.quality.queries import check_margin_bounds
from tillstar.quality.suite import CHECKS
from tillstar.schemas import columns
from tillstar.session import create_local_dataframe
from tillstar.sinks.warehouse import Warehouse
from tillstar.sources.feeds import FEEDS


def test_suite_has_41_distinct_checks():
    assert Counter(check.name for check in set(CHECKS)) == {
        "not_null": 23,
        "unique": 12,
        "relationships": 3,
        "version_overlap": 1,
        "margin_bounds": 1,
        "negative_net_price": 1,
    }


def test_margin_bounds_are_inclusive(spark, star_of):
    costs = {"free": 0, "double": 200, "subsidised": -0.01, "ruinous": 200.01}
    catalog = [snapshot(item, cost=cost) for item, cost in costs.items()]
    lines = [make_line(item, item_id=item, net_price=100) for item in costs]
    lines.append(make_line("void", item_id="ruinous", void_flag=1))
    star = star_of(snapshots=catalog, orders=[make_order()], lines=lines)
    violations = collect_rows(
        check_margin_bounds(spark, star.raw.folder), "item_selection_id", "margin_pct"
    )
    assert violations == [("ruinous", -1.0001), ("subsidised", 1.0001)]


def test_each_check_detects_its_injected_violation(spark, star_of):
    star = star_of(snapshots=[snapshot()], orders=[make_order()], lines=[make_line()])
    star.calendar = Calendar(first_day=date(2026, 3, 1))
    invalid_values = {
        "stage_order_lines": {"order_id": "unknown"},
        "dim_item_history": {"valid_from": date(2026, 2, 1)},
        "fact_sales": {
            "item_history_key": "unknown",
            "date_key": date(2000, 1, 1),
            "margin_pct": -1.0001,
            "net_price": -1,
        },
    }
    invalid_tables = {}
    for name in TABLE_NAMES:
        valid_row = star[name].first().asDict()
        rows = [
            valid_row,
            valid_row | invalid_values.get(name, {}),
            dict.fromkeys(valid_row),
        ]
        schema = columns(**{field.name: field.dataType for field in star[name].schema})
        invalid_tables[name] = create_local_dataframe(
            spark, [tuple(row.values()) for row in rows], schema
        )

    report = run_checks(invalid_tables, CHECKS)
    assert report.failures == dict.fromkeys(CHECKS, 1)
    assert report.row_counts == dict.fromkeys(TABLE_NAMES, 3)


def test_cleaning_is_lossless_and_idempotent(spark, star_of, warehouse, tmp_path):
    raw = star_of(**generate_messy_tables()).raw
    cleaned = clean_raw_tables(raw, warehouse)
    for feed in FEEDS:
        combined_df = union_all(
            [cleaned.rows(feed), warehouse.read(quarantine_table(feed))]
        )
        assert rows_approx_equal(
            collect_rows(combined_df.drop("reason")), collect_rows(raw.rows(feed))
        )
    reasons = list_quarantined_rows(warehouse).agg(collect_set("reason")).first()[0]
    assert set(reasons) == {"missing_id", "bad_date", "superseded", "orphan"}

    second_warehouse = Warehouse(spark, str(tmp_path / "second"))
    clean_raw_tables(cleaned, second_warehouse)
    assert list_quarantined_rows(second_warehouse).isEmpty()


def test_uniqueness_check_shuffles_only_hashes_of_long_keys(spark, as_if_large):
    num_keys = 20_000
    ids_df = spark.range(num_keys).union(spark.range(2))
    keys_df = ids_df.select(sha2(col("id").cast("string"), 256).alias("key"))
    duplicates_df = find_duplicate_values(keys_df, "key")
    assert measure_shuffle_bytes(spark, duplicates_df.collect) < 16 * num_keys
    assert collect_rows(duplicates_df) == sorted(
        (row.key, 2) for row in keys_df.take(2)
    )


def test_hash_collisions_are_not_reported_as_duplicates(
    spark, as_if_large, monkeypatch
):
    xxhash64 = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda value: xxhash64(length(value)))
    keys_df = spark.createDataFrame([[letter * 40] for letter in "abcc"], "key string")
    assert collect_rows(find_duplicate_values(keys_df, "key")) == [("c" * 40, 2)]
