"""Tests for staging, dimension, fact and summary models, using small hand-checkable inputs."""

import hashlib
import math
from datetime import date, datetime
from decimal import Decimal

from tests.messy import BAD_TIMES
from tests.support import (
    assert_matches_sql,
    configured,
    get_executed_plan,
    collect_rows,
    measure_shuffle_rows,
    collect_values,
)
from tests.tables import make_line, make_order, snapshot
from tillstar import schemas
from tillstar.definitions import load_definition
from tillstar.models.dimensions import (
    Calendar,
    calendar_days,
    get_versions_from_history,
)
from tillstar.models.sales import with_category_labels
from tillstar.models.sales import build_daily_summary
from tillstar.models.staging import STAGE_LINES
from tillstar.models.star import Star
from tillstar.sinks.warehouse import MARTS

JAN = date(2026, 1, 1)
FEB = date(2026, 2, 1)
MAR = date(2026, 3, 1)


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def make_monthly_snapshots(attribute, *values):
    """Build consecutive monthly snapshots of an item, one for each value of `attribute`."""
    return [
        snapshot(export_date=f"2026-{month:02}-01 09:00:00", **{attribute: value})
        for month, value in enumerate(values, start=1)
    ]


class TestStaging:
    def test_invalid_timestamps_become_null_and_are_counted(self, star_of):
        star = star_of(lines=[make_line(sent_date=text) for text in BAD_TIMES])
        assert collect_values(star.stage_order_lines, "sent_at") == [None] * len(
            BAD_TIMES
        )
        cast_failures_df = STAGE_LINES.conversion_losses(star.pos_order_lines).filter(
            "lost_values > 0"
        )
        assert collect_rows(cast_failures_df, "column_name", "lost_values") == [
            ("sent_at", len(BAD_TIMES) - 1)
        ]

    def test_preserves_timestamp_in_dst_gap(self, star_of):
        star = star_of(orders=[make_order(opened="2026-03-08T02:30:00.25")])
        assert collect_values(star.stage_orders, "opened_at") == [
            datetime(2026, 3, 8, 2, 30, 0, 250000)
        ]

    def test_amounts_use_decimal_half_up_rounding(self, star_of):
        amounts = {
            "a": 1.005,
            "b": -2.675,
            "c": 99999999.995,
            "d": math.nan,
            "e": math.inf,
        }
        star = star_of(
            lines=[make_line(key, net_price=amount) for key, amount in amounts.items()]
        )
        staged = collect_rows(star.stage_order_lines, "item_selection_id", "net_price")
        assert [amount for _, amount in staged] == [
            Decimal("1.01"),
            Decimal("-2.68"),
            *[None] * 3,
        ]

    def test_snapshot_key_hashes_raw_timestamp(self, star_of):
        star = star_of(snapshots=[snapshot()])
        keys = collect_values(star.stage_item_snapshots, "item_snapshot_key")
        assert keys == [md5("mug|2026-01-01 09:00:00")]


class TestHistory:
    def test_reverted_value_creates_new_version(self, star_of):
        history_df = star_of(
            snapshots=make_monthly_snapshots("cost", 4, 5, 4, 4)
        ).dim_item_history
        assert collect_rows(
            history_df, "valid_from", "valid_to", "cost", "item_history_key"
        ) == [
            (JAN, FEB, 4, md5("mug|2026-01-01")),
            (FEB, MAR, 5, md5("mug|2026-02-01")),
            (MAR, None, 4, md5("mug|2026-03-01")),
        ]

    def test_change_detection_is_null_safe_except_for_name(self, star_of):
        supplier_star = star_of(
            snapshots=make_monthly_snapshots("supplier", "Clay Works", None, None)
        )
        name_star = star_of(
            snapshots=make_monthly_snapshots("name", "Blue Mug", None, None)
        )
        assert collect_values(supplier_star.dim_item_history, "valid_from") == [
            JAN,
            FEB,
        ]
        assert collect_values(name_star.dim_item_history, "valid_from") == [
            JAN,
            FEB,
            MAR,
        ]

    def test_barcode_change_keeps_max_barcode_without_new_version(self, star_of):
        star = star_of(snapshots=make_monthly_snapshots("barcode", "b", "a", None))
        assert collect_rows(star.dim_item, "valid_from", "barcode") == [(JAN, "b")]

    def test_item_removed_from_catalog_stays_current(self, star_of):
        star = star_of(snapshots=[snapshot("mug"), snapshot("pot", "2026-02-01")])
        assert collect_values(star.dim_item, "item_id") == ["mug", "pot"]

    def test_same_day_conflicts_resolve_to_one_current_version(self, star_of):
        star = star_of(snapshots=[snapshot(price=price) for price in (12, 10, 11, 10)])
        history_df = star.dim_item_history
        assert collect_rows(history_df, "price", "valid_to") == [
            (10, JAN),
            (11, JAN),
            (12, None),
        ]
        assert collect_rows(star.item_versions) == collect_rows(
            get_versions_from_history(history_df)
        )


class TestFact:
    def test_valid_from_is_inclusive(self, star_of):
        days = ("2025-12-31", "2026-01-31", "2026-02-01")
        star = star_of(
            snapshots=make_monthly_snapshots("cost", 4, 5),
            lines=[make_line(day, day) for day in days],
        )
        costs = collect_rows(star.fact_sales, "item_selection_id", "extended_cost")
        assert costs == list(zip(days, (None, 4, 5)))

    def test_void_flags_use_three_valued_logic(self, star_of):
        star = star_of(
            orders=[
                make_order("fine"),
                make_order("fine"),
                make_order("void"),
                make_order("void", voided=2),
            ],
            lines=[
                make_line("a", order_id="fine"),
                make_line("b", order_id="fine", void_flag=1),
                make_line("c", order_id="void"),
                make_line("d", order_id="missing"),
                make_line("e", order_id="missing", void_flag=1),
            ],
        )
        flags = collect_rows(star.fact_sales, "item_selection_id", "is_voided")
        assert flags == list(zip("abcde", (False, True, True, None, True)))
        assert collect_values(star.daily_sales_summary, "line_item_count") == [1]

    def test_margin_ratios(self, star_of):
        costs = {"a": 1.59, "b": 1.51, "free": 4}
        star = star_of(
            snapshots=[snapshot(item, cost=cost) for item, cost in costs.items()],
            lines=[
                make_line(item_id=item, net_price=0 if item == "free" else 1.6)
                for item in costs
            ],
        )
        ratios = collect_rows(star.fact_sales, "item_id", "margin_pct")
        assert ratios == [("a", 0.0062), ("b", 0.0563), ("free", None)]

    def test_blended_margin_is_ratio_of_sums(self, star_of):
        star = star_of(
            snapshots=[snapshot("mug", cost=5), snapshot("pot", cost=81)],
            orders=[make_order()],
            lines=[
                make_line(item_id="mug", net_price=10),
                make_line(item_id="pot", net_price=90),
            ],
        )
        assert collect_values(star.daily_sales_summary, "blended_margin_pct") == [0.14]

    def test_resolves_labels_when_category_keys_collide(self, star_of):
        labels = {
            "w": ("a|b", "c"),
            "x": ("a", "b|c"),
            "y": ("", "d"),
            "z": (None, "d"),
        }
        star = star_of(
            snapshots=[
                snapshot(item, category_group=group, category=category)
                for item, (group, category) in labels.items()
            ],
            lines=[make_line(item_id=item) for item in labels],
        )
        labelled_df = with_category_labels(
            star.fact_sales, star.dim_category, star.item_versions
        )
        assert collect_rows(labelled_df, "item_id", "category_group", "category") == [
            ("w", "a|b", "c"),
            ("x", "a", "b|c"),
            ("y", "", "d"),
            ("z", None, None),
        ]


def test_build_dim_date(spark, sample_dirs):
    dim_date_df = calendar_days(spark, Calendar())
    assert_matches_sql(
        dim_date_df, load_definition("calendar_days"), sample_dirs / "sf0.001"
    )
    assert calendar_days(spark, Calendar(JAN, FEB)).count() == 32


def test_derived_tables_match_declared_schemas(star_of):
    star = star_of()
    mart_schemas = {name: spec.schema for name, spec in MARTS.items()}
    for name, schema in (
        mart_schemas | {"stage_order_lines": schemas.STAGED_LINES}
    ).items():
        assert star[name].schema.simpleString() == schema.simpleString()


def test_summary_plan_avoids_extra_scans_shuffles_and_columns(spark, sample_dirs):
    plan = get_executed_plan(
        Star.over(spark, str(sample_dirs / "sf0.001")).daily_sales_summary
    )
    assert plan.count("FileScan") == 3
    assert plan.count("Exchange hashpartitioning") == 3
    for unexpected in (
        "NestedLoop",
        "Cartesian",
        "EvalPython",
        "sent_date",
        "barcode",
        "md5",
    ):
        assert unexpected not in plan


def test_salting_preserves_column_pruning_and_predicate_pushdown(
    spark, sample_dirs, as_if_large
):
    sales_df = Star.over(spark, str(sample_dirs / "sf0.001")).counted_sales.filter(
        "qty > 0"
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(sales_df.groupBy("category").sum("margin_amount"))
    for expected in ("_lane", "EqualTo(void_flag,0)", "GreaterThan(qty,0)"):
        assert expected in plan
    for unexpected in ("NestedLoop", "sent_date", "menu_item", "md5"):
        assert unexpected not in plan


def test_pre_aggregation_before_as_of_join_matches_line_level_results(
    star_of, as_if_large
):
    # The largest quantity whose cost does not overflow. The margin overflows for a return only.
    boundary_values = {"item_id": "gold", "qty": 100_000_000}
    lines = [
        make_line(),
        make_line(),
        make_line(net_price=None),
        make_line(qty=None),
        make_line(item_id=None),
    ]
    lines += [
        make_line(**boundary_values),
        make_line(**boundary_values, net_price=-2e6),
        make_line(item_id="gold", qty=2_000_000_000),
    ]
    catalog = [snapshot(), snapshot("gold", cost=99_999_999.99)]
    star = star_of(snapshots=catalog, orders=[make_order()], lines=lines)
    assert collect_values(star.summed_sales(), "lines") == [1, 1, 1, 1, 1, 1, 2]
    assert collect_rows(star.daily_sales_summary) == collect_rows(
        build_daily_summary(star.labelled_sales)
    )


def test_batch_shuffles_only_matching_order_headers(star_of, as_if_large):
    headers = [make_order(f"o{i}") for i in range(1000)]
    star = star_of(snapshots=[snapshot()], orders=headers, lines=[make_line()])
    sales_df = star.sales_of_batch(star.pos_order_lines)
    assert max(measure_shuffle_rows(sales_df)) < 10
    assert collect_rows(sales_df) == collect_rows(star.labelled_sales)
