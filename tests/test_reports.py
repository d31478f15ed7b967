"""Tests for reports and audits against hand-calculated results, mostly boundary cases."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import collect_rows
from tests.tables import make_line, make_order, snapshot
from tillstar.quality import loads
from tillstar.reports import items, margins, revenue

TOTAL, MONEY = "decimal(38,2)", "decimal(10,2)"
MONDAY, TUESDAY, WEDNESDAY = (datetime(2026, 3, day, 6) for day in (2, 3, 4))


def assert_result(df, expected_types, expected_rows):
    assert [dtype for _, dtype in df.dtypes] == expected_types
    assert collect_rows(df) == expected_rows


def test_monthly_margin_bridge_reconciles(star_of):
    catalog = [
        *map(snapshot, ("mug", "gone", "new")),
        snapshot("mug", "2026-02-01", cost=5),
    ]
    lines = [
        make_line(export_date="2026-01-10", qty=2, net_price=20),
        make_line(export_date="2026-01-10", item_id="gone", net_price=7),
        make_line(export_date="2026-02-10", qty=3, net_price=36),
        make_line(export_date="2026-02-10", item_id="new", net_price=9),
        make_line(export_date="2026-02-11", qty=-1, net_price=-12),
    ]
    # Mug effects: 1 extra unit at January's margin of 6, and 3 units with price up 2 and cost up 1.
    assert_result(
        margins.monthly_bridge(
            star_of(snapshots=catalog, orders=[make_order()], lines=lines)
        ),
        ["date", TOTAL, "double", "double", "double", TOTAL, TOTAL, TOTAL],
        [
            (date(2026, 1, 1), 0, 0, 0, 0, 15, 0, 15),
            (date(2026, 2, 1), 15, 6, 6, -3, 5, 3, 26),
        ],
    )


def test_abc_thresholds_are_inclusive_at_80_and_95_percent(star_of):
    revenues = {"a": 50, "b": 30, "c": 15, "d": 5, "returned": -3, None: 99}
    lines = [
        make_line(item_id=item, net_price=net_price)
        for item, net_price in revenues.items()
    ]
    assert_result(
        items.abc_classes(star_of(orders=[make_order()], lines=lines)),
        ["string", TOTAL, "bigint", "double", "string"],
        [
            ("a", 50, 1, 0.5, "A"),
            ("b", 30, 2, 0.8, "A"),
            ("c", 15, 3, 0.95, "B"),
            ("d", 5, 4, 1, "C"),
        ],
    )


def test_revenue_anomaly_requires_score_above_five(star_of):
    days = [str(date(2026, 1, 1) + timedelta(days=offset)) for offset in range(29)]
    lines = [
        make_line(export_date=day, item_id=item, net_price=net_price)
        for item, last_day_revenue in (("mug", 105), ("pot", 105.01))
        for day, net_price in zip(days, [99, 101] * 14 + [last_day_revenue])
    ]
    catalog = [snapshot("mug"), snapshot("pot", category="Pots")]
    assert_result(
        revenue.revenue_anomalies(
            star_of(snapshots=catalog, orders=[make_order()], lines=lines)
        ),
        ["date", "string", "string", TOTAL, "double", "double", "double"],
        [(date(2026, 1, 29), "Kitchen", "Pots", Decimal("105.01"), 100, 1, 5.01)],
    )


def test_price_change_effects_compare_28_days_before_and_after(star_of):
    change_date = date(2026, 3, 1)
    qty_by_offset = {-29: 1, -28: 2, -1: 4, 0: 8, 27: 16, 28: 32}
    lines = [
        make_line(
            export_date=str(change_date + timedelta(days=offset)),
            qty=qty,
            net_price=10 * qty,
        )
        for offset, qty in qty_by_offset.items()
    ]
    catalog = [snapshot(), snapshot(export_date=str(change_date), price=12)]
    assert_result(
        margins.price_change_effects(
            star_of(snapshots=catalog, orders=[make_order()], lines=lines)
        ),
        ["string", "date", MONEY, MONEY, "bigint", "bigint", TOTAL, TOTAL],
        [("mug", change_date, 10, 12, 6, 24, 36, 144)],
    )


def test_lists_only_versions_priced_strictly_below_cost(star_of):
    prices = {"2026-01-01": 4, "2026-02-01": 3, "2026-03-01": 2}
    catalog = [snapshot(export_date=day, price=price) for day, price in prices.items()]
    lines = [
        make_line(export_date=day, net_price=3) for day in ("2026-01-31", "2026-02-28")
    ]
    assert_result(
        margins.versions_below_cost(
            star_of(snapshots=catalog, orders=[make_order()], lines=lines)
        ),
        ["string", "string", "date", "date", MONEY, MONEY, "bigint", TOTAL, TOTAL],
        [
            ("mug", "Blue Mug", date(2026, 2, 1), date(2026, 3, 1), 3, 4, 1, 3, -1),
            ("mug", "Blue Mug", date(2026, 3, 1), None, 2, 4, 0, 0, 0),
        ],
    )


def test_line_at_high_water_mark_is_late_but_only_new_ids_are_lost(star_of):
    second_load = {
        "a": "2026-03-01",
        "b": "2026-02-26",
        None: "2026-03-01",
        "c": "2026-03-02",
    }
    lines = [make_line("a"), make_line("undated", None)]
    lines += [
        make_line(line_id, day, loaded_at=TUESDAY)
        for line_id, day in second_load.items()
    ]
    assert_result(
        loads.summarize_late_lines(star_of(lines=lines).pos_order_lines),
        ["timestamp_ntz", "date", "bigint", "bigint", "bigint", TOTAL, "bigint", "int"],
        [
            (MONDAY, date(1900, 1, 1), 2, 1, 0, 0, 0, None),
            (TUESDAY, date(2026, 3, 1), 4, 0, 3, 30, 1, 3),
        ],
    )


def test_file_is_late_when_ingestion_lag_reaches_two_days(star_of):
    ingestion_times = {
        "s1/20260301": MONDAY,
        "s1/20260303": WEDNESDAY,
        "s2/20260301": TUESDAY,
    }
    ledger = [
        {
            "ledger_key": f"{folder}/OrderDetails.csv",
            "source_type": "pos_orders",
            "ingested_at": ingested_at,
        }
        for folder, ingested_at in ingestion_times.items()
    ]
    assert_result(
        loads.compute_freshness(star_of(ledger=ledger).raw.ledger()),
        ["string", "string", "bigint", "bigint", "int", "date", "int"],
        [
            ("s1", "pos_orders", 2, 0, 1, date(2026, 3, 3), 0),
            ("s2", "pos_orders", 1, 1, 2, date(2026, 3, 1), 2),
        ],
    )


def test_reexport_is_compared_with_first_load_only(star_of):
    lines = [
        make_line("same"),
        make_line("corrected"),
        make_line("dropped"),
        make_line("once", ledger_key="other"),
    ]
    lines += [
        make_line("passing", loaded_at=TUESDAY),
        make_line("same", loaded_at=WEDNESDAY),
    ]
    lines += [make_line("corrected", net_price=12.5, loaded_at=WEDNESDAY)]
    assert_result(
        loads.diff_reexports(star_of(lines=lines).pos_order_lines),
        ["string", "timestamp_ntz", "timestamp_ntz", "bigint", "bigint", TOTAL],
        [("s1/20260301/ItemSelectionDetails.csv", MONDAY, WEDNESDAY, 1, 2, -7.5)],
    )
