"""Tests for the ML models: holdout accuracy, data leakage and reproducibility."""

from datetime import date, timedelta

import pytest

from tests.support import collect_rows, run_sql, collect_values
from tests.tables import make_line, make_order, snapshot
from tillstar.insights import queries
from tillstar.insights.baskets import suggestions
from tillstar.insights.categorize import suggest_categories
from tillstar.insights.forecast import backtest_demand, forecast_demand
from tillstar.insights.segments import FEATURES, segment_items
from tillstar.insights.successors import likely_successors
from tillstar.insights.voids import score_void_risk
from tillstar.models.star import Star


@pytest.fixture(scope="module")
def data_dir(sample_dirs):
    return str(sample_dirs / "sf0.01")


class TestForecast:
    def test_outperforms_mean_baseline(self, spark, data_dir):
        forecast_pdf = queries.category_demand_forecast(spark, data_dir).toPandas()
        abs_error = (
            (forecast_pdf.forecast_units - forecast_pdf.actual_units).abs().sum()
        )
        assert (
            forecast_pdf.date_key.nunique() == 28
            and (forecast_pdf.forecast_units >= 0).all()
        )
        assert (
            abs_error
            < 0.9
            * (forecast_pdf.baseline_units - forecast_pdf.actual_units).abs().sum()
        )

    def test_learns_weekly_seasonality_without_leakage(self, star_of):
        saturdays = [date(2026, 1, 3) + timedelta(weeks=week) for week in range(9)]
        sales = [make_line(export_date=str(day), qty=7) for day in saturdays[:-1]]
        sales += [
            make_line(export_date=str(saturdays[-1]), qty=500),
            make_line(qty=None),
        ]
        star = star_of(snapshots=[snapshot()], orders=[make_order()], lines=sales)
        backtest_rows = collect_rows(
            backtest_demand(star, horizon_days=7), "actual_units", "forecast_units"
        )
        assert backtest_rows == [(0, 0)] * 6 + [(500, pytest.approx(7))]

    def test_constant_sales_produce_constant_forecast(self, star_of):
        sales = [
            make_line(export_date=f"2026-03-{day:02}", qty=3) for day in range(1, 15)
        ]
        star = star_of(snapshots=[snapshot()], orders=[make_order()], lines=sales)
        forecast_rows = collect_rows(
            forecast_demand(star, horizon_days=2), "date_key", "forecast_units"
        )
        assert forecast_rows == [
            (date(2026, 3, day), pytest.approx(3)) for day in (15, 16)
        ]


class TestCategorySuggestions:
    def test_holdout_accuracy(self, spark, data_dir):
        items_pdf = queries.category_suggestion(spark, data_dir).toPandas()
        holdout_pdf = items_pdf[items_pdf.role == "test"]
        assert items_pdf.item_id.is_unique and items_pdf.confidence.between(0, 1).all()
        assert (holdout_pdf.category == holdout_pdf.suggested_category).mean() > 0.7

    def test_ignores_holdout_labels_and_handles_null_features(self, star_of):
        # Only "a" is in the holdout set: its MD5 starts with 0, unlike those of "b", "c" and "d".
        star = star_of(
            snapshots=[
                snapshot("a", name="Green Spade", category="Secret"),
                snapshot("b", name="Steel Spade", category="Tools"),
                *[snapshot(item, name="Blue Mug", category="Cups") for item in "cd"],
                snapshot("e", name=None, supplier=None, price=None, category=None),
            ]
        )
        predictions = collect_rows(
            suggest_categories(star), "item_id", "role", "suggested_category"
        )
        assert predictions == [("a", "test", "Tools"), ("e", "unlabelled", "Cups")]


class TestVoidRisk:
    def test_voided_orders_score_higher(self, spark, data_dir):
        orders_pdf = queries.void_risk_scores(spark, data_dir).toPandas()
        voided_count = orders_pdf.is_voided.sum()
        u_statistic = (
            orders_pdf.void_score.rank()[orders_pdf.is_voided].sum()
            - voided_count * (voided_count + 1) / 2
        )
        assert orders_pdf.void_score.between(0, 1).all()
        assert u_statistic / (voided_count * (len(orders_pdf) - voided_count)) > 0.7

    def test_void_label_does_not_leak_into_score(self, star_of):
        def collect_scores(voided):
            training_orders = [
                make_order("p1", voided=1),
                make_order("p2", total=None, opened=None),
            ]
            star = star_of(
                orders=[
                    *training_orders,
                    make_order("new", "2026-03-02", voided=voided),
                ]
            )
            return collect_rows(score_void_risk(star), "order_id", "void_score")

        assert collect_scores(0) == collect_scores(1) != []


def test_segments_have_low_variance_and_are_independent_of_partitioning(
    spark, data_dir
):
    segments_df = queries.item_segments(spark, data_dir)
    items_pdf = segments_df.toPandas()
    scaled_features = items_pdf[list(FEATURES)].apply(
        lambda values: (values - values.mean()) / values.std()
    )
    residuals = scaled_features - scaled_features.groupby(items_pdf.segment).transform(
        "mean"
    )
    assert set(items_pdf.segment) == set(range(6))
    assert (residuals**2).to_numpy().sum() < 0.45 * (
        scaled_features**2
    ).to_numpy().sum()
    assert collect_rows(
        segment_items(segments_df.drop("segment").repartition(5))
    ) == collect_rows(segments_df)


class TestBasketSuggestions:

    def test_small_catalog_suggests_all_eligible_items_with_co_purchases_first(
        self, star_of
    ):
        baskets = {"o1": "ab", "o2": "ab", "o3": "c", "o4": "c", "o5": "d"}
        star = star_of(
            orders=[make_order(order_id) for order_id in baskets],
            lines=[
                make_line(order_id=order_id, item_id=item)
                for order_id in baskets
                for item in baskets[order_id]
            ],
        )
        actual = collect_rows(suggestions(star, min_baskets=2).drop("score"))
        assert [
            "".join(map(str, row)) for row in actual
        ] == "a1b a2c b1a b2c c1a c2b".split()


class TestSuccessors:
    def test_matches_most_similar_item_without_barcode_link(self, star_of):
        january = [
            snapshot("old", name="Blue Mug"),
            snapshot("relabelled", name="Tea Pot", barcode="kept"),
            snapshot("gone", name="Garden Hose"),
            snapshot("nameless", name=None),
        ]
        february = [
            snapshot("new", "2026-02-01", name="New BLUE mug", price=11),
            snapshot("dearer", "2026-02-01", name="New Blue Mug", price=30),
            snapshot("same barcode", "2026-02-01", name="Tea Pot", barcode="kept"),
            snapshot(
                "elsewhere", "2026-02-01", name="Garden Hose", ledger_key="s2/catalog"
            ),
            snapshot("also nameless", "2026-02-01", name=None),
        ]
        successors_df = likely_successors(star_of(snapshots=january + february))
        assert collect_rows(successors_df, "old_item_id", "new_item_id") == [
            ("old", "new")
        ]

    def test_falls_back_to_next_candidate_when_best_is_already_matched(self, star_of):
        january = [snapshot("a", price=10), snapshot("b", price=11)]
        february = [
            snapshot(item_id, "2026-02-01", price=p)
            for item_id, p in (("c", 11.5), ("d", 12.5))
        ]
        successors_df = likely_successors(star_of(snapshots=january + february))
        links = collect_rows(successors_df, "old_item_id", "new_item_id", "score")
        assert links == [("a", "d", 0.96), ("b", "c", 0.9913)]

    def test_matches_many_same_name_items_one_to_one(self, star_of):
        january = [snapshot(f"old {i}") for i in range(500)]
        february = [snapshot(f"new {i}", "2026-02-01", price=11) for i in range(500)]
        successors_df = likely_successors(star_of(snapshots=january + february))
        old_ids, new_ids = zip(
            *collect_rows(successors_df, "old_item_id", "new_item_id")
        )
        assert len(old_ids) == len(set(old_ids)) == len(set(new_ids)) == 500

    def test_recovers_links_when_barcodes_are_masked(self, spark, data_dir):
        _, expected_links = run_sql(
            """
            SELECT old.item_id, new.item_id
            FROM {recreated_item_lineage} AS old JOIN {recreated_item_lineage} AS new
            ON new.product_id = old.product_id AND new.generation = old.generation + 1
            WHERE new.first_seen > old.last_seen
            """,
            data_dir,
        )
        star = Star.over(spark, data_dir)
        snapshots_df = star.item_snapshots
        star.item_snapshots = snapshots_df.withColumn(
            "barcode", snapshots_df["item_id"]
        )
        predicted_links = set(
            collect_rows(likely_successors(star), "old_item_id", "new_item_id")
        )
        true_positives = predicted_links.intersection(expected_links)
        assert len(true_positives) > 0.9 * len(expected_links) and len(
            true_positives
        ) > 0.85 * len(predicted_links)


def test_empty_input_returns_no_rows(star_of):
    star = star_of()
    for model in (backtest_demand, suggest_categories, score_void_risk, suggestions):
        assert model(star).isEmpty()
    assert (
        collect_values(queries.item_segments(star.spark, star.raw.folder), "segment")
        == []
    )
