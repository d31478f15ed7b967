"""Tests for the generic operators, checked against brute-force Python implementations."""

import random
from collections import Counter
from datetime import date
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    floor,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from tests.support import configured, get_executed_plan, collect_rows
from tillstar.operators import bloom, itemsets, rows
from tillstar.operators.bloom import possibly_in, surely_not_in
from tillstar.operators.components import connected_components
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import rank_rows
from tillstar.operators.violations import find_overlapping_intervals
from tillstar.schemas import DATE, LONG, TEXT, columns
from tillstar.session import create_local_dataframe


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE shuffle partition coalescing to simulate a large table."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


class TestLookupJoin:
    @pytest.fixture
    def sides(self, spark):
        """Return skewed facts (one third with key 0, one third null) and a lookup DataFrame."""
        key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
        facts_df = spark.range(6000, numPartitions=24).select(key.alias("key"))
        lookup_df = spark.range(0, 6000, 2).select(col("id").alias("key"), -col("id"))
        return facts_df, lookup_df

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_unsalted_join(self, sides, as_if_large, how):
        facts_df, lookup_df = sides
        salted_df = lookup_join(facts_df, lookup_df, ["key"], how)
        assert "_lane" in get_executed_plan(salted_df)
        assert collect_rows(salted_df) == collect_rows(
            facts_df.join(lookup_df, "key", how)
        )

    def test_spreads_hot_key_across_partitions(self, sides, as_if_large, uncoalesced):
        key_partitions_df = lookup_join(*sides, ["key"]).select(
            "key", spark_partition_id()
        )
        [(_, max_row_count)] = Counter(collect_rows(key_partitions_df)).most_common(1)
        assert max_row_count < 1000

    def test_spreads_duplicate_rows_from_single_file_across_partitions(
        self, spark, sides, as_if_large, uncoalesced, tmp_path
    ):
        sides[0].coalesce(1).write.parquet(str(tmp_path), "overwrite")
        joined_df = lookup_join(spark.read.parquet(str(tmp_path)), sides[1], ["key"])
        [(_, max_row_count)] = Counter(
            collect_rows(joined_df, "key", spark_partition_id())
        ).most_common(1)
        assert max_row_count < 1000 and "SPARK_PARTITION_ID" not in get_executed_plan(
            joined_df
        )

    def test_broadcasts_small_lookup(self, sides):
        plan = get_executed_plan(lookup_join(*sides, ["key"]))
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan

    def test_small_input_prunes_large_lookup_before_aggregation(self, spark):
        small_df = spark.range(3).select((col("id") - 1).alias("key"))
        lookup_df = (
            spark.range(3_000_000).groupBy((col("id") % 1_000_000).alias("key")).count()
        )
        joined_df = lookup_join(small_df, lookup_df, ["key"])
        assert get_executed_plan(joined_df).index("partial_count") < get_executed_plan(
            joined_df
        ).index("LeftSemi")
        assert collect_rows(joined_df) == [(-1, None), (0, 3), (1, 3)]

    def test_rejects_full_outer_join(self, sides):
        with pytest.raises(ValueError):
            lookup_join(*sides, ["key"], "full")


@pytest.mark.parametrize(
    ("words", "most_strangers"), [(2**20, 5), (2**8, 200), (1, 9_000)]
)
def test_bloom_filter_splits_rows_without_false_negatives(
    spark, monkeypatch, words, most_strangers
):
    monkeypatch.setattr(bloom, "MAX_WORDS", words)
    keys_df = spark.range(10_000).select(nullif("id", lit(0)).alias("key"))
    members_df = keys_df.filter("key % 10 = 0 OR key IS NULL")
    candidates, excluded = (
        collect_rows(filter_fn(keys_df, "key", members_df))
        for filter_fn in (possibly_in, surely_not_in)
    )
    assert (
        set(collect_rows(members_df)) <= set(candidates)
        and len(candidates) <= 1_000 + most_strangers
    )
    assert Counter(candidates + excluded) == Counter(collect_rows(keys_df))


class TestRanking:
    @pytest.fixture
    def scores(self):
        rng = random.Random(1)
        return [
            (rng.choice(["big"] * 4 + ["b", None]), rng.randrange(30), n)
            for n in range(400)
        ]

    def test_row_numbers_and_running_totals(self, spark, scores, uncoalesced):
        df = create_local_dataframe(
            spark, scores, columns(team=TEXT, score=LONG, id=LONG)
        )
        ranked_df = rank_rows(
            df,
            ["score", "id"],
            "place",
            within=["team"],
            running_totals={"sum": "score"},
        )
        expected = set()
        for team in ("big", "b", None):
            team_rows = sorted(row[1:] for row in scores if row[0] == team)
            running_totals = accumulate(score for score, _ in team_rows)
            expected |= {
                (team, *row, n, total)
                for n, (row, total) in enumerate(zip(team_rows, running_totals), 1)
            }
        assert Counter(collect_rows(ranked_df)) == Counter(expected)

    def test_tied_rows_share_rank(self, spark, scores, uncoalesced):
        df = create_local_dataframe(
            spark, scores, columns(team=TEXT, score=LONG, id=LONG)
        )
        ranked_df = rank_rows(df, [desc("score")], "place", share_ties=True)
        for score, rank in collect_rows(ranked_df, "score", "place"):
            assert rank == 1 + sum(other_score > score for _, other_score, _ in scores)


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    nodes = random.Random(2).sample(range(1000), 200)
    path = nodes[:100]
    star = nodes[100:190]
    cycle = nodes[190:]
    edges = [
        *zip(path, path[1:]),
        *zip(cycle, cycle[1:] + cycle),
        *((star[0], n) for n in star),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges * 2, columns(a=LONG, b=LONG))
    )
    expected = [
        (n, min(component))
        for component in (path, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert Counter(collect_rows(components_df)) == Counter(expected)


@pytest.mark.parametrize("bulk_size", [50, 3])
def test_frequent_itemsets_are_exact_with_and_without_bulk_baskets(
    spark, monkeypatch, bulk_size
):
    monkeypatch.setattr(itemsets, "BULK_SIZE", bulk_size)
    monkeypatch.setattr(itemsets, "BLOCK_ITEMS", 2)
    rng = random.Random(3)
    baskets = [rng.sample("abcdefghijkl", rng.randint(1, 5)) for _ in range(200)]
    baskets += [list("wxyz")] * 6 + [list("stuv")] * 5 + [list("abcdefghijkl")]
    basket_items = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    itemsets_df = itemsets.find_frequent_itemsets(
        create_local_dataframe(spark, basket_items, columns(basket=TEXT, item=TEXT)), 6
    )
    support_counts = Counter(
        subset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
    expected = [
        (list(subset), count) for subset, count in support_counts.items() if count >= 6
    ]
    assert sorted(collect_rows(itemsets_df)) == sorted(expected)


def test_bulk_basket_counts_toward_support_without_pair_explosion(spark):
    # Enumerating all pairs of the bulk basket's 100,000 items would produce five billion rows.
    items_df = spark.range(100_000).select("id", col("id").cast("string").alias("item"))
    small_baskets_df = items_df.select(
        floor(col("id") / 2).cast("string").alias("basket"), "item"
    )
    bulk_basket_df = items_df.select(lit("tab").alias("basket"), "item")
    pairs_df = itemsets.find_frequent_itemsets(
        small_baskets_df.union(bulk_basket_df), 2, max_size=2
    ).filter(F.size("items") == 2)
    assert collect_rows(pairs_df.groupBy("basket_count").count()) == [(2, 50_000)]


@pytest.mark.parametrize("tabs", [2, 200])
def test_bulk_baskets_generate_no_candidate_pairs(spark, monkeypatch, tabs):
    candidate_counts = []
    original_extend = itemsets._extend

    def extend_spy(*args):
        candidate_counts.append(original_extend(*args).count())
        return original_extend(*args)

    def make_baskets(size):
        basket = concat(lit(f"{size}-"), floor(col("id") / size)).alias("basket")
        return spark.range(tabs * 100).select(
            basket, col("id").cast("string").alias("item")
        )

    monkeypatch.setattr(itemsets, "_extend", extend_spy)
    itemsets_df = itemsets.find_frequent_itemsets(
        make_baskets(2).union(make_baskets(100)), 2, max_size=2
    )
    assert (
        itemsets_df.filter("size(items) = 2 AND basket_count = 2").count() == tabs * 50
    )
    assert candidate_counts == [tabs * 50]


def test_repeat_rows_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(rows, "COPIES_PER_CHUNK", 3)
    counts = {"none": 0, "one": 1, "chunk": 3, "many": 8}
    df = create_local_dataframe(spark, counts.items(), columns(name=TEXT, times=LONG))
    assert Counter(
        name for (name,) in collect_rows(rows.repeat_rows(df, "times"))
    ) == Counter(counts)


def test_overlap_check_ignores_adjacent_and_same_start_intervals(spark):
    jan_1, jan_5, jan_9 = (date(2026, 1, day) for day in (1, 5, 9))
    intervals = [
        *[("touching", jan_1, jan_5), ("touching", jan_5, None)],
        *[("same start", jan_1, jan_5), ("same start", jan_1, jan_9)],
        *[
            ("crossing", jan_1, jan_9),
            ("crossing", jan_1, jan_9),
            ("crossing", jan_5, None),
        ],
    ]
    df = create_local_dataframe(
        spark, intervals, columns(key=TEXT, since=DATE, until=DATE)
    )
    overlaps_df = find_overlapping_intervals(df, ["key"], "since", "until")
    assert collect_rows(overlaps_df) == [("crossing", jan_1, jan_9, jan_5, date.max)]
