"""Test the parity-sketch similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_words,
    apply_random_edits,
    random_text,
    shingle_set,
    table,
)
from tests.support import collect_rows
from tillstar.llm.batches import mix64
from tillstar.llm.jaccard import JaccardJoin
from tillstar.llm.parity import ParityScheme


def build_corpus():
    """Build clusters with outliers, a transitive chain, boilerplate, short texts and threshold ties."""
    texts = [
        apply_random_edits(random_text(size, size), n % 7, n)
        for size in (15, 66, 130, 260)
        for n in range(25)
    ]
    words = random_text(400, 1).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 120, 4)]
    texts += [f"{random_text(80, 2)} {random_text(n, 100 + n)}" for n in range(30)]
    texts += [random_text(n % 14, n, vocabulary=2) for n in range(60)]
    texts += [" ".join("abcdefghijklmn"[:size]) for size in range(7, 15)] + [
        "A B",
        "a\tb",
    ]
    return list(enumerate(reversed(texts))) + EDGE_CASE_ROWS


ROWS = build_corpus()


def brute_force(width, threshold):
    """Return shingle sets, similarity edges and each row's connected component, by index in ROWS."""
    sets = [shingle_set(ascii_words(text), width) for _, text in ROWS]
    edges = [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if (overlap := len(sets[i] & sets[j]))
        and Fraction(overlap, len(sets[i]) + len(sets[j]) - overlap)
        >= Fraction(str(threshold))
    ]
    components = [frozenset([index]) for index in range(len(sets))]
    for i, j in edges:
        merged = components[i] | components[j]
        for index in merged:
            components[index] = merged
    return sets, edges, components


def min_doc_id(row_indices):
    return min({ROWS[index][0] for index in row_indices} - {None}, default=None)


def assert_components(spark, join):
    sets, _, components = brute_force(join.shingle_words, join.threshold)
    expected = [
        (row[0], len(s), min_doc_id(c)) for row, s, c in zip(ROWS, sets, components)
    ]
    assert Counter(collect_rows(join.components(table(spark, ROWS)))) == Counter(
        expected
    )


def test_components_match_brute_force(spark):
    assert_components(spark, JaccardJoin(3, 0.9))


def test_small_tiles_and_salted_joins_preserve_components(spark, as_if_large):
    assert_components(spark, JaccardJoin(2, 0.6, chunk_sets=2))


def test_keeps_one_row_per_component(spark):
    docs = table(spark, ROWS)
    deduped_df = JaccardJoin().drop_near_copies(docs)
    assert deduped_df.columns == docs.columns
    expected = Counter(
        (min_doc_id(component),) for component in set(brute_force(5, 0.8)[2])
    )
    assert Counter(collect_rows(deduped_df, "doc_id")) == expected


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    sets, edges, _ = brute_force(5, 0.8)
    set_ids = [
        min_doc_id(n for n, other in enumerate(sets) if other == shingles)
        for shingles in sets
    ]
    expected = {
        tuple(sorted((set_ids[a], set_ids[b]))) for a, b in edges if sets[a] != sets[b]
    }
    pairs_df, members_df = JaccardJoin(chunk_sets=1).pairs(table(spark, ROWS))
    assert sorted(collect_rows(pairs_df)) == sorted(expected)
    assert set(collect_rows(members_df)) == {
        (row[0], n) for row, n, s in zip(ROWS, set_ids, sets) if s
    }


def test_prunes_boilerplate_only_candidates_before_tiling(spark, monkeypatch):
    tiled_counts = []
    original_tiles = JaccardJoin._tiles

    def spy_on_tiles(join, members_df, *args):
        tiled_counts.append(members_df.count())
        return original_tiles(join, members_df, *args)

    monkeypatch.setattr(JaccardJoin, "_tiles", spy_on_tiles)
    rows = [
        (doc_id, f"{random_text(85)} {random_text(15, doc_id, 10**9)}")
        for doc_id in range(1, 3_000)
    ]
    components_df = JaccardJoin(chunk_sets=16).components(table(spark, rows))
    assert (
        components_df.filter("doc_id != component_id").isEmpty()
        and tiled_counts[0] < 300
    )


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    shared=st.integers(1, 3000),
    split=st.floats(0, 1),
    threshold=st.sampled_from([Fraction(9, 10), Fraction(4, 5), Fraction(1, 3)]),
    seed=st.integers(0, 2**40),
)
def test_shared_blocking_keys_exceed_spare_count_at_threshold(
    shared, split, threshold, seed
):
    scheme = ParityScheme(1, threshold)
    max_difference = scheme.max_difference(shared)
    hashes = mix64(seed + np.arange(shared + max_difference))
    split_index = round(split * max_difference)
    left = np.sort(hashes[split_index:])
    right = np.sort(hashes[: shared + split_index])
    right_keys = {band["band"]: band["keys"] for band in scheme.block_keys(right)}
    assert scheme.is_linked(left, right)
    assert not max_difference or any(
        len(np.intersect1d(band["keys"], right_keys.get(band["band"], [])))
        > band["spare"]
        for band in scheme.block_keys(left)
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        JaccardJoin(threshold=0).components(table(spark, []))
