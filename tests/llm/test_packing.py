"""Test bin-packing bounds against the true optimum, and packed sequences with an exact round trip."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_ROWS, random_text, table
from tests.support import collect_rows
from tillstar.llm.bins import best_fit_decreasing, bin_count_lower_bound
from tillstar.llm.packing import split_into_pieces, pack
from tillstar.llm.tokens import tokenize
from tillstar.schemas import LONG


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, rest = lengths[0], lengths[1:]
    options = [
        (*loads[:n], load + first, *loads[n + 1 :])
        for n, load in enumerate((*loads, 0))
    ]
    return min(
        optimal_bin_count(rest, capacity, option)
        for option in options
        if max(option) <= capacity
    )


def validate_and_count_sequences(pieces_df, capacity):
    """Assert that no sequence has gaps, overlaps or exceeds capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_rows(
        pieces_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(database=None, deadline=None, derandomize=True, max_examples=200)
@given(st.lists(st.integers(1, 20), max_size=7), st.integers(20, 25))
def test_optimum_is_between_lower_bound_and_best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        loads = [
            *(Counter(loads) - Counter([best_load])).elements(),
            best_load + length,
        ]
    bin_ids, _ = best_fit_decreasing(np.array(lengths, int), capacity)
    assert sorted(filter(None, np.bincount(bin_ids, lengths))) == sorted(loads)
    assert (
        bin_count_lower_bound(np.array(lengths, int), capacity)
        <= optimal_bin_count(lengths, capacity)
        <= len(loads)
    )


@pytest.mark.parametrize(
    ("lengths", "bins"), [([34] * 30, 15), ([70] * 10 + [31] * 9, 13)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert (
        bin_count_lower_bound(np.array(lengths), 100) == bins > sum(lengths) / 100 + 1
    )


def test_cross_partition_exchanges_reduce_sequence_count(spark):
    rng = Random(1)
    rows = [(i % 500, rng.randint(18, 48)) for i in range(1_500)]
    pieces_df = table(spark, rows, sequence_id=LONG, size=LONG).drop("length")
    pieces_df = pieces_df.withColumnRenamed("size", "length")
    baseline, exchanged = (
        pack(pieces_df, 100, partition_pieces=100, exchanges=n) for n in (0, 2)
    )
    assert validate_and_count_sequences(
        exchanged.pieces, 100
    ) < validate_and_count_sequences(baseline.pieces, 100)
    assert collect_rows(exchanged.pieces, "length", "row") == collect_rows(
        pieces_df, "length", "row"
    )
    for (
        _,
        _,
        num_sequences,
        lower_bound,
        is_optimal,
    ) in exchanged.certificates.collect():
        assert num_sequences >= lower_bound and is_optimal == (
            num_sequences == lower_bound
        )


def test_packing_preserves_all_tokens(spark, encoder):
    boundary_rows = [(size, "a" + " a" * (size - 2)) for size in (63, 64, 65, 128)]
    docs = table(
        spark,
        [(n, random_text(n, n)) for n in range(40)] + boundary_rows + EDGE_CASE_ROWS,
    )
    expected = Counter()
    for doc_id, ids in tokenize(docs, encoder).collect():
        offsets = [0, *reversed(range(len(ids) // 4, 0, -64))]
        for piece, (start, end) in enumerate(zip(offsets, offsets[1:])):
            expected[doc_id, piece, start, ids[4 * start : 4 * end]] += 1

    packing = pack(split_into_pieces(docs, encoder, 64), 64)
    assert (
        Counter(collect_rows(packing.pieces, "doc_id", "piece", "start", "ids"))
        == expected
    )
    sequences = dict(collect_rows(packing.sequences(), "sequence_id", "ids"))
    assert len(sequences) == validate_and_count_sequences(packing.pieces, 64)
    for piece in packing.pieces.collect():
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


@pytest.mark.parametrize("length", ["NULL", "0", "101"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        pack(spark.sql(f"SELECT int({length}) AS length"), 100)
