"""Test exact deduplication against a dictionary-based reference implementation."""

from collections import Counter, defaultdict

import pytest

from tests.llm.support import EDGE_CASE_ROWS, table
from tests.support import collect_rows
from tillstar.llm.corpus import ascii_lower
from tillstar.llm.exact import ExactDeduplicator

ROWS = [(doc_id, f"text {doc_id % 150}") for doc_id in range(200)] + EDGE_CASE_ROWS

pytestmark = pytest.mark.usefixtures("built_ins_only")


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return {
        text: (min(set(ids) - {None}, default=None), len(ids))
        for text, ids in groups.items()
    }


@pytest.mark.parametrize("hash_bytes", [16, 1], ids=["128 bits", "colliding hashes"])
def test_deduplicates_only_byte_identical_texts(spark, hash_bytes):
    deduplicator = ExactDeduplicator(hash_bytes=hash_bytes)
    groups = expected_duplicate_groups(ROWS)
    docs = table(spark, ROWS)
    actual = collect_rows(deduplicator.groups(docs), "doc_id", "keep_id", "group_size")
    assert Counter(actual) == Counter(
        (doc_id, *groups[text or ""]) for doc_id, text in ROWS
    )

    deduped_df = deduplicator.drop_copies(docs)
    assert deduped_df.columns == docs.columns
    row_counts = Counter(
        (doc_id, text or "")
        for doc_id, text in collect_rows(deduped_df, "doc_id", "text")
    )
    assert row_counts == Counter((doc_id, text) for text, (doc_id, _) in groups.items())


def test_ignores_only_ascii_case_and_keeps_largest_id(spark, as_if_large):
    rows = [(1, "Café"), (2, "cAFé"), (3, "CAFÉ"), (None, "café")]
    rows += [(doc_id, "hot") for doc_id in range(9, 99)]
    deduplicator = ExactDeduplicator(ascii_lower, keep_largest=True)
    groups_df = deduplicator.groups(table(spark, rows)).filter("kept")
    assert collect_rows(groups_df, "doc_id", "group_size") == [(2, 3), (3, 1), (98, 90)]
    assert collect_rows(deduplicator.drop_copies(table(spark, rows)), "doc_id") == [
        (2,),
        (3,),
        (98,),
    ]


def test_empty_input_has_no_groups(spark):
    assert ExactDeduplicator().groups(table(spark, [])).isEmpty()
