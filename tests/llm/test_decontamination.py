"""Test the containment search against a brute-force comparison of all document-item pairs."""

from collections import Counter

import pytest
import regex

from tests.llm.support import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    random_text,
    shingle_set,
    table,
)
from tests.support import collect_rows
from tillstar.llm.decontamination import Decontaminator
from tillstar.schemas import LONG, TEXT

QUESTIONS = [random_text(size, size) for size in (5, 9, 14, 19, 20, 35, 36, 70, 300)]
TEMPLATED_QUESTIONS = [
    f"which of the following is true of {random_text(n % 9, n)}" for n in range(30)
]
EDGE_CASE_ITEMS = [(1, QUESTIONS[1]), (None, "One, ID"), (7, None), (8, "?")]
ITEMS = [*enumerate(QUESTIONS + TEMPLATED_QUESTIONS), *EDGE_CASE_ITEMS]

pytestmark = pytest.mark.usefixtures("built_ins_only")


def build_corpus():
    leaks = [
        apply_random_edits(item, n % 4, n)
        for item in QUESTIONS + TEMPLATED_QUESTIONS[:9]
        for n in range(6)
    ]
    leaks += [" ".join(QUESTIONS[2].split()[:size]) for size in (11, 12)]
    leaks += [QUESTIONS[3].upper().replace(" ", ",\n"), " ".join(QUESTIONS), ""]
    texts = [
        f"{random_text(50, 1000 + n)} {leak} {random_text(50, 2000 + n)}"
        for n, leak in enumerate(leaks)
    ]
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (904, QUESTIONS[4]),
        *[(None, QUESTIONS[5])] * 40,
    ]


ROWS = build_corpus()


def expected_containment_scores(text):
    def get_shingles(text):
        return shingle_set(
            regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()), 5
        )

    doc_shingles = get_shingles(text)
    counts = [
        (len(shingles & doc_shingles), len(shingles))
        for _, item in set(ITEMS)
        if (shingles := get_shingles(item))
    ]
    return [overlap / size for overlap, size in counts if 5 * overlap >= 4 * size]


@pytest.fixture
def decontaminator(spark):
    return Decontaminator(table(spark, ITEMS, item_id=LONG, text=TEXT))


def test_report_matches_brute_force(spark, decontaminator):
    doc_scores = [(doc_id, expected_containment_scores(text)) for doc_id, text in ROWS]
    expected = [
        (doc_id, bool(s), len(s), max(s, default=0)) for doc_id, s in doc_scores
    ]
    assert any(row[-1] == 0.8 for row in expected)
    assert Counter(collect_rows(decontaminator.report(table(spark, ROWS)))) == Counter(
        expected
    )


def test_keeps_clean_rows_that_share_an_id_with_contaminated_rows(
    spark, decontaminator, as_if_large
):
    docs = table(spark, ROWS)
    clean_df = decontaminator.drop_contaminated(docs)
    assert clean_df.columns == docs.columns
    expected = [row for row in ROWS if not expected_containment_scores(row[1])]
    assert Counter(collect_rows(clean_df, "doc_id", "text")) == Counter(expected)


def test_matches_include_item_ids(spark, decontaminator):
    docs = table(spark, [(5, f"{random_text(100_000)} {QUESTIONS[1]}")] * 2)
    assert collect_rows(decontaminator.matches(docs)) == [(5, 1, 1.0)]


def test_empty_benchmark_keeps_all_rows(spark):
    decontaminator = Decontaminator(table(spark, [], item_id=LONG, text=TEXT))
    assert decontaminator.drop_contaminated(
        table(spark, EDGE_CASE_ROWS)
    ).count() == len(EDGE_CASE_ROWS)
