"""Test the toxicity classifier's predictions on held-out rows."""

import zlib
from collections import Counter

import pytest

from tests.llm.support import EDGE_CASE_ROWS, random_text, sample_rows, table
from tests.support import collect_rows
from tillstar.llm import queries
from tillstar.llm.toxicity import train_toxicity_model
from tillstar.schemas import INT, LONG

# Insults made up for the test.
INSULTS = ("grubbleface", "snarkwit", "dölpelhirn")


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=LONG, toxic=INT)


@pytest.fixture(params=[1_000, 0], ids=["labels broadcast", "labels joined"])
def model(spark, request, monkeypatch):
    monkeypatch.setattr("tillstar.llm.toxicity.BROADCAST_LABELS", request.param)
    rows = [
        (n, f"{random_text(30, n)} {INSULTS[n % 3] if n % 4 == 0 else ''}")
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    labels += [(0, 0), (1, None), (None, 1), (900, 0), (903, 0), (903, 0), (12345, 1)]
    return train_toxicity_model(
        table(spark, rows + EDGE_CASE_ROWS), make_labels_df(spark, labels), 300
    )


def test_detects_insults_regardless_of_case_word_form_or_position(spark, model):
    toxic_rows = [
        (1, "SNARKWITS!"),
        (2, f"{random_text(50_000, 2)} du Dölpelhirn"),
        (904, "grubbleface"),
    ]
    docs = table(spark, toxic_rows + EDGE_CASE_ROWS)
    scores = collect_rows(model.score(docs))
    assert sorted(doc_id for doc_id, _, predicted in scores if predicted) == [1, 2, 904]
    assert len(scores) == docs.count() and all(
        0 <= score <= 1 for _, score, _ in scores
    )

    clean_df = model.drop_toxic(docs)
    assert clean_df.columns == docs.columns
    assert Counter(collect_rows(clean_df, "doc_id", "text")) == Counter(EDGE_CASE_ROWS)


def test_model_without_labels_keeps_all_rows(spark):
    untrained_model = train_toxicity_model(table(spark, []), make_labels_df(spark, []))
    assert untrained_model.drop_toxic(table(spark, EDGE_CASE_ROWS)).count() == len(
        EDGE_CASE_ROWS
    )
    assert untrained_model.score(table(spark, [])).isEmpty()


def test_held_out_recall_and_precision_on_sample_corpus(spark, sample_dirs):
    scored_df = queries.toxicity_scores(spark, f"{sample_dirs}/sf0.1")
    scores = {row.doc_id: row for row in scored_df.collect()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in scores.items()
    )
    labels = sample_rows(sample_dirs, "labels", "sf0.1")
    confusion_matrix = Counter(
        (toxic, scores[n].predicted) for n, _, toxic in labels if scores[n].held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )
