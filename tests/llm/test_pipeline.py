"""Test the pipeline end to end on synthetic data, and queries against their SQL definitions."""

import duckdb
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, apply_random_edits, random_text, table
from tests.support import collect_rows, rows_approx_equal
from tillstar.definitions import load_definition
from tillstar.llm import queries
from tillstar.schemas import INT, LONG, TEXT
from tillstar.scratch import materialize


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    question = random_text(30, -1)
    original = random_text(300, 500)
    # The insult is made up for the test.
    rows = [
        (n, random_text(40, n) + (" you snarkwit" if n < 40 else ""))
        for n in range(2, 150)
    ]
    rows += enumerate(
        [original, original, apply_random_edits(original, 2, 0), original.upper()], 500
    )
    rows += [(600, f"{random_text(200, 600)} {question}"), *EDGE_CASE_ROWS]
    tables = {
        "documents": table(spark, rows),
        "labels": table(
            spark, [(n, int(n < 40)) for n in range(5, 145)], doc_id=LONG, toxic=INT
        ),
        "benchmark": table(spark, [(1, question)], item_id=LONG, text=TEXT),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_pipeline_packs_only_clean_documents(spark, data_dir):
    packed_df = (
        corpus_pipeline.run(spark, data_dir).filter("piece = 0").select("doc_id")
    )
    expected_ids = [*range(40, 150), 500, -5, 900, 902, 903, 904, 904, 905, 906, None]
    assert sorted(str(row.doc_id) for row in packed_df.collect()) == sorted(
        map(str, expected_ids)
    )


def test_all_stages_handle_empty_input(spark, data_dir):
    empty_df = materialize(table(spark, []))
    results = [stage(spark, empty_df, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])


@pytest.mark.parametrize(
    "name", ["exact_copies", "near_copy_components", "benchmark_contamination"]
)
def test_query_matches_sql_definition(spark, sample_dirs, name):
    sf_dir = sample_dirs / "sf0.001"
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{sf_dir}/{table_name}.parquet").create_view(table_name)
        result = conn.sql(load_definition(name))
        expected_columns = result.columns
        expected = result.fetchall()
    actual_df = getattr(queries, name)(spark, str(sf_dir))
    assert actual_df.columns == expected_columns and rows_approx_equal(
        sorted(collect_rows(actual_df)), sorted(expected)
    )
