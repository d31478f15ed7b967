"""Tests that approximate metrics stay within their error bounds."""

import pytest

from tests.messy import generate_messy_tables
from tests.support import collect_rows, run_sql
from tests.tables import write_tables
from tillstar.quality.queries import raw_column_profile
from tillstar.reports import queries
from tillstar.schemas import TEXT
from tillstar.sources.feeds import FEEDS


@pytest.fixture(scope="module")
def data_dir(sample_dirs, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("messy")
    return write_tables(
        output_dir, base=sample_dirs / "sf0.01", **generate_messy_tables()
    )


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_profile(spark, data_dir):
    profile_queries = [f"""
        SELECT '{feed.table}', '{field.name}', count(*), count(*) - count({field.name}),
               if({field.dataType == TEXT},
                  count(*) FILTER (replace({field.name}::TEXT, ' ', '') = ''), NULL),
               if({field.dataType == TEXT}, max(length({field.name}::TEXT)), NULL),
               count(DISTINCT {field.name})
        FROM {feed.table}
        """ for feed in FEEDS for field in feed.export_schema]
    _, exact_rows = run_sql(" UNION ALL ".join(profile_queries), data_dir)
    expected = [
        (*stats, approx_count(distinct_count)) for *stats, distinct_count in exact_rows
    ]
    assert collect_rows(raw_column_profile(spark, data_dir)) == expected


def test_column_profile_includes_empty_tables(spark, tmp_path):
    profile_df = raw_column_profile(spark, write_tables(tmp_path))
    assert (
        collect_rows(profile_df, "row_count", "null_count", "approx_distinct")
        == [(0, 0, 0)] * 32
    )
