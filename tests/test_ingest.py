"""Tests for reading and ingesting export files. Malformed file contents are synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    stop,
)
from tillstar.ingest import queries
from tillstar.schemas import DOUBLE, TEXT, columns
from tillstar.session import create_local_dataframe
from tillstar.sinks.warehouse import INGESTION_LEDGER
from tillstar.sources.landing import extract_files
from tillstar.sources.tasks import iter_csv_chunks


@settings(database=None, deadline=None, derandomize=True)
@given(
    rows=st.lists(
        st.lists(st.text('a,"\r\n', max_size=4), min_size=2, max_size=3), max_size=6
    ),
    piece_bytes=st.integers(1, 12),
)
def test_csv_chunks_split_on_record_boundaries(rows, piece_bytes):
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows(rows)
    chunks = iter_csv_chunks(io.BytesIO(buffer.getvalue().encode()), piece_bytes)
    readers = [csv.reader(io.StringIO(chunk.decode(), newline="")) for chunk in chunks]
    assert [row for reader in readers for row in reader] == rows


def test_extract_files_rejects_path_traversal(spark, tmp_path):
    schema = columns(ledger_key=TEXT, file_mtime=DOUBLE, content=TEXT)
    with pytest.raises(Exception, match="outside the landing folder"):
        extract_files(
            create_local_dataframe(spark, [("../escaped", 0.0, "")], schema),
            str(tmp_path / "landing"),
        )
    assert not (tmp_path / "escaped").exists()
