"""Detect license names, notices and full license texts in documents by template matching."""

from collections.abc import Iterable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm.batches import Batches, slice_text_batches
from tillstar.llm.corpus import select_texts
from tillstar.llm.license_texts import KNOWN_LICENSES
from tillstar.llm.templates import Match, Template, TemplateScanner

_SCAN_SCHEMA = (
    "doc_id long, n_words long, matches array<struct<label: string, start: long, end: long>>, "
    "coverage double"
)
_MATCHES_TYPE = pa.list_(
    pa.struct({"label": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def scan_licenses(
    docs_df: DataFrame, templates: Iterable[tuple[str, str]] = KNOWN_LICENSES
) -> DataFrame:
    """Return `doc_id`, `n_words`, license `matches` and `coverage` for each input row.

    `templates` are (label, markup) pairs. A template matches when all its required words appear in
    order. Each match has the template's `label` and a zero-based word span [`start`, `end`).
    Matches from different templates may overlap. `coverage` is the fraction of words in any match.

    Texts that are null or contain no words have no matches and coverage 0. Duplicate rows are
    scanned independently. Runs in a single pass without a shuffle.
    """
    scanner = TemplateScanner([Template(label, markup) for label, markup in templates])
    return select_texts(docs_df).mapInArrow(
        partial(_scan, scanner=scanner), _SCAN_SCHEMA
    )


def _scan(batches: Batches, scanner: TemplateScanner) -> Batches:
    for batch in slice_text_batches(batches):
        n_words, doc_matches = scanner.scan(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": n_words,
                "matches": pa.array(
                    [list(map(vars, matches)) for matches in doc_matches], _MATCHES_TYPE
                ),
                "coverage": list(map(_count_covered_words, doc_matches))
                / n_words.clip(1),
            }
        )


def _count_covered_words(matches: list[Match]) -> int:
    return len(
        {word_idx for match in matches for word_idx in range(match.start, match.end)}
    )
