"""Test template automata against regexes, and the license scan against a naive phrase search."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_ROWS, random_text, table
from tests.support import collect_rows
from tillstar.llm import queries
from tillstar.llm.license_texts import FAMILY_NAMES
from tillstar.llm.licenses import scan_licenses
from tillstar.llm.templates import Template, TemplateScanner

# The copyright holder is fictional.
ISC_HEADER = """/* Copyright (c) 2019 Ada Example
 * Permission to use, copy, modify, and distribute this software for any purpose with or without
 * fee is hereby granted, provided that the above copyright notice and this permission notice appear
 * in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND EXAMPLE WORKS LTD DISCLAIMS ALL WARRANTIES
 * WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN
 * NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES
 * OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
 * CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
 * PERFORMANCE OF THIS SOFTWARE. */"""

TEMPLATE_REGEXES = {
    "a <<beginOptional>>b <<beginOptional>>c<<endOptional>> b<<endOptional>> a": "a(bc?b)?a",
    'b <<var;name="x";words="1,3">> c <<beginOptional>>c<<endOptional>>': "b.{1,3}cc?",
    '<<beginOptional>>c <<var;name="x";words="0,2">><<endOptional>> a a': "(c.{0,2})?aa",
}


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(st.sampled_from(list(TEMPLATE_REGEXES)), st.text("abc", max_size=14))
def test_automaton_matches_equivalent_regex(markup, letters):
    expected = []
    for start in range(len(letters)):
        ends = range(len(letters), start, -1)
        end = next(
            (
                e
                for e in ends
                if re.fullmatch(TEMPLATE_REGEXES[markup], letters[start:e])
            ),
            None,
        )
        if end and (not expected or start >= expected[-1][1]):
            expected.append((start, end))
    _, [matches] = TemplateScanner([Template("t", markup)]).scan(
        pa.array([" ".join(letters)])
    )
    assert [(match.start, match.end) for match in matches] == expected


@pytest.mark.parametrize(
    "markup", ["<<beginOptional>>a", "a<<endOptional>>", "<<var>>", "a<<b>>"]
)
def test_rejects_invalid_template_markup(markup):
    with pytest.raises(ValueError):
        Template("t", markup)


def test_scan_allows_any_holder_but_requires_mandatory_wording(spark):
    rows = [(1, ISC_HEADER), (2, ISC_HEADER.replace("with or without", "without"))]
    actual = collect_rows(
        scan_licenses(table(spark, rows)), "doc_id", "matches.label", "coverage"
    )
    assert actual == [(1, ["isc-text"], 1), (2, [], 0)]
    assert scan_licenses(table(spark, [])).isEmpty()


def test_counts_license_family_mentions_at_any_position(spark, tmp_path):
    texts = [
        "Licensed under the APACHE-License, Version 2.0; cc_by cc\nby cc",
        "submit license, mit licensed, émit license, mit\u00a0license",
        f"{random_text(80_000)} gnu gnu General Public License",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = Counter()
    for doc_id, text in rows:
        words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        mentions = {
            start: label
            for label, name in FAMILY_NAMES
            for phrase in [name.lower().encode().split()]
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        position_bounds = min(mentions, default=None), max(mentions, default=None)
        labels = ",".join(sorted(set(mentions.values())))
        expected[doc_id, len(words), len(mentions), *position_bounds, labels] += 1
    actual = queries.license_mentions(spark, str(tmp_path)).collect()
    assert Counter(tuple(row[:6]) for row in actual) == expected
    assert {row.labels for row in actual} == {"", "gpl", "apache,apache-2.0,cc-by"}
