"""Main-text extraction from web pages using a model of the DOM tree.

Training labels are embedded in the HTML: the `data-main` attribute marks each main-text element,
and `data-skip` marks boilerplate nested inside one. Neither attribute is exposed to the model.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, xxhash64

from tillstar.llm.batches import Batches, slice_text_batches
from tillstar.llm.corpus import sanitize_text
from tillstar.llm.dom import Node, parse_page
from tillstar.llm.layouts import MAIN, SKIP, generate_training_pages
from tillstar.llm.page_features import extract_node_features
from tillstar.llm.tree_model import BOILERPLATE, CONTENT, WRAPPER, TreeModel

MAX_TRAINING_PAGES = 2_000
THRESHOLD = 0.5

_BLOCKS_TYPE = pa.list_(pa.struct({"text": pa.string(), "content": pa.float64()}))
_SCORED_PAGE_SCHEMA = (
    "page_id long, url string, blocks array<struct<text: string, content: double>>"
)


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts main text from rows of `page_id`, `url` and `html` in one pass, without a shuffle.

    Each input row produces one output row, including duplicates. Null or empty HTML and pages with
    no main text yield an empty string. Malformed HTML is parsed on a best-effort basis.
    """

    model: TreeModel

    @classmethod
    def train(
        cls,
        labelled_pages: DataFrame | None = None,
        max_pages: int = MAX_TRAINING_PAGES,
    ) -> MainTextExtractor:
        """Train on the synthetic pages plus up to `max_pages` of `labelled_pages`, sampled by hash.

        Rows whose `html` has no `data-main` are treated as unlabelled and ignored.
        """
        training_html = generate_training_pages()
        if labelled_pages is not None:
            labelled_df = labelled_pages.select("html").filter(
                col("html").contains(MAIN)
            )
            training_html += [
                row.html
                for row in labelled_df.orderBy(xxhash64("html")).take(max_pages)
            ]
        return cls.fit(training_html)

    @classmethod
    def fit(cls, labelled_html: Iterable[str]) -> MainTextExtractor:
        pages = [parse_page(html) for html in labelled_html]
        return cls(TreeModel.fit(pages, [get_labelled_states(page) for page in pages]))

    def blocks(self, pages: DataFrame) -> DataFrame:
        """Return `page_id`, `url` and the visible `blocks` (`text` and `content` probability)."""
        key_cols = col("page_id").cast("long"), col("url").cast("string")
        html_df = pages.select(*key_cols, sanitize_text("html").alias("html"))
        return html_df.mapInArrow(
            partial(_score_pages, model=self.model), _SCORED_PAGE_SCHEMA
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return `page_id`, `url` and `text`, the predicted content blocks joined by one space."""
        content_blocks = F.filter("blocks", lambda block: block["content"] >= THRESHOLD)
        text = array_join(content_blocks["text"], " ").alias("text")
        return self.blocks(pages).select("page_id", "url", text)


def get_labelled_states(page: list[Node]) -> list[int]:
    """Return each node's labelled state. Of equivalent nested nodes, the innermost is content."""
    states = [CONTENT if MAIN in page[0].attributes else WRAPPER]
    for node in page[1:]:
        is_main = MAIN in node.attributes or states[node.parent] == CONTENT
        states.append(
            CONTENT if is_main and SKIP not in node.attributes else BOILERPLATE
        )
    for index in range(len(page) - 1, 0, -1):
        parent = page[index].parent
        if states[index] < states[parent]:
            states[parent] = WRAPPER
    for index, features in enumerate(extract_node_features(page)[0][1:], 1):
        if not features and states[page[index].parent] == WRAPPER:
            states[index] = WRAPPER
    return states


def _score_pages(batches: Batches, model: TreeModel) -> Batches:
    for batch in slice_text_batches(batches, column="html"):
        pages = [parse_page(html) for html in batch["html"].to_pylist()]
        blocks = [
            [(node.text, prob) for node, prob in zip(page, probs.tolist()) if node.text]
            for page, probs in zip(
                pages, model.content_probabilities(pages), strict=True
            )
        ]
        yield batch.drop_columns("html").append_column(
            "blocks", pa.array(blocks, _BLOCKS_TYPE)
        )
