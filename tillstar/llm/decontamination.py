"""Benchmark decontamination using size-partitioned MinHash containment search.

A document contains an item if it has at least `threshold` of the item's distinct word shingles.
Jaccard similarity is unsuitable because it is low between a short item and a long document. Instead,
only the item is sketched, using its smallest shingle hashes, and all of a document's hashes probe
the sketches. Items are bucketed by size in powers of two. Each bucket's sketch size exceeds the
number of missing shingles allowed for its largest item, so there are no false negatives.
Candidates are then verified against the shingle text. Only built-in Spark functions are used.

Words are lowercased runs of letters, marks and digits, so matching ignores punctuation. A text
shorter than the shingle size yields a single shingle of all its words, so a very short item matches
only a document with exactly those words. Null texts and texts without words never match. Duplicate
benchmark rows count once; items with the same ID but different text count separately.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstar.llm.corpus import (
    to_exact_fraction,
    to_keyed_rows,
    row_key,
    split_by_row_keys,
    sanitize_text,
)
from tillstar.operators.bloom import possibly_in
from tillstar.operators.joins import lookup_join
from tillstar.scratch import Workspace, materialize

WORD = r"[\p{L}\p{M}\p{N}]+"

# Hashes a candidate must share with a sketch, so that a single common phrase is not enough.
MIN_HITS = 3
# Shingles in more than this many items are treated as question templates and sketched last.
TEMPLATE_ITEMS = 16

_RUN = 256


@dataclass(frozen=True)
class Decontaminator:
    """Searches documents for the items of `benchmark`, a table of `item_id` and `text`."""

    benchmark: DataFrame
    shingle_words: int = 5
    threshold: float = 0.8

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `item_id` and `containment` for each distinct document-item match."""
        return self._verified(docs).select(
            "row_key.doc_id", "item.item_id", "containment"
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `contaminated`, `n_items` and maximum `containment` per input row.

        `n_items` and `containment` are 0 for clean documents.
        """
        match_stats = (
            self._verified(docs)
            .groupBy("row_key")
            .agg(count("*").alias("n_items"), F.max("containment").alias("containment"))
        )
        keys = materialize(docs.select(row_key().alias("row_key")))
        return lookup_join(keys, match_stats, ["row_key"]).select(
            "row_key.doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            coalesce("containment", lit(0.0)).alias("containment"),
        )

    def drop_contaminated(self, docs: DataFrame) -> DataFrame:
        """Drop rows that contain a benchmark item, preserving all columns."""
        contaminated_keys = self._verified(docs).select("row_key")
        clean_docs, candidate_docs = split_by_row_keys(docs, contaminated_keys)
        false_positives = to_keyed_rows(candidate_docs).join(
            contaminated_keys, "row_key", "left_anti"
        )
        return clean_docs.union(false_positives.select("row.*"))

    def _verified(self, docs: DataFrame) -> DataFrame:
        """Return `row_key`, `item` and `containment` for each verified match."""
        with Workspace(docs.sparkSession) as work:
            item_shingles = work.save(self._item_shingles())
            sketches = work.save(self._sketches(item_shingles))
            candidate_pairs = work.save(self._candidates(docs, sketches, work))

            candidate_docs = possibly_in(
                docs, row_key(), candidate_pairs.select("row_key")
            )
            doc_shingles = self._shingles(candidate_docs, row_key().alias("row_key"))
            candidate_shingles = possibly_in(
                doc_shingles, "hash", item_shingles.select("hash")
            )
            candidate_shingles = candidate_shingles.select(
                "row_key", "shingle"
            ).distinct()
            return materialize(
                lookup_join(candidate_pairs, item_shingles, ["item"], "inner")
                .join(candidate_shingles, ["row_key", "shingle"])
                .groupBy("row_key", "item", "size")
                .agg(count("*").alias("shared"))
                .filter(col("size") - col("shared") <= self._may_lack(col("size")))
                .select(
                    "row_key",
                    "item",
                    (col("shared") / col("size")).alias("containment"),
                )
            )

    def _shingles(self, texts: DataFrame, key: Column) -> DataFrame:
        """Return one row per `shingle` with the key, `hash` and the text's shingle count (`places`).

        Texts are first split into overlapping chunks of words, so that the rows exploded into
        shingles neither carry nor are computed from the full text.
        """
        words = regexp_extract_all(lower(sanitize_text()), lit(WORD), 0)
        overlap = self.shingle_words - 1

        def count_shingles(column: str) -> Column:
            return greatest(F.size(column) - overlap, lit(1))

        starts = when(
            F.size("words") > 0, sequence(lit(1), count_shingles("words"), lit(_RUN))
        )
        chunks = transform(
            starts, lambda start: F.slice("words", start, _RUN + overlap)
        )
        ngram = [
            get("run", col("place") + offset) for offset in range(self.shingle_words)
        ]
        return (
            texts.select(key, words.alias("words"))
            .withColumn("places", count_shingles("words"))
            .withColumn("run", explode(chunks))
            .withColumn("place", explode(sequence(lit(0), count_shingles("run") - 1)))
            .withColumns({"shingle": concat_ws(" ", *ngram), "hash": xxhash64(*ngram)})
            .drop("words", "run", "place")
        )

    def _item_shingles(self) -> DataFrame:
        item = struct("item_id", xxhash64(sanitize_text()).alias("text_hash")).alias(
            "item"
        )
        shingles = self._shingles(self.benchmark, item).drop("places").distinct()
        return shingles.withColumn("size", count("*").over(Window.partitionBy("item")))

    def _sketches(self, item_shingles: DataFrame) -> DataFrame:
        """Build each item's bottom-k sketch, with a candidate's minimum hit and shingle counts."""
        templates = (
            item_shingles.groupBy("hash").count().filter(col("count") > TEMPLATE_ITEMS)
        )
        rank_window = Window.partitionBy("item").orderBy(
            asc_nulls_first("count"), "hash"
        )
        size = col("size")
        bucket_max_size = F.pow(lit(2), length(F.bin(size))).cast("long") - 1
        sketch_size = least(size, self._may_lack(bucket_max_size) + MIN_HITS)
        return (
            lookup_join(item_shingles, templates, ["hash"])
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= sketch_size)
            .select(
                "hash",
                "item",
                (sketch_size - self._may_lack(size)).alias("min_hits"),
                (size - self._may_lack(size)).alias("min_places"),
            )
        )

    def _candidates(
        self, docs: DataFrame, sketches: DataFrame, work: Workspace
    ) -> DataFrame:
        hashes = self._shingles(docs, row_key().alias("row_key")).drop("shingle")
        probes = work.save(
            possibly_in(hashes, "hash", sketches.select("hash")).distinct()
        )
        has_enough_shingles = col("places") >= col("min_places")
        return (
            lookup_join(probes, sketches, ["hash"], "inner", where=has_enough_shingles)
            .groupBy("row_key", "item", "min_hits")
            .count()
            .filter(col("count") >= col("min_hits"))
            .select("row_key", "item")
        )

    def _may_lack(self, size: Column) -> Column:
        """Return the maximum number of an item's `size` shingles that a match can be missing."""
        tolerance = 1 - to_exact_fraction(self.threshold)
        return call_function(
            "div", size * tolerance.numerator, lit(tolerance.denominator)
        )
