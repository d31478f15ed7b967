"""Exact deduplication: group by a 128-bit hash, then compare the bytes within each group.

Only built-in Spark functions are used. The first shuffle contains only hashes. Texts are shuffled
only for documents that share a hash, and identical texts are aggregated map-side, so a text with
a billion duplicates reaches its reducer once per input partition.

Null text is treated as empty text. Repeated rows count as duplicates. A null id is kept only if its
group has no non-null id. Empty input produces an empty result.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    sha2,
    struct,
    substring,
    unhex,
)

from tillstar.llm.corpus import doc_id, sanitize_text
from tillstar.operators.bloom import possibly_in, surely_not_in
from tillstar.operators.joins import lookup_join
from tillstar.scratch import materialize


@dataclass(frozen=True)
class ExactDeduplicator:
    """Deduplicates documents whose texts are byte-identical after `normalize`.

    Each group keeps its smallest id, or its largest with `keep_largest`. The grouping hash is the
    first `hash_bytes` of the SHA-256; a shorter hash is slower but never changes the result.
    """

    normalize: Callable[[Column], Column] = lambda text: text
    keep_largest: bool = False
    hash_bytes: int = 16

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and the binary `sha256` per input row.

        `kept` is true if the row's id is its group's `keep_id`, including for repeats of that row.
        """
        digests = self._digests(docs)
        candidates = self._contents(
            possibly_in(docs, doc_id(), _find_duplicate_candidate_ids(digests))
        )
        hash_groups = materialize(
            self._by_content(candidates)
            .groupBy("hash")
            .agg(
                count("*").alias("texts"),
                F.min("keep_id").alias("keep_id"),
                F.sum("group_size").alias("group_size"),
            )
            .filter(col("group_size") > 1)
        )
        assignments = lookup_join(digests, hash_groups, ["hash"])
        collisions = hash_groups.filter(col("texts") > 1).select("hash")
        if not collisions.isEmpty():
            colliding = materialize(candidates.join(collisions, "hash", "left_semi"))
            resolved = lookup_join(
                colliding, self._by_content(colliding), ["hash", "content"]
            )
            assignments = assignments.filter("texts IS NULL OR texts = 1").unionByName(
                resolved, True
            )

        keep_id = coalesce("keep_id", "doc_id")
        return assignments.select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            keep_id.eqNullSafe(col("doc_id")).alias("kept"),
            "sha256",
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Return exactly one row per distinct text, preserving all columns."""
        candidate_ids = materialize(_find_duplicate_candidate_ids(self._digests(docs)))
        candidates = self._contents(
            possibly_in(docs, doc_id(), candidate_ids), struct("*").alias("row")
        )
        sort_key = bitwise_not("doc_id") if self.keep_largest else col("doc_id")
        first_row = min_by("row", struct(isnull("doc_id"), sort_key)).alias("row")
        deduplicated = (
            candidates.groupBy("hash", "content").agg(first_row).select("row.*")
        )
        return surely_not_in(docs, doc_id(), candidate_ids).union(deduplicated)

    def _contents(self, docs: DataFrame, *extra_cols: Column) -> DataFrame:
        content = self.normalize(sanitize_text()).cast("binary")
        return (
            docs.select(doc_id().alias("doc_id"), content.alias("content"), *extra_cols)
            .withColumn("sha256", unhex(sha2("content", 256)))
            .withColumn("hash", substring("sha256", 1, self.hash_bytes))
        )

    def _digests(self, docs: DataFrame) -> DataFrame:
        return materialize(self._contents(docs).drop("content"))

    def _by_content(self, contents: DataFrame) -> DataFrame:
        agg_fn = F.max if self.keep_largest else F.min
        return contents.groupBy("hash", "content").agg(
            agg_fn("doc_id").alias("keep_id"), count("*").alias("group_size")
        )


def _find_duplicate_candidate_ids(digests: DataFrame) -> DataFrame:
    """Return the ids of all potential duplicates. May include a few false positives."""
    duplicate_hashes = (
        digests.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    return possibly_in(digests, "hash", duplicate_hashes).select("doc_id")
