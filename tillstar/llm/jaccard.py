"""Exact Jaccard similarity self-join on word shingles, using a pigeonhole join of parity sketches.

1. Documents with the same shingle set are collapsed into one *node*.
2. Each node emits block keys from its sketch, per size band (see `parity`). The keys are counted,
   and each node drops its `spare` most frequent ones, which come from boilerplate. Any two matching
   nodes still share at least one key.
3. Each node is compared with a single other node, its *hub*: the most representative node it shares
   a key with. This connects most of a near-duplicate cluster in linear time. The `tie` column
   identifies the resulting partial components.
4. Keys that still span several partial components are merged into *candidate groups* (the
   `neighbourhood` column). These are split into tiles of bounded size, where the remaining pairs
   are filtered by Hamming distance and then verified against their shingle sets.

No step enumerates all pairs in a cluster or collects a cluster in one task. Only cluster members
that do not match its hub and also have little unique text take quadratic time: a few machine words
per pair, distributed across the tiles.

Texts are split into words on ASCII whitespace, with A to Z lowercased. A text shorter than a
shingle produces a single shingle of all its words. Null or blank texts have no shingles and match
nothing, not even each other. Repeated rows count as duplicates. Shingles are compared as 64-bit
hashes and sets as 128-bit hashes. Empty input produces an empty result.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tillstar.llm.batches import Batches, slice_text_batches
from tillstar.llm.corpus import (
    to_exact_fraction,
    to_keyed_rows,
    row_key,
    split_by_row_keys,
    sanitize_text,
)
from tillstar.llm.parity import ParityScheme
from tillstar.operators.bloom import possibly_in, surely_not_in
from tillstar.operators.components import connected_components
from tillstar.operators.joins import lookup_join
from tillstar.scratch import Workspace, materialize

_BAND_TYPE = pa.struct(
    {"band": pa.int32(), "spare": pa.int32(), "keys": pa.list_(pa.int64())}
)
_SKETCH_SCHEMA = (
    "row_key struct<doc_id: long, text_hash: long>, node binary, n_shingles long, "
    "bands array<struct<band: int, spare: int, keys: array<long>>>"
)
_EDGE_SCHEMA = "node binary, other binary"

# Beyond this many chunks, counting a candidate group's shingles is cheaper than tiling all of it.
_LARGE_GROUP_CHUNKS = 8


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose `shingle_words`-word shingle sets meet a Jaccard `threshold`.

    A tile holds two chunks, each limited to about `chunk_sets` sets and `chunk_shingles` shingles.
    These limits bound per-task memory and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    chunk_sets: int = 2_048
    chunk_shingles: int = 2_000_000

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` per input row.

        `component_id` is the smallest non-null id in the row's connected component.
        """
        with Workspace(docs.sparkSession) as work:
            grouped = self._grouped(docs, work)
            component_id = coalesce("first.doc_id", "row_key.doc_id").alias(
                "component_id"
            )
            return materialize(
                grouped.select("row_key.doc_id", "n_shingles", component_id)
            )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Return exactly one row per component (the smallest id), preserving all columns."""
        with Workspace(docs.sparkSession) as work:
            grouped = self._grouped(docs, work).filter(col("first").isNotNull())
            grouped = materialize(grouped.select("row_key", "first"))
        unique_docs, candidates = split_by_row_keys(docs, grouped.select("row_key"))
        drop_keys = (
            grouped.filter(col("row_key") != col("first")).select("row_key").distinct()
        )
        deduplicated = (
            to_keyed_rows(candidates)
            .dropDuplicates(["row_key"])
            .join(drop_keys, "row_key", "anti")
        )
        return unique_docs.union(deduplicated.select("row.*"))

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct shingle sets, and the document-to-set mapping.

        The first DataFrame has `left_id` and `right_id`, the second `doc_id` and `set_id`. A set is
        identified by its smallest document id. Unlike components, the number of pairs can grow
        quadratically with cluster size.
        """
        with Workspace(docs.sparkSession) as work:
            sketches = work.save(self._sketch(docs))
            edges = self._links(docs, sketches, work, spanning=False)
            members = sketches.filter("n_shingles > 0").select("node", "row_key.doc_id")
            set_ids = work.save(
                members.groupBy("node").agg(F.min("doc_id").alias("set_id"))
            )
            edges_with_ids = lookup_join(work.save(edges), set_ids, ["node"])
            edges_with_ids = lookup_join(
                edges_with_ids, set_ids.toDF("other", "other_id"), ["other"]
            )
            endpoints = sort_array(array("set_id", "other_id"))
            pairs = edges_with_ids.select(
                endpoints[0].alias("left_id"), endpoints[1].alias("right_id")
            ).distinct()
            return materialize(pairs), materialize(
                lookup_join(members, set_ids, ["node"]).drop("node")
            )

    @property
    def _scheme(self) -> ParityScheme:
        return ParityScheme(self.shingle_words, to_exact_fraction(self.threshold))

    def _grouped(self, docs: DataFrame, work: Workspace) -> DataFrame:
        """Return `row_key`, `n_shingles` and the component's `first` key (null for singletons)."""
        sketches = work.save(self._sketch(docs))
        roots = connected_components(self._links(docs, sketches, work, spanning=True))
        assignments = lookup_join(sketches.drop("bands"), roots, ["node"])
        assignments = work.save(
            assignments.withColumn("root", coalesce("root", "node")).drop("node")
        )
        min_row_key = min_by("row_key", struct(isnull("row_key.doc_id"), "row_key"))
        groups = (
            assignments.filter(col("root").isNotNull())
            .groupBy("root")
            .agg(min_row_key.alias("first"), count("*").alias("rows"))
            .filter(col("rows") > 1)
        )
        return lookup_join(assignments, work.save(groups), ["root"])

    def _sketch(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(row_key().alias("row_key"), sanitize_text().alias("text"))
        return texts.mapInArrow(
            partial(_sketch_texts, scheme=self._scheme), _SKETCH_SCHEMA
        )

    def _links(
        self, docs: DataFrame, sketches: DataFrame, work: Workspace, spanning: bool
    ) -> DataFrame:
        """Return verified (`node`, `other`) edges; with `spanning`, enough for connectivity."""
        postings = work.save(_build_postings(sketches, work))
        hubs = work.save(_find_hubs(postings))
        shingle_sets = work.save(self._sets(docs, sketches, hubs))
        if spanning:
            hub_edges = work.save(self._links_to_hubs(shingle_sets))
        else:
            hub_edges = docs.sparkSession.createDataFrame([], _EDGE_SCHEMA)
        partial_components = hubs.join(hub_edges, "node", "left")
        partial_components = partial_components.select(
            "node", "hub", coalesce("other", "node").alias("tie")
        )
        members = self._thinned(
            work.save(_build_candidate_groups(postings, partial_components, work)),
            shingle_sets,
            work,
        )
        scheme = self._scheme
        tiles = self._tiles(members, shingle_sets, work).groupBy(
            "neighbourhood", "tile"
        )
        return hub_edges.union(
            tiles.applyInArrow(
                lambda tile: _find_tile_edges(tile, scheme, spanning), _EDGE_SCHEMA
            )
        )

    def _sets(self, docs: DataFrame, sketches: DataFrame, hubs: DataFrame) -> DataFrame:
        """Return `node`, `hub` and recomputed `shingles` for nodes that share a key."""
        candidate_keys = possibly_in(sketches, "node", hubs.select("node")).select(
            "row_key"
        )
        texts = possibly_in(docs, row_key(), candidate_keys).select(
            sanitize_text().alias("text")
        )
        shingle_fn = partial(_shingle_texts, scheme=self._scheme)
        shingle_sets = texts.distinct().mapInArrow(
            shingle_fn, "node binary, shingles binary"
        )
        return shingle_sets.dropDuplicates(["node"]).join(hubs, "node")

    def _links_to_hubs(self, shingle_sets: DataFrame) -> DataFrame:
        candidates = shingle_sets.select(
            "node", "shingles", col("hub.node").alias("other")
        )
        candidates = candidates.filter(col("node") != col("other"))
        hubs = possibly_in(shingle_sets, "node", candidates.select("other"))
        hubs = hubs.select(
            col("node").alias("other"), col("shingles").alias("other_shingles")
        )
        pairs = lookup_join(candidates, hubs, ["other"], "inner")
        return pairs.mapInArrow(
            partial(_verify_pairs, scheme=self._scheme), _EDGE_SCHEMA
        )

    def _thinned(
        self, members: DataFrame, shingle_sets: DataFrame, work: Workspace
    ) -> DataFrame:
        """Prune members of large candidate groups that cannot match any other member.

        A shingle unique to one member is in its symmetric difference with every other member. Each
        side of a pair has a budget for that difference, so a match requires their excesses to sum
        to at most zero. This removes templated pages that share keys but are not similar enough.
        """
        group_sizes = members.groupBy("neighbourhood").count()
        large_groups = work.save(
            group_sizes.filter(col("count") > _LARGE_GROUP_CHUNKS * self.chunk_sets)
        )
        if large_groups.isEmpty():
            return members
        join_keys = ["neighbourhood", "node"]
        large_group_members = work.save(
            lookup_join(members, large_groups, ["neighbourhood"], "left_semi")
        )
        offsets = sequence(lit(1), octet_length("shingles"), lit(8))
        unique_counts = (
            large_group_members.join(shingle_sets, "node")
            .withColumn("start", explode(offsets))
            .groupBy("neighbourhood", substring("shingles", col("start"), 8))
            .agg(count("*").alias("holders"), F.min("node").alias("node"))
            .filter(col("holders") == 1)
            .groupBy(*join_keys)
            .agg(count("*").alias("own"))
        )
        numer, denom = self._scheme.threshold.as_integer_ratio()
        excess = coalesce("own", lit(0)) * (denom + numer) - col("n_shingles") * (
            denom - numer
        )
        scored = work.save(
            large_group_members.join(unique_counts, join_keys, "left").select(
                *join_keys, excess.alias("excess")
            )
        )
        min_excess = scored.groupBy("neighbourhood").agg(F.min("excess").alias("least"))
        exceeds_budget = col("excess") + col("least") > 0
        unmatchable = lookup_join(
            scored, min_excess, ["neighbourhood"], "left_semi", where=exceeds_budget
        )
        return work.save(members.join(unmatchable, join_keys, "left_anti"))

    def _tiles(
        self, members: DataFrame, shingle_sets: DataFrame, work: Workspace
    ) -> DataFrame:
        """Replicate each member and its shingles to every `tile` that includes its `chunk`.

        The largest partial component in a candidate group gets dedicated chunks, which do not need
        to be compared with each other.
        """
        load = greatest(
            lit(1 / self.chunk_sets), col("n_shingles") / self.chunk_shingles
        )
        component_loads = members.groupBy("neighbourhood", "tie").agg(
            F.sum(load).alias("load")
        )
        layout = component_loads.groupBy("neighbourhood").agg(
            max_by("tie", struct("load", "tie")).alias("core"),
            ceil(F.sum("load") - F.max("load")).alias("loose_chunks"),
            ceil(F.max("load")).alias("core_chunks"),
        )
        n_other_chunks = col("loose_chunks")
        n_core_chunks = col("core_chunks")
        in_core = col("tie") == col("core")
        node_hash = xxhash64("node")
        chunk = when(
            in_core, n_other_chunks + pmod(node_hash, n_core_chunks)
        ).otherwise(pmod(node_hash, n_other_chunks))
        paired_chunks = sequence(
            lit(0),
            when(in_core, n_other_chunks).otherwise(n_other_chunks + n_core_chunks) - 1,
        )
        layout = work.save(layout.filter(n_other_chunks > 0))
        assignments = lookup_join(members, layout, ["neighbourhood"], "inner").select(
            "neighbourhood",
            "node",
            "tie",
            chunk.alias("chunk"),
            paired_chunks.alias("partners"),
        )
        shingles = possibly_in(shingle_sets, "node", members.select("node")).select(
            "node", "shingles"
        )
        return (
            assignments.join(shingles, "node")
            .withColumn("partner", explode("partners"))
            .withColumn("tile", sort_array(array("chunk", "partner")))
            .drop("partner", "partners")
        )


def _build_postings(sketches: DataFrame, work: Workspace) -> DataFrame:
    """Return each node's retained shared keys. `weight` sums the counts of all its shared keys."""
    nodes = sketches.filter(size("bands") > 0).drop("row_key")
    duplicate_nodes = work.save(
        nodes.groupBy("node").count().filter("count > 1").select("node")
    )
    deduplicated = possibly_in(nodes, "node", duplicate_nodes).dropDuplicates(["node"])
    blocks = (
        surely_not_in(nodes, "node", duplicate_nodes)
        .union(deduplicated)
        .select("node", "n_shingles", inline("bands"))
        .select("node", "n_shingles", "band", "spare", explode("keys").alias("key"))
    )
    shared_keys = work.save(blocks.groupBy("key").count().filter("count > 1"))
    band_window = Window.partitionBy("node", "band")
    frequency_rank = row_number().over(band_window.orderBy(desc("count"), "key"))
    weight = F.sum("count").over(Window.partitionBy("node"))
    return (
        possibly_in(blocks, "key", shared_keys.select("key"))
        .join(shared_keys, "key")
        .repartition("node")
        .withColumns({"rank": frequency_rank, "weight": weight})
        .filter(col("rank") > col("spare"))
        .select("key", "node", "n_shingles", "weight")
    )


def _find_hubs(postings: DataFrame) -> DataFrame:
    """Return the `hub` of each `node` that shares a key: the maximum (weight, node) over its keys.

    Edits only make blocks rarer, so a cluster's highest-weight node is closest to the original.
    """
    key_hubs = (
        postings.groupBy("key")
        .agg(F.max(struct("weight", "node")).alias("leader"), count("*").alias("nodes"))
        .filter(col("nodes") > 1)
    )
    hub_candidates = lookup_join(
        postings.select("key", "node"), key_hubs, ["key"], "inner"
    )
    return hub_candidates.groupBy("node").agg(F.max("leader").alias("hub"))


def _build_candidate_groups(
    postings: DataFrame, partial_components: DataFrame, work: Workspace
) -> DataFrame:
    """Group the nodes of keys that span multiple partial components by each key's top hub.

    A cluster shares hundreds of keys but has one top hub, so its members are compared only once.
    """
    component_postings = work.save(postings.join(partial_components, "node"))
    unresolved_keys = (
        component_postings.groupBy("key")
        .agg(F.max("hub").alias("hub"), (F.min("tie") != F.max("tie")).alias("is_open"))
        .filter("is_open")
        .select("key", col("hub.node").alias("neighbourhood"))
    )
    members = lookup_join(component_postings, unresolved_keys, ["key"], "inner")
    return members.select("neighbourhood", "node", "tie", "n_shingles").distinct()


def _node_ids(shingle_sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_digest(s) if len(s) else None for s in shingle_sets],
        pa.binary(),
    )


def _deserialize_sets(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), np.uint64) for value in column]


def _sketch_texts(batches: Batches, scheme: ParityScheme) -> Batches:
    for batch in slice_text_batches(batches):
        shingle_sets = scheme.shingle_sets(batch["text"])
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "node": _node_ids(shingle_sets),
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "bands": pa.array(
                    [list(scheme.block_keys(s)) for s in shingle_sets],
                    pa.list_(_BAND_TYPE),
                ),
            }
        )


def _shingle_texts(batches: Batches, scheme: ParityScheme) -> Batches:
    for batch in slice_text_batches(batches):
        shingle_sets = scheme.shingle_sets(batch["text"])
        shingles = pa.array([s.tobytes() for s in shingle_sets], pa.binary())
        yield pa.record_batch({"node": _node_ids(shingle_sets), "shingles": shingles})


def _verify_pairs(batches: Batches, scheme: ParityScheme) -> Batches:
    for batch in batches:
        sides = _deserialize_sets(batch["shingles"]), _deserialize_sets(
            batch["other_shingles"]
        )
        is_match = pa.array(map(scheme.is_linked, *sides), pa.bool_())
        yield batch.select(["node", "other"]).filter(is_match)


def _find_tile_edges(tile: pa.Table, scheme: ParityScheme, spanning: bool) -> pa.Table:
    component_ids = tile["tie"].combine_chunks().dictionary_encode().indices.to_numpy()
    left_chunk, right_chunk = tile["tile"][0].as_py()
    sides = (
        np.arange(len(tile)) if left_chunk == right_chunk else tile["chunk"].to_numpy()
    )
    edges = scheme.links(
        _deserialize_sets(tile["shingles"]), component_ids, sides, merge=spanning
    )
    left, right = np.array(list(edges), np.int64).reshape(-1, 2).T
    return pa.table(
        {"node": tile["node"].take(left), "other": tile["node"].take(right)}
    )
