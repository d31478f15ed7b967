"""Pack documents into training sequences using best-fit decreasing with optimality certificates.

Pieces are hashed into partitions of bounded size, and each partition is packed independently. A
partition is optimal if its sequence count equals its lower bound. Partitions above the bound keep
their full sequences, and the remaining sequences are repartitioned and repacked. A repacking is
accepted only if it uses fewer sequences, so the count never increases.

Packing works on each piece's key and length; the other columns are joined back at the end. Pieces
that fill an entire sequence are never shuffled.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tillstar.llm.bins import best_fit_decreasing, bin_count_lower_bound
from tillstar.llm.tokens import ID_TYPE, Encoder, tokenize
from tillstar.scratch import materialize

PARTITION_PIECES = 50_000
EXCHANGES = 2

_PLACEMENT_SCHEMA = (
    "key long, length long, sequence_id long, offset long, "
    "partition long, sequences long, lower_bound long, settled boolean"
)


@dataclass(frozen=True)
class PackingResult:
    """Packed pieces and per-partition optimality certificates.

    `pieces` contains the input rows with their assigned `sequence_id` and `offset`.

    `certificates` has one row per `exchange` (0 for the initial packing) and `partition`, with the
    number of `sequences`, the `lower_bound` and an `optimal` flag that is true when they are equal.
    """

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Return the ordered `doc_ids`, `lengths` and concatenated `ids` for each `sequence_id`."""
        sorted_pieces = sort_array(
            collect_list(struct("offset", "doc_id", "length", "ids"))
        )
        ids = aggregate(
            "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
        )
        return (
            self.pieces.groupBy("sequence_id")
            .agg(sorted_pieces.alias("parts"))
            .select(
                "sequence_id",
                col("parts.doc_id").alias("doc_ids"),
                col("parts.length").alias("lengths"),
                ids.alias("ids"),
            )
        )


def split_into_pieces(docs_df: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and binary `ids`. Only documents longer than
    `capacity` are split, and only the first piece may be shorter than `capacity`. A null text
    yields one piece containing the end token. Duplicate rows and null ids get no special handling.
    """
    id_bytes = ID_TYPE.itemsize
    n_tokens = (octet_length("ids") / id_bytes).cast("long")
    ends = sequence((n_tokens - 1) % capacity + 1, n_tokens, lit(capacity).cast("long"))
    start = greatest(col("end") - capacity, lit(0))
    length = col("end") - start
    ids = substring(
        "ids", (start * id_bytes + 1).cast("int"), (length * id_bytes).cast("int")
    )
    return (
        tokenize(docs_df, encoder)
        .select("doc_id", "ids", posexplode(ends).alias("piece", "end"))
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            length.alias("length"),
            ids.alias("ids"),
        )
    )


def pack(
    pieces_df: DataFrame,
    capacity: int,
    *,
    partition_pieces: int = PARTITION_PIECES,
    exchanges: int = EXCHANGES,
) -> PackingResult:
    """Pack rows contiguously by `length` into sequences of at most `capacity` tokens.

    Existing `sequence_id` and `offset` columns are overwritten; all others are preserved. Duplicate
    rows are packed independently, and empty input yields no sequences. Sequence ids are arbitrary
    and not stable across runs. Raises ValueError if a length is null or outside [1, `capacity`].
    """
    row_struct = struct("*").alias("row")
    keyed_df = materialize(
        pieces_df.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("key"),
            col("length").cast("long"),
            row_struct,
        )
    )
    if not keyed_df.filter(
        ~col("length").between(1, capacity) | isnull("length")
    ).isEmpty():
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    singletons_df = keyed_df.withColumns(
        {"sequence_id": col("key"), "offset": lit(0).cast("long")}
    )
    is_short = col("length") < capacity

    pending_df = singletons_df.filter(is_short)
    finalized_dfs = []
    certificate_dfs = []
    for exchange in range(exchanges + 1):
        n_partitions = max(1, math.ceil(pending_df.count() / partition_pieces))
        packed_df = materialize(_repack(pending_df, capacity, n_partitions, exchange))
        finalized_dfs.append(packed_df.filter("settled"))
        certificate_dfs.append(_select_certificates(packed_df, exchange))
        pending_df = packed_df.filter(~col("settled"))
        if n_partitions == 1:
            break

    placements_df = reduce(DataFrame.union, finalized_dfs, pending_df).select(
        "key", "sequence_id", "offset"
    )
    output_cols = ["row.*", "sequence_id", "offset"]
    short_df = keyed_df.filter(is_short).join(placements_df, "key").select(*output_cols)
    full_df = singletons_df.filter(~is_short).select(*output_cols)
    return PackingResult(
        full_df.union(short_df), reduce(DataFrame.union, certificate_dfs)
    )


def _repack(
    packed_df: DataFrame, capacity: int, n_partitions: int, seed: int
) -> DataFrame:
    """Hash-partition pieces by `sequence_id` and repack each partition."""
    partition = pmod(xxhash64("sequence_id", lit(seed)), lit(n_partitions))
    partitioned_df = packed_df.select(
        "key", "length", "sequence_id", "offset", partition.alias("partition")
    )
    by_partition = partitioned_df.groupBy("partition")
    return by_partition.applyInArrow(
        lambda pieces: _repack_partition(pieces, capacity), _PLACEMENT_SCHEMA
    )


def _repack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = pieces.sort_by("key")
    columns = {name: pieces[name].to_numpy() for name in pieces.column_names}
    lengths = columns["length"]
    first_piece_indices, offsets = best_fit_decreasing(lengths, capacity)
    if np.count_nonzero(offsets == 0) < np.count_nonzero(columns["offset"] == 0):
        columns |= {
            "sequence_id": columns["key"][first_piece_indices],
            "offset": offsets,
        }
    sequence_ids, sequence_indices = np.unique(
        columns["sequence_id"], return_inverse=True
    )
    lower_bound = bin_count_lower_bound(lengths, capacity)
    is_full = np.bincount(sequence_indices, lengths)[sequence_indices] == capacity
    status_columns = {
        "sequences": np.full(len(lengths), len(sequence_ids)),
        "lower_bound": np.full(len(lengths), lower_bound),
        "settled": is_full | (len(sequence_ids) == lower_bound),
    }
    return pa.table(columns | status_columns)


def _select_certificates(packed_df: DataFrame, exchange: int) -> DataFrame:
    is_optimal = (col("sequences") == col("lower_bound")).alias("optimal")
    return packed_df.select(
        lit(exchange).alias("exchange"),
        "partition",
        "sequences",
        "lower_bound",
        is_optimal,
    ).distinct()
