"""Document scoring with a context-mixing language model and an exact unigram baseline.

Both models tokenize on ASCII whitespace, lowercase A to Z and append one end token. A null or blank
text consists of the end token only. Duplicate rows are each counted and scored. Without training
data, every word is out of vocabulary and every byte costs 8 bits.

Texts are never shuffled. The pass that scores their bits also dictionary-encodes their words, in
bundles of a few megabytes. The baseline is computed from those token ids and the corpus-wide word
counts from `aggregate_corpus_counts`.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from tillstar.llm.batches import (
    Batches,
    to_binary_array,
    flatten_bytes,
    broadcast_model,
    slice_text_batches,
)
from tillstar.llm.corpus import select_texts
from tillstar.llm.mixing import CELLS, Blocks, ContextMixer, bit_predictions
from tillstar.llm.tallies import count_cells
from tillstar.llm.word_counts import (
    aggregate_corpus_counts,
    unpack_numbers,
    unpack_word_totals,
    encode_word_list,
)
from tillstar.scratch import Workspace, materialize

SMOOTHING = 0.5

_BUNDLE_BYTES = 1 << 22
_EVIDENCE_SLICE_BYTES = 1 << 17
# Larger slices improve the cache hit rate for lookups in each context's table.
_BIT_SLICE_BYTES = 3 << 18
# Each counting task emits a full count table, so amortize that over several input splits.
_SPLITS_PER_COUNTING_TASK = 4

# A bundle is one large row, and by default Parquet buffers 100 rows before checking their size.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 2 * _BUNDLE_BYTES,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.compression.codec.zstd.level": 1,
}
_TEXT_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_bytes long, bits double"
)
_BUNDLE_SCHEMA = (
    f"texts array<struct<{_TEXT_SCORE_SCHEMA}>>, tokens binary, words string, counts binary, "
    "listed_bytes long, train_texts long, train_tokens long"
)

SharedMixer = Callable[[], ContextMixer]


def score_documents(
    docs: DataFrame,
    held_out: Column,
    *,
    frequent_share: float | None = None,
) -> DataFrame:
    """Train on all rows that are not `held_out`, then score every row.

    Returns, per input row: `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, and the text's log10 probability under the baseline (`base_score`) and under
    context mixing (`score`, also reported as `bits_per_byte`). With `N` training tokens and
    vocabulary size `V`, a token seen `c` times has baseline probability
    `(c + 0.5) / (N + 0.5 * (V + 1))`.

    All counts cover the full training set. The mixer, a small logistic classifier updated online
    within each text, also fits its initial weights on all training texts, regardless of length.

    `frequent_share` is accepted for backward compatibility and ignored: all words are handled alike.
    """
    texts = select_texts(docs, coalesce(held_out, lit(False)).alias("held_out"))
    mixer = _train_mixer(texts.filter("NOT held_out").select("text"))
    score_fn = partial(_score_texts, mixer=broadcast_model(docs.sparkSession, mixer))
    with Workspace(docs.sparkSession) as work:
        bundles = texts.mapInArrow(score_fn, _BUNDLE_SCHEMA)
        bundles = bundles.withColumn("bundle", monotonically_increasing_id())
        bundles = work.save(bundles, **_LARGE_ROW_PARQUET_OPTIONS)
        stats = bundles.agg(
            *map(F.sum, ("listed_bytes", "train_texts", "train_tokens"))
        ).first()
        word_list_bytes, n_train_texts, n_train_tokens = (value or 0 for value in stats)
        word_totals = work.save(
            aggregate_corpus_counts(bundles, word_list_bytes),
            **_LARGE_ROW_PARQUET_OPTIONS,
        )
        vocab_size = (word_totals.agg(F.sum("kinds")).first()[0] or 0) + (
            n_train_texts > 0
        )

        grouped_bundles = bundles.select("bundle", "texts", "tokens").groupBy("bundle")
        scored = grouped_bundles.cogroup(word_totals.groupBy("bundle")).applyInArrow(
            _aggregate_word_scores,
            f"{_TEXT_SCORE_SCHEMA}, n_known long, log_gain double",
        )
        oov_log_prob = math.log10(
            SMOOTHING / (n_train_tokens + SMOOTHING * (vocab_size + 1))
        )
        log_gain = col("log_gain") + float(_log_gain(n_train_texts))
        return materialize(
            scored.select(
                "doc_id",
                "held_out",
                "n_tokens",
                (col("n_known") + int(n_train_texts > 0)).alias("n_known"),
                lit(n_train_tokens).cast("long").alias("train_tokens"),
                (col("n_tokens") * oov_log_prob + log_gain).alias("base_score"),
                (col("bits") * -math.log10(2)).alias("score"),
                (col("bits") / col("n_bytes")).alias("bits_per_byte"),
            )
        )


def _train_mixer(train_df: DataFrame) -> ContextMixer:
    """Compute bit counts and fit the mixer's initial weights on all training texts.

    The mixer must learn how well the counts predict unseen text, so the texts are split into two
    folds, each predicted from the other's counts. Duplicates stay in the same fold.
    """
    spark = train_df.sparkSession
    in_first_fold = xxhash64("text") < 0
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = n_cores * max(
        1, train_df.rdd.getNumPartitions() // (n_cores * _SPLITS_PER_COUNTING_TASK)
    )
    counts = np.zeros(CELLS + 1, np.int64)
    fold_mixers = []
    for fold_filter in (in_first_fold, ~in_first_fold):
        texts = train_df.filter(fold_filter).coalesce(n_tasks)
        fold_model = count_cells(texts, _get_cell_indices, CELLS + 1, _BIT_SLICE_BYTES)
        counts += fold_model
        fold_model = ContextMixer(bit_predictions(fold_model))
        fold_mixers.append(broadcast_model(spark, fold_model))
    mixer = ContextMixer(bit_predictions(counts))
    mixer.fit(
        _sum_evidence(
            train_df.withColumn("reader", in_first_fold.cast("int")), fold_mixers
        )
    )
    return mixer


def _sum_evidence(texts: DataFrame, mixers: Sequence[SharedMixer]) -> np.ndarray:
    """Sum the evidence over all texts, evaluating each with the mixer indexed by its `reader`."""
    gather_fn = partial(_gather_evidence, mixers=mixers)
    sums = (
        texts.mapInArrow(gather_fn, "entry long, value double")
        .groupBy("entry")
        .sum("value")
    )
    evidence = ContextMixer.no_evidence()
    for index, value in sums.collect():
        evidence.flat[index] = value
    return evidence


def _gather_evidence(batches: Batches, mixers: Sequence[SharedMixer]) -> Batches:
    evidence = ContextMixer.no_evidence()
    for batch in batches:
        for index, mixer in enumerate(mixers):
            mixer_batch = batch.filter(pc.equal(batch["reader"], index))
            for part in slice_text_batches([mixer_batch], _EVIDENCE_SLICE_BYTES):
                evidence += mixer().evidence(_normalize_texts(part["text"]))
    yield pa.record_batch(
        {"entry": np.arange(evidence.size), "value": evidence.ravel()}
    )


def _lower_and_trim(texts: pa.Array) -> pa.Array:
    return pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))


def _words(texts: pa.Array) -> pa.ListArray:
    trimmed = _lower_and_trim(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pa.ListArray.from_arrays(words.offsets, words.values)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Return each text's `_words` as bytes joined by single spaces, without splitting the text."""
    data, offsets = flatten_bytes(_lower_and_trim(texts))
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    normalized = np.maximum(data, is_whitespace.view(np.uint8) * ord(" "))
    drop_indices = np.flatnonzero(is_whitespace[:-1] & is_whitespace[1:])
    return to_binary_array(
        np.delete(normalized, drop_indices),
        offsets - np.searchsorted(drop_indices, offsets),
    )


def _get_cell_indices(part: pa.RecordBatch) -> np.ndarray:
    return Blocks.of(_normalize_texts(part["text"])).cells.ravel()


def _score_texts(batches: Batches, mixer: SharedMixer) -> Batches:
    """Yield one row per bundle, with each text's cost in bits and the dictionary-encoded tokens."""
    for part in slice_text_batches(batches, _BUNDLE_BYTES):
        normalized = pa.record_batch({"text": _normalize_texts(part["text"])})
        bits = [
            mixer().bits(batch["text"])
            for batch in slice_text_batches([normalized], _BIT_SLICE_BYTES)
        ]
        words = _words(part["text"])
        is_train = ~part["held_out"].to_numpy(zero_copy_only=False)
        n_words = words.value_lengths().to_numpy().astype(np.int64)
        encoded = words.values.dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        word_list = encode_word_list(encoded.dictionary)
        counts = np.bincount(
            token_ids[is_train.repeat(n_words)], minlength=len(encoded.dictionary)
        )
        text_scores = {
            "doc_id": part["doc_id"],
            "held_out": part["held_out"],
            "n_tokens": n_words + 1,
            "n_bytes": pc.binary_length(normalized["text"]).to_numpy().astype(np.int64)
            + 1,
            "bits": np.concatenate(bits),
        }
        text_scores = pa.record_batch(text_scores).to_struct_array()
        yield pa.record_batch(
            {
                "texts": pa.ListArray.from_arrays([0, len(text_scores)], text_scores),
                "tokens": [token_ids.tobytes()],
                "words": word_list,
                "counts": [counts.astype(np.int32).tobytes()],
                "listed_bytes": [word_list.nbytes],
                "train_texts": [is_train.sum()],
                "train_tokens": [counts.sum() + is_train.sum()],
            }
        )


def _aggregate_word_scores(bundle: pa.Table, parcels: pa.Table) -> pa.Table:
    """Return a bundle's text scores with each text's in-vocabulary word count and total log gain."""
    text_scores = pa.Table.from_struct_array(pc.list_flatten(bundle["texts"]))
    text_indices = np.arange(len(text_scores)).repeat(
        text_scores["n_tokens"].to_numpy() - 1
    )
    token_ids = unpack_numbers(bundle["tokens"], np.int32)
    word_totals = unpack_word_totals(parcels)
    n_known = np.bincount(
        text_indices[(word_totals > 0).take(token_ids)], minlength=len(text_scores)
    )
    log_gain = np.bincount(
        text_indices, _log_gain(word_totals).take(token_ids), len(text_scores)
    ).astype(np.float64)
    return text_scores.append_column("n_known", [n_known]).append_column(
        "log_gain", [log_gain]
    )


def _log_gain(train_count: np.ndarray | int) -> np.ndarray:
    """Return the log10 probability ratio of a token seen `train_count` times to an unseen token."""
    return np.log10(1 + train_count / SMOOTHING)
