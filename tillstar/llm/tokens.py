"""Text tokenization using a vocabulary file from the `tokenizers` library.

Token ids are packed into one binary value per document, four little-endian bytes each, which Spark
transfers and stores far more cheaply than an array. Unpack them with `numpy.frombuffer(ids, "<u4")`.
"""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillstar.llm.batches import (
    Batches,
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    broadcast_model,
    slice_text_batches,
)
from tillstar.llm.corpus import select_texts

ID_TYPE = np.dtype("<u4")
ENCODING_SLICE_BYTES = 1 << 21
CACHED_WORDS = 500_000
_WORDS_PER_CALL = 2_000
_MAX_CHUNKS = 64
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})

_PUNCTUATION = '!"#$%&()*+,-./:;=?@'
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes full texts without adding special tokens, then appends `end_id` to each.

    The vocabulary file is read on the driver and broadcast. Byte-level vocabularies never merge a
    word with the following space or punctuation, so each distinct word is encoded once and cached,
    which gives the same ids several times faster. Other vocabularies encode each text as a whole.
    """

    def __init__(self, vocabulary: str, end_id: int):
        self.end_id = end_id
        self._definition = Path(vocabulary).read_text(encoding="utf-8")
        self._by_word = _words_are_independent(json.loads(self._definition))
        self._known = _WORD_CACHE_SCHEMA.empty_table()

    def __getstate__(self) -> dict:
        state = {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }
        return state | {"_known": _WORD_CACHE_SCHEMA.empty_table()}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids, offsets = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        ids = ids.view(ID_TYPE)
        offsets = offsets // ID_TYPE.itemsize
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        return flatten_bytes(
            pa.array([np.array(e.ids, ID_TYPE).tobytes() for e in encodings])
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding only the cache misses."""
        # Build the hash table from the batch's few words so that it fits in the CPU cache.
        hit_indices = pc.index_in(self._known["word"], words)
        cached_ids = self._known["ids"].filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        take_indices = np.full(len(words), -1)
        take_indices[hit_indices] = np.arange(len(hit_indices))
        miss_indices = np.flatnonzero(take_indices < 0)
        take_indices[miss_indices] = np.arange(len(hit_indices), len(words))
        new_words = words.take(miss_indices)
        new_ids = self._encode_words(new_words)
        # Frequent words tend to appear early, so nothing is evicted once the cache is full.
        if len(new_words) and (free_slots := CACHED_WORDS - len(self._known)) > 0:
            new_entries = pa.table(
                [new_words[:free_slots], new_ids[:free_slots]],
                schema=_WORD_CACHE_SCHEMA,
            )
            self._known = pa.concat_tables([self._known, new_entries])
            if self._known["word"].num_chunks > _MAX_CHUNKS:
                self._known = self._known.combine_chunks()
        return (
            pa.concat_arrays([*cached_ids.chunks, new_ids])
            .cast(pa.large_binary())
            .take(take_indices)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode runs of words that cannot merge as one text, then split by token byte length."""
        data, offsets = flatten_bytes(words)
        is_run_boundary = ~np.isin(
            offsets, _find_word_boundaries(data, offsets[:0]), kind="table"
        )
        is_run_boundary[::_WORDS_PER_CALL] = True
        ids = []
        for run in (
            to_binary_array(data, offsets[is_run_boundary])
            .cast(pa.string())
            .to_pylist()
        ):
            ids += self._tokenizer.encode_batch_fast([run], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, ID_TYPE)
        return to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self._widths[ids]), offsets)
        )

    @cached_property
    def _widths(self) -> np.ndarray:
        """The byte length of each token in a byte-level vocabulary, indexed by token id."""
        vocabulary = self._tokenizer.get_vocab()
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return byte_lengths


def tokenize(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return `doc_id` and binary `ids` per row, in order. A null text gets only the end token."""
    get_encoder = broadcast_model(docs.sparkSession, encoder)

    def encode(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, ENCODING_SLICE_BYTES):
            ids = to_binary_array(*get_encoder().encode(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return select_texts(docs).mapInArrow(encode, "doc_id long, ids binary")


def _words_are_independent(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    delimiters = set(f" \n{_PUNCTUATION}")
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and not any(delimiters & set(token["content"]) for token in added_tokens)
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus positions where the tokenizer is guaranteed to split.

    These are a space or line feed after a visible character, and punctuation after a letter or
    digit. Only ASCII and two-byte characters are recognized; a missed boundary only affects speed.
    """
    previous, current = data[:-1], data[1:]
    is_visible = (data > 0x20) & (data < 0x7F)
    is_alphanumeric = _IS_ALPHANUMERIC.take(data)
    is_visible[1:] |= (previous >= 0xC3) & (previous <= 0xDF)
    is_alphanumeric[1:] |= (previous == 0xC3) & (current != 0x97) & (current != 0xB7)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & ((current == 0x20) | (current == 0x0A))
    is_boundary[1:-1] |= is_alphanumeric[:-1] & _IS_PUNCTUATION.take(current)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
