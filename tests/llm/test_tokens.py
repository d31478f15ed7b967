"""Test token IDs against the reference tokenizer, and token shards with exact round trips."""

from collections import Counter
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, random_text, table
from tests.support import collect_rows
from tillstar.llm import tokens
from tillstar.llm.queries import END_ID, VOCABULARY
from tillstar.llm.seekable import SeekableReader, SeekableWriter
from tillstar.llm.shards import TokenShards
from tillstar.llm.tokens import Encoder, get_vocabulary_path

ROWS = [(n * 7 % 101, random_text(n, n)) for n in range(101)] + EDGE_CASE_ROWS
CHARACTERS = " \n\t\r\x1c\x85\xa0 　aÉà×́'1.,$<漢😀"
FRAGMENTS = [*CHARACTERS, "  ", "'s", " the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(get_vocabulary_path(VOCABULARY))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@settings(database=None, deadline=None, derandomize=True, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_word_cache_preserves_token_ids(encoder, plain_ids, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "CACHED_WORDS", 50)
        assert encode_texts(encoder, texts) == list(map(plain_ids, texts))


def test_other_vocabulary_types_fall_back_to_full_text_encoding():
    path = get_vocabulary_path("word_bpe_49k.json")
    text = "Two  WORDS\n"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode_texts(Encoder(path, 0), [text, ""]) == [[*expected, 0], [0]]


@pytest.fixture
def shards(spark, encoder, tmp_path):
    token_shards = TokenShards(spark, str(tmp_path / "token shards"))
    token_shards.write(table(spark, ROWS), encoder, shard_tokens=1_000)
    return token_shards


def test_shards_round_trip_all_rows_in_id_order(shards, plain_ids, tmp_path):
    files = sorted(tmp_path.glob("*/shard-*.zst"))
    (files[0].parent / "shard-0000000-0000000-lost.zst").write_bytes(
        b"what a lost task left"
    )
    rows = shards.read().orderBy("start").collect()
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    )
    assert actual == Counter((doc_id, *plain_ids(text)) for doc_id, text in ROWS)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row.doc_id for row in rows[2:]),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]

    stream = b"".join(file.read_bytes() for file in files)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(stream, read_across_frames=True)
        .read()
    )
    assert len(files) > 8 and decompressed == b"".join(row.ids for row in rows)


def test_decompresses_only_requested_documents(spark, shards, tmp_path):
    expected = collect_rows(shards.read().filter("doc_id IN (-5, 903)"))
    first_shard = min(tmp_path.glob("*/shard-*.zst"))
    # Deliberately corrupt the first frame of the shard that also contains document -5.
    first_shard.write_bytes(b"????" + first_shard.read_bytes()[4:])
    requested_df = table(
        spark, [(-5, ""), (903, ""), (903, ""), (12345, ""), (None, "")]
    )
    assert len(expected) == 3 and collect_rows(shards.read(requested_df)) == expected
    with pytest.raises(Exception, match="Frame 0 is damaged"):
        shards.read().collect()


def test_empty_input_produces_no_shards(spark, encoder, tmp_path):
    shards = TokenShards(spark, str(tmp_path / "none"))
    shards.write(table(spark, []), encoder)
    assert shards.read().isEmpty()


def test_checksums_and_seek_table_detect_corruption():
    sink = pa.BufferOutputStream()
    writer = SeekableWriter(sink)
    writer.add(b"stored as it is")
    writer.finish()
    valid_bytes = sink.getvalue().to_pybytes()
    assert valid_bytes.endswith(bytes.fromhex("01000000 80 b1ea928f"))
    with pytest.raises(OSError, match="checksum differs"):
        SeekableReader(pa.BufferReader(valid_bytes.replace(b"stored", b"stared"))).read(
            0
        )
    for truncated in (valid_bytes[:-1], valid_bytes[1:], b""):
        with pytest.raises(OSError):
            SeekableReader(pa.BufferReader(truncated))


def test_uncached_words_are_batch_encoded_once_without_offsets(plain_ids):
    encoder = Encoder(get_vocabulary_path(VOCABULARY), END_ID)
    encoder._tokenizer = spy = Mock(wraps=encoder._tokenizer)
    text = " ".join(f"é{number}" for number in range(1_000))
    for _ in range(2):
        assert encode_texts(encoder, [text, text]) == [plain_ids(text)] * 2
    assert (spy.encode.call_count, spy.encode_batch_fast.call_count) == (0, 1)
