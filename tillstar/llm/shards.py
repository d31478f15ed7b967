"""Token ids stored in seekable Zstandard files, so readers decompress only the documents they need.

    FOLDER/shard-PARTITION-NUMBER-ATTEMPT.zst    one frame per document, metadata, the seek table
    FOLDER/manifest/                             Parquet: one row per shard, ordered by file name

A frame holds one document's token ids as little-endian 32-bit integers, and the metadata lists the
shard's document ids as compressed JSON. Each task attempt writes unique file names, and only files
in the manifest are read. Spark commits the manifest last, so a failed or retried task leaves at
worst an orphaned file. Executors open the folder through pyarrow: a shared mount, HDFS, S3 or GCS.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    lit,
    posexplode,
    sort_array,
    xxhash64,
)

from tillstar.llm.batches import Batches
from tillstar.llm.corpus import doc_id, select_texts
from tillstar.llm.seekable import SeekableReader, SeekableWriter
from tillstar.llm.tokens import ID_TYPE, Encoder, tokenize
from tillstar.operators.joins import lookup_join
from tillstar.paths import SharedPath
from tillstar.session import get_task_count

SHARD_TOKENS = 1 << 27
SHARD_DOCUMENTS = 1 << 18
_BUFFER_BYTES = 1 << 22

_MANIFEST_SCHEMA = "file string, n_tokens long, doc_ids array<long>"
_MANIFEST_ARROW_SCHEMA = pa.schema(
    {"file": pa.string(), "n_tokens": pa.int64(), "doc_ids": pa.list_(pa.int64())}
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_DOCUMENT_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


class TokenShards:
    """Reads and writes a folder of token shards."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = SharedPath(spark, location)

    def write(
        self, docs: DataFrame, encoder: Encoder, shard_tokens: int = SHARD_TOKENS
    ) -> None:
        """Tokenize and write every row, in ascending `doc_id` order across all shards.

        A shard is closed after the document that brings it to `shard_tokens`. A null text encodes
        to just the end token. Null ids sort first, and rows with the same id are ordered by text
        hash. An empty input produces an empty manifest. A committed folder is not overwritten.
        """
        sort_keys = ["doc_id", xxhash64("text")]
        partitioned = select_texts(docs).repartitionByRange(
            get_task_count(self.spark), *sort_keys
        )
        self.folder.make_folder()
        write = partial(
            _write_shards, folder=self.folder.for_tasks(), shard_tokens=shard_tokens
        )
        shards = tokenize(
            partitioned.sortWithinPartitions(*sort_keys), encoder
        ).mapInArrow(write, _MANIFEST_SCHEMA)
        shards.write.parquet(str(self.folder / "manifest"))

    def manifest(self) -> DataFrame:
        """Return one row per shard with its `file`, `n_tokens` and `doc_ids` in frame order."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            str(self.folder / "manifest")
        )

    def read(self, requested_ids: DataFrame | None = None) -> DataFrame:
        """Read `doc_id`, `start`, `n_tokens` and binary `ids` for all documents or `requested_ids`.

        `start` is the document's token offset across all shards. Only the requested frames are
        read, and each is verified against its checksum. Unknown or null ids match no rows.
        """
        # A single-partition window is fine: one small row per shard, under 1M for 100 TB of text.
        preceding_shards = Window.orderBy("file").rowsBetween(
            Window.unboundedPreceding, -1
        )
        start = coalesce(F.sum("n_tokens").over(preceding_shards), lit(0))
        requests = self.manifest().select("file", start.alias("start"))
        if requested_ids is not None:
            requests = requests.join(self._frames_of(requested_ids), "file")
        read = partial(_read_shards, folder=self.folder.for_tasks())
        return requests.repartition(get_task_count(self.spark)).mapInArrow(
            read, _DOCUMENT_SCHEMA
        )

    def _frames_of(self, requested_ids: DataFrame) -> DataFrame:
        frames = self.manifest().select(
            "file", posexplode("doc_ids").alias("frame", "doc_id")
        )
        ids = requested_ids.select(doc_id().alias("doc_id")).distinct()
        matched_frames = lookup_join(frames, ids, ["doc_id"], "left_semi")
        return matched_frames.groupBy("file").agg(
            sort_array(collect_list("frame")).alias("frames")
        )


def _write_shards(
    batches: Batches, folder: fs.FileSystem, shard_tokens: int
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    documents = (document for batch in batches for document in batch.to_pylist())
    for shard_index, first_doc in enumerate(documents):
        name = f"shard-{partition_id:07d}-{shard_index:07d}-{uuid4().hex}.zst"
        with folder.open_output_stream(
            name, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            entry = _fill_shard(
                SeekableWriter(file), chain([first_doc], documents), shard_tokens
            )
        yield pa.RecordBatch.from_pylist(
            [{"file": name} | entry], _MANIFEST_ARROW_SCHEMA
        )


def _fill_shard(
    writer: SeekableWriter, documents: Iterable[dict], shard_tokens: int
) -> dict:
    doc_ids, n_tokens = [], 0
    for document in documents:
        writer.add(document["ids"])
        doc_ids.append(document["doc_id"])
        n_tokens += len(document["ids"]) // ID_TYPE.itemsize
        if n_tokens >= shard_tokens or len(doc_ids) == SHARD_DOCUMENTS:
            break
    metadata = json.dumps({"doc_ids": doc_ids}).encode()
    writer.add_note(zstandard.ZstdCompressor(write_checksum=True).compress(metadata))
    writer.finish()
    return {"n_tokens": n_tokens, "doc_ids": doc_ids}


def _read_shards(requests: Batches, folder: fs.FileSystem) -> Batches:
    documents, buffered_bytes = [], 0
    for request in (request for batch in requests for request in batch.to_pylist()):
        for document in _read_shard(folder, **request):
            documents.append(document)
            buffered_bytes += len(document["ids"])
            if buffered_bytes >= _BUFFER_BYTES or len(documents) == SHARD_DOCUMENTS:
                yield pa.RecordBatch.from_pylist(documents, _DOCUMENT_ARROW_SCHEMA)
                documents, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(documents, _DOCUMENT_ARROW_SCHEMA)


def _read_shard(
    folder: fs.FileSystem, file: str, start: int, frames: list[int] | None = None
) -> Iterator[dict]:
    with folder.open_input_file(file) as input_file:
        reader = SeekableReader(input_file)
        doc_ids = json.loads(zstandard.decompress(reader.read_note(reader.frames - 1)))[
            "doc_ids"
        ]
        offsets = (start + reader.content_bounds // ID_TYPE.itemsize).tolist()
        for frame in range(len(doc_ids)) if frames is None else frames:
            ids = reader.read(frame)
            n_tokens = len(ids) // ID_TYPE.itemsize
            yield {
                "doc_id": doc_ids[frame],
                "start": offsets[frame],
                "n_tokens": n_tokens,
                "ids": ids,
            }
