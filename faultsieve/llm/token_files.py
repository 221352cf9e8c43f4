"""Read and write a corpus as a single stream of token IDs in Simple-8b encoded binary files.

An output directory contains ``.s8b`` files and a Parquet table named ``index``. Each file is a sequence of segments,
each holding whole documents and about a million token IDs. Segments are little-endian and padded to a multiple of eight
bytes, with this layout:

    header          "S8B1", bytes per escaped ID (uint32), then as uint64 the IDs per block and the counts of
                    documents, token IDs, words and escapes
    doc ids         int64 per document
    doc ends        int64 per document: its exclusive end offset in the segment, in tokens
    word offsets    int64 per block, plus a final end offset
    escape offsets  int64 per block, plus a final end offset
    words           uint64
    escapes         uint16 or uint32
    null mask       one byte per document, 1 if its ID is null

Each task attempt writes a uniquely named file, and Spark commits the index rows of only one attempt. Readers use the
index, so orphaned files from lost executors are never read. The directory must be on a file system that pyarrow also
supports: a mounted file system, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from faultsieve.llm import simple8b
from faultsieve.llm.batches import rebatch_by_text_size
from faultsieve.llm.frames import materialize, estimate_num_partitions, select_text
from faultsieve.llm.tokens import ID_BYTES, pack_ids, shared_encoder
from faultsieve.operators.ordering import with_running_totals
from faultsieve.sources.storage import HadoopFileSystem, escape_glob

SEGMENT_TEXT_BYTES = 2**21

_MAGIC = b"S8B1"
_HEADER = struct.Struct("<4sI5Q")
_SEGMENT_INDEX_SCHEMA = "part long, file string, offset long, bytes long, ids long"
_DOCUMENTS_PER_FILE = 100_000
_SEGMENTS_PER_TASK = 64


@dataclass(frozen=True)
class Segment:
    doc_ids: pa.Array
    ends: np.ndarray
    coded: simple8b.EncodedIds

    def document(self, index: int) -> np.ndarray:
        """Return the token IDs of one document, decoding only the blocks it spans."""
        return self.coded.decode(
            int(self.ends[index - 1]) if index else 0, int(self.ends[index])
        )

    def to_bytes(self) -> bytes:
        encoded = self.coded
        counts = (
            len(self.ends),
            encoded.size,
            len(encoded.words),
            len(encoded.escapes),
        )
        sizes = (encoded.escapes.itemsize, encoded.block_ids, *counts)
        doc_ids = self.doc_ids.fill_null(0).to_numpy()
        is_null = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        arrays = (
            doc_ids,
            self.ends,
            encoded.word_offsets,
            encoded.escape_offsets,
            encoded.words,
            encoded.escapes,
            is_null,
        )
        body = b"".join(
            array.astype(dtype).tobytes()
            for array, (dtype, _) in zip(arrays, _segment_layout(*sizes), strict=True)
        )
        return _HEADER.pack(_MAGIC, *sizes) + body + bytes(-len(body) % 8)

    @classmethod
    def from_bytes(cls, data: bytes) -> Segment:
        magic, *sizes = _HEADER.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("these bytes are no segment of a token file")
        arrays, offset = [], _HEADER.size
        for dtype, count in _segment_layout(*sizes):
            arrays.append(np.frombuffer(data, dtype, count, offset))
            offset += arrays[-1].nbytes
        doc_ids, ends, *encoded_arrays, is_null = arrays
        _, ids_per_block, _, num_ids, _, _ = sizes
        return cls(
            pa.array(doc_ids, mask=is_null),
            ends,
            simple8b.EncodedIds(num_ids, ids_per_block, *encoded_arrays),
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int,
    segment_text_bytes: int = SEGMENT_TEXT_BYTES,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the tokens to a new directory in ``doc_id`` order.

    Null or empty text is encoded as just ``end_id``. Rows with a null ID come first, and rows with the same ID are
    ordered by text hash; no rows are dropped. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    if HadoopFileSystem(spark).exists(path):
        raise FileExistsError(f"{path} exists, and token files are never overwritten")
    # The extra sort keys let range partitioning split rows with the same ID, and duplicates from different partitions.
    sort_keys = ["doc_id", "content", "origin"]
    keyed_df = select_text(docs).withColumns(
        {"content": xxhash64("text"), "origin": spark_partition_id()}
    )
    num_files = estimate_num_partitions(spark, docs.count(), _DOCUMENTS_PER_FILE)
    sorted_df = (
        keyed_df.repartitionByRange(num_files, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )

    write_partition = partial(
        _write_file,
        _resolve_uri(spark, path),
        vocabulary,
        pack_ids([end_id]),
        segment_text_bytes,
    )
    segments = materialize(
        sorted_df.mapInArrow(write_partition, _SEGMENT_INDEX_SCHEMA), "segments"
    )
    totals = with_running_totals(segments, ["ids"], order_by=["part", "offset"])
    totals.select(
        *segments.columns, (col("ids_so_far") - col("ids")).alias("start")
    ).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with ``doc_id``, its ``start`` in the stream, ``n_tokens`` and packed ``ids``."""
    index_df = spark.read.schema(f"{_SEGMENT_INDEX_SCHEMA}, start long").parquet(
        f"{escape_glob(path)}/index"
    )
    partitioned_df = index_df.repartition(
        estimate_num_partitions(spark, index_df.count(), _SEGMENTS_PER_TASK), "start"
    )
    read_partition = partial(_read_segments, _resolve_uri(spark, path))
    return partitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _segment_layout(
    escape_bytes: int,
    ids_per_block: int,
    num_docs: int,
    num_ids: int,
    num_words: int,
    num_escapes: int,
) -> list[tuple[str, int]]:
    """Return the dtype and length of each array that follows the segment header."""
    offsets = ("<i8", -(-num_ids // ids_per_block) + 1)
    return [
        ("<i8", num_docs),
        ("<i8", num_docs),
        offsets,
        offsets,
        ("<u8", num_words),
        (f"<u{escape_bytes}", num_escapes),
        ("?", num_docs),
    ]


def _resolve_uri(spark: SparkSession, path: str) -> str:
    return re.sub("^s3[an]:", "s3:", HadoopFileSystem(spark).uri(path))


def _write_file(
    uri: str,
    vocabulary: str,
    end: bytes,
    segment_text_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    segment_batches = rebatch_by_text_size(batches, segment_text_bytes)
    if (first_batch := next(segment_batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    encoder = shared_encoder(vocabulary)
    file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex[:12]}.s8b"
    index_rows = []
    fs, directory = FileSystem.from_uri(uri)
    fs.create_dir(directory)
    with fs.open_output_stream(f"{directory}/{file_name}") as file:
        for batch in chain([first_batch], segment_batches):
            documents = [
                encoder.encode(text) + end for text in batch["text"].to_pylist()
            ]
            encoded = simple8b.encode(np.frombuffer(b"".join(documents), "<u4"))
            data = Segment(
                batch["doc_id"],
                np.cumsum(list(map(len, documents))) // ID_BYTES,
                encoded,
            ).to_bytes()
            index_rows.append(
                {
                    "part": partition_id,
                    "file": file_name,
                    "offset": file.tell(),
                    "bytes": len(data),
                    "ids": encoded.size,
                }
            )
            file.write(data)
    yield pa.RecordBatch.from_pylist(index_rows)


def _read_segments(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, directory = FileSystem.from_uri(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{directory}/{entry['file']}") as file:
            segment = Segment.from_bytes(file.read_at(entry["bytes"], entry["offset"]))
        doc_offsets = np.append(0, segment.ends)
        buffers = [
            None,
            pa.py_buffer(doc_offsets * ID_BYTES),
            pa.py_buffer(segment.coded.decode()),
        ]
        ids = pa.Array.from_buffers(pa.large_binary(), len(segment.ends), buffers).cast(
            pa.binary()
        )
        starts = entry["start"] + doc_offsets[:-1]
        yield pa.record_batch(
            {
                "doc_id": segment.doc_ids,
                "start": starts,
                "n_tokens": np.diff(doc_offsets),
                "ids": ids,
            }
        )
