"""Read and write a corpus's token ids as Simple-8b files, sorted by document id.

A file consists of little-endian 64-bit integers::

    words            packed token ids of all documents, in blocks with a fixed number of ids
    escapes          ids that cannot be packed into a word
    word offsets     start offset of each block's words, plus the final end offset
    escape offsets   start offset of each block's escapes, plus the final end offset
    document ids
    document offsets start offset of each document's token ids, plus the final end offset
    footer           word, escape, block and document counts; ids per block; the magic bytes "SIMPLE8B"

This allows random access to any document by decoding only the blocks it spans.
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm import simple8b
from kerbline.llm.batches import (
    SLICE_SIZE,
    slice_by_size,
    make_list_array,
    sizes_to_offsets,
    share,
    get_sizes,
)
from kerbline.llm.corpus import read_corpus_table, tokenizer_path
from kerbline.llm.shard_files import ShardFolder, open_file, reader_count
from kerbline.llm.tokenizing import TEXT_SLICE_BYTES, JsonTokenizer, TextEncoder
from kerbline.operators.ordered import with_running_total
from kerbline.sources.scratch import create_scratch_dir

IDS_PER_FILE = 2**26
_MAGIC = b"SIMPLE8B"
_FOOTER_FORMAT = "<5q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_FILE_NUMBER_BITS = 20
_MANIFEST_SCHEMA = "place bigint, file string, bytes bigint, first_doc_id bigint, last_doc_id bigint, n_tokens bigint"
_INPUT_BYTES_PER_TASK = 128 * 2**20

DocumentBatch = tuple[
    np.ndarray, np.ndarray, np.ndarray
]  # Document ids, token counts and flattened token ids.


def write_text_tokens(
    docs: DataFrame,
    tokenizer: TextEncoder,
    path: str,
    end_id: int | None = None,
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Tokenize ``text`` without truncation and write the ids as in :func:`write_token_ids`.

    Null text is treated as empty. Rows are sorted before tokenization, since texts are smaller than their ids.
    """
    broadcast_tokenizer = share(docs.sparkSession, tokenizer)
    _write(
        docs,
        F.col("text"),
        lambda texts: broadcast_tokenizer.value.encode(texts),
        path,
        end_id,
        ids_per_file,
    )


def write_token_ids(
    docs: DataFrame,
    path: str,
    end_id: int | None = None,
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Write ``token_ids`` (arbitrary 64-bit integers) to a new set of files in ascending ``doc_id`` order.

    ``end_id``, if given, is appended to each document. Files roll over at a document boundary after reaching
    ``ids_per_file``. Null arrays are treated as empty and null elements are dropped. Rows with a duplicate
    ``doc_id`` are all written, sorted by content. Rows with a null ``doc_id`` have no sort key and are dropped.
    Other columns are ignored, and empty input produces no files.
    """
    _write(
        docs, F.array_compact("token_ids"), lambda ids: ids, path, end_id, ids_per_file
    )


def _write(
    docs: DataFrame,
    content: Column,
    to_ids: Callable[[pa.Array], pa.ListArray],
    path: str,
    end_id: int | None,
    ids_per_file: int,
) -> None:
    folder = ShardFolder(docs.sparkSession, path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[DocumentBatch]:
        for batch in batches:
            for doc_slice in slice_by_size(
                get_sizes(batch["content"]) + 1, min(TEXT_SLICE_BYTES, ids_per_file)
            ):
                token_lists = to_ids(batch["content"][doc_slice])
                sizes = get_sizes(token_lists)
                ids = token_lists.flatten().to_numpy().astype(np.int64)
                if end_id is not None:
                    sizes, ids = sizes + 1, np.insert(ids, np.cumsum(sizes), end_id)
                yield batch["doc_id"][doc_slice].to_numpy().copy(), sizes, ids

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_batches = encode_batches(batches)
        for file_number, first_batch in enumerate(doc_batches):
            file_name = folder.new_name(file_number, ".s8b")
            with folder.create(file_name) as stream:
                file_stats = _write_file(
                    stream, chain([first_batch], doc_batches), ids_per_file
                )
            sort_key = (
                TaskContext.get().partitionId() << _FILE_NUMBER_BITS | file_number
            )
            yield pa.RecordBatch.from_pylist(
                [{"place": sort_key, "file": file_name, **file_stats}]
            )

    valid_docs = docs.select(
        F.col("doc_id").cast("bigint"), content.alias("content")
    ).filter("doc_id IS NOT NULL")
    folder.commit(
        _range_partition_by_id(valid_docs).mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )


def _range_partition_by_id(docs: DataFrame) -> DataFrame:
    """Range-partition and sort by ``doc_id``, scaling the partition count to Spark's size estimate."""
    spark = docs.sparkSession
    estimated_bytes = int(
        docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    has_size_estimate = estimated_bytes < 2**50
    min_partitions = (
        math.ceil(estimated_bytes / _INPUT_BYTES_PER_TASK) if has_size_estimate else 1
    )
    n_partitions = max(
        min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return docs.repartitionByRange(n_partitions, "doc_id").sortWithinPartitions(
        "doc_id", "content"
    )


def _write_file(
    stream: pa.NativeFile, doc_batches: Iterable[DocumentBatch], ids_per_file: int
) -> dict[str, int]:
    """Stream documents to a file until it reaches ``ids_per_file``, keeping only the index in memory."""
    doc_ids = []
    doc_sizes = []
    escapes = []
    block_word_counts = []
    block_escape_counts = []

    def write_blocks(ids: np.ndarray) -> None:
        packed = simple8b.pack(ids)
        stream.write(packed.words.astype("<u8", copy=False))
        escapes.append(packed.escapes)
        block_word_counts.append(packed.block_words)
        block_escape_counts.append(packed.block_escapes)

    pending, n_tokens = np.zeros(0, np.int64), 0
    for batch_doc_ids, batch_doc_sizes, ids in doc_batches:
        doc_ids.append(batch_doc_ids)
        doc_sizes.append(batch_doc_sizes)
        pending = np.concatenate([pending, ids])
        full_blocks, pending = np.split(
            pending, [len(pending) - len(pending) % simple8b.IDS_PER_BLOCK]
        )
        write_blocks(full_blocks)
        n_tokens += len(ids)
        if n_tokens >= ids_per_file:
            break
    write_blocks(pending)

    word_offsets = sizes_to_offsets(np.concatenate(block_word_counts))
    escape_offsets = sizes_to_offsets(np.concatenate(block_escape_counts))
    doc_ids = np.concatenate(doc_ids)
    doc_offsets = sizes_to_offsets(np.concatenate(doc_sizes))
    stream.write(
        np.concatenate(
            [*escapes, word_offsets, escape_offsets, doc_ids, doc_offsets]
        ).astype("<i8")
    )
    counts = word_offsets[-1], escape_offsets[-1], len(word_offsets) - 1, len(doc_ids)
    stream.write(struct.pack(_FOOTER_FORMAT, *counts, simple8b.IDS_PER_BLOCK, _MAGIC))
    return {
        "bytes": stream.tell(),
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_tokens": n_tokens,
    }


class TokenFile:
    """Random-access reader for an open token file, for use in a Spark task or a training data loader."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer = file.read_at(_FOOTER_BYTES, max(0, file.size() - _FOOTER_BYTES))
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC):
            raise ValueError("not a complete Simple-8b token file")
        self._n_words, n_escapes, n_blocks, n_docs, self._block_ids, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        section_ends = np.cumsum([n_blocks + 1, n_blocks + 1, n_docs, n_docs + 1])
        index = self._integers(
            self._n_words + n_escapes, self._n_words + n_escapes + section_ends[-1]
        )
        self._word_offsets, self._escape_offsets, self.doc_ids, self.doc_offsets = (
            np.split(index, section_ends[:-1])
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the ids from token offset ``start`` (inclusive) to ``end`` (exclusive) in this file."""
        block_bounds = [start // self._block_ids, math.ceil(end / self._block_ids)]
        words = self._integers(*self._word_offsets[block_bounds]).view(np.uint64)
        escapes = self._integers(*(self._n_words + self._escape_offsets[block_bounds]))
        return simple8b.unpack(words, escapes)[start % self._block_ids :][: end - start]

    def _integers(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(8 * (end - start), 8 * start), "<i8")


def read_token_files(
    spark: SparkSession, path: str, as_uint32: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset across all files), ``n_tokens`` and ``token_ids``.

    With ``as_uint32``, ids are returned as little-endian uint32 bytes, the format training data loaders expect.
    An id outside the uint32 range then fails the job.
    """
    manifest = ShardFolder(spark, path).manifest(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(entry["file"]) as stream:
                file = TokenFile(stream)
                sizes = np.diff(file.doc_offsets)
                for doc_slice in slice_by_size(sizes + 1, SLICE_SIZE // 4):
                    ids = file.ids(
                        file.doc_offsets[doc_slice.start],
                        file.doc_offsets[doc_slice.stop],
                    )
                    tokens = (
                        _uint32_bytes(sizes[doc_slice], ids)
                        if as_uint32
                        else make_list_array(sizes[doc_slice], ids)
                    )
                    columns = [
                        file.doc_ids[doc_slice],
                        entry["start"] + file.doc_offsets[doc_slice],
                        sizes[doc_slice],
                        tokens,
                    ]
                    yield pa.record_batch(
                        columns, names=["doc_id", "start", "n_tokens", "token_ids"]
                    )

    id_type = "binary" if as_uint32 else "array<bigint>"
    return (
        with_running_total(manifest, "through", "n_tokens", "place", order_bits=44)
        .selectExpr("file", "through - n_tokens AS start")
        .repartition(reader_count(manifest))
        .mapInArrow(
            read_partition,
            f"doc_id bigint, start bigint, n_tokens bigint, token_ids {id_type}",
        )
    )


def _uint32_bytes(sizes: np.ndarray, ids: np.ndarray) -> pa.Array:
    offsets = pa.array(4 * sizes_to_offsets(sizes), pa.int32())
    values = pa.array(ids).cast(pa.uint32())
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets.buffers()[1], values.buffers()[1]]
    )


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through packed token files and return each one's token offset and checksum."""
    path = create_scratch_dir(spark, "tokens")
    tokenizer = JsonTokenizer(tokenizer_path("word_bpe_49k.json"))
    write_text_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer, path, end_id=2
    )
    documents = read_token_files(spark, path, as_uint32=True)
    return documents.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
