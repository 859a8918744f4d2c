"""Store a tokenized corpus in bit-packed binary files, using only as many bits per id as the vocabulary needs.

A store is a folder of `.tokens` files plus a Parquet table, `manifest`, that records each file's offset in the global
token stream. All numbers are little-endian, and each file has this layout:

    blocks          `BLOCK_IDS` ids each (the last may be shorter), `bits` bits per id, least significant bit first
    block index     `BLOCK_DTYPE` per block: byte offset, size and CRC-32 checksum
    document index  `DOCUMENT_DTYPE` per document: document id and exclusive end offset within the file, in tokens
    trailer         `TRAILER_FORMAT`: id, block and document counts, ids per block, bits per id, and `MAGIC`
"""

import struct
import zlib
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from papertone.llm.arrays import Ragged, iter_batch_slices, slice_bounds
from papertone.llm.frames import sanitize_text
from papertone.llm.tokenization import (
    ENCODING_SLICE_BYTES,
    TOKEN_ID_DTYPE,
    DocumentTokenizer,
)
from papertone.storage import files
from papertone.storage.scratch import staged
from papertone.storage.task_files import create_file, open_file, resolve_new_folder_uri

MAGIC = b"TOKBITS1"
TRAILER_FORMAT = "<QQQII8s"
TRAILER_BYTES = struct.calcsize(TRAILER_FORMAT)
BLOCK_DTYPE = np.dtype([("offset", "<u8"), ("size", "<u4"), ("crc32", "<u4")])
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])

BLOCK_IDS = 1 << 14
IDS_PER_FILE = 1 << 28
IDS_PER_BATCH = 1 << 20

# A group of this many ids fills a whole number of 64-bit words at any bit width.
LANES = 64

WRITTEN_FILES_SCHEMA = (
    "file string, n_documents long, n_tokens long, min_doc_id long, max_doc_id long"
)
STORED_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def pack_bits(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack ids into `bit_width` bits each, least significant bit first, padding the result to a byte boundary."""
    if len(ids) and int(ids.max()) >> bit_width:
        raise ValueError(f"the id {ids.max()} does not fit {bit_width} bits")
    lanes = (
        np.pad(ids, (0, -len(ids) % LANES))
        .reshape(-1, LANES)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((bit_width, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * bit_width, 64)
        words[word] |= values << shift
        if shift + bit_width > 64:
            words[word + 1] |= values >> (64 - shift)
    return words.T.tobytes()[: (len(ids) * bit_width + 7) // 8]


def unpack_bits(packed: bytes, bit_width: int, n_ids: int) -> np.ndarray:
    """Unpack the first `n_ids` ids from the output of `pack_bits`."""
    words = (
        np.frombuffer(packed + bytes(-len(packed) % (8 * bit_width)), "<u8")
        .reshape(-1, bit_width)
        .T.copy()
    )
    lanes = np.empty((LANES, words.shape[1]), TOKEN_ID_DTYPE)
    for lane in range(LANES):
        word, shift = divmod(lane * bit_width, 64)
        values = words[word] >> shift
        if shift + bit_width > 64:
            values |= words[word + 1] << (64 - shift)
        lanes[lane] = values & ((1 << bit_width) - 1)
    return lanes.T.ravel()[:n_ids]


class TokenFileReader:
    """Random-access reader for an open token file. Only the blocks a request needs are read and checksummed."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() - TRAILER_BYTES
        if trailer_offset < 0 or not (
            trailer := file.read_at(TRAILER_BYTES, trailer_offset)
        ).endswith(MAGIC):
            raise ValueError("not a token file, or cut off")
        self.n_ids, n_blocks, self._n_documents, self._block_ids, self.bits, _ = (
            struct.unpack(TRAILER_FORMAT, trailer)
        )
        self._documents_at = (
            trailer_offset - self._n_documents * DOCUMENT_DTYPE.itemsize
        )
        self._blocks = self._index(
            BLOCK_DTYPE, n_blocks, self._documents_at - n_blocks * BLOCK_DTYPE.itemsize
        )

    def _index(self, dtype: np.dtype, n_entries: int, offset: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(n_entries * dtype.itemsize, offset), dtype
        )

    @cached_property
    def documents(self) -> np.ndarray:
        """The document index."""
        return self._index(DOCUMENT_DTYPE, self._n_documents, self._documents_at)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the file's token ids from position `start` (inclusive) to `end` (exclusive)."""
        if not 0 <= start <= end <= self.n_ids:
            raise IndexError(
                f"ids {start} to {end} are not among the file's {self.n_ids}"
            )
        first_block, n_skipped = divmod(start, self._block_ids)
        blocks = self._blocks[first_block : -(-end // self._block_ids)].tolist()
        base_offset = blocks[0][0] if blocks else 0
        packed = self._file.read_at(sum(size for _, size, _ in blocks), base_offset)
        for offset, size, crc32 in blocks:
            if (
                zlib.crc32(
                    memoryview(packed)[
                        offset - base_offset : offset - base_offset + size
                    ]
                )
                != crc32
            ):
                raise ValueError(f"the block at byte {offset} is damaged")
        return unpack_bits(packed, self.bits, n_skipped + end - start)[n_skipped:]


def _write_file(
    stream: pa.NativeFile,
    slices: Iterator[tuple[pa.Array, Ragged]],
    bit_width: int,
    size: int,
) -> np.ndarray:
    """Write document slices until the file has at least `size` ids or the input ends. Return the document index."""
    blocks = []
    documents = []
    buffered_ids = np.empty(0, TOKEN_ID_DTYPE)
    n_ids = 0

    def write_blocks(ids: np.ndarray) -> None:
        packed = memoryview(pack_bits(ids, bit_width))
        block_bytes = BLOCK_IDS * bit_width // 8
        for offset in range(0, len(packed), block_bytes):
            block = packed[offset : offset + block_bytes]
            blocks.append((stream.tell(), len(block), zlib.crc32(block)))
            stream.write(block)

    for doc_ids, ids in slices:
        index = np.empty(len(ids), DOCUMENT_DTYPE)
        index["doc_id"], index["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
        index["end"] = n_ids + ids.offsets[1:]
        documents.append(index)
        buffered_ids = np.concatenate([buffered_ids, ids.values])
        n_ids = n_ids + len(ids.values)
        full_blocks, buffered_ids = np.split(
            buffered_ids, [len(buffered_ids) - len(buffered_ids) % BLOCK_IDS]
        )
        write_blocks(full_blocks)
        if n_ids >= size:
            break
    write_blocks(buffered_ids)
    index = np.concatenate(documents)
    stream.write(np.array(blocks, BLOCK_DTYPE).tobytes())
    stream.write(index.tobytes())
    stream.write(
        struct.pack(
            TRAILER_FORMAT, n_ids, len(blocks), len(index), BLOCK_IDS, bit_width, MAGIC
        )
    )
    return index


def _doc_ids(index: np.ndarray) -> pa.Array:
    return pa.array(index["doc_id"].copy(), mask=~index["has_id"])


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: DocumentTokenizer,
    size: int,
) -> Iterator[pa.RecordBatch]:
    text_slices = iter_batch_slices(batches, "text", min(ENCODING_SLICE_BYTES, size))
    encoded_slices = (
        (batch["doc_id"], tokenizer.encode(Ragged.from_arrow(batch["text"])))
        for batch in text_slices
    )
    for file_number, first_slice in enumerate(encoded_slices):
        filename = f"{TaskContext.get().partitionId():08d}-{file_number:06d}.tokens"
        with create_file(folder, filename) as stream:
            index = _write_file(
                stream, chain([first_slice], encoded_slices), tokenizer.bits, size
            )
        doc_id_range = pc.min_max(_doc_ids(index)).as_py()
        stats = (len(index), index["end"][-1], doc_id_range["min"], doc_id_range["max"])
        columns = [
            pa.array([filename]),
            *(pa.array([stat], pa.int64()) for stat in stats),
        ]
        yield pa.record_batch(
            columns, ["file", "n_documents", "n_tokens", "min_doc_id", "max_doc_id"]
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: DocumentTokenizer,
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Tokenize `(doc_id, text)` documents and write them to a new store in ascending `doc_id` order.

    Each task encodes and writes one range partition, so token ids are never shuffled. The manifest is written last;
    a store without one is incomplete. Null or empty text produces only the end-of-document token. Null document ids
    sort first, ties are broken by text hash, and duplicate rows are preserved. Other columns are ignored, and empty
    input produces an empty store.
    """
    folder = resolve_new_folder_uri(docs.sparkSession, path)
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("tie"), "text"
    )
    sorted_docs = keyed_docs.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    write_partition = partial(
        _write_files, folder=folder, tokenizer=tokenizer, size=ids_per_file
    )
    file_stats = staged(
        sorted_docs.select("doc_id", sanitize_text("text").alias("text")).mapInArrow(
            write_partition, WRITTEN_FILES_SCHEMA
        )
    )
    # The unpartitioned window is safe because there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    file_stats.withColumn("start", start).write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's manifest: one row per file, with its global token offset in `start`."""
    return spark.read.schema(f"{WRITTEN_FILES_SCHEMA}, start long").parquet(
        f"{path}/manifest"
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, between: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{entry['file']}") as file:
            reader = TokenFileReader(file)
            index, lengths = reader.documents, np.diff(
                reader.documents["end"], prepend=0
            )
            if between:
                in_range = (
                    index["has_id"]
                    & (index["doc_id"] >= between[0])
                    & (index["doc_id"] <= between[1])
                )
                index, lengths = index[in_range], lengths[in_range]
            for start, end in slice_bounds(lengths, IDS_PER_BATCH):
                offsets = np.append(
                    index["end"][start] - lengths[start], index["end"][start:end]
                )
                ids = Ragged(
                    reader.ids(int(offsets[0]), int(offsets[-1])), offsets - offsets[0]
                )
                columns = [
                    _doc_ids(index[start:end]),
                    entry["start"] + offsets[:-1],
                    ids.lengths,
                    ids.to_arrow(),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_token_store(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read a store's documents as `(doc_id, start, n_tokens, ids)`, where `start` is the global token offset.

    `between` filters to an inclusive range of document ids, so only the matching files and blocks are read.
    A corrupt file fails the read.
    """
    manifest = read_manifest(spark, path)
    if between:
        manifest = manifest.where(
            (F.col("max_doc_id") >= between[0]) & (F.col("min_doc_id") <= between[1])
        )
    read_partition = partial(
        _read_files, folder=files.qualify_path(spark, path), between=between
    )
    return (
        manifest.select("file", "start")
        .repartition(max(manifest.count(), 1))
        .mapInArrow(read_partition, STORED_DOCUMENTS_SCHEMA)
    )
