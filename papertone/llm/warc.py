"""Read and write `.warc.zst` web archives, with one Zstandard frame per record and a leading dictionary frame."""

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from papertone.functions.columns import null_to_empty
from papertone.llm.arrays import SLICE_BYTES, SLICE_ROWS, iter_batch_slices
from papertone.llm.frames import salted_join, sanitize_text
from papertone.storage import files
from papertone.storage.scratch import staged
from papertone.storage.task_files import create_file, open_file, resolve_new_folder_uri

# Magic numbers for a Zstandard frame, the 16 skippable frame variants, and the dictionary frame.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
SKIPPABLE_MAGICS = {struct.pack("<I", 0x184D2A50 + variant) for variant in range(16)}
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"

# WARC specification requirements for all records, plus additional fields required by record type.
VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
REQUIRED_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
    "conversion": ("warc-target-uri",),
    "continuation": (
        "warc-target-uri",
        "warc-segment-origin-id",
        "warc-segment-number",
    ),
}
DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
BLANK_LINE = b"\r\n\r\n"
HTTP_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})\s*$")

DICTIONARY_BYTES = 32 << 10
TRAINING_BYTES = 1 << 20
MAX_DICTIONARY_BYTES = 64 << 20
FILE_BYTES = 1 << 30
MAX_RECORD_BYTES = 1 << 30

# Small reads limit how far the decoder can overshoot a frame boundary or the record size limit.
READ_CHUNK_BYTES = 4 << 10

RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


class CorruptRecordError(ValueError):
    """Raised when a frame cannot be decoded or does not contain exactly one valid record."""


def _serialize_record(fields: dict[str, str], block: bytes) -> bytes:
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def _encode_uri(url: str) -> str:
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") or "about:blank"


def _serialize_page_record(page: dict, date: str) -> bytes:
    fields = {
        "WARC-Type": "revisit" if page["original_id"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["original_id"]:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": page["original_id"],
            "WARC-Refers-To-Target-URI": _encode_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
        }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % page["size"]
    )
    return _serialize_record(
        fields, http_header + BLANK_LINE + (page["payload"] or b"")
    )


def _write_archive(
    stream: pa.NativeFile, records: Iterator[bytes], level: int, file_bytes: int
) -> int:
    """Write records until the file reaches `file_bytes` or the input is exhausted, and return the number written.

    The compression dictionary is trained on the first records, and is omitted if there are too few samples.
    """
    samples, sample_bytes = [], 0
    for record in records:
        samples.append(record)
        sample_bytes += len(record)
        if sample_bytes >= min(TRAINING_BYTES, file_bytes) and len(samples) > 1:
            break
    try:
        dict_size = min(DICTIONARY_BYTES, sample_bytes // 16)
        dictionary = zstandard.train_dictionary(
            dict_size, samples, k=200, d=8, f=16, split_point=1.0, level=level
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
            dictionary.as_bytes()
        )
        stream.write(
            DICTIONARY_MAGIC + struct.pack("<I", len(compressed_dict)) + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    n_written = 0
    for n_written, record in enumerate(chain(samples, records), 1):
        stream.write(compressor.compress(record))
        if n_written >= len(samples) and stream.tell() >= file_bytes:
            break
    return n_written


def _write_archives(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    level: int,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    records = (
        _serialize_page_record(page, date)
        for batch in iter_batch_slices(batches, "payload")
        for page in batch.to_pylist()
    )
    for file_index, first_record in enumerate(records):
        file_name = (
            f"pages-{TaskContext.get().partitionId():08d}-{file_index:06d}.warc.zst"
        )
        warcinfo_fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{folder}/{file_name}').urn}>",
            "WARC-Date": date,
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        warcinfo = _serialize_record(
            warcinfo_fields, b"software: papertone\r\nformat: WARC File Format 1.1\r\n"
        )
        with create_file(folder, file_name) as stream:
            n_records = _write_archive(
                stream, chain([warcinfo, first_record], records), level, file_bytes
            )
            file_size = stream.tell()
        yield pa.record_batch(
            {"file": [file_name], "n_pages": [n_records - 1], "size": [file_size]}
        )


def _record_id(page_id: Column | str) -> Column:
    return F.format_string("<urn:page:%s:%s>", page_id, F.lower(F.hex("sha1")))


def write_warc(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
    level: int = 3,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write pages `(page_id, url, html)` to WARC files in a new folder and return a `(file, n_pages, size)` manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID is written as
    a response record, and the others as revisit records that refer to it. Null IDs sort lowest, and rows tied for
    the largest ID are all written as responses. Null HTML becomes an empty payload, and a null or empty URL becomes
    `about:blank`. Other columns are ignored. `_SUCCESS` marks a completed write, and empty input produces a folder
    with no archives.
    """
    spark = pages_df.sparkSession
    folder = resolve_new_folder_uri(spark, path)
    payload = null_to_empty("html").cast("binary")
    df = pages_df.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
    )
    df = df.withColumns(
        {"sha1": F.unhex(F.sha1("payload")), "size": F.octet_length("payload")}
    )
    # SHA-1 has known collisions, so the deduplication key includes a second hash.
    dedup_key = F.concat("sha1", F.unhex(F.hex(F.xxhash64("payload"))))
    df = df.withColumn("content", F.when(F.col("size") >= min_revisit_bytes, dedup_key))
    by_content = df.where(F.col("size") >= min_revisit_bytes).groupBy("content")
    originals_df = by_content.agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("n_rows"),
    )
    joined_df = salted_join(
        df,
        staged(originals_df.where(F.col("n_rows") > 1)),
        "content",
        "page_id",
        "left",
    )

    is_revisit = F.col("original").isNotNull() & ~F.col("original.page_id").eqNullSafe(
        F.col("page_id")
    )
    # Sort so that a retried task writes the same files.
    records_df = joined_df.sortWithinPartitions("page_id", "sha1", "url").select(
        _record_id("page_id").alias("record_id"),
        "url",
        "sha1",
        "size",
        F.when(~is_revisit, F.col("payload")).alias("payload"),
        F.when(is_revisit, _record_id("original.page_id")).alias("original_id"),
        F.col("original.url").alias("original_url"),
    )
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_archives,
        folder=folder,
        date=timestamp,
        level=level,
        file_bytes=file_bytes,
    )
    manifest_df = staged(
        records_df.mapInArrow(write_partition, "file string, n_pages long, size long")
    )
    files.touch(spark, f"{path}/_SUCCESS")
    return manifest_df


def _decode_frame(
    stream: io.BufferedIOBase, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress the frame at the current position and leave the stream at the end of that frame."""
    decoder = decompressor.decompressobj()
    parts = []
    size = 0
    while not decoder.eof:
        if not (chunk := stream.read(READ_CHUNK_BYTES)):
            raise CorruptRecordError("the frame is cut off")
        try:
            parts.append(decoder.decompress(chunk))
        except zstandard.ZstdError as error:
            raise CorruptRecordError(str(error)) from error
        if (size := size + len(parts[-1])) > max_bytes:
            raise CorruptRecordError(f"the frame holds more than {max_bytes} bytes")
    stream.seek(-len(decoder.unused_data), io.SEEK_CUR)
    return b"".join(parts)


def _build_decompressor(content: bytes) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the dictionary in a skippable frame. The dictionary may itself be compressed."""
    if content.startswith(FRAME_MAGIC):
        content = _decode_frame(
            io.BytesIO(content), zstandard.ZstdDecompressor(), MAX_DICTIONARY_BYTES
        )
    try:
        return zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_FULLDICT)
        )
    except zstandard.ZstdError as error:
        raise CorruptRecordError("the dictionary is not valid") from error


def _find_next_frame(stream: io.BufferedIOBase, offset: int, file_size: int) -> int:
    """Return the position of the first frame magic number at or after `offset`, or `file_size` if there is none."""
    for start in range(offset, file_size, READ_CHUNK_BYTES):
        stream.seek(start)
        if (
            match_index := stream.read(READ_CHUNK_BYTES + len(FRAME_MAGIC) - 1).find(
                FRAME_MAGIC
            )
        ) >= 0:
            return start + match_index
    return file_size


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse and validate a record header, returning its fields keyed by lowercase name."""
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in VERSIONS:
        raise CorruptRecordError("the record does not begin with a known WARC version")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not name or not colon or " " in name:
            raise CorruptRecordError("a header line is not a field")
        if (name := name.lower()) in fields and name in REQUIRED_FIELDS:
            raise CorruptRecordError(f"{name} is repeated")
        fields[name] = value.strip()
    for name in (*REQUIRED_FIELDS, *REQUIRED_BY_TYPE.get(fields.get("warc-type"), ())):
        if not fields.get(name):
            raise CorruptRecordError(f"{name} is missing")
    if not DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise CorruptRecordError("warc-date is not a UTC timestamp")
    return fields


def _verify_digest(
    fields: dict[str, str], name: str, content: bytes | None
) -> str | None:
    """Return a digest field as hex, verifying it against `content` if given. Return None for an unknown algorithm."""
    algorithm, _, encoded = (
        fields.get(name, "").lower().replace("sha-", "sha").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content or b"")
    encoded = encoded.rstrip("=")
    try:
        is_hex = len(encoded) == 2 * actual.digest_size
        expected = (
            bytes.fromhex(encoded)
            if is_hex
            else base64.b32decode(encoded + "=" * (-len(encoded) % 8), True)
        )
    except ValueError as error:
        raise CorruptRecordError(f"{name} is malformed") from error
    if len(expected) != actual.digest_size or (
        content is not None and expected != actual.digest()
    ):
        raise CorruptRecordError(f"{name} does not match")
    return expected.hex()


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(BLANK_LINE)
    fields = _parse_header_fields(header)
    block = body[: -len(BLANK_LINE)]
    if not body.endswith(BLANK_LINE) or fields["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise CorruptRecordError("content-length does not match the frame")
    _verify_digest(fields, "warc-block-digest", block)
    http_header, payload = b"", block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
    size = len(payload)
    if fields["warc-type"] == "revisit":
        length_match = HTTP_CONTENT_LENGTH.search(http_header)
        size = int(length_match[1]) if length_match else None
        payload = None
    # The digest covers the full payload, so it cannot be verified for chunked, truncated or segmented records.
    is_complete = (
        b"chunked" not in http_header.lower()
        and not {"warc-truncated", "warc-segment-number"} & fields.keys()
    )
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": _verify_digest(
            fields, "warc-payload-digest", payload if is_complete else None
        ),
        "payload_bytes": size,
        "payload": payload,
    }


def _iter_archive_records(
    uri: str, strict: bool, max_record_bytes: int
) -> Iterator[dict]:
    with open_file(uri) as file:
        stream = io.BufferedReader(file, 1 << 20)
        file_size = file.size()
        decompressor, end = zstandard.ZstdDecompressor(), 0
        while (offset := end) < file_size:
            stream.seek(offset)
            frame_header, record = stream.read(8), None
            try:
                if frame_header[:4] in SKIPPABLE_MAGICS:
                    size = int.from_bytes(frame_header[4:], "little")
                    if offset + 8 + size > file_size:
                        raise CorruptRecordError("a skippable frame is cut off")
                    end = offset + 8 + size
                    if frame_header[:4] == DICTIONARY_MAGIC:
                        decompressor = _build_decompressor(
                            stream.read(min(size, MAX_DICTIONARY_BYTES))
                        )
                else:
                    stream.seek(offset)
                    content, end = (
                        _decode_frame(stream, decompressor, max_record_bytes),
                        stream.tell(),
                    )
                    record = _parse_record(content)
            except CorruptRecordError as error:
                if strict:
                    raise CorruptRecordError(f"{uri}, byte {offset}: {error}") from None
                record = {"error": str(error)}
                end = (
                    end
                    if end > offset
                    else _find_next_frame(stream, offset + 1, file_size)
                )
            if record:
                yield {
                    "file": uri,
                    "offset": offset,
                    "frame_bytes": end - offset,
                    **record,
                }


def _read_archives(
    batches: Iterator[pa.RecordBatch], strict: bool, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for record in _iter_archive_records(uri, strict, max_record_bytes):
            buffer.append(record)
            n_bytes += len(record.get("payload") or b"")
            if n_bytes >= SLICE_BYTES or len(buffer) >= SLICE_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, RECORDS_SCHEMA)
                buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORDS_SCHEMA)


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Recursively read all `.warc.zst` files under `path` into a DataFrame with `RECORDS_SCHEMA`.

    Tasks stream their files frame by frame, validating each record's version, required fields, length and digests.
    In strict mode, corrupt data or a frame that decompresses to more than `max_record_bytes` fails the read.
    Otherwise it produces a row with `error` set, and reading resumes at the next frame. Revisit records have a null
    payload but carry the size and digest of the referenced payload. Use `offset` and `frame_bytes` to fetch a
    record later with a range read.
    """
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.zst", recursiveFileLookup=True)
        .load(path)
    )
    read_partition = partial(
        _read_archives, strict=strict, max_record_bytes=max_record_bytes
    )
    return files_df.select("path").mapInArrow(
        read_partition, from_arrow_schema(RECORDS_SCHEMA)
    )


def extract_page_records(records_df: DataFrame) -> DataFrame:
    """Select the responses and revisits written by `write_warc`, add `page_id` and parse `refers_to` as a page ID."""

    def parse_page_id(record_id_col: str) -> Column:
        return F.regexp_extract(record_id_col, r"^<urn:page:(-?\d+):", 1).try_cast(
            "long"
        )

    pages_df = records_df.where(F.col("record_type").isin("response", "revisit"))
    return pages_df.withColumns(
        {"page_id": parse_page_id("record_id"), "refers_to": parse_page_id("refers_to")}
    )
