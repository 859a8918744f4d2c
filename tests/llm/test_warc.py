"""Tests for Zstandard WARC files: round trips, third-party archives and corruption. All pages are synthetic."""

import hashlib
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from papertone.llm.warc import (
    DICTIONARY_MAGIC,
    extract_page_records,
    read_warc,
    write_warc,
)
from tests.llm.corpus import to_multiset, generate_prose, with_clashing_columns

WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2024-01-02T03:04:05Z",
    "WARC-Target-URI": "http://example.org/",
}


def make_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def record(block=b"hello", version="WARC/1.0", **header_overrides):
    headers = WARC_HEADERS | {"Content-Length": len(block)}
    headers |= {
        name.replace("_", "-"): value for name, value in header_overrides.items()
    }
    lines = [
        version,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_skippable_frame(magic, content):
    return magic + struct.pack("<I", len(content)) + content


def test_pages_round_trip_with_large_payloads_deduplicated(spark, folder):
    duplicate_html = generate_prose(0, 400)
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    rows = [
        (i, f"http://example.org/{i}", generate_prose(i, 300)) for i in range(1, 200)
    ]
    rows += [(1000 + i, "http://example.org/same", duplicate_html) for i in range(150)]
    rows += [
        (2000 + i, None, html)
        for i, html in enumerate([at_threshold, below_threshold, None, ""] * 2)
    ]
    rows += [(None, "", duplicate_html), (1149, None, duplicate_html)]
    rows += [(-3, "http://example.org/a b\r\nWARC-Type: é", "\r\n\r\nWARC/1.1")]
    rows += [(3000, None, generate_prose(1, 500_000)), (None, None, None)]
    written_files = write_warc(
        make_pages_df(spark, rows), folder("web archives"), file_bytes=100_000
    ).collect()
    assert len(written_files) > 1 and sum(
        file.n_pages for file in written_files
    ) == len(rows)

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = {duplicate_html: 1149, at_threshold: 2004}.get(html, page_id)
        record_fields = (
            ("response", None, payload)
            if original_id == page_id
            else ("revisit", original_id, None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    records_df = extract_page_records(read_warc(spark, folder("web archives")))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert to_multiset(records_df.select(*columns)) == to_multiset(expected)
    assert (
        records_df.where("page_id = -3").first().target_uri
        == "http://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9"
    )


def test_record_frame_decompresses_independently_with_leading_dictionary(spark, folder):
    write_warc(
        make_pages_df(
            spark,
            [
                (seed, "http://example.org/", generate_prose(seed, 300))
                for seed in range(200)
            ],
        ),
        folder("w"),
    )
    last_record = read_warc(spark, folder("w")).orderBy("offset").tail(1)[0]
    archive = Path(last_record.file.removeprefix("file:")).read_bytes()
    assert archive[:4] == DICTIONARY_MAGIC
    dictionary = zstandard.decompress(
        archive[8 : 8 + int.from_bytes(archive[4:8], "little")]
    )
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    frame = archive[last_record.offset : last_record.offset + last_record.frame_bytes]
    assert decompressor.decompress(frame).endswith(last_record.payload + b"\r\n\r\n")


def test_reads_archives_with_uncompressed_compressed_or_no_dictionary(spark, tmp_path):
    records = [
        record(generate_prose(seed, 100).encode(), Note="folded\r\n over two lines")
        for seed in range(50)
    ]
    dictionary = zstandard.train_dictionary(2048, records)
    variants = {
        "plain": dictionary.as_bytes(),
        "compressed": zstandard.compress(dictionary.as_bytes()),
        "absent": b"",
    }
    for name, content in variants.items():
        frames = map(
            zstandard.ZstdCompressor(
                dict_data=dictionary if content else None
            ).compress,
            records,
        )
        body = make_skippable_frame(b"\x50\x2a\x4d\x18", b"an extension").join(frames)
        (tmp_path / f"{name}.warc.zst").write_bytes(
            (make_skippable_frame(DICTIONARY_MAGIC, content) if content else b"") + body
        )
    payloads = read_warc(spark, str(tmp_path)).select("payload")
    assert to_multiset(payloads) == {
        (generate_prose(seed, 100).encode(),): 3 for seed in range(50)
    }


def test_corrupt_records_raise_or_are_reported_without_dropping_valid_records(
    spark, tmp_path
):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    valid_frame = compress(record())
    # Deliberately corrupted frames, each paired with a substring of the expected error.
    corrupt_cases = [
        ("version", compress(record(version="WARC/9"))),
        ("warc-date is missing", compress(record(WARC_Date=None))),
        ("warc-date is not", compress(record(WARC_Date="yesterday"))),
        ("warc-target-uri is missing", compress(record(WARC_Target_URI=None))),
        ("repeated", compress(record(content_length=5))),
        ("not a field", compress(record(Note="a\r\nno colon"))),
        ("content-length", compress(record(Content_Length=4))),
        ("content-length", compress(record(Content_Length="five"))),
        ("content-length", compress(record() + record())),
        (
            "warc-block-digest does not match",
            compress(record(WARC_Block_Digest="sha1:" + "A" * 32)),
        ),
        (
            "warc-payload-digest is malformed",
            compress(record(WARC_Payload_Digest="sha1:?")),
        ),
        ("more than 10000 bytes", compress(record(bytes(20_000)))),
        ("checksum", valid_frame[:-1] + bytes([valid_frame[-1] ^ 1])),
        ("frame", b"bytes that are no frame"),
    ]
    (tmp_path / "a.warc.zst").write_bytes(
        b"".join(frame + valid_frame for _, frame in corrupt_cases) + valid_frame[:-9]
    )
    (tmp_path / "b.warc.zst").write_bytes(
        make_skippable_frame(DICTIONARY_MAGIC, b"no dictionary")
        + valid_frame
        + DICTIONARY_MAGIC
    )
    errors = [
        row.error
        for row in read_warc(spark, str(tmp_path), False, 10_000)
        .orderBy("file", "offset")
        .collect()
    ]
    expected = [part for reason, _ in corrupt_cases for part in (reason, None)] + [
        "cut off",
        "dictionary",
        None,
        "cut off",
    ]
    assert len(errors) == len(expected)
    assert all(
        reason in error if reason else error is None
        for reason, error in zip(expected, errors)
    ), errors
    with pytest.raises(PythonException, match="a.warc.zst, byte 0|b.warc.zst, byte 0"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records_and_overwrite_raises(spark, folder):
    write_warc(make_pages_df(spark, []), folder("w"))
    assert read_warc(spark, folder("w")).count() == 0
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, []), folder("w"))
