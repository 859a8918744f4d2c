"""Tests for tokenization with a word cache and for bit-packed token files."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from papertone.llm.arrays import Ragged
from papertone.llm.token_store import (
    TokenFileReader,
    pack_bits,
    read_manifest,
    read_token_store,
    unpack_bits,
    write_token_store,
)
from papertone.llm.tokenization import (
    TOKEN_ID_DTYPE,
    DocumentTokenizer,
    resolve_tokenizer_path,
)
from papertone.storage.task_files import open_file
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_documents,
    make_edge_case_documents,
    generate_prose,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　́.,!?)'saAΣéà1",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "😀",
]


def get_token_ids(row):
    return tuple(np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist())


@pytest.fixture(scope="module")
def tokenizer(spark):
    return DocumentTokenizer.load(
        spark, resolve_tokenizer_path("word_bpe_49k.json"), end_id=2
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    doc_tokenizer = DocumentTokenizer.load(spark, resolve_tokenizer_path(name), 2)

    @settings(deadline=None, database=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def check_encoding(texts):
        ids = (
            doc_tokenizer.encode(Ragged.from_arrow(pa.array(texts)))
            .to_lists()
            .to_pylist()
        )
        assert ids == [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
            for text in texts
        ]

    check_encoding()


def test_split_sensitive_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    config = json.loads(Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "spaced.json").write_text(json.dumps(config))
    ids = DocumentTokenizer.load(spark, str(path), 2).encode(
        Ragged.from_arrow(pa.array(["one\ntwo three"]))
    )
    assert ids[0].tolist() == [
        *Tokenizer.from_file(str(path)).encode("one\ntwo three").ids,
        2,
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_packs_ids_without_gaps_at_every_bit_width(bits):
    for n_ids in (0, 1, 63, 64, 200):
        ids = (
            np.random.default_rng(bits)
            .integers(1 << bits, size=n_ids)
            .astype(TOKEN_ID_DTYPE)
        )
        expected_int = sum(token << bits * i for i, token in enumerate(ids.tolist()))
        assert (packed := pack_bits(ids, bits)) == expected_int.to_bytes(
            -(-n_ids * bits // 8), "little"
        )
        assert unpack_bits(packed, bits, n_ids).tolist() == ids.tolist()
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([1 << bits]), bits)


def test_edge_case_documents_round_trip_across_files_in_doc_id_order(
    spark, tokenizer, folder
):
    rows = (
        make_edge_case_documents()
        + make_documents(generate_prose(seed, 400) for seed in range(90))[::-1]
    )
    store_dir = folder("a store")
    write_token_store(documents(spark, rows), store_dir, tokenizer, ids_per_file=20_000)
    stored = read_token_store(spark, store_dir).orderBy("start").collect()
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("word_bpe_49k.json")
    )
    expected = [
        (
            doc_id,
            (*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2),
        )
        for doc_id, text, *_ in rows
    ]
    assert to_multiset(
        (row.doc_id, get_token_ids(row)) for row in stored
    ) == to_multiset(expected)
    assert [row.doc_id for row in stored] == [None] * 3 + sorted(
        row[0] for row in rows if row[0] is not None
    )
    assert [row.start + row.n_tokens for row in stored] == np.cumsum(
        [len(get_token_ids(row)) for row in stored]
    ).tolist()
    assert read_manifest(spark, store_dir).count() > 3
    expected_in_range = [
        row for row in stored if row.doc_id is not None and 0 <= row.doc_id <= 40
    ]
    assert (
        read_token_store(spark, store_dir, between=(0, 40)).orderBy("start").collect()
        == expected_in_range
    )


def test_token_file_uses_minimal_bit_width_supports_random_access_and_detects_corruption(
    spark, folder
):
    wide_id_tokenizer = DocumentTokenizer.load(
        spark, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=1 << 16
    )
    write_token_store(
        documents(spark, make_documents([generate_prose(0, 30_000)])),
        folder("store"),
        wide_id_tokenizer,
    )
    ids = get_token_ids(read_token_store(spark, folder("store")).first())
    (path,) = Path(folder("store")).glob("*.tokens")
    assert 0 < path.stat().st_size - len(ids) * 17 / 8 < 200

    # Deliberately corrupt the first byte. Subsequent blocks must remain readable.
    path.write_bytes(bytes([path.read_bytes()[0] ^ 1]) + path.read_bytes()[1:])
    with open_file(str(path)) as file:
        reader = TokenFileReader(file)
        for start, end in (
            (16_384, 16_385),
            (20_001, 50_003),
            (len(ids) - 1, len(ids)),
            (32_768, 32_768),
        ):
            assert tuple(reader.ids(start, end).tolist()) == ids[start:end]
    with pytest.raises(PythonException, match="damaged"):
        read_token_store(spark, folder("store")).collect()


def test_empty_input_writes_empty_store_and_overwrite_raises(spark, tokenizer, folder):
    write_token_store(documents(spark, []), folder("store"), tokenizer)
    assert read_token_store(spark, folder("store")).count() == 0
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), folder("store"), tokenizer)
