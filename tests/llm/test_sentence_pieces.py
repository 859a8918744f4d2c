"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from papertone.llm import sentence_pieces, tokenization
from papertone.llm.arrays import Ragged
from papertone.llm.sentence_pieces import (
    ModelSettings,
    PieceCodec,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from papertone.llm.tokenization import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.corpus import documents, make_edge_case_documents

MODEL = "piece_bpe_32k.model"
FRAGMENTS = [*" \n\t\r\xa0　.;-=aelé1語😀\x00", "  ", "    ", "the", "ing", "\r\n"]

# Oversample control, byte and whitespace token IDs.
TOKEN_ID_STRATEGY = (
    st.integers(0, 300) | st.sampled_from([0, 1, 2, 35, 28705]) | st.integers(0, 31_999)
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(MODEL))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(Path(resolve_tokenizer_path(MODEL)).read_bytes())


@pytest.mark.parametrize("max_pass_symbols", [0, 10**6])
def test_multi_pass_and_heap_merges_match_reference(
    library, codec, monkeypatch, max_pass_symbols
):
    monkeypatch.setattr(sentence_pieces, "MAX_PASS_SYMBOLS", max_pass_symbols)
    monkeypatch.setattr(tokenization, "MAX_CACHE_BYTES", 0)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), min_size=1).map("".join), min_size=1
        )
    )
    def check_encoding(texts):
        ids = codec.words.encode(
            Ragged.from_arrow(pa.array([f" {text}" for text in texts]))
        )
        assert ids.to_lists().to_pylist() == library.encode(texts, num_threads=1)

    check_encoding()


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.lists(TOKEN_ID_STRATEGY), min_size=1))
def test_decoding_arbitrary_ids_matches_reference(library, codec, rows):
    ids = Ragged.from_arrow(
        pa.array([np.array(row, TOKEN_ID_DTYPE).tobytes() for row in rows]),
        TOKEN_ID_DTYPE,
    )
    assert codec.decode(ids).to_pylist() == [library.decode(row) for row in rows]


def test_edge_case_documents_round_trip_and_preserve_columns(spark, library):
    model = PieceModel.load(spark, resolve_tokenizer_path(MODEL))
    docs = documents(spark, make_edge_case_documents())
    decoded_df = decode_pieces(encode_pieces(docs, model), model)
    assert decoded_df.columns == [*docs.columns, "decoded"]
    assert len(rows := decoded_df.collect()) == len(make_edge_case_documents())
    for row in rows:
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist() == ids
        assert row.decoded == library.decode(ids)
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="use BPE and fall back to bytes"):
        ModelSettings.parse(b"")
