"""The ready-made corpus queries on the sample tables, against SQL, the tokenizer libraries and held-out labels."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from statistics import mean

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from papertone.llm import queries, queries_sql
from papertone.llm.tokenization import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.helpers import assert_same_table
from tests.llm.corpus import to_multiset

EXPECTED_SQL = {
    queries.perplexity_quality: queries_sql.TEXT_STATISTICS,
    queries.similar_documents: queries_sql.SHINGLE_CLASSES,
    queries.embedding_near_duplicates: queries_sql.EMBEDDING_GROUPS,
    queries.warc_round_trip: queries_sql.ARCHIVED_PAGES,
    queries.document_secrets: queries_sql.SECRET_COUNTS,
}
OTHER_QUERIES = (
    queries.quality_scores,
    queries.mixture_packing,
    queries.sentence_piece_round_trip,
    queries.token_store_round_trip,
    queries.document_licenses,
)


@pytest.fixture(scope="module")
def result_of(spark, samples, tmp_path_factory):
    """Runs the queries a few at a time, since on small tables each one keeps only one core busy."""
    root = tmp_path_factory.mktemp("corpus")

    def run(query):
        query(spark.newSession(), f"{samples}/sf0.01").write.parquet(
            f"{root}/{query.__name__}"
        )
        return spark.read.parquet(f"{root}/{query.__name__}")

    with ThreadPoolExecutor(3) as pool:
        futures = {
            query: pool.submit(run, query) for query in (*EXPECTED_SQL, *OTHER_QUERIES)
        }
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def sql(samples):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{samples}/sf0.01/{name}.parquet'"
            )
        yield connection.sql


@pytest.fixture(scope="module")
def texts(sql):
    return dict(
        sql(
            "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
        ).fetchall()
    )


def as_bytes(ids):
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def encode_texts(texts, name, end_id):
    encodings = Tokenizer.from_file(resolve_tokenizer_path(name)).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return {
        doc_id: [*encoding.ids, end_id] for doc_id, encoding in zip(texts, encodings)
    }


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_gives_the_columns_that_sql_states(result_of, sql, query):
    expected = sql(EXPECTED_SQL[query]).to_arrow_table()
    assert_same_table(result_of(query).select(*expected.column_names), expected)


def test_perplexity_bands_keep_good_documents_and_reject_the_junk_that_the_base_rules_let_through(
    result_of, sql
):
    kept = dict(
        result_of(queries.perplexity_quality)
        .where("NOT base_failed")
        .select("doc_id", "kept")
        .collect()
    )
    labels = [
        row
        for row in sql("SELECT doc_id, quality FROM labels").fetchall()
        if row[0] in kept
    ]
    assert mean(kept[doc_id] for doc_id, label in labels if label == 1) > 0.97
    assert mean(kept[doc_id] for doc_id, label in labels if label == 0) < 0.1


def test_the_classifier_is_right_on_held_out_labels(result_of, sql, texts):
    scored = {row.doc_id: row for row in result_of(queries.quality_scores).collect()}
    assert {i: row.held_out for i, row in scored.items()} == {
        i: zlib.crc32(b"%d" % i) % 3 == 1 for i in texts
    }
    for label in (0, 1):
        rows = [
            scored[doc_id]
            for (doc_id,) in sql(
                f"SELECT doc_id FROM labels WHERE quality = {label}"
            ).fetchall()
        ]
        assert mean(row.predicted == label for row in rows if row.held_out) > 0.9


def test_packed_pieces_hold_every_token_once_and_fill_their_sequences(result_of, texts):
    ids = encode_texts(texts, "byte_bpe_50k.json", 0)
    pieces = result_of(queries.mixture_packing).collect()
    packed, end = dict.fromkeys(ids, 0), 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.start, piece.doc_tokens) == (
            packed[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert (
            divmod(end, 1024) == (piece.sequence_id, piece.offset)
            and piece.offset + piece.length <= 1024
        )
        packed[piece.doc_id], end = piece.start + piece.length, end + piece.length
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(ids[piece.doc_id][piece.start : packed[piece.doc_id]])
        )
    assert packed == {doc_id: len(own) for doc_id, own in ids.items()}


def test_sentence_pieces_equal_the_library(result_of, texts):
    library = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    expected = []
    for doc_id, ids in zip(
        texts, library.encode(list(texts.values()), add_bos=True, add_eos=True)
    ):
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (as_bytes(ids), library.decode(ids).encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert to_multiset(result_of(queries.sentence_piece_round_trip)) == to_multiset(
        expected
    )


def test_stored_tokens_equal_the_library(result_of, texts):
    ids = encode_texts(texts, "word_bpe_49k.json", 2)
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (i, start, len(own), zlib.crc32(as_bytes(own)))
        for (i, own), start in zip(ids.items(), starts)
    ]
    assert to_multiset(result_of(queries.token_store_round_trip)) == to_multiset(
        expected
    )


def test_licence_lines_are_found_and_nothing_else(result_of, texts):
    found = dict(
        result_of(queries.document_licenses).select("doc_id", "licenses").collect()
    )
    with_notice = [
        doc_id
        for doc_id, text in texts.items()
        if "Released under the MIT License." in text.split("\n")
    ]
    assert with_notice and all("MIT" in found[doc_id] for doc_id in with_notice)
    assert all(
        "icense" in text or "rights reserved" in text
        for doc_id, text in texts.items()
        if found[doc_id]
    )
