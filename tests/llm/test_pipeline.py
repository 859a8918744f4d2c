"""Tests for each stage of the corpus pipeline. All documents and credentials are synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from papertone.llm.tokenization import TOKEN_ID_DTYPE, resolve_tokenizer_path
from papertone.storage.commits import find_committed_attempt
from tests.helpers import write_parquet_file
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    DOCUMENTS_SCHEMA,
    to_multiset,
    make_near_duplicate,
    generate_prose,
)

INPUT_SCHEMA = ", ".join(
    [
        DOCUMENTS_SCHEMA,
        "n_chars long",
        *(f"`{name}` string" for name in CLASHING_COLUMNS),
    ]
)


def make_data_folder(path, rows, labels):
    write_parquet_file(
        f"{path}/documents.parquet",
        INPUT_SCHEMA,
        [(*row, len(row[1]) if row[1] else None) for row in rows],
    )
    write_parquet_file(f"{path}/labels.parquet", "doc_id long, quality int", labels)
    return path


def generate_spam(seed):
    return " ".join(
        f"{word} CLICK!" if i % 4 == 0 else word
        for i, word in enumerate(generate_prose(seed, 150).split())
    )


def test_applies_each_stage_and_skips_committed_stages_on_rerun(
    spark, folder, monkeypatch
):
    clean = {seed: generate_prose(seed, 150) for seed in range(100)} | {
        None: generate_prose(100, 150),
        101: generate_prose(101, 20_000),
    }
    with_secret = {200: f"{generate_prose(200, 150)} password=madeup00"}
    low_quality = {300: None, 301: "", 302: "too short", 303: "buy now " * 80}
    spam = {seed: generate_spam(seed) for seed in range(400, 420)}
    duplicates = [
        (500, clean[0]),
        (501, make_near_duplicate(clean[1], 0, 1)),
        (2, clean[2]),
    ]
    texts = [*duplicates, *(clean | with_secret | low_quality | spam).items()]
    rows = [
        (doc_id, text, "en", ("web", "books", None)[len(text or "") % 3])
        for doc_id, text in texts
    ]
    labels = (
        [(seed, 1) for seed in range(60)]
        + [(seed, 0) for seed in spam]
        + [(70, None), (None, 0)]
    )
    data_dir = make_data_folder(folder("data"), rows, labels)
    pieces = (
        corpus_pipeline.run(spark, data_dir, folder("out")).orderBy("start").collect()
    )

    def read_stage_output(stage):
        table = pq.read_table(find_committed_attempt(spark, f"{folder('out')}/{stage}"))
        assert (
            table.column_names == pq.read_schema(f"{data_dir}/documents.parquet").names
        )
        assert all(len(row["text"]) == row["n_chars"] for row in table.to_pylist())
        return to_multiset((row["doc_id"], row["text"]) for row in table.to_pylist())

    expected_texts = clean | {200: with_secret[200].replace("madeup00", "[REDACTED]")}
    assert read_stage_output("quality_rules") == to_multiset(
        [*(clean | with_secret | spam).items(), *duplicates]
    )
    assert read_stage_output("quality_classifier") == to_multiset(
        [*(clean | with_secret).items(), *duplicates]
    )
    assert read_stage_output("near_duplicates") == to_multiset(
        (clean | with_secret).items()
    )
    assert read_stage_output("secret_scans") == to_multiset(expected_texts.items())
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json")
    )
    for doc_id, text in expected_texts.items():
        ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id),
            TOKEN_ID_DTYPE,
        ).tolist()
        assert ids == [*reference_tokenizer.encode(text).ids, 0]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert to_multiset(
        corpus_pipeline.run(spark, data_dir, folder("out"))
    ) == to_multiset(pieces)


def test_empty_input_returns_no_pieces(spark, folder):
    assert (
        corpus_pipeline.run(spark, make_data_folder(folder("data"), [], [])).count()
        == 0
    )
