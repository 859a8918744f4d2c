"""Tests for mixture-controlled packing against the reference tokenizer and an iterative deficit round-robin."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from papertone import session
from papertone.llm import packing
from papertone.llm.packing import RoundRobin, assemble_sequences, pack_mixture
from papertone.llm.tokenization import (
    TOKEN_ID_DTYPE,
    DocumentTokenizer,
    resolve_tokenizer_path,
)
from papertone.storage import scratch
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_documents,
    make_edge_case_documents,
    generate_prose,
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return DocumentTokenizer.load(
        spark, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )


def make_mixed_corpus():
    rng = random.Random(0)
    sources = rng.choices(["web", "books", "code"], [6, 3, 1], k=150)
    rows = [
        (seed, generate_prose(seed, rng.randint(1, 300)), "en", source)
        for seed, source in enumerate(sources)
    ]
    return rows + [(1000 + i, "few words", "en", f"rare{i}") for i in range(5)]


def assert_valid_packing(pieces, rows, length):
    """Assert that each token appears in exactly one piece and that only the last sequence can be partial."""
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json")
    )
    expected, actual, end = Counter(), Counter(), 0
    for doc_id, text, *_ in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update((doc_id, len(ids), pos, token) for pos, token in enumerate(ids))
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        ids = np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist()
        assert divmod(end, length) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length == len(ids) <= length - piece.offset
        actual.update(
            (piece.doc_id, piece.doc_tokens, pos, token)
            for pos, token in enumerate(ids, piece.start)
        )
        end += piece.length
    assert actual == expected


def tokens_by_window(pieces, sequences_per_window=1):
    windows = defaultdict(Counter)
    for piece in pieces:
        windows[piece.sequence_id // sequences_per_window][piece.source] += piece.length
    return [windows[window_id] for window_id in sorted(windows)]


def test_closed_form_matches_iterative_deficit_round_robin():
    weights = [50, 31, 17, 2]
    deficits = [0] * 4
    served = [0] * 4
    scheduler = RoundRobin.over([10**13] * 4, weights)
    for window in range(1, 300):
        capacity = 16
        for queue, weight in enumerate(weights):
            allocated, deficits[queue] = divmod(
                deficits[queue] + capacity * weight, sum(weights[queue:])
            )
            served[queue], capacity = served[queue] + allocated, capacity - allocated
        assert (
            scheduler.state(np.arange(4), np.full(4, 16 * window))[0].tolist() == served
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 60), st.integers(1, 1 << 27)), min_size=1, max_size=6
    )
)
def test_round_robin_drains_all_queues_one_token_at_a_time(queues):
    sizes, weights = map(list, zip(*queues))
    scheduler = RoundRobin.over(sizes, weights)
    packed = np.arange(sum(sizes) + 1)
    served = np.array(
        [
            scheduler.state(np.full(len(packed), queue), packed)[0]
            for queue in range(len(sizes))
        ]
    )
    assert (np.diff(served) >= 0).all() and (served.sum(axis=0) == packed).all()
    assert served[:, -1].tolist() == sizes


def test_windows_match_corpus_mixture_regardless_of_partitioning(spark, tokenizer):
    rows = make_mixed_corpus()
    pieces = pack_mixture(documents(spark, rows, 2), tokenizer, 256).collect()
    assert_valid_packing(pieces, rows, 256)
    windows = tokens_by_window(pieces)
    totals = sum(windows, Counter())
    cumulative = Counter()
    for window in windows[:-1]:
        cumulative += window
        for source in ("web", "books", "code"):
            assert (
                abs(
                    cumulative[source]
                    - cumulative.total() * totals[source] / totals.total()
                )
                < 2
            )
    assert to_multiset(
        pack_mixture(documents(spark, rows[::-1], 7), tokenizer, 256)
    ) == to_multiset(pieces)


def test_meets_targets_until_source_is_exhausted_without_dropping_tokens(
    spark, tokenizer
):
    rows = make_mixed_corpus()
    targets = {"code": 0.25, "books": 0.75}
    pieces = pack_mixture(
        documents(spark, rows), tokenizer, 100, targets, sequences_per_window=4
    ).collect()
    assert_valid_packing(pieces, rows, 100)
    windows = tokens_by_window(pieces, 4)
    mixed_windows = [window for window in windows if window["code"] and window["books"]]
    assert len(mixed_windows) > 10
    assert all(
        abs(window["code"] - 100) <= 1 and abs(window["books"] - 300) <= 1
        for window in mixed_windows[:-1]
    )
    assert windows[-2] == {"web": 400}


def test_packs_all_tokens_of_edge_case_documents(spark, tokenizer):
    assert_valid_packing(
        pack_mixture(documents(spark, make_edge_case_documents()), tokenizer).collect(),
        make_edge_case_documents(),
        1024,
    )


def shuffled_columns(df):
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(r"(\w+)#", "".join(re.findall(r"\) Exchange\nInput (.*)", plan)))
    )


def test_token_ids_are_not_shuffled_regardless_of_file_layout(
    spark, tokenizer, folder, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_root", lambda _: folder("shared by 100% + é"))
    monkeypatch.setattr(packing, "TOKENS_PER_READ", 2000)
    rows = make_mixed_corpus() + make_edge_case_documents()
    with session.settings(spark, {"spark.sql.files.maxRecordsPerFile": 20}):
        pieces = pack_mixture(
            documents(spark, rows).repartition(30, "source"), tokenizer
        )
    shuffled = shuffled_columns(pieces)
    assert_valid_packing(pieces.collect(), rows, 1024)
    assert "n_tokens" in shuffled and "ids" not in shuffled


def test_packing_is_identical_on_hadoop_only_file_system(
    spark, tokenizer, tmp_path, monkeypatch
):
    docs = documents(spark, make_edge_case_documents())
    expected = to_multiset(pack_mixture(docs, tokenizer))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.packing.link./shared", tmp_path.as_uri()
    )
    monkeypatch.setattr(scratch, "_shared_root", lambda _: "viewfs://packing/shared")
    assert to_multiset(pack_mixture(docs, tokenizer)) == expected


@pytest.mark.parametrize(
    ("n_documents", "last"), [(12, [0] * 4), (11, [0] * 3 + [9] * 5)]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer, n_documents, last
):
    pieces = pack_mixture(
        documents(spark, make_documents([""] * n_documents)), tokenizer, 8
    )
    sequences = assemble_sequences(pieces, 8, pad_id=9).orderBy("sequence_id").collect()
    assert [np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist() for row in sequences] == [
        [0] * 8,
        last,
    ]


def test_empty_input_returns_no_pieces_and_invalid_targets_raise(spark, tokenizer):
    assert pack_mixture(documents(spark, []), tokenizer).count() == 0
    with pytest.raises(ValueError, match="targets"):
        pack_mixture(documents(spark, []), tokenizer, targets={"a": 0.7, "b": 0.7})
