"""Tests for the grouped prefix-filter join against brute-force pairwise Jaccard similarity."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from papertone.llm import jaccard_join as joins
from papertone.llm import shingle_prefixes
from papertone.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    WORD_PATTERN,
    to_multiset,
    documents,
    make_near_duplicate,
    make_documents,
    make_edge_case_documents,
    generate_prose,
    connected_component_ids,
)


def brute_force_jaccard_clusters(rows, width, threshold):
    shingle_sets = []
    adjacency = [set() for _ in rows]
    for _, text, *_ in rows:
        words = WORD_PATTERN.findall(
            re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    exact_threshold = Fraction(str(threshold))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and overlap >= exact_threshold * (
            len(left) + len(right) - overlap
        ):
            adjacency[a].add(b)
            adjacency[b].add(a)
    ids = [row[0] for row in rows]
    return list(
        zip(
            ids,
            map(len, shingle_sets),
            connected_component_ids(ids, adjacency),
            map(len, adjacency),
        )
    )


def make_near_duplicate_corpus():
    """Build a large near-threshold cluster, exact duplicates, a chain of edits, shared boilerplate and short texts."""
    rng = random.Random(0)
    base_text = generate_prose(0, 120)
    boilerplate = generate_prose(1, 60)
    texts = [
        make_near_duplicate(base_text, seed, rng.randint(0, 4)) for seed in range(220)
    ] + [generate_prose(2, 40)] * 90
    chain = [generate_prose(3, 150)]
    for seed in range(25):
        chain.append(make_near_duplicate(chain[-1], seed, 1))
    texts += chain + [
        f"{boilerplate} {generate_prose(seed, rng.randint(1, 30))}"
        for seed in range(10, 70)
    ]
    texts += [" ".join(base_text.split(" ")[:n_words]) for n_words in range(60, 120, 3)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(120)]
    rng.shuffle(texts)
    return make_documents(texts)


@pytest.fixture
def tiny_parts(monkeypatch):
    """Lower the size limits so that a small corpus spans many slices, shards and tiles."""
    monkeypatch.setattr(shingle_prefixes, "TEXT_BYTES_PER_SLICE", 20_000)
    monkeypatch.setattr(joins, "BLOCK_LOAD", 30_000)
    monkeypatch.setattr(joins, "FIRST_BLOCK_LOAD", 3_000)


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_components_and_link_counts_match_brute_force(
    spark, tiny_parts, width, threshold
):
    rows = make_near_duplicate_corpus()
    assert to_multiset(
        jaccard_join(documents(spark, rows), width, threshold)
    ) == to_multiset(brute_force_jaccard_clusters(rows, width, threshold))


def test_components_match_brute_force_without_link_counts(spark, tiny_parts):
    rows = make_near_duplicate_corpus()
    result_df = jaccard_join(documents(spark, rows, 5), 3, 0.9, count_links=False)
    assert to_multiset(result_df) == to_multiset(
        row[:3] for row in brute_force_jaccard_clusters(rows, 3, 0.9)
    )


def test_near_duplicates_matching_only_their_original_skip_cross_block_comparison(
    spark, tiny_parts, monkeypatch
):
    original_words = generate_prose(0, 120).split()
    cross_block_counts = []

    def make_variant(i):
        edit_positions = {5 + i % 50, 60 + i % 47}
        return " ".join(
            f"edit{i}" if position in edit_positions else word
            for position, word in enumerate(original_words)
        )

    monkeypatch.setattr(
        joins,
        "_across_blocks",
        lambda members_df, *_: cross_block_counts.append(members_df.count())
        or empty_links_df,
    )
    empty_links_df = spark.createDataFrame([], "node long, root long, n_links long")
    result_df = jaccard_join(
        documents(
            spark,
            make_documents([*map(make_variant, range(300)), " ".join(original_words)]),
        ),
        3,
        0.9,
        False,
    )
    assert (to_multiset(result_df.select("component_id")), cross_block_counts) == (
        {(0,): 301},
        [0],
    )


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    words = [f"w{i}" for i in range(12)]
    rows = make_edge_case_documents() + [
        (n_words, " ".join(words[:n_words]), "en", "s") for n_words in (12, 11, 10)
    ]
    expected = brute_force_jaccard_clusters(rows, 3, 0.9)
    assert expected[-3:] == [(12, 10, 11, 1), (11, 9, 11, 1), (10, 8, 10, 0)]
    assert to_multiset(jaccard_join(documents(spark, rows), 3, 0.9)) == to_multiset(
        expected
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text_a = generate_prose(0, 200)
    text_b = generate_prose(1, 200)
    text_c = generate_prose(2, 200)
    expected = [
        (3, make_near_duplicate(text_a, 0, 1)),
        (7, text_b),
        (None, text_c),
        (3, generate_prose(3, 9)),
        (8, ""),
        (8, ""),
        (9, None),
    ]
    duplicates = [
        (5, text_a),
        (None, text_a),
        (4, text_a.upper()),
        (7, text_b),
        (None, text_c),
    ]
    docs_df = documents(
        spark, [(doc_id, text, None, None) for doc_id, text in duplicates + expected]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        jaccard_join(documents(spark, [])).count()
        == drop_near_duplicates(documents(spark, [])).count()
        == 0
    )
