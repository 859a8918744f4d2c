"""Word embeddings by reflective random indexing (Cohen, Schvaneveldt and Widdows, 2010).

Every word has a fixed random index vector. An abstract's vector is the mean of its words' index vectors, and a word's
embedding is the mean vector of its abstracts minus the global mean. Words in similar contexts get similar embeddings.
Training takes one pass and one shuffle, covers the whole vocabulary, and never collects the model on one machine.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from papertone.functions.columns import evaluate_once
from papertone.operators.ranking import top_per_group
from papertone.operators.tokens import content_words
from papertone.storage.scratch import staged

# One dimension for each bit of a word's hash.
AXES = [f"axis_{index}" for index in range(64)]

# Approximate number of keywords and words that a task compares at a time.
KEYWORDS_PER_BLOCK = 1_000
WORDS_PER_BLOCK = 16_384

# Vectors of rare words are noisy. This pseudocount of abstracts shrinks their cosine similarities towards 0.
SMOOTHING_WORKS = 5

SUGGESTIONS_SCHEMA = (
    "keyword string, related_word string, similarity double, n_works bigint"
)


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch, yield each word's abstract count and summed context vectors (means of the other words)."""
    for batch in batches:
        words = batch["words"].flatten().dictionary_encode()
        doc_idx, word_idx = batch[
            "words"
        ].value_parent_indices().to_numpy(), words.indices.to_numpy().astype(np.intp)
        hashes = np.empty(len(words.dictionary), np.int64)
        hashes[word_idx] = batch["hashes"].flatten().to_numpy()
        weight = 1 / (np.bincount(doc_idx) - 1)
        self_weight = np.bincount(word_idx, weight[doc_idx])
        signs = ((hashes >> bit & 1) * 2.0 - 1 for bit in range(len(AXES)))
        sums = [
            np.bincount(
                word_idx, (np.bincount(doc_idx, sign[word_idx]) * weight)[doc_idx]
            )
            - sign * self_weight
            for sign in signs
        ]
        yield pa.record_batch(
            [words.dictionary, np.bincount(word_idx), *sums], ["word", "n_works", *AXES]
        )


def learn_word_vectors(works: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return `(word, n_works, vector)` for each word that co-occurs with another in an abstract, ignoring stop words."""
    docs = content_words(works, stop_words).select(
        evaluate_once(F.array_distinct("words")).alias("words")
    )
    hashed = docs.where(F.size("words") > 1).withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )
    partial_sums = hashed.mapInArrow(
        _sum_context_vectors,
        ", ".join(
            ["word string", "n_works bigint", *(f"{axis} double" for axis in AXES)]
        ),
    )
    axis_sums = F.array(*map(F.sum, AXES)).alias("sums")
    sums = staged(
        partial_sums.groupBy("word").agg(F.sum("n_works").alias("n_works"), axis_sums)
    )
    mean_exprs = ", ".join(
        f"sum(sums[{axis}]) / sum(n_works)" for axis in range(len(AXES))
    )
    centroid = sums.agg(F.expr(f"array({mean_exprs})")).scalar()
    vector = F.zip_with(
        "sums",
        "centre",
        lambda word_sum, global_mean: word_sum / F.col("n_works") - global_mean,
    )
    return sums.withColumn("centre", evaluate_once(centroid)).select(
        "word", "n_works", vector.alias("vector")
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _find_nearest_words(keywords: pa.Table, words: pa.Table, k: int) -> pa.Table:
    """Return each keyword's `k` nearest neighbours in a block of words, excluding the keyword's own words."""
    words = words.sort_by("word")
    vectors = _l2_normalize(
        pc.list_flatten(words["vector"]).to_numpy().reshape(-1, len(AXES))
    )
    shrinkage = words["n_works"].to_numpy() / (
        words["n_works"].to_numpy() + SMOOTHING_WORKS
    )
    queries, match_indices, similarities = [], [], []
    for keyword, token_vectors in zip(
        keywords["keyword"].to_pylist(), keywords["vectors"].to_pylist()
    ):
        query_vector = _l2_normalize(
            _l2_normalize(np.array(token_vectors)).sum(axis=0, keepdims=True)
        )[0]
        similarity = np.round(vectors @ query_vector * shrinkage, 6)
        is_query_word = pc.is_in(words["word"], pa.array(keyword.split(" "))).to_numpy()
        order = np.argsort(-similarity, kind="stable")
        top_k = order[~is_query_word[order]][:k]
        queries += [keyword] * len(top_k)
        match_indices += top_k.tolist()
        similarities += similarity[top_k].tolist()
    nearest = words.select(["word", "n_works"]).take(
        pa.array(match_indices, pa.int64())
    )
    columns = [
        pa.array(queries, pa.string()),
        nearest["word"],
        pa.array(similarities, pa.float64()),
        nearest["n_works"],
    ]
    return pa.table(columns, ["keyword", "related_word", "similarity", "n_works"])


def _group_by_tile(
    rows: DataFrame, key_col: str, n_blocks: dict[str, int]
) -> GroupedData:
    """Hash rows into blocks by `key_col`, replicate them for each block of the other side, and group by block pair."""
    for side, n in n_blocks.items():
        block = (
            F.pmod(F.hash(key_col), F.lit(n))
            if side == key_col
            else F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        )
        rows = rows.withColumn(f"{side}_block", block)
    return rows.groupBy(*(f"{side}_block" for side in n_blocks))


def suggest_keywords(keywords: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` words by cosine similarity for each `keyword`, given as space-separated words.

    A phrase's vector is the sum of its normalized word vectors. Any word can be suggested, but the `similarity` of a
    rare one is shrunk towards 0. A keyword that is entirely out of vocabulary yields no rows. Keywords and words are
    compared block by block, so neither side has to fit on one machine.
    """
    tokens = (
        keywords.select("keyword")
        .distinct()
        .withColumn("word", F.explode(F.split("keyword", " ")))
    )
    token_vectors = F.sort_array(F.collect_list("vector")).alias("vectors")
    queries = staged(tokens.join(vectors, "word").groupBy("keyword").agg(token_vectors))
    n_blocks = {
        "keyword": queries.count() // KEYWORDS_PER_BLOCK + 1,
        "word": vectors.count() // WORDS_PER_BLOCK + 1,
    }
    tiles = _group_by_tile(queries, "keyword", n_blocks).cogroup(
        _group_by_tile(vectors, "word", n_blocks)
    )
    candidates = tiles.applyInArrow(
        lambda query_block, words: _find_nearest_words(query_block, words, k),
        SUGGESTIONS_SCHEMA,
    )
    ranked = top_per_group(
        candidates, ["keyword"], [F.desc("similarity"), "related_word"], k
    )
    return ranked.select("keyword", "position", "related_word", "similarity", "n_works")
