"""Tests for text statistics, the Kneser-Ney model and perplexity bands against pure-Python references."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from papertone.llm.kneser_ney import (
    BEGIN,
    END,
    FALLBACK_DISCOUNTS,
    N_OUTCOMES,
    LanguageModel,
)
from papertone.llm.quality_rules import (
    STATISTICS,
    evaluate_quality,
    filter_by_quality_rules,
    text_statistics,
)
from tests.llm.corpus import (
    WORD_PATTERN,
    to_multiset,
    documents,
    make_documents,
    make_edge_case_documents,
    generate_prose,
)


def reference_statistics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the textbook Kneser-Ney recursion."""

    def __init__(self, texts, order):
        self.order, raw_counts = order, Counter()
        for text in texts:
            raw_counts.update(
                ngram[i:] for ngram in self.grams(text) for i in range(len(ngram))
            )
        counts = Counter(ngram[1:] for ngram in raw_counts if len(ngram) > 1)
        counts.update(
            {
                ngram: count
                for ngram, count in raw_counts.items()
                if len(ngram) == order or ngram[0] == BEGIN
            }
        )
        self.following = defaultdict(dict)
        for ngram, count in counts.items():
            self.following[ngram[:-1]][ngram[-1]] = count
        self.discounts = {
            n: self.estimate([c for g, c in counts.items() if len(g) == n])
            for n in range(1, order + 1)
        }

    def grams(self, text):
        data = bytes([BEGIN, *(text or "").encode(), END])
        return [data[max(end - self.order, 0) : end] for end in range(2, len(data) + 1)]

    @staticmethod
    def estimate(counts):
        n = Counter(counts)
        if not (n[1] and n[2] and n[3]):
            return FALLBACK_DISCOUNTS
        discounts = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        return (
            discounts
            if all(0 < discount < k for k, discount in enumerate(discounts, 1))
            else FALLBACK_DISCOUNTS
        )

    def probability(self, ngram):
        if not ngram:
            return 1 / N_OUTCOMES
        backoff_prob = self.probability(ngram[1:])
        next_counts = self.following.get(ngram[:-1])
        if not next_counts:
            return backoff_prob
        discounts = {
            byte: self.discounts[len(ngram)][min(count, 3) - 1]
            for byte, count in next_counts.items()
        }
        discounted_count = next_counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (discounted_count + sum(discounts.values()) * backoff_prob) / sum(
            next_counts.values()
        )

    def perplexity(self, text):
        ngrams = self.grams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


def test_text_statistics_match_hand_computed_values(spark):
    docs = documents(spark, make_documents(["a b é #\n \n \na b é #\nx|y"]))
    assert tuple(docs.select(text_statistics("text")).first()[0]) == (9, 11, 3, 1, 8)


@pytest.mark.parametrize("order", [2, 5])
def test_perplexity_matches_reference_regardless_of_broadcast_limit(spark, order):
    texts = {
        "en": [
            *(generate_prose(seed, 60) for seed in range(30)),
            "",
            None,
            "a",
            "rare 😀 signs",
        ],
        "de": [generate_prose(seed, 60, "de") for seed in range(10)],
        None: ["no language"],
    }
    rows = [
        (0, text, lang, None)
        for lang, lang_texts in texts.items()
        for text in lang_texts
    ]
    model = LanguageModel.train(documents(spark, rows), order)
    references = {
        lang: ReferenceKneserNey(texts.get(lang, []), order) for lang in (*texts, "fr")
    }
    outcomes = (
        b"the"[-order + 1 :] + bytes([byte]) for byte in range(256) if byte != BEGIN
    )
    assert sum(map(references["en"].probability, outcomes)) == pytest.approx(1)

    unseen = [
        (0, text, lang, None)
        for lang in references
        for text in (generate_prose(99, 40), "Zzz… 123", "")
    ]
    docs = documents(spark, rows + unseen)
    results = [
        to_multiset(model.with_perplexity(docs, "lang", "text", most=limit))
        for limit in (10**6, 300, 0)
    ]
    assert results[0] == results[1] == results[2]
    assert results[0].total() == len(rows + unseen)
    for lang, text, perplexity in results[0]:
        assert perplexity == pytest.approx(references[lang].perplexity(text), rel=1e-4)
    assert model.arrays.where(F.col("keys") != F.sort_array("keys")).isEmpty()


def test_bands_reject_noise_and_templates_and_keep_heavily_duplicated_prose(spark):
    rng = random.Random(0)
    clean = [
        (seed, generate_prose(seed, 200, lang), lang, "s")
        for seed, lang in enumerate(["en", "en", "de"] * 100)
    ]
    duplicates = [(1000 + i, clean[0][1], "en", "s") for i in range(150)]
    low_quality = {
        2000: (
            " ".join("".join(rng.choices("qxzjkvw0123", k=6)) for _ in range(200)),
            "too_surprising",
        ),
        2001: (generate_prose(2001, 60, "de"), "too_surprising"),
        2003: ("buy now " * 100, "repetitive"),
        2004: (generate_prose(2004, 49), "too_short"),
    }
    for seed in range(3000, 3030, 2):
        low_quality[seed] = (
            " ".join(f"{word}{'=' * 30}" for word in generate_prose(seed, 200).split()),
            "too_predictable",
        )
        low_quality[seed + 1] = (
            " | ".join(generate_prose(seed, 200).split()),
            "too_surprising",
        )
    docs = documents(
        spark,
        clean
        + duplicates
        + [(doc_id, text, "en", "s") for doc_id, (text, _) in low_quality.items()],
    )
    rejected_df = (
        evaluate_quality(docs).where(~F.col("kept")).select("doc_id", "reason")
    )
    assert dict(rejected_df.collect()) == {
        doc_id: reason for doc_id, (_, reason) in low_quality.items()
    }


def test_evaluates_and_filters_edge_case_documents(spark):
    rows = make_edge_case_documents()
    docs = documents(spark, rows)
    model = LanguageModel.train(docs)
    bands = spark.createDataFrame(
        [("de", None, 1.0), (None, 1.0, 999.0)],
        "lang string, lower double, upper double",
    )
    expected = []
    for doc_id, text, lang, _ in rows:
        statistics = reference_statistics(text)
        base_failed = statistics[0] < 50 or 100 * statistics[-1] > 50 * statistics[0]
        expected.append(
            (doc_id, *statistics, base_failed, not base_failed and lang != "de")
        )
    evaluated_df = evaluate_quality(docs, model=model, bands=bands)
    assert to_multiset(
        evaluated_df.select("doc_id", *STATISTICS, "base_failed", "kept")
    ) == to_multiset(expected)

    filtered_df = filter_by_quality_rules(docs, model=model, bands=bands)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df.select(docs.columns[:4])) == to_multiset(
        row for row, result in zip(rows, expected) if result[-1]
    )


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality_rules(documents(spark, [])).count() == 0
