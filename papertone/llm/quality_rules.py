"""Reject documents that are too short, too repetitive, or perplexity outliers for their language.

Unusually high perplexity indicates noise or text in another language. Unusually low perplexity indicates a list,
a template or padding.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertone.functions.columns import evaluate_once
from papertone.llm.arrays import Ragged, iter_text_slices
from papertone.llm.frames import document_key, filter_by_key, sanitize_text
from papertone.llm.kneser_ney import LanguageModel, TextMetrics
from papertone.llm.words import (
    find_runs,
    repeated_ngram_mask,
    is_word_byte,
    find_duplicate_pairs,
)
from papertone.operators.lookups import SkewedRows
from papertone.storage.scratch import staged

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 3
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Quartiles are computed from a histogram of all documents with this many bins per unit of log perplexity.
BINS_PER_NAT = 1000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A language's accepted band extends `fence` interquartile ranges (IQR) of log perplexity beyond its quartiles. The
    IQR is floored at `min_range`, so by default no perplexity within a factor of two of the quartiles is rejected,
    however uniform a language's texts are.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = 5
    fence: float = 3.0
    min_range: float = 0.25
    max_symbol_share: float = 0.02


def _compute_statistics(texts: Ragged) -> np.ndarray:
    data = texts.values
    in_word = is_word_byte(texts.values)
    words = find_runs(texts, in_word)
    lines = find_runs(texts, data != ord("\n"))
    n_continuation_bytes = texts.where(data & 0xC0 == 0x80).lengths
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    nonblank_lines = lines.hashes.where(has_word)
    return np.stack(
        [
            words.hashes.lengths,
            words.hashes.sums(words.ends - words.starts) - n_continuation_bytes,
            texts.where(np.isin(np.arange(256), list(SYMBOLS))[data]).lengths,
            np.bincount(
                nonblank_lines.owners[find_duplicate_pairs(nonblank_lines)[0]],
                minlength=len(texts),
            ),
            words.hashes.sums(repeated_ngram_mask(words.hashes, REPEAT_WINDOW_WORDS)),
        ]
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of `STATISTICS` computed over the full text. All fields are 0 for null text.

    The fields count words, code points in words, `SYMBOLS` characters, non-blank lines that duplicate an earlier
    line, and words covered by a trigram that occurs more than once in the text.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def stats_udf(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(np.hstack(list(map(_compute_statistics, iter_text_slices(texts))))),
            STATISTICS,
        )

    return stats_udf(sanitize_text(text))


def _assign_fold(rules: QualityRules) -> Column:
    """Assign each text to one of its language's two cross-fitting folds, avoiding leakage between them.

    Duplicate texts share a fold. So do all symbol-heavy texts, which are common enough for the model to learn.
    """
    text = sanitize_text("text")
    n_symbols = F.regexp_count(text, F.lit(f"[{SYMBOLS.decode()}]"))
    return F.when(
        n_symbols > rules.max_symbol_share * F.octet_length(text), 0
    ).otherwise(F.pmod(F.hash(text), 2))


def _compute_perplexity_bands(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute `(band, lower, upper)` from all `(band, perplexity, text_hash)` rows, counting duplicate texts once."""
    deduped = scored.select(
        "band", "text_hash", F.floor(F.log("perplexity") * BINS_PER_NAT).alias("bin")
    ).distinct()
    histogram = deduped.groupBy("band", "bin").count()
    band_window = Window.partitionBy("band")
    cdf = histogram.withColumn(
        "share",
        F.sum("count").over(band_window.orderBy("bin"))
        / F.sum("count").over(band_window),
    )
    q1, q3 = (
        F.min(F.when(F.col("share") >= quantile, F.col("bin"))) / BINS_PER_NAT
        for quantile in (0.25, 0.75)
    )
    margin = rules.fence * F.greatest(q3 - q1, F.lit(rules.min_range))
    return cdf.groupBy("band").agg(
        F.exp(q1 - margin).alias("lower"), F.exp(q3 + margin).alias("upper")
    )


def _apply_rules(
    docs: DataFrame,
    rules: QualityRules,
    model: LanguageModel | None,
    bands: DataFrame | None,
) -> DataFrame:
    docs = docs.select(
        "doc_id", "lang", "text", evaluate_once(_assign_fold(rules)).alias("half")
    )
    model = model or LanguageModel.train(docs, rules.order, cross_fit=True)
    # A language's two cross-fitted models differ slightly, so each fold gets its own band.
    band_key = (
        F.xxhash64("lang", "half")
        if model.is_cross_fitted and bands is None
        else F.xxhash64("lang")
    )
    keys = (
        document_key("lang", "text").alias("key"),
        F.xxhash64("text").alias("text_hash"),
        band_key.alias("band"),
    )
    scored = staged(
        model.with_perplexity(
            docs,
            "doc_id",
            "lang",
            *keys,
            measure=TextMetrics(STATISTICS, _compute_statistics),
        )
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    if bands is None:
        bounds = staged(_compute_perplexity_bands(scored.where(~base_failed), rules))
    else:
        bounds = bands.select(band_key.alias("band"), "lower", "upper")
    with_bounds = SkewedRows(scored, "band").join(bounds, "left")
    reason = (
        F.when(n_words < rules.min_words, "too_short")
        .when(base_failed, "repetitive")
        .when(F.col("perplexity") < F.col("lower"), "too_predictable")
        .when(F.col("perplexity") > F.col("upper"), "too_surprising")
    )
    result_columns = (
        base_failed.alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
    )
    return with_bounds.select(
        "key",
        "doc_id",
        *STATISTICS,
        *result_columns,
        "lang",
        "perplexity",
        "lower",
        "upper",
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules | None = None,
    model: LanguageModel | None = None,
    bands: DataFrame | None = None,
) -> DataFrame:
    """Return statistics, perplexity, bounds, `kept` and any rejection `reason` per document `(doc_id, lang, text)`.

    By default the model is cross-fitted on all documents, and the bands are computed from those that pass the base
    rules. To override these, pass a `model` trained on trusted texts, or `bands` with one `(lang, lower, upper)` row
    per language. Bounds are inclusive, and a missing bound is not enforced.

    Null or empty text is rejected as too short, a null language forms its own group, and null ids pass through.
    Duplicate rows are preserved, extra columns are ignored, and empty input produces empty output.
    """
    return _apply_rules(docs, rules or QualityRules(), model, bands).drop("key")


def filter_by_quality_rules(
    docs: DataFrame,
    rules: QualityRules | None = None,
    model: LanguageModel | None = None,
    bands: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns."""
    rejected_keys = (
        _apply_rules(docs, rules or QualityRules(), model, bands)
        .where(~F.col("kept"))
        .select("key")
    )
    return filter_by_key(
        docs, document_key("lang", "text"), staged(rejected_keys), "left_anti"
    )
