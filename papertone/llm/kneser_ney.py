"""Per-language interpolated modified Kneser-Ney models, trained with Spark and stored as sorted hash arrays.

Tokens are UTF-8 bytes, so no text is out of vocabulary, scripts without spaces need no segmenter, an n-gram fits
in one integer, and even the most frequent context has at most 256 rows. The models are not pruned.

Models are stored in collapsed form (Heafield, Koehn and Lavie, 2012). An n-gram's weight is its gain over backing
off and a context's weight is its backoff, so a text's log probability is a sum over the entries that occur in it.
The sum can be split arbitrarily: frequent entries use a broadcast lookup, and the remaining ones use a join.

A model assigns high probability to its own training data, including noise. To score the training corpus, use
*cross-fitting*: each language gets one model per half of its texts, and each text is scored by the other half's model.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertone.llm.arrays import (
    Ragged,
    iter_batch_slices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slice_bounds,
)
from papertone.llm.frames import sanitize_text
from papertone.llm.words import LOW_BYTE_MASKS, sliding_uint64
from papertone.operators.lookups import SkewedRows
from papertone.operators.membership import KEYS_PER_BLOCK
from papertone.storage.scratch import staged

# Start- and end-of-text markers, using two bytes that never occur in UTF-8. Every byte except BEGIN can be predicted.
BEGIN, END = 0xFE, 0xFF
N_OUTCOMES = 255

# An n-gram that starts with two BEGIN bytes is just a padded lower-order n-gram and has no model entry.
DOUBLE_BEGIN = BEGIN * 0x0101

# An n-gram and its row index within a slice are packed into 64 bits.
MAX_ORDER = 6
ROW_BITS = 16

# Log probabilities are fixed-point multiples of 1 / WEIGHT_SCALE, so sums do not depend on summation order.
WEIGHT_SCALE = 1 << 20

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

MAX_BUFFERED_COUNTS = 2 << 20
MAX_BROADCAST_ENTRIES = 2 << 20

# Noisy text has many unseen n-grams, which a Bloom filter drops before the join. These shifts extract the bit
# positions that each rare key sets in a 64-bit block. The false positive rate grows with the keys per block.
BLOOM_SHIFTS = (34, 40, 46, 52, 58)
MAX_BLOOM_BLOCKS = 2 << 20


def _iter_ngrams(
    texts: pa.Array, languages: np.ndarray, order: int
) -> Iterator[tuple[np.int64, np.ndarray, Ragged]]:
    """Yield `(language hash, row indices, n-grams)` per single-language slice, with one n-gram per byte and `END`.

    An n-gram's first byte is its least significant. Texts are left-padded with `BEGIN`.
    """
    lengths = Ragged.from_arrow(texts).lengths
    by_language = np.argsort(languages, kind="stable")
    for language_rows in np.split(
        by_language, run_offsets(languages[by_language])[1:-1]
    ):
        for start, end in slice_bounds(lengths[language_rows]):
            rows = language_rows[start:end]
            padded = Ragged.from_arrow(texts.take(rows)).framed(
                [BEGIN] * (order - 1), [END]
            )
            ngrams = (
                sliding_uint64(padded.values)[: len(padded.values) - order + 1]
                & LOW_BYTE_MASKS[order]
            )
            is_predicted = padded.values[order - 1 :] != BEGIN
            yield languages[rows[0]], rows, Ragged(
                ngrams[is_predicted], lengths_to_offsets(lengths[rows] + 1)
            )


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    sort_indices = np.argsort(ngrams, kind="stable")
    run_starts = run_offsets(ngrams[sort_indices])[:-1]
    return ngrams[sort_indices[run_starts]], np.add.reduceat(
        counts[sort_indices], run_starts
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the highest-order n-grams, pre-aggregated per task in a bounded buffer."""
    buffer, n_buffered = {}, 0

    def flush_buffer() -> Iterator[pa.RecordBatch]:
        while buffer:
            language, partial_counts = buffer.popitem()
            ngrams, counts = _merge_counts(partial_counts)
            columns = [np.full(len(ngrams), language), ngrams.view(np.int64), counts]
            yield pa.record_batch(columns, ["language", "gram", "count"])

    for batch in batches:
        for language, _, ngrams in _iter_ngrams(
            batch["text"], batch["language"].to_numpy(), order
        ):
            ngrams.values.sort()
            runs = run_offsets(ngrams.values)
            buffer.setdefault(language, []).append(
                (ngrams.values[runs[:-1]], np.diff(runs))
            )
            if (n_buffered := n_buffered + len(runs)) > MAX_BUFFERED_COUNTS:
                yield from flush_buffer()
                n_buffered = 0
    yield from flush_buffer()


def _drop_oldest_bytes(ngram_col: str, n_bytes: Column | int) -> Column:
    return F.call_function("shiftright", F.col(ngram_col), 8 * F.lit(n_bytes))


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


def _take_oldest_bytes(ngram: Column, n_bytes: Column | int) -> Column:
    return ngram.bitwiseAND(_bit_mask(8 * F.lit(n_bytes)) - 1)


def _compute_adjusted_counts(texts: DataFrame, order: int) -> DataFrame:
    """Return `(language, n, gram, occurrences, count)` for all n-grams up to `order` in `(language, text)` rows.

    `count` is the continuation count, i.e. the number of distinct preceding bytes. Highest-order n-grams and those
    that start a text use the raw occurrence count instead.
    """
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, order=order), "language long, gram long, count long"
    )
    top_order_counts = partial_counts.groupBy(
        "language", F.col("gram").alias("longest")
    ).agg(F.sum("count").alias("count"))
    n = F.col("n")
    suffixes = top_order_counts.withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(order)))
    ).withColumns(
        {
            "gram": _drop_oldest_bytes("longest", order - n),
            "before": _take_oldest_bytes(
                _drop_oldest_bytes("longest", order - n - 1), 1
            ),
        }
    )
    # Track preceding bytes in a bitset of four 64-bit words, which supports partial aggregation.
    bit = _bit_mask(F.col("before") % 64)
    bitset_words = (
        F.bit_or(F.when(F.shiftright("before", 6) == word_index, bit).otherwise(0))
        for word_index in range(4)
    )
    use_raw_count = (n == order) | (_take_oldest_bytes(F.col("gram"), 1) == BEGIN)
    count = F.when(use_raw_count, F.sum("count")).otherwise(
        sum(map(F.bit_count, bitset_words))
    )
    valid_suffixes = suffixes.where(
        _take_oldest_bytes(F.col("gram"), 2) != DOUBLE_BEGIN
    )
    return valid_suffixes.groupBy("language", "n", "gram").agg(
        F.sum("count").alias("occurrences"), count.alias("count")
    )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the three discounts per language and order from counts of counts (Chen and Goodman, 1998)."""
    counts_of_counts = {k: F.count_if(F.col("count") == k) for k in range(1, 5)}
    ratio = F.try_divide(
        counts_of_counts[1], counts_of_counts[1] + 2 * counts_of_counts[2]
    )
    estimates = [
        k - (k + 1) * ratio * F.try_divide(counts_of_counts[k + 1], counts_of_counts[k])
        for k in (1, 2, 3)
    ]
    is_valid = reduce(
        Column.__and__,
        ((estimate > 0) & (estimate < k) for k, estimate in enumerate(estimates, 1)),
    )
    discounts = F.when(is_valid, F.array(*estimates)).otherwise(
        F.lit(list(FALLBACK_DISCOUNTS))
    )
    return counts.groupBy("level").agg(discounts.alias("discounts"))


def _compute_collapsed_weights(counts: DataFrame, order: int) -> DataFrame:
    """Return model entries `(language, n, is_context, gram, occurrences, weight)`; contexts have n - 1 bytes."""
    keyed_counts = counts.withColumn("level", F.xxhash64("language", "n"))
    discount = F.element_at("discounts", F.least("count", F.lit(3)).cast("int"))
    with_discounts = SkewedRows(keyed_counts, "level").join(
        staged(_estimate_discounts(keyed_counts))
    )
    with_discounts = with_discounts.withColumns(
        {
            "discount": discount,
            "context": _take_oldest_bytes(F.col("gram"), F.col("n") - 1),
        }
    )
    context_window = Window.partitionBy("language", "n", "context")
    total = F.sum("count").over(context_window)
    interpolation_terms = staged(
        with_discounts.select(
            *("language", "n", "gram", "context", "occurrences"),
            ((F.col("count") - F.col("discount")) / total).alias("own"),
            (
                F.sum(F.col("discount").cast("decimal(18, 12)"))
                .over(context_window)
                .cast("double")
                / total
            ).alias("backoff"),
            F.when(
                F.col("gram") == F.min("gram").over(context_window),
                F.sum("occurrences").over(context_window),
            ).alias("visits"),
        )
    )

    probability = F.col("own") + F.col("backoff") * F.col("shorter")
    terms_by_order = [
        interpolation_terms.where(F.col("n") == 1).withColumn(
            "shorter", F.lit(1 / N_OUTCOMES)
        )
    ]
    for n in range(2, order + 1):
        lower_order = terms_by_order[-1].select(
            "language", F.col("gram").alias("ending"), probability.alias("shorter")
        )
        current_order = interpolation_terms.where(F.col("n") == n).withColumn(
            "ending", _drop_oldest_bytes("gram", 1)
        )
        terms_by_order.append(
            current_order.join(lower_order, ["language", "ending"]).drop("ending")
        )

    def select_entries(
        df: DataFrame, is_context: bool, *columns: Column | str
    ) -> DataFrame:
        selected = df.select("language", "n", F.lit(is_context), *columns)
        return selected.toDF(
            "language", "n", "is_context", "gram", "occurrences", "weight"
        )

    gain = F.log(probability / (F.col("backoff") * F.col("shorter")))
    ngram_entries = select_entries(
        reduce(DataFrame.unionByName, terms_by_order),
        False,
        "gram",
        "occurrences",
        gain,
    )
    return ngram_entries.union(
        select_entries(
            interpolation_terms.where(F.col("visits").isNotNull()),
            True,
            "context",
            "visits",
            F.log("backoff"),
        )
    )


def _hash_entries(
    languages: np.ndarray,
    n: np.ndarray | int,
    is_context: np.ndarray | bool,
    ngrams: np.ndarray,
) -> np.ndarray:
    """Hash model entries to 64-bit keys that are collision-free within a language."""
    tags = np.asarray(2 * n + is_context).astype(np.uint64) << np.uint64(56)
    return mix64(mix64(ngrams.view(np.uint64) | tags) + languages.view(np.uint64)).view(
        np.int64
    )


def _pack_sorted_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *key_columns, tiers, weights = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        keys = _hash_entries(*key_columns)
        sort_indices = np.lexsort((keys, tiers))
        runs = run_offsets(tiers[sort_indices])
        arrays = (
            Ragged(values[sort_indices], runs).to_lists() for values in (keys, weights)
        )
        yield pa.record_batch(
            [tiers[sort_indices[runs[:-1]]], *arrays], ["tier", "keys", "weights"]
        )


def _iter_entry_keys(
    ngrams: np.ndarray, language: np.int64, order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the entry keys in sorted highest-order n-grams, with the index range of the n-grams that use each key.

    The last byte is the most significant, so n-grams sharing a suffix are adjacent and each suffix is hashed once.
    """
    bounds = np.arange(len(ngrams) + 1)
    for n in range(order, 0, -1):
        bounds = bounds[run_offsets(ngrams[bounds[:-1]] >> 8 * (order - n))]
        suffixes = ngrams[bounds[:-1]] >> 8 * (order - n)
        valid_indices = np.flatnonzero(suffixes & LOW_BYTE_MASKS[2] != DOUBLE_BEGIN)
        for is_context in (False, True):
            keys = _hash_entries(
                language,
                n,
                is_context,
                suffixes[valid_indices] & LOW_BYTE_MASKS[n - is_context],
            )
            yield keys, bounds[valid_indices], bounds[valid_indices + 1]


@dataclass(frozen=True)
class ModelLookup:
    """Broadcast lookup table holding the model's frequent entries and a blocked Bloom filter of its rare keys."""

    keys: np.ndarray
    weights: np.ndarray
    blocks: np.ndarray

    def _may_be_rare(self, keys: np.ndarray) -> np.ndarray:
        bits = reduce(
            np.bitwise_or, (1 << (keys >> shift & 63) for shift in BLOOM_SHIFTS)
        )
        return self.blocks[keys % len(self.blocks)] & bits == bits

    def score(
        self, texts: pa.Array, languages: np.ndarray, order: int
    ) -> list[pa.Array]:
        """Return each text's sum of frequent entry weights, plus the keys and counts of its candidate rare entries."""
        sums = np.zeros(len(texts), np.int64)
        candidates = [np.empty((2, 0), np.int64)]
        for language, rows, ngrams in _iter_ngrams(texts, languages, order):
            packed = np.sort(ngrams.values << ROW_BITS | ngrams.owners.view(np.uint64))
            slice_rows = (packed & (1 << ROW_BITS) - 1).view(np.int64)
            deltas = np.zeros(len(packed) + 1, np.int64)
            for query_keys, starts, ends in _iter_entry_keys(
                packed >> ROW_BITS, language, order
            ):
                sort_indices = np.argsort(query_keys)
                positions = np.empty(len(query_keys), np.int64)
                positions[sort_indices] = np.minimum(
                    np.searchsorted(self.keys, query_keys[sort_indices]),
                    len(self.keys) - 1,
                )
                weights = self.weights[positions]
                missing = np.flatnonzero(self.keys[positions] != query_keys)
                weights[missing] = 0
                deltas[starts] += weights
                deltas[ends] -= weights
                rare = missing[self._may_be_rare(query_keys[missing])]
                counts = ends[rare] - starts[rare]
                candidates.append(
                    np.stack(
                        [
                            np.repeat(query_keys[rare], counts),
                            rows[slice_rows[concat_ranges(starts[rare], counts)]],
                        ]
                    )
                )
            sums[rows] = np.bincount(slice_rows, np.cumsum(deltas[:-1]), len(rows))
        candidates = np.concatenate(candidates, axis=1)
        keys, text_indices = candidates[:, np.lexsort(candidates)]
        runs = np.union1d(run_offsets(keys), run_offsets(text_indices))
        offsets = lengths_to_offsets(
            np.bincount(text_indices[runs[:-1]], minlength=len(texts))
        )
        return [
            pa.array(sums),
            Ragged(keys[runs[:-1]], offsets).to_lists(),
            Ragged(np.diff(runs), offsets).to_lists(),
        ]


@dataclass(frozen=True)
class TextMetrics:
    """Additional per-text counts: their column names and a function that computes them for a slice of texts."""

    names: tuple[str, ...]
    of: Callable[[Ragged], Iterable[np.ndarray]]


@dataclass(frozen=True)
class LanguageModel:
    """A model stored as sorted hash arrays `(tier, keys, weights)`, where `tier` is floor(log2(occurrences)).

    The table can be saved as Parquet and reused, including on other corpora.
    """

    arrays: DataFrame
    order: int
    is_cross_fitted: bool = False

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 5, cross_fit: bool = False
    ) -> "LanguageModel":
        """Train on `(lang, text)` documents. Null text is treated as empty, and null `lang` as a separate language.

        With `cross_fit`, documents need a `half` column (0 or 1) for both training and scoring.
        """
        if not 2 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be between 2 and {MAX_ORDER}")
        language = (
            F.xxhash64("lang", F.col("half").cast("int"))
            if cross_fit
            else F.xxhash64("lang")
        )
        texts = docs.select(
            language.alias("language"), sanitize_text("text").alias("text")
        )
        entries = _compute_collapsed_weights(
            staged(_compute_adjusted_counts(texts, order)), order
        ).select(
            *("language", "n", "is_context", "gram"),
            F.floor(F.log2("occurrences")).cast("int"),
            F.round(F.col("weight") * WEIGHT_SCALE).cast("int"),
        )
        tiered_entries = entries.toDF(
            "language", "n", "is_context", "gram", "tier", "weight"
        )
        arrays = staged(
            tiered_entries.mapInArrow(
                _pack_sorted_entries, "tier int, keys array<long>, weights array<int>"
            )
        )
        return cls(arrays, order, cross_fit)

    def _split(self, most: int) -> tuple[list[np.ndarray], DataFrame | None]:
        """Return `ModelLookup` arrays for the top tiers that fit in `most` entries, and the rare entries, if any."""
        tier_sizes = sorted(
            self.arrays.groupBy("tier").agg(F.sum(F.size("keys"))).collect(),
            reverse=True,
        )
        rare_tier_sizes = dict(
            row
            for row, n in zip(
                tier_sizes, accumulate(size for _, size in tier_sizes), strict=True
            )
            if n > most
        )
        is_rare = F.col("tier").isin(list(rare_tier_sizes))
        frequent_entries = (
            self.arrays.where(~is_rare).select("keys", "weights").toArrow()
        )
        # Append a zero-weight sentinel so the arrays are never empty.
        keys, weights = (
            np.append(column.combine_chunks().flatten(), np.int32(0))
            for column in frequent_entries.columns
        )
        sort_indices = np.argsort(keys, kind="stable")
        rare_entries = None
        blocks = np.zeros(
            min(sum(rare_tier_sizes.values()) // KEYS_PER_BLOCK + 1, MAX_BLOOM_BLOCKS),
            np.int64,
        )
        if rare_tier_sizes:
            rare_entries = self.arrays.where(is_rare).select(
                F.inline(F.arrays_zip("keys", "weights"))
            )
            bit_positions = (
                F.shiftright("keys", shift).bitwiseAND(63) for shift in BLOOM_SHIFTS
            )
            bits = F.bit_or(
                reduce(
                    lambda acc, bit: acc.bitwiseOR(bit), map(_bit_mask, bit_positions)
                )
            )
            block_indices, block_values = (
                rare_entries.groupBy(F.pmod("keys", F.lit(len(blocks))))
                .agg(bits)
                .toArrow()
                .columns
            )
            blocks[block_indices.to_numpy()] = block_values.to_numpy()
        return [keys[sort_indices], weights[sort_indices], blocks], rare_entries

    def with_perplexity(
        self,
        docs: DataFrame,
        *passthrough_cols: Column | str,
        measure: TextMetrics | None = None,
        most: int = MAX_BROADCAST_ENTRIES,
    ) -> DataFrame:
        """Return `passthrough_cols` and per-byte `perplexity` (including `END`) for `(lang, text)` documents.

        `measure` adds its columns in the same pass. Up to `most` 12-byte entries are broadcast, along with a Bloom
        filter of bounded size. The remaining entries are joined, so the result does not depend on `most`.
        Null text is treated as empty, and unseen languages use a uniform distribution over bytes.
        """
        arrays, rare_entries = self._split(most)
        broadcast_arrays = docs.sparkSession.sparkContext.broadcast(arrays)
        order = self.order
        measure = measure or TextMetrics((), lambda texts: [])
        metric_fields = "".join(f", {name} long" for name in measure.names)

        @F.arrow_udf(f"sum long, keys array<long>, counts array<long>{metric_fields}")
        def score_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            lookup = ModelLookup(*broadcast_arrays.value)
            for batch in iter_batch_slices(
                (pa.record_batch(list(pair), ["text", "language"]) for pair in batches),
                "text",
            ):
                columns = lookup.score(
                    batch["text"], batch["language"].to_numpy(), order
                )
                columns += list(measure.of(Ragged.from_arrow(batch["text"])))
                yield pa.StructArray.from_arrays(
                    columns, ["sum", "keys", "counts", *measure.names]
                )

        language = (
            F.xxhash64("lang", 1 - F.col("half").cast("int"))
            if self.is_cross_fitted
            else F.xxhash64("lang")
        )
        texts = docs.select(
            F.struct(*passthrough_cols).alias("kept"),
            language.alias("language"),
            sanitize_text("text").alias("text"),
        )
        lookup_result = score_batches("text", "language").alias("found")
        scored = texts.select(
            "kept", (F.octet_length("text") + 1).alias("n"), lookup_result
        )
        total = F.col("found.sum")
        if rare_entries is not None:
            scored = staged(scored.withColumn("row", F.monotonically_increasing_id()))
            candidates = scored.select(
                "row", F.inline(F.arrays_zip("found.keys", "found.counts"))
            )
            rare_sums = (
                candidates.join(rare_entries, "keys")
                .groupBy("row")
                .agg(F.sum(F.col("counts") * F.col("weights")).alias("rest"))
            )
            scored = scored.join(rare_sums, "row", "left")
            total = total + F.coalesce("rest", F.lit(0))
        perplexity = (N_OUTCOMES * F.exp(-total / WEIGHT_SCALE / F.col("n"))).alias(
            "perplexity"
        )
        return scored.select(
            "kept.*", *(f"found.{name}" for name in measure.names), perplexity
        )
