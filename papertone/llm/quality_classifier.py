"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Each task runs the follow-the-regularized-leader updates of McMahan et al. (2013) over its shard of the examples,
and the optimizer states are averaged after each pass. The number of weights is fixed, regardless of corpus size.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papertone.llm.arrays import (
    Ragged,
    iter_batch_slices,
    mix64,
    run_offsets,
    iter_text_slices,
)
from papertone.llm.frames import sanitize_text
from papertone.llm.words import (
    HASH_MULTIPLIER,
    Spans,
    ascii_lower,
    find_words,
    repeated_ngram_mask,
    hash_ngrams,
)
from papertone.storage.scratch import cached

MAX_BITS = 24
EXAMPLES_PER_SHARD = 8192

N_STATE_PARTS = 256
STATE_PARTS_SCHEMA = "part long, values binary"

# Inclusive upper bounds, in bytes, of the length buckets used in word shape features.
SHAPE_LENGTHS = (1, 3, 5, 9, 20)


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes word n-grams and word shape n-grams, up to `order`, into 2^bits features.

    A word shape encodes the word's first and last character classes, its length bucket, and whether it is part of a
    repeated phrase. Shapes help the model generalize from a few labels to low-quality text with unseen words.
    """

    bits: int = 18
    order: int = 2

    def __post_init__(self):
        if not 1 <= self.bits <= MAX_BITS or self.order < 1:
            raise ValueError(
                f"features need 1 to {MAX_BITS} bits and an order of at least 1"
            )

    @property
    def n_weights(self) -> int:
        """The number of hashed features, plus one for the intercept."""
        return (1 << self.bits) + 1

    def of(self, texts: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return each text's unit-norm sparse vector as indices and values (square roots of relative frequencies)."""
        words = find_words(ascii_lower(texts))
        streams = (words.hashes, _hash_word_shapes(texts, words))
        ngrams = [
            hash_ngrams(stream, n)
            for stream in streams
            for n in range(1, self.order + 1)
        ]
        keys = [
            (hashes.owners.view(np.uint64) << self.bits)
            | (hashes.values >> (64 - self.bits))
            for hashes in ngrams
        ]
        sorted_keys = np.sort(np.concatenate(keys))
        key_offsets = run_offsets(sorted_keys)
        text_indices, feature_indices = np.divmod(
            sorted_keys[key_offsets[:-1]].view(np.int64), 1 << self.bits
        )
        frequencies = (
            np.diff(key_offsets)
            / sum(hashes.lengths for hashes in ngrams)[text_indices]
        )
        return Ragged(
            feature_indices, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        ), np.sqrt(frequencies)


def _hash_word_shapes(texts: Ragged, words: Spans) -> Ragged:
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in (b"09", b"AZ", b"az"):
        char_classes[first : last + 1] = first
    char_classes[0x80:] = ord("a")
    edge_classes = (
        char_classes[texts.values[words.starts]] << 8
        | char_classes[texts.values[words.ends - 1]]
    )
    length_bins = np.searchsorted(SHAPE_LENGTHS, words.ends - words.starts).view(
        np.uint64
    )
    return Ragged(
        mix64(
            (
                edge_classes << 8
                | length_bins << 1
                | repeated_ngram_mask(words.hashes, 3)
            )
            + HASH_MULTIPLIER
        ),
        words.hashes.offsets,
    )


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-Proximal hyperparameters. The per-coordinate learning rate is `alpha / (beta + norm of its gradients)`."""

    alpha: float = 2.0
    beta: float = 0.3
    l1: float = 1e-3
    l2: float = 1e-3
    passes: int = 3

    def weights(self, z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """Compute the regularized weights from the adjusted sum `z` and the norm of all past gradients."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + norm) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update `state` in place from one example. `state` has one `(z, norm)` row per weight."""
        z, norm = state.take(indices, axis=0).T
        weights = self.weights(z, norm)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_norm = np.sqrt(norm * norm + gradient * gradient)
        state[indices, 0], state[indices, 1] = (
            z + gradient - (new_norm - norm) / self.alpha * weights,
            new_norm,
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    start: Broadcast,
    features: FeatureHasher,
    ftrl: FtrlParams,
) -> Iterator[pa.RecordBatch]:
    """Train on one shard and yield the optimizer state, weighted by the shard's example count."""
    state, n_examples = start.value.copy(), 0
    for batch in iter_batch_slices(batches, "text"):
        indices, values = features.of(Ragged.from_arrow(batch["text"]))
        indices, values = indices.framed([], [features.n_weights - 1]), Ragged(
            values, indices.offsets
        ).framed([], [1])
        for row, label in enumerate(batch["label"].to_pylist()):
            ftrl.update(state, indices[row], values[row], label)
        n_examples += batch.num_rows
    if n_examples:
        parts = np.array_split(
            (n_examples * state).astype(np.float32).ravel(), N_STATE_PARTS
        )
        yield pa.record_batch(
            {"part": range(N_STATE_PARTS), "values": [part.tobytes() for part in parts]}
        )


def _sum_state_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(float)
    for batch in batches:
        values = Ragged.from_arrow(batch["values"], np.float32)
        for row, part in enumerate(batch["part"].to_pylist()):
            sums[part] += values[row].astype(np.float64)
    for part, part_sum in sums.items():
        yield pa.record_batch(
            {"part": [part], "values": [part_sum.astype(np.float32).tobytes()]}
        )


def _aggregate_states(states: DataFrame) -> np.ndarray:
    """Sum the shard states. Each part is reduced on the executors, so the driver collects only one state."""
    parts = sorted(
        states.repartition("part")
        .mapInArrow(_sum_state_parts, STATE_PARTS_SCHEMA)
        .collect()
    )
    return np.frombuffer(b"".join(values for _, values in parts), np.float32).astype(
        np.float64
    )


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. The last weight is the intercept."""

    features: FeatureHasher
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        features: FeatureHasher | None = None,
        ftrl: FtrlParams | None = None,
    ) -> "QualityModel":
        """Train on all `(text, label)` examples, in an order that is independent of input partitioning.

        Rows whose label is neither 0 nor 1 are ignored, null text is treated as empty, and rows are not deduplicated.
        With no examples, the model scores every text 0.5.
        """
        features = features or FeatureHasher()
        ftrl = ftrl or FtrlParams()
        sc = examples.sparkSession.sparkContext
        train_df = examples.select(
            sanitize_text("text").alias("text"), F.col("label").cast("int")
        ).where("label IN (0, 1)")
        n_examples = train_df.count()
        state = np.zeros((features.n_weights, 2))
        if n_examples:
            # Spark sorts rows before round-robin partitioning, which also spreads duplicate texts across shards.
            shards = train_df.repartition(math.ceil(n_examples / EXAMPLES_PER_SHARD))
            with cached(
                shards.sortWithinPartitions(F.xxhash64("text", "label"))
            ) as shuffled:
                for _ in range(ftrl.passes):
                    train_fn = partial(
                        _train_shard,
                        start=sc.broadcast(state),
                        features=features,
                        ftrl=ftrl,
                    )
                    state = (
                        _aggregate_states(
                            shuffled.mapInArrow(train_fn, STATE_PARTS_SCHEMA)
                        ).reshape(state.shape)
                        / n_examples
                    )
        return cls(features, ftrl.weights(*state.T).astype(np.float32))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table."""
        row = (
            self.features.bits,
            self.features.order,
            self.weights.astype("<f4").tobytes(),
        )
        spark.createDataFrame(
            [row], "bits int, order int, weights binary"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Read a saved model."""
        bits, order, weights = spark.read.parquet(path).first()
        return cls(FeatureHasher(bits, order), np.frombuffer(weights, "<f4"))

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability of label 1, from the sparse dot product of the full text's features and the weights."""
        features = self.features
        weights_bc = spark.sparkContext.broadcast(self.weights)

        def compute_margins(texts: Ragged) -> np.ndarray:
            indices, values = features.of(texts)
            return (
                np.bincount(
                    indices.owners,
                    weights_bc.value[indices.values] * values,
                    len(texts),
                )
                + weights_bc.value[-1]
            )

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    np.concatenate(list(map(compute_margins, iter_text_slices(texts))))
                ),
                pa.float64(),
            )

        return quality_score(sanitize_text(text))


def classify_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score each row's `text`, adding `score` and `predicted` (1 if the score is at least 0.5, otherwise 0).

    Null or empty text is scored using only the intercept. All rows are preserved, including duplicates. Existing
    `score` and `predicted` columns are overwritten, and all other columns pass through.
    """
    scored = docs.withColumn("score", model.score(docs.sparkSession, "text"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores at least `min_score`, preserving all columns. Requires no shuffle."""
    return docs.where(model.score(docs.sparkSession, "text") >= min_score)
