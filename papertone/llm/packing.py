"""Pack documents into training sequences that all have the same source mixture.

Each source is a queue of tokens. A deficit round-robin scheduler fills windows in order: each queue is credited its
share of the remaining capacity, emits the integer part of that credit as tokens, and carries the fractional part
over to the next window as its deficit. Credits use exact integer arithmetic, so the state of all queues after any
number of windows has a closed form. A task can therefore compute its starting deficits without waiting for the
tasks that fill earlier windows.

A document's position in its queue depends only on token counts. Only the counts are shuffled, and the resulting
positions are then partitioned to match the staged files that contain the token ids.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import ceil
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papertone.functions.columns import evaluate_once, null_to_empty, total
from papertone.llm.arrays import (
    SLICE_BYTES,
    Ragged,
    iter_batch_slices,
    lengths_to_offsets,
    concat_ranges,
)
from papertone.llm.frames import get_shuffle_partitions
from papertone.llm.tokenization import TOKEN_ID_DTYPE, DocumentTokenizer, token_count
from papertone.storage.scratch import staged
from papertone.storage.task_files import can_open, open_file

# Shares are scaled to integer weights summing to roughly this value, so that weight * remainder fits in 63 bits.
WEIGHT_SCALE = 1 << 30

# A source without a target goes to a shared queue if it would get fewer than MIN_TURN_TOKENS tokens per turn, or if
# its share is below 1 / MAX_NATURAL_QUEUES.
MIN_TURN_TOKENS = 8
MAX_NATURAL_QUEUES = 1024

TOKENS_PER_BUCKET = 8 << 20

# Columns needed to split a staged document. `row` is a unique key even when document ids are duplicated or null.
CONTENT_COLUMNS = ["row", "doc_id", "source", "ids"]
TOKENS_PER_READ = 2 << 20

PIECES_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class RoundRobin:
    """A precomputed deficit round-robin schedule. A new phase starts whenever a queue is exhausted.

    `begins` holds the number of tokens packed before each phase. The other arrays are indexed by queue and phase:
    the tokens served before the phase, the queue's weight, and the total weight of that queue and all later ones.
    """

    n_tokens: int
    begins: np.ndarray
    served_before: np.ndarray
    weights: np.ndarray
    weights_onward: np.ndarray

    @classmethod
    def over(cls, sizes: list[int], weights: list[int]) -> "RoundRobin":
        """Build the schedule that drains queues of the given sizes, visiting them in the given order."""
        served, phases = [0] * len(sizes), []
        while served != sizes:
            active_weights = [
                weight * (n_served < size)
                for weight, n_served, size in zip(weights, served, sizes, strict=True)
            ]
            suffix_sums = [
                max(weight, 1) for weight in accumulate(reversed(active_weights))
            ][::-1]
            phases.append((sum(served), list(served), active_weights, suffix_sums))
            budget = cls._room_until_dry(
                [size - n for size, n in zip(sizes, served, strict=True)],
                active_weights,
                suffix_sums,
            )
            for queue, weight in enumerate(active_weights):
                allocated = budget * weight // suffix_sums[queue]
                served[queue], budget = served[queue] + allocated, budget - allocated
        return cls(
            sum(sizes),
            *(
                np.array(table, np.int64).T.copy()
                for table in zip(*phases, strict=True)
            ),
        )

    @staticmethod
    def _room_until_dry(
        remaining: list[int], weights: list[int], suffix_sums: list[int]
    ) -> int:
        """Return the smallest token budget that exhausts another queue."""
        budget = None
        for n_remaining, weight, suffix_sum in reversed(
            list(zip(remaining, weights, suffix_sums, strict=True))
        ):
            if weight:
                to_drain = -(-n_remaining * suffix_sum // weight)
                budget = (
                    to_drain
                    if budget is None
                    else min(
                        to_drain, (budget - 1) * suffix_sum // (suffix_sum - weight) + 1
                    )
                )
        return budget

    def state(
        self, queues: np.ndarray, n_packed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the tokens served by each given queue, and by all preceding queues, after `n_packed` total tokens."""
        n_packed = np.minimum(n_packed, self.n_tokens)
        phase = np.searchsorted(self.begins, n_packed, "right") - 1
        budget = n_packed - self.begins[phase]
        queue_served = np.zeros_like(budget)
        preceding_served = np.zeros_like(budget)
        for queue in range(queues.max() + 1):
            weight = self.weights[queue][phase]
            suffix_sum = self.weights_onward[queue][phase]
            quotient, remainder = np.divmod(budget, suffix_sum)
            # The fraction dropped by this floor division is the queue's deficit.
            allocated = quotient * weight + remainder * weight // suffix_sum
            budget = budget - allocated
            served = self.served_before[queue][phase] + allocated
            queue_served += served * (queues == queue)
            preceding_served += served * (queues > queue)
        return queue_served, preceding_served

    def window_of(
        self, queues: np.ndarray, positions: np.ndarray, window_tokens: int
    ) -> np.ndarray:
        """Binary search for the window in which each queue serves the token at the given position."""
        low = np.zeros_like(positions)
        high = np.full_like(positions, self.n_tokens // window_tokens)
        while (low < high).any():
            mid = (low + high + 1) // 2
            is_pending = self.state(queues, mid * window_tokens)[0] <= positions
            low = np.where(is_pending, mid, low)
            high = np.where(is_pending, high, mid - 1)
        return low


def _cut(
    batches: Iterator[pa.RecordBatch],
    robin: RoundRobin,
    length: int,
    window_tokens: int,
    dtype: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Split documents with known queue positions at round-robin turn and sequence boundaries."""
    for batch in iter_batch_slices(batches, "ids"):
        ids = Ragged.from_arrow(batch["ids"], dtype)
        queue = batch["queue"].to_numpy()
        doc_start = batch["position"].to_numpy()
        doc_end = doc_start + ids.lengths
        first_window = robin.window_of(queue, doc_start, window_tokens)
        n_windows = (
            robin.window_of(queue, doc_end - 1, window_tokens) - first_window + 1
        )
        # Step by token for sparse queues, which most windows skip, and by window otherwise.
        is_sparse = n_windows > ids.lengths
        n_steps = np.where(is_sparse, ids.lengths, n_windows)
        doc_idx = np.repeat(np.arange(len(ids)), n_steps)
        window = concat_ranges(np.where(is_sparse, doc_start, first_window), n_steps)
        by_token = is_sparse[doc_idx]
        window[by_token] = robin.window_of(
            queue[doc_idx[by_token]], window[by_token], window_tokens
        )
        is_new = np.append(
            True, (doc_idx[1:] != doc_idx[:-1]) | (window[1:] != window[:-1])
        )
        doc_idx, window = doc_idx[is_new], window[is_new]

        turn_start, preceding_at_start = robin.state(
            queue[doc_idx], window * window_tokens
        )
        turn_end, preceding_at_end = robin.state(
            queue[doc_idx], (window + 1) * window_tokens
        )
        start = np.maximum(turn_start, doc_start[doc_idx])
        size = np.minimum(turn_end, doc_end[doc_idx]) - start
        packed_pos = (
            window * window_tokens
            + (preceding_at_end - preceding_at_start)
            + (start - turn_start)
        )

        n_sequences = np.where(
            size > 0, (packed_pos + size - 1) // length - packed_pos // length + 1, 0
        )
        turn_idx = np.repeat(np.arange(len(doc_idx)), n_sequences)
        sequence_id = concat_ranges(packed_pos // length, n_sequences)
        piece_pos = np.maximum(packed_pos[turn_idx], sequence_id * length)
        piece_size = (
            np.minimum((packed_pos + size)[turn_idx], (sequence_id + 1) * length)
            - piece_pos
        )
        doc_idx = doc_idx[turn_idx]
        pieces = Ragged(
            ids.values.astype(TOKEN_ID_DTYPE), lengths_to_offsets(piece_size)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "source": batch["source"].take(doc_idx),
                "doc_tokens": ids.lengths[doc_idx],
                "start": pieces.offsets[:-1] - ids.offsets[doc_idx],
                "length": piece_size,
                "sequence_id": sequence_id,
                "offset": piece_pos - sequence_id * length,
                "ids": pieces.to_arrow(),
            }
        )


def _plan_queues(
    tokens: DataFrame, targets: Mapping[str, float], window_tokens: int
) -> list[tuple[int, int, int | None]]:
    """Return `(weight, size, source hash)` per queue, by descending weight. The shared rare-source queue has no hash."""
    n_tokens = tokens.agg(total("n_tokens")).first()[0]
    source_sizes = tokens.groupBy(null_to_empty("source").alias("source")).agg(
        F.sum("n_tokens").alias("size")
    )
    has_target = F.col("source").isin(list(targets))
    max_queues = min(window_tokens // MIN_TURN_TOKENS, MAX_NATURAL_QUEUES)
    dedicated_sources = source_sizes.where(
        has_target | (F.col("size") * max_queues >= n_tokens)
    )
    queues = dedicated_sources.select(
        F.when(has_target, F.col("source")), "size", F.xxhash64("source")
    ).collect()
    if n_rare := n_tokens - sum(size for _, size, _ in queues):
        queues.append((None, n_rare, None))
    share_per_token = max(1 - sum(targets.values()), 0) / max(
        sum(size for name, size, _ in queues if name is None), 1
    )
    weighted_queues = [
        (
            max(round(WEIGHT_SCALE * targets.get(name, share_per_token * size)), 1),
            size,
            key,
        )
        for name, size, key in queues
    ]
    return sorted(weighted_queues, key=lambda queue: (-queue[0], queue[2] or 0))


def _with_queue_offsets(
    queued_docs: DataFrame, n_tokens: int, n_tasks: int
) -> DataFrame:
    """Add `position`, each document's token offset within its queue.

    Each queue is ordered by a hash whose leading bits split even the largest queue into balanced buckets. Only bucket
    totals are summed across a whole queue. Ties are broken by `row`, so positions are stable across task retries.
    """
    bucket_bits = max(
        8 * get_shuffle_partitions(queued_docs.sparkSession),
        n_tokens // TOKENS_PER_BUCKET,
    ).bit_length()
    bucketed = queued_docs.withColumn("bucket", F.shiftright("draw", 64 - bucket_bits))
    bucket_totals = bucketed.groupBy("queue", "bucket").agg(
        F.sum("n_tokens").alias("size")
    )
    bucket_cumsum = F.sum("size").over(Window.partitionBy("queue").orderBy("bucket"))
    bucket_offsets = bucket_totals.select(
        "queue", "bucket", (bucket_cumsum - F.col("size")).alias("base")
    )
    bucket_window = Window.partitionBy("queue", "bucket").orderBy(
        "draw", "doc_id", "row"
    )
    doc_cumsum = F.sum("n_tokens").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    position = F.col("base") + doc_cumsum - F.col("n_tokens")
    # Repartition explicitly: these rows compress so well that Spark would coalesce them into a few large sorts.
    repartitioned = bucketed.repartition(
        max(n_tasks, get_shuffle_partitions(queued_docs.sparkSession)),
        "queue",
        "bucket",
    )
    # Each task has only a few bucket offsets, and a shuffle hash join avoids sorting all documents a second time.
    return repartitioned.join(
        bucket_offsets.hint("shuffle_hash"), ["queue", "bucket"]
    ).withColumn("position", position)


def _read_positioned_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Read staged documents and add their queue and position. `batches` must cover every row of the files they list."""
    if not (batches := list(batches)):
        return
    positions = pa.concat_batches(batches).sort_by("row")
    batch_size = ceil(TOKENS_PER_READ / positions["n_tokens"].to_numpy().mean())
    for uri in positions["file"].drop_null().to_pylist():
        with open_file(unquote(uri)) as file:
            reader = pq.ParquetFile(file, buffer_size=SLICE_BYTES, pre_buffer=False)
            for docs in reader.iter_batches(
                batch_size, columns=CONTENT_COLUMNS, use_threads=False
            ):
                matched = positions.take(np.searchsorted(positions["row"], docs["row"]))
                yield docs.append_column("queue", matched["queue"]).append_column(
                    "position", matched["position"]
                )


def _split_into_pieces(docs: DataFrame, n_tokens: int, split_fn: Callable) -> DataFrame:
    """Assign queue positions to the staged documents and split them into pieces, using as many tasks as files.

    Partitioning by the `task` that wrote each file co-locates the positions of that file's documents. Token ids are
    shuffled only if they are on a file system that tasks cannot open directly.
    """
    files = docs.inputFiles()
    # Only the first row of each file carries the file path.
    file_path = F.when(
        F.col("_metadata.row_index") == 0, F.col("_metadata.file_path")
    ).alias("file")
    token_counts = docs.select(
        "queue", "draw", "doc_id", "n_tokens", "task", "row", file_path
    )
    positions = _with_queue_offsets(token_counts, n_tokens, len(files))
    if not can_open(unquote(files[0])):
        return (
            docs.select(*CONTENT_COLUMNS)
            .join(positions.select("row", "queue", "position"), "row")
            .mapInArrow(split_fn, PIECES_SCHEMA)
        )
    by_file = positions.select(
        "task", "file", "row", "n_tokens", "queue", "position"
    ).repartitionById(len(files), "task")
    return by_file.mapInArrow(
        lambda batches: split_fn(_read_positioned_documents(batches)), PIECES_SCHEMA
    )


def pack_mixture(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    length: int = 1024,
    targets: Mapping[str, float] | None = None,
    sequences_per_window: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Split documents `(doc_id, source, text)` into pieces that fill sequences of `length` tokens without gaps.

    `targets` maps sources to their share of each window; other sources split the remainder in proportion to their
    token counts. Without targets, each window matches the corpus distribution. Every token is packed exactly once:
    an exhausted source's share is redistributed to the others. Only the last sequence can be short. A window of
    several sequences, such as a training batch, has the same mixture with longer pieces. Documents within a source
    are ordered pseudorandomly by `seed`, and the result is independent of input partitioning.

    Returns one row per piece, with schema `PIECES_SCHEMA`: `start` is the piece's token offset in its document, and
    `offset` is its token offset in the sequence. Null or empty text encodes to just the end token, a null source is
    treated as '', and null ids pass through. Duplicate rows are all packed, extra columns are ignored, and empty
    input produces empty output.
    """
    targets = dict(targets or {})
    if length < 1 or sequences_per_window < 1:
        raise ValueError("sequences and windows cannot be empty")
    if (
        any(not share > 0 for share in targets.values())
        or sum(targets.values()) > 1 + 1e-9
    ):
        raise ValueError("targets must be positive shares that add up to at most 1")
    staging_dtype = np.dtype("<u2") if tokenizer.bits <= 16 else TOKEN_ID_DTYPE
    encoded = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.xxhash64(F.lit(seed), "doc_id", null_to_empty("text")).alias("draw"),
        evaluate_once(tokenizer.token_ids("text", staging_dtype)).alias("ids"),
    )
    indexed = encoded.withColumns(
        {"task": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
    )
    tokens = staged(indexed.withColumn("n_tokens", token_count("ids", staging_dtype)))
    window_tokens = length * sequences_per_window
    if not (queues := _plan_queues(tokens, targets, window_tokens)):
        return docs.sparkSession.createDataFrame([], PIECES_SCHEMA)

    weights, sizes, source_hashes = map(list, zip(*queues, strict=True))
    schedule = RoundRobin.over(sizes, weights)
    source_pos = F.array_position(
        F.lit(source_hashes).cast("array<long>"), F.xxhash64(null_to_empty("source"))
    )
    queue = F.when(source_pos > 0, source_pos - 1).otherwise(
        source_hashes.index(None) if None in source_hashes else 0
    )
    split_fn = partial(
        _cut,
        robin=schedule,
        length=length,
        window_tokens=window_tokens,
        dtype=staging_dtype,
    )
    return _split_into_pieces(
        tokens.withColumn("queue", queue), schedule.n_tokens, split_fn
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training sequences `(sequence_id, n_tokens, piece_lengths, ids)`.

    A short sequence is padded to `length`, unless its own length is a power of two. `piece_lengths` defines the
    attention mask boundaries.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        length
    )
    padded = F.rpad(
        token_ids,
        (pad_length * TOKEN_ID_DTYPE.itemsize).cast("int"),
        F.lit(TOKEN_ID_DTYPE.type(pad_id).tobytes()),
    )
    piece_lengths = F.col("pieces.length").alias("piece_lengths")
    return sequences.select(
        "sequence_id", "n_tokens", piece_lengths, padded.alias("ids")
    )
