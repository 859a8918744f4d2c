"""Compute each document's word shingle prefix for prefix filtering, with shingles globally ordered by frequency.

Two sets with Jaccard similarity of at least `t` share a shingle among the first `n - ceil(t * n) + 1` of each.
Ordering rare shingles first keeps boilerplate out of the prefixes, and most prefixes contain only shingles unique
to their document. Unique shingles cannot match, so they are dropped from the prefix.

All shingles are counted in a hash-sharded table that scales with the corpus. Each slice of documents sends packed
lookup requests to the shards, which return frequency ranks for shingles that occur at least twice. The table is
keyed by *cell*: a shard id combined with 32 bits of the hash. Hash collisions only add candidates.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertone.functions.columns import total
from papertone.llm.arrays import (
    SLICE_ROWS,
    Ragged,
    iter_batch_slices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from papertone.llm.frames import document_key, get_shuffle_partitions, sanitize_text
from papertone.llm.words import shingle_sets

TEXT_BYTES_PER_SLICE = 6 << 20
TEXT_BYTES_PER_SHARD = 8 << 20

# A slice sends a single request for a cell found in at least this many of its documents, which avoids hot shards.
# In these aggregated requests, `doc` is SLICE_ROWS plus the document count.
FREQUENT_CELL_THRESHOLD = 4

LOOKUP_REQUEST_DTYPE = np.dtype([("code", "<u4"), ("doc", "<u2")])
LOOKUP_RESPONSE_DTYPE = np.dtype([("code", "<u4"), ("doc", "<u2"), ("rank", "u1")])
FREQUENT_CELL_MEMBER_DTYPE = np.dtype("<u2")
DOCUMENT_DTYPE = np.dtype(
    [
        ("id", "<i8"),
        ("has_id", "?"),
        ("digest", "<i8"),
        ("size", "<i8"),
        ("content", "<u8", (2,)),
    ]
)

# Message types: cell lookups, frequent-cell members and document metadata. Shards pass the last two through unchanged.
CELLS, CROWDS, DOCUMENTS = range(3)
MESSAGES_SCHEMA = "shard long, slice long, kind long, packed binary"

PREFIXES_SCHEMA = (
    "doc_id long, key struct<id: long, digest: long>, size long, content binary, commonness double, "
    "skipped long, prefix array<long>"
)


def prefix_length(size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the prefix length that guarantees a shared shingle with any set that meets the Jaccard threshold."""
    return size + (-size * threshold.numerator // threshold.denominator) + 1


def _build_document_metadata(batch: pa.RecordBatch, shingles: Ragged) -> np.ndarray:
    metadata = np.empty(len(shingles), DOCUMENT_DTYPE)
    metadata["id"], metadata["digest"] = batch["key"].flatten()
    metadata["has_id"], metadata["size"] = batch["doc_id"].is_valid(), shingles.lengths
    # Two sums of shingle hashes form a 128-bit fingerprint of the set.
    for half, hashes in enumerate((shingles.values, mix64(shingles.values))):
        metadata["content"][:, half] = shingles.sums(hashes.view(np.int64)).view(
            np.uint64
        )
    return metadata


def _emit_lookup_requests(
    batches: Iterator[pa.RecordBatch], width: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for slice_index, batch in enumerate(
        iter_batch_slices(batches, "text", TEXT_BYTES_PER_SLICE)
    ):
        shingles = shingle_sets(Ragged.from_arrow(batch["text"]), width)
        cells = (
            (shingles.values >> 32) * n_shards >> 32 << 32
            | shingles.values & 0xFFFFFFFF
        ).view(np.int64)
        order = np.argsort(cells)
        cells = cells[order]
        doc_indices = shingles.owners[order].astype(FREQUENT_CELL_MEMBER_DTYPE)
        runs = run_offsets(cells)
        starts, counts = runs[:-1], np.diff(runs)
        starts = starts[counts >= FREQUENT_CELL_THRESHOLD]
        counts = counts[counts >= FREQUENT_CELL_THRESHOLD]
        frequent_positions = concat_ranges(starts, counts)
        members = doc_indices[frequent_positions]
        request_mask = np.ones(len(cells), bool)
        request_mask[frequent_positions], request_mask[starts], doc_indices[starts] = (
            False,
            True,
            SLICE_ROWS + counts,
        )

        cells = cells[request_mask]
        requests = np.empty(np.count_nonzero(request_mask), LOOKUP_REQUEST_DTYPE)
        requests["code"], requests["doc"] = (
            cells & 0xFFFFFFFF,
            doc_indices[request_mask],
        )
        by_shard = Ragged(requests, run_offsets(cells >> 32))
        partition_id = TaskContext.get().partitionId()
        passthrough = pa.array(
            [members.tobytes(), _build_document_metadata(batch, shingles).tobytes()]
        )
        yield pa.record_batch(
            {
                "shard": np.append(
                    cells[by_shard.offsets[:-1]] >> 32,
                    [hash((partition_id, slice_index)) % n_shards] * 2,
                ),
                "slice": np.full(len(by_shard) + 2, partition_id << 32 | slice_index),
                "kind": np.append(np.full(len(by_shard), CELLS), [CROWDS, DOCUMENTS]),
                "packed": pa.concat_arrays([by_shard.to_arrow(), passthrough]),
            }
        )


def _resolve_lookup_requests(messages: pa.Table) -> pa.Table:
    """Count one shard's cells and respond with frequency ranks for those that occur more than once."""
    request_messages = messages.filter(pc.equal(messages["kind"], CELLS))
    requests = Ragged.from_arrow(request_messages["packed"], LOOKUP_REQUEST_DTYPE)
    sorted_keys = np.sort(
        requests.values["code"].astype(np.uint64) << 32
        | np.arange(len(requests.values), dtype="u8")
    )
    by_cell = Ragged(
        (sorted_keys & 0xFFFFFFFF).view(np.int64), run_offsets(sorted_keys >> 32)
    )
    counts = by_cell.sums(
        np.maximum(requests.values["doc"].astype(np.int64) - SLICE_ROWS, 1)[
            by_cell.values
        ]
    )
    # The rank grows logarithmically with the count, fits in a byte, and is 0 for a count of 1.
    ranks = np.empty(len(sorted_keys), np.uint8)
    ranks[by_cell.values] = np.repeat(
        (4 * np.log2(counts)).astype(np.uint8), by_cell.lengths
    )
    shared = requests.where(ranks > 0)
    responses = np.empty(len(shared.values), LOOKUP_RESPONSE_DTYPE)
    responses["code"], responses["doc"], responses["rank"] = (
        shared.values["code"],
        shared.values["doc"],
        ranks[ranks > 0],
    )
    response_messages = request_messages.drop_columns("packed").append_column(
        "packed", Ragged(responses, shared.offsets).to_arrow()
    )
    passthrough = messages.filter(pc.not_equal(messages["kind"], CELLS))
    return pa.concat_tables([response_messages.filter(shared.lengths > 0), passthrough])


def _assemble_prefixes(messages: pa.Table, threshold: Fraction) -> pa.Table:
    """Build the prefixes of one slice's documents from the shard responses and the slice's metadata."""
    response_messages, member_messages, metadata_messages = (
        messages.filter(pc.equal(messages["kind"], k))
        for k in (CELLS, CROWDS, DOCUMENTS)
    )
    response_messages = response_messages.sort_by("shard")
    responses = Ragged.from_arrow(response_messages["packed"], LOOKUP_RESPONSE_DTYPE)
    metadata = Ragged.from_arrow(metadata_messages["packed"], DOCUMENT_DTYPE).values
    cells = (
        np.repeat(response_messages["shard"].to_numpy(), responses.lengths) << 32
        | responses.values["code"]
    )
    # Every frequent cell gets a response, in the same order as the recorded member lists.
    repeats = np.maximum(responses.values["doc"].astype(np.int64) - SLICE_ROWS, 1)
    cells, ranks, doc_indices = (
        np.repeat(array, repeats)
        for array in (cells, responses.values["rank"], responses.values["doc"])
    )
    doc_indices[doc_indices >= SLICE_ROWS] = Ragged.from_arrow(
        member_messages["packed"], FREQUENT_CELL_MEMBER_DTYPE
    ).values

    sizes = metadata["size"].copy()
    n_shared = np.bincount(doc_indices, minlength=len(metadata))
    prefix_sizes = np.clip(
        prefix_length(sizes, threshold) - (sizes - n_shared), 0, n_shared
    )
    selected = np.flatnonzero(prefix_sizes[doc_indices] > 0)
    sorted_cells = cells[selected[np.lexsort((ranks[selected], doc_indices[selected]))]]
    prefixes = Ragged(
        sorted_cells[
            concat_ranges(
                lengths_to_offsets(n_shared * (prefix_sizes > 0))[:-1], prefix_sizes
            )
        ],
        lengths_to_offsets(prefix_sizes),
    )
    ids = metadata["id"].copy()
    return pa.table(
        {
            "doc_id": pa.array(ids, mask=~metadata["has_id"]),
            "key": pa.StructArray.from_arrays(
                [ids, metadata["digest"].copy()], ["id", "digest"]
            ),
            "size": sizes,
            "content": Ragged(
                metadata["content"].ravel(), 2 * np.arange(len(metadata) + 1)
            ).to_arrow(),
            "commonness": np.bincount(doc_indices, ranks, len(metadata))
            / np.maximum(sizes, 1),
            "skipped": sizes - n_shared,
            "prefix": prefixes.to_lists(),
        }
    )


def compute_shingle_prefixes(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return one `PREFIXES_SCHEMA` row for each `(doc_id, text)` document.

    `content` is the shingle set's fingerprint, `size` its cardinality and `commonness` its mean frequency rank.
    `prefix` lists the prefix cells from position `skipped` onward; earlier cells are unique to the document.
    A document with an empty `prefix` is not similar to any other.
    """
    n_bytes = docs.agg(total(F.octet_length("text"))).first()[0]
    n_shards = max(
        n_bytes // TEXT_BYTES_PER_SHARD, 2 * get_shuffle_partitions(docs.sparkSession)
    )
    # Sort so that slice boundaries are deterministic across task retries.
    keyed_docs = docs.select(
        "doc_id", document_key("text").alias("key"), sanitize_text("text").alias("text")
    )
    emit_requests = partial(_emit_lookup_requests, width=width, n_shards=n_shards)
    requests = keyed_docs.sortWithinPartitions("key.id", "key.digest").mapInArrow(
        emit_requests, MESSAGES_SCHEMA
    )
    responses = requests.groupBy("shard").applyInArrow(
        _resolve_lookup_requests, MESSAGES_SCHEMA
    )
    return responses.groupBy("slice").applyInArrow(
        lambda messages: _assemble_prefixes(messages, threshold), PREFIXES_SCHEMA
    )
