"""Exact near-duplicate search over embeddings, using tiled int8 matrix products with rigorous error bounds.

A unit vector `u` is quantized as `s * q + r`, with int8 codes `q`, a scale `s`, and a residual of known norm `e`. By
the Cauchy-Schwarz inequality, the cosine similarity of two vectors is at most
`s1 * s2 * (q1 . q2) + e1 + e2 + e1 * e2`. A first pass multiplies the codes of each pair of blocks (a tile) to find
candidate vectors. Only those are shuffled to their tiles in full precision, where the candidate pairs are verified.

Tasks never emit the full list of pairs: each tile returns link counts and a spanning forest. Exact duplicates are
collapsed into one vector with a count before tiling. Blocks are assigned by hash, so a large cluster of near
duplicates is spread across all of them. As with any exact search over dense vectors, the cost is quadratic in the
number of distinct vectors.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertone.llm.arrays import Ragged
from papertone.llm.frames import salted_join, tile_key, with_component_min
from papertone.operators.components import find_component_roots
from papertone.storage.scratch import staged

MAX_QUANTIZED_VALUE = 127

# A block holds about BLOCK_BYTES of float64 vectors and is multiplied in square subtiles of SUBTILE_ROWS rows.
BLOCK_BYTES = 64 << 20
SUBTILE_ROWS = 1024

# Safety margin that exceeds the rounding error of computing a bound in float32.
ROUNDING_MARGIN = 1e-5


def _quantized_vector_dtype(dimension: int) -> np.dtype:
    return np.dtype(
        [
            ("node", "<i8"),
            ("scale", "<f4"),
            ("error", "<f4"),
            ("codes", "i1", (dimension,)),
        ]
    )


def _to_scaled_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack same-dimension vectors as float64, scaling each by a power of two so that squaring cannot overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def quantize(nodes: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Normalize and quantize vectors to int8 codes, each with a scale and an upper bound on its residual norm."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    quantized = np.empty(
        len(unit_vectors), _quantized_vector_dtype(unit_vectors.shape[1])
    )
    quantized["node"], quantized["scale"] = (
        nodes,
        np.abs(unit_vectors).max(axis=1) / MAX_QUANTIZED_VALUE,
    )
    scales = quantized["scale"].astype(np.float64)[:, None]
    quantized["codes"] = np.rint(unit_vectors / scales)
    errors = np.linalg.norm(unit_vectors - scales * quantized["codes"], axis=1)
    quantized["error"] = np.nextafter(errors.astype(np.float32), np.float32(np.inf))
    return quantized


@dataclass(frozen=True)
class CandidatePairs:
    """Pairs in one subtile that may reach the threshold, as a mask over the rows and columns with any candidate."""

    rows: np.ndarray
    columns: np.ndarray
    mask: np.ndarray


def find_candidate_pairs(
    quantized: np.ndarray, n_left: int, threshold: float
) -> Iterator[CandidatePairs]:
    """Yield candidate pairs between the first `n_left` vectors and the rest, or among them if there are no others."""
    # These float types represent the integer dot products exactly and are the fastest to multiply with BLAS.
    exact_dtype = (
        np.float32
        if quantized["codes"].shape[1] * MAX_QUANTIZED_VALUE**2 <= 1 << 24
        else np.float64
    )
    scales = quantized["scale"].copy()
    errors = quantized["error"].copy()
    is_diagonal = n_left == len(quantized)
    for row_start in range(0, n_left, SUBTILE_ROWS):
        rows = np.arange(row_start, min(row_start + SUBTILE_ROWS, n_left))
        left = quantized["codes"][rows].astype(exact_dtype)
        for column_start in range(
            row_start if is_diagonal else n_left, len(quantized), SUBTILE_ROWS
        ):
            columns = np.arange(
                column_start, min(column_start + SUBTILE_ROWS, len(quantized))
            )
            products = (
                left
                @ quantized["codes"][column_start : column_start + SUBTILE_ROWS]
                .astype(exact_dtype)
                .T
            )
            products *= scales[columns]
            # The bound is (estimate - 1) + (1 + e1) * (1 + e2). First prune rows that fail it for the largest e2.
            cutoff = 1 + threshold - ROUNDING_MARGIN
            viable = (
                scales[rows] * products.max(axis=1)
                + (1 + errors[rows]) * (1 + errors[columns].max())
                >= cutoff
            )
            viable_rows = rows[viable, None]
            mask = (
                scales[viable_rows] * products[viable]
                + (1 + errors[viable_rows]) * (1 + errors[columns])
                >= cutoff
            )
            mask &= viable_rows < columns
            row_mask = mask.any(axis=1)
            column_mask = mask.any(axis=0)
            if row_mask.any():
                yield CandidatePairs(
                    rows[viable][row_mask],
                    columns[column_mask],
                    mask[np.ix_(row_mask, column_mask)],
                )


def _quantize_block(block: pa.Table) -> pa.Table:
    quantized = quantize(block["node"].to_numpy(), _to_scaled_matrix(block["vector"]))
    return block.select(["dimension", "block"])[:1].append_column(
        "coded", [[quantized.tobytes()]]
    )


def _find_tile_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the nodes in a tile's one or two blocks that belong to any candidate pair."""
    blocks = Ragged.from_arrow(
        tile["coded"], _quantized_vector_dtype(tile["dimension"][0].as_py())
    )
    is_candidate = np.zeros(len(blocks.values), bool)
    low = tile["low"][0]
    high = tile["high"][0]
    if len(blocks) == 2 or low == high:
        for pairs in find_candidate_pairs(blocks.values, blocks.lengths[0], threshold):
            is_candidate[pairs.rows] = is_candidate[pairs.columns] = True
    nodes = blocks.values["node"][is_candidate]
    return pa.table(
        {
            "low": pa.repeat(low, len(nodes)),
            "high": pa.repeat(high, len(nodes)),
            "node": nodes,
        }
    )


def _verify_tile_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's candidates in full precision and return each linked vector's link count and component root."""
    tile = tile.sort_by("block")
    nodes, blocks, row_counts = (
        tile[name].to_numpy() for name in ("node", "block", "n_rows")
    )
    matrix = _to_scaled_matrix(tile["vector"])
    squared_norms = (matrix * matrix).sum(axis=1)
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for pairs in find_candidate_pairs(
        quantize(nodes, matrix), np.count_nonzero(blocks == blocks[0]), threshold
    ):
        rows, columns = pairs.rows, pairs.columns
        cosines = (
            matrix[rows]
            @ matrix[columns].T
            / np.sqrt(np.outer(squared_norms[rows], squared_norms[columns]))
        )
        linked = pairs.mask & (cosines >= threshold)
        n_links[rows] += linked @ row_counts[columns]
        n_links[columns] += row_counts[rows] @ linked
        a, b = np.nonzero(linked & (roots[rows, None] != roots[columns]))
        if len(a):
            roots = find_component_roots(roots[rows[a]], roots[columns[b]], len(roots))[
                roots
            ]
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _find_similarity_links(
    distinct_vectors: DataFrame, threshold: float, block_bytes: int
) -> DataFrame:
    """Given vectors `(node, vector, n_rows)`, return `(node, n_links, root)` for each tile where a vector has links."""
    vectors = distinct_vectors.select(
        "node", "vector", "n_rows", F.size("vector").alias("dimension")
    )
    n_vectors, n_values = vectors.agg(
        F.count("*"), F.coalesce(F.sum("dimension"), F.lit(0))
    ).first()
    # Create enough tiles to use every core, unless that would make blocks smaller than a subtile.
    n_cores = distinct_vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = (
        max(
            8 * n_values // block_bytes,
            min(math.isqrt(8 * n_cores), n_vectors // SUBTILE_ROWS),
        )
        + 1
    )
    n_tasks = min(n_blocks * (n_blocks + 1) // 2, 64 * n_cores)
    with_block = vectors.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.lit(n_blocks)).cast("int")
    )

    blocks = with_block.groupBy("dimension", "block").applyInArrow(
        _quantize_block, "dimension int, block int, coded binary"
    )
    replicated = blocks.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    tiles = replicated.withColumn(
        "tile", tile_key(F.col("block"), F.col("other"))
    ).select("dimension", "tile.*", "coded")

    def apply_per_tile(
        df: DataFrame, func: Callable[[pa.Table, float], pa.Table], schema: str
    ) -> DataFrame:
        grouped = df.repartition(n_tasks, "dimension", "low", "high").groupBy(
            "dimension", "low", "high"
        )
        return grouped.applyInArrow(lambda tile: func(tile, threshold), schema)

    candidates = apply_per_tile(
        tiles, _find_tile_candidates, "low int, high int, node long"
    )
    return staged(
        apply_per_tile(
            candidates.join(with_block, "node"),
            _verify_tile_candidates,
            "node long, n_links long, root long",
        )
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link vectors whose float64 cosine similarity is at least `threshold` and flag one per component to keep.

    For every input row, returns its id, `n_links`, `component_id` (the smallest id in its connected component) and
    `kept` (whether its id equals `component_id`). Vectors that are null, empty or zero, or that contain a null or
    non-finite value, are never linked. Vectors of different dimensions are never linked to each other. Each row
    counts as a separate vector, so duplicate rows link to each other. `component_id` is null only if every id in the
    component is null. Other columns are ignored, and empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must be a cosine, from -1 to 1")
    vector = F.col(vector_col)
    sanitized = vectors.select(
        F.col(id_col), F.when(_is_finite_nonzero(vector), vector)
    ).toDF("id", "vector")
    # Two hashes with different seeds form a 128-bit fingerprint of the vector.
    digest = F.struct(
        F.xxhash64("vector").alias("low"), F.xxhash64(F.lit(1), "vector").alias("high")
    )
    content_hash = F.when(F.col("vector").isNotNull(), digest)
    rows = staged(
        sanitized.withColumns(
            {"content": content_hash, "row": F.monotonically_increasing_id()}
        )
    )
    by_content = rows.where(F.col("content").isNotNull()).groupBy("content")
    distinct = by_content.agg(
        F.first("vector").alias("vector"),
        F.min("id").alias("id"),
        F.count("*").alias("n_rows"),
    )
    distinct = staged(distinct.withColumn("node", F.monotonically_increasing_id()))

    links = _find_similarity_links(distinct, threshold, block_bytes)
    forest_edges = (
        links.where(F.col("node") != F.col("root"))
        .select("node", "root")
        .toDF("a", "b")
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    clustered = with_component_min(
        distinct.drop("vector").join(degrees, "node", "left"), forest_edges, "id"
    )
    n_links = (F.coalesce("n_links", F.lit(0)) + F.col("n_rows") - 1).alias("n_links")
    groups = staged(clustered.select("content", "n_rows", n_links, "smallest"))
    component_id = F.coalesce("smallest", "id")
    return salted_join(rows.drop("vector"), groups, "content", "row", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )
