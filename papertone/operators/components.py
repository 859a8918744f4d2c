"""Connected components and co-authorship groups."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papertone.functions.columns import evaluate_once
from papertone.functions.metadata import full_names
from papertone.operators.lookups import SkewedRows
from papertone.storage.scratch import staged

# Number of edges a task processes at a time, which bounds its memory usage.
EDGES_PER_SLICE = 1_000_000


def find_component_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node ID in each node's component, given edges between zero-based node IDs."""
    root = np.arange(n_nodes)
    while (is_unmerged := root[a] != root[b]).any():
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= size:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node in its component, separately for each slice of edges."""
    for edges in _rebatch(batches, size):
        endpoints = (
            pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        codes = endpoints.indices.to_numpy()
        nodes = endpoints.dictionary
        rank = np.empty(len(nodes), np.int64)
        rank[codes] = np.concatenate(
            [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
        )
        rank_order = np.argsort(rank)
        node_ids = np.argsort(rank_order)
        root = rank_order[
            find_component_roots(*np.split(node_ids[codes], 2), len(nodes))[node_ids]
        ]
        yield pa.record_batch([nodes, nodes.take(root)], ["node", "root"])


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return `(node, component)` for an undirected graph of edges `(a, b)` with string or integer node IDs.

    Each task finds the components of its local edges. A node seen by several tasks links their local roots, and
    those links form the much smaller graph for the next iteration. A node is shuffled once per slice regardless of
    its degree, so high-degree nodes do not become hot keys. Roots are chosen by a new hash in each iteration, which
    keeps the expected number of iterations logarithmic even on a path graph. The edges are counted first, so they
    should come from a materialized table to avoid recomputation.
    """
    node_type = edges_df.schema["a"].dataType.simpleString()
    n_edges = edges_df.count()
    levels = []
    for iteration in count():
        hash_rank = partial(F.xxhash64, F.lit(iteration))
        # Coalesce because full slices merge the most nodes. Sort so that a retried task produces the same slices.
        coalesced_df = edges_df.coalesce(
            n_edges // EDGES_PER_SLICE + 1
        ).sortWithinPartitions("a", "b")
        ranked_df = coalesced_df.withColumns(
            {"rank_a": hash_rank("a"), "rank_b": hash_rank("b")}
        )
        local_roots_df = ranked_df.mapInArrow(
            partial(_find_local_roots, size=EDGES_PER_SLICE),
            f"node {node_type}, root {node_type}",
        )
        parent = F.first("root").over(
            Window.partitionBy("node").orderBy(hash_rank("root"), "root")
        )
        level_df = staged(local_roots_df.withColumn("parent", parent))
        levels.append(level_df.select("node", "parent").distinct())
        root_edges_df = (
            level_df.where(F.col("root") != F.col("parent"))
            .select("root", "parent")
            .toDF("a", "b")
        )
        edges_df = root_edges_df.distinct()
        n_edges = root_edges_df.count()
        if not n_edges:
            break

    components_df = levels.pop().toDF("node", "component")
    for level_df in reversed(levels):
        joined_df = SkewedRows(level_df, "parent").join(
            components_df.toDF("parent", "component"), "left"
        )
        components_df = staged(
            joined_df.select(
                "node", F.coalesce("component", "parent").alias("component")
            )
        )
    return components_df


def coauthor_groups(records_df: DataFrame) -> DataFrame:
    """Return each author's record count, plus the minimum author name and size of their co-authorship component.

    Each record's authors are linked as a star rather than a clique, so 2,000 authors produce only 2,000 edges.
    """
    names_df = records_df.select(
        evaluate_once(full_names(F.col("author"))).alias("names")
    )
    edges_df = staged(
        names_df.withColumn("b", F.array_min("names")).select(
            F.explode("names").alias("a"), "b"
        )
    )
    record_counts_df = edges_df.groupBy(F.col("a").alias("author")).agg(
        F.count("*").alias("n_records")
    )
    members_df = connected_components(edges_df).toDF("author", "component")
    groups_df = members_df.groupBy("component").agg(
        F.min("author").alias("group_name"), F.count("*").alias("group_size")
    )
    author_groups_df = SkewedRows(members_df, "component").join(groups_df)
    return record_counts_df.join(author_groups_df, "author").select(
        "author", "n_records", "group_name", "group_size"
    )
