"""Exact Jaccard similarity self-join of documents on their word shingles, using a grouped prefix join.

Based on GroupJoin (Bouros, Ge and Mamoulis, 2012), adapted so that no step materializes all pairs:

1. Documents with the same prefix and size collapse into one *group*, and those with the same set into one member.
2. Pairs of groups are filtered by prefix, length and position. A sweep over each shingle's groups keeps just enough
   candidate pairs to preserve connectivity. Each connected component of groups is a *neighbourhood*.
3. Each neighbourhood is expanded into its members, which are verified on their full shingle sets in tiles of
   bounded size. Each tile returns link counts and a spanning forest.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertone.functions.columns import total
from papertone.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    run_offsets,
    iter_text_slices,
)
from papertone.llm.frames import (
    document_key,
    filter_by_key,
    salted_join,
    get_shuffle_partitions,
    tile_key,
    sanitize_text,
    with_connected_component,
    with_component_min,
)
from papertone.llm.shingle_prefixes import compute_shingle_prefixes
from papertone.llm.words import shingle_sets
from papertone.storage.scratch import staged

# A member's load is its shingle count plus this fixed overhead, which also bounds the number of members per tile.
MEMBER_LOAD = 512
BLOCK_LOAD = 1 << 19

# When link counts are not needed, a first pass over small blocks connects most of a large cluster.
FIRST_BLOCK_LOAD = 1 << 16


class OverlapIndex:
    """Inverted index for exact Jaccard similarity, storing each set's symmetric difference from the majority set.

    The distance between two sets equals the distance between their differences, which are tiny for near duplicates.
    """

    def __init__(self, sets: Ragged, threshold: Fraction):
        self._sizes = sets.lengths
        self._threshold = threshold
        _, shingles, counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        is_majority = 2 * counts > len(sets)
        set_ids = sets.owners
        in_majority_set = is_majority[shingles]
        is_missing = np.ones((len(sets), np.count_nonzero(is_majority)), bool)
        is_missing[
            set_ids[in_majority_set],
            (np.cumsum(is_majority) - 1)[shingles[in_majority_set]],
        ] = False
        missing_rows, missing_columns = np.nonzero(is_missing)
        set_ids = np.append(set_ids[~in_majority_set], missing_rows)
        shingles = np.append(
            shingles[~in_majority_set], np.flatnonzero(is_majority)[missing_columns]
        )
        self._differences = self._index(set_ids, shingles, len(sets))
        self._differing = self._index(shingles, set_ids, len(counts))

    @staticmethod
    def _index(keys: np.ndarray, values: np.ndarray, n_keys: int) -> Ragged:
        return Ragged(
            values[np.argsort(keys)],
            lengths_to_offsets(np.bincount(keys, minlength=n_keys)),
        )

    def similar_to(self, row: int) -> np.ndarray:
        """Return a mask of the sets whose similarity to the set at `row` meets the threshold."""
        n_differences = self._differences.lengths
        n_shared = np.bincount(
            self._differing.take(self._differences[row]).values,
            minlength=len(self._sizes),
        )
        distance = n_differences + n_differences[row] - 2 * n_shared
        size_sum = self._sizes + self._sizes[row]
        return self._threshold.denominator * (
            size_sum - distance
        ) >= self._threshold.numerator * (size_sum + distance)


@dataclass(frozen=True)
class TileVerifier:
    """Compares each probe row (`asks`) with every target row (`answers`) in its tile. A row can be both."""

    width: int
    threshold: Fraction
    count_links: bool

    def links(
        self,
        members: DataFrame,
        tile: Column,
        is_probe: Column,
        answers: Column,
        load: int,
    ) -> DataFrame:
        """Verify tiles with a total load of `load` and return `(node, root, n_links)`. Small tiles are batched."""
        rows = members.select(
            F.xxhash64("neighbourhood", tile).alias("tile"),
            *("node", "n_rows", "component", "text"),
            is_probe.alias("asks"),
            answers.alias("answers"),
        )
        n_batches = max(
            2 * load // BLOCK_LOAD, 4 * get_shuffle_partitions(members.sparkSession)
        )
        batches = rows.withColumn("call", F.pmod("tile", F.lit(n_batches))).groupBy(
            "call"
        )
        return staged(
            batches.applyInArrow(
                lambda tiles: self._verify(tiles), "node long, root long, n_links long"
            )
        )

    def _verify(self, tiles: pa.Table) -> pa.Table:
        tiles = tiles.sort_by("tile")
        sets = Ragged.stacked(
            [
                shingle_sets(texts, self.width)
                for texts in iter_text_slices(tiles["text"])
            ]
        )
        nodes, *columns = (
            tiles[name].to_numpy()
            for name in ("node", "n_rows", "component", "asks", "answers")
        )
        roots = nodes.copy()
        n_links = np.zeros(len(nodes), np.int64)
        for start, end in pairwise(run_offsets(tiles["tile"].to_numpy())):
            rows = np.arange(start, end)
            local_roots, n_links[rows] = self._verify_tile(
                sets.take(rows), *(column[rows] for column in columns)
            )
            roots[rows] = nodes[start + local_roots]
        return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
            (roots != nodes) | (n_links > 0)
        )

    def _verify_tile(
        self,
        sets: Ragged,
        row_counts: np.ndarray,
        components: np.ndarray,
        is_probe: np.ndarray,
        answers: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        overlap_index = OverlapIndex(sets, self.threshold)
        n_links = np.zeros(len(sets), np.int64)
        _, first_indices, inverse = np.unique(
            components, return_index=True, return_inverse=True
        )
        roots = first_indices[inverse]
        for row in np.flatnonzero(is_probe):
            if not self.count_links and (roots == roots[0]).all():
                break
            linked = overlap_index.similar_to(row) & answers
            linked[row] = False
            n_links[row] += row_counts[linked].sum()
            if not answers[row]:
                n_links[linked] += row_counts[row]
            should_merge = np.zeros(len(sets), bool)
            should_merge[roots[linked]] = True
            roots[should_merge[roots]] = roots[row]
        return roots, n_links


def _build_candidate_links(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Build links `(a, b)` with the same connectivity as the full set of group pairs that pass the filters.

    The position of a set's first shared shingle bounds the size of a matching set to at most `reach` shingles. Two
    groups are candidates on a shingle if each one's size is within the other's `reach`. The smaller is then an
    *anchor*: a group whose size is within its own `reach`. All anchors that are candidates for one group are also
    candidates for each other, so it is enough to link to the anchor with the largest `reach`.
    """
    entries = groups.select(
        "group", "size", "skipped", F.posexplode("prefix").alias("pos", "cell")
    )
    n_remaining = F.col("size") - F.col("skipped") - F.col("pos")
    scaled = n_remaining * (threshold.numerator + threshold.denominator)
    max_size = F.call_function("div", scaled, F.lit(threshold.numerator)) - F.col(
        "size"
    )
    entries = entries.select(
        "group", F.struct("cell", "size", max_size.alias("reach")).alias("slot")
    )
    # Aggregate first so the window sees each (size, reach) once, no matter how many groups contain the shingle.
    buckets = entries.groupBy("slot").agg(
        F.min("group").alias("leader"), F.count("*").alias("n_rows")
    )
    size = F.col("slot.size")
    max_size = F.col("slot.reach")
    is_anchor = F.col("slot.reach") >= F.col("slot.size")
    window = Window.partitionBy("slot.cell").orderBy(
        F.least(size, max_size), size, max_size
    )
    anchor = F.when(is_anchor, F.struct(max_size, "leader"))
    with_anchor = buckets.withColumn(
        "furthest",
        F.max(anchor).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    partner = F.when(F.col("furthest.reach") >= size, F.col("furthest.leader"))
    partner = partner.when(is_anchor & (F.col("n_rows") > 1), F.col("leader"))
    matched = staged(
        with_anchor.select("slot", "n_rows", partner.alias("partner")).where(
            F.col("partner").isNotNull()
        )
    )
    pairs = salted_join(entries, matched, "slot", "group").where(
        F.col("group") != F.col("partner")
    )
    return staged(pairs.select("group", "partner").toDF("a", "b").distinct())


def _expand_neighbourhoods(
    docs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the members of non-singleton neighbourhoods, each with its text and its neighbourhood's `full_load`."""
    load = F.col("size") + MEMBER_LOAD
    by_group = sets.groupBy("group", "size", "skipped", "prefix")
    groups = staged(
        by_group.agg(F.count("*").alias("n_rows"), F.sum(load).alias("load"))
    )
    sizes = groups.groupBy(F.col("group").alias("node")).agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "load"))
    )
    connected = staged(
        with_connected_component(sizes, _build_candidate_links(groups, threshold))
    )
    totals = (
        F.count("*").alias("n_rows"),
        F.sum("n_rows").alias("n_members"),
        F.sum("load").alias("full_load"),
    )
    neighbourhoods = (
        connected.groupBy("component").agg(*totals).where(F.col("n_members") > 1)
    )
    assignments = salted_join(connected, neighbourhoods, "component", "node").drop(
        "load", "n_members"
    )
    assignments = staged(
        assignments.withColumnsRenamed({"node": "group", "component": "neighbourhood"})
    )
    members = sets.select(
        "node", "group", "n_rows", "commonness", "first.key", load.alias("load")
    )
    members = staged(
        salted_join(members, assignments, "group", "node")
        .withColumn("component", F.col("node"))
        .drop("group")
    )
    member_docs = filter_by_key(
        docs.select("doc_id", "text"),
        document_key("text"),
        members.select("key"),
        "left_semi",
    )
    texts = member_docs.select(
        document_key("text").alias("key"), sanitize_text("text").alias("text")
    ).dropDuplicates(["key"])
    return staged(members.join(texts, "key").drop("key"))


def _across_blocks(
    members: DataFrame, verifier: TileVerifier, block: Column, n_partners: Column
) -> DataFrame:
    """Verify each member's block against the first `n_partners` blocks of its neighbourhood."""
    with_block = members.withColumns({"block": block, "n_partners": n_partners})
    load = with_block.agg(total(F.col("load") * F.col("n_partners"))).first()[0]
    replicated = with_block.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1))
    )
    block = F.col("block")
    other_block = F.col("other")
    return verifier.links(
        replicated,
        tile_key(block, other_block),
        block <= other_block,
        block >= other_block,
        load,
    )


def _find_all_links(members: DataFrame, verifier: TileVerifier) -> DataFrame:
    """Verify each pair of members in a neighbourhood exactly once."""
    n_blocks = F.ceil(F.col("full_load") / BLOCK_LOAD)
    return _across_blocks(
        members, verifier, F.pmod(F.xxhash64("node"), n_blocks), n_blocks
    )


def _find_spanning_links(members: DataFrame, verifier: TileVerifier) -> DataFrame:
    """Find enough links to preserve connectivity, at linear cost for a very large cluster of near duplicates.

    Each block is first compared only with itself and its neighbourhood's centre: the member with the most frequent
    shingles, which is most likely the original. If a neighbourhood still has several components, members outside the
    largest are then compared with all members. Pairs within the largest component need no further comparison.
    """
    n_blocks = F.ceil(F.col("full_load") / FIRST_BLOCK_LOAD)
    all_rows = F.lit(True)
    with_block = members.withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
    load, has_multi_block = members.agg(total("load"), F.bool_or(n_blocks > 1)).first()
    if not has_multi_block:
        return verifier.links(with_block, F.col("block"), all_rows, all_rows, load)

    multi_block = with_block.where(n_blocks > 1)
    centre = F.max(F.struct("commonness", "n_rows", "node", "component", "text")).alias(
        "centre"
    )
    centres = staged(
        multi_block.groupBy("neighbourhood").agg(
            centre, F.max(n_blocks).alias("n_rows")
        )
    )
    block_centres = salted_join(
        multi_block.select("neighbourhood", "block").distinct(),
        centres,
        "neighbourhood",
        "block",
    )
    with_centres = with_block.unionByName(
        block_centres.select("neighbourhood", "block", "centre.*"),
        allowMissingColumns=True,
    )
    local_links = verifier.links(with_centres, F.col("block"), all_rows, all_rows, load)

    clustered = staged(
        with_connected_component(
            multi_block.drop("component"), _spanning_forest_edges(local_links)
        )
    )
    components = clustered.groupBy("neighbourhood", "component").agg(
        F.sum("load").alias("load"), F.count("*").alias("n_rows")
    )
    largest = F.max(F.struct("load", "component")).alias("main")
    stats = components.groupBy("neighbourhood").agg(
        largest, F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_parts")
    )
    unresolved = staged(
        salted_join(
            clustered,
            staged(stats.where(F.col("n_parts") > 1)),
            "neighbourhood",
            "node",
        )
    )
    main_load = F.col("main.load")
    n_main = F.ceil(main_load / BLOCK_LOAD)
    n_rest = F.ceil((F.col("full_load") - main_load) / BLOCK_LOAD)
    in_main = F.col("component") == F.col("main.component")
    node_hash = F.xxhash64("node")
    block = F.when(in_main, n_rest + F.pmod(node_hash, n_main)).otherwise(
        F.pmod(node_hash, n_rest)
    )
    return local_links.union(
        _across_blocks(
            unresolved, verifier, block, n_rest + F.when(in_main, 0).otherwise(n_main)
        )
    )


def _spanning_forest_edges(links: DataFrame) -> DataFrame:
    return (
        links.where(F.col("node") != F.col("root"))
        .select("node", "root")
        .toDF("a", "b")
    )


def _cluster_documents(
    docs: DataFrame, width: int, threshold: float, count_links: bool
) -> DataFrame:
    """Return each row's `doc_id`, `key`, `size`, `n_links` and `first` (the id and key of its cluster's first row)."""
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    if width < 1 or not 0 < ratio <= 1:
        raise ValueError(
            "shingles need a word or more, and the threshold must be above 0 and at most 1"
        )
    prefixes = staged(compute_shingle_prefixes(docs, width, ratio))
    sort_key = F.struct(F.col("doc_id").isNull().alias("is_unnamed"), "doc_id", "key")
    candidates = prefixes.where(F.size("prefix") > 0)
    singletons = prefixes.where(F.size("prefix") == 0)
    sets = candidates.groupBy("content", "size", "commonness", "skipped", "prefix")
    sets = sets.agg(F.min(sort_key).alias("first"), F.count("*").alias("n_rows"))
    sets = staged(
        sets.withColumns(
            {
                "node": F.monotonically_increasing_id(),
                "group": F.xxhash64("size", "prefix"),
            }
        )
    )

    find_links = _find_all_links if count_links else _find_spanning_links
    links = find_links(
        _expand_neighbourhoods(docs, sets, ratio),
        TileVerifier(width, ratio, count_links),
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = sets.select("node", "content", "first", "n_rows").join(
        degrees, "node", "left"
    )
    n_links = (F.coalesce("n_links", F.lit(0)) + F.col("n_rows") - 1).alias("n_links")
    clusters = with_component_min(nodes, _spanning_forest_edges(links), "first")
    clusters = staged(
        clusters.select("content", "n_rows", n_links, F.col("smallest").alias("first"))
    )
    linked = salted_join(
        candidates.select("doc_id", "key", "size", "content"),
        clusters,
        "content",
        "key",
    )
    unlinked = singletons.select(
        "doc_id", "key", "size", F.lit(0).alias("n_links"), sort_key.alias("first")
    )
    return linked.drop("content").unionByName(unlinked)


def jaccard_join(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = True
) -> DataFrame:
    """Link documents `(doc_id, text)` whose `width`-word shingles have a Jaccard similarity of at least `threshold`.

    For every input row, returns `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected component)
    and `n_links` (the number of other rows linked to it). Exact duplicates add no comparisons. Counting links takes
    time quadratic in the number of distinct near duplicates in a cluster. With `count_links=False`, the clusters are
    the same and `n_links` is omitted.

    ASCII letters are lowercased, and shingles are compared by 64-bit hash. A text shorter than `width` words is a
    single shingle, and null, empty or blank texts are never linked. Each row counts as a separate document, so
    duplicate rows link to each other. `component_id` is null only if every id in the component is null. Other columns
    are ignored, and empty input produces empty output.
    """
    columns = (
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
    )
    return _cluster_documents(docs, width, threshold, count_links).select(
        *columns, *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each cluster found by `jaccard_join`, preserving all columns.

    Ties are broken by content hash. Rows without any words are always kept.
    """
    clustered = _cluster_documents(docs, width, threshold, count_links=False).where(
        F.col("size") > 0
    )
    counts = clustered.groupBy(
        "key", (F.col("key") == F.col("first.key")).alias("is_first")
    ).count()
    duplicates = staged(counts.where(~F.col("is_first") | (F.col("count") > 1)))
    key = document_key("text")
    tied_keys = duplicates.where("is_first").select("key")
    unique_docs = filter_by_key(docs, key, duplicates.select("key"), "left_anti")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = filter_by_key(docs, key, tied_keys, "left_semi").select(
        key.alias("key"), F.struct("*").alias("row")
    )
    representatives = tied_docs.groupBy("key").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique_docs.union(representatives.select("row.*"))
