"""Link all 64-bit fingerprints within a Hamming radius using vantage-point trees.

A node splits its fingerprints by distance to a vantage point: those within ``limit`` go to the
inner branch, the rest to the outer. By the triangle inequality, a query at distance ``d`` can have
inner neighbours only if ``d - radius <= limit``, and outer ones only if ``d + radius > limit``.

Spark builds the top of the tree, level by level, until every shard is within the size limit. In a
tree, a fingerprint is a *member* of one shard, and is replicated as a query-only *probe* (flagged
by ``visits``) to shards whose boundary is within its search radius. Each task then builds the rest
of the tree over a shard's members and streams the probes through it. It returns a spanning forest
of the matching pairs rather than every pair.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportlake.llm.arrays import find_run_starts
from reportlake.operators.grouping import attach, union_all
from reportlake.operators.skew import shuffle_partitions
from reportlake.storage.scratch import materialize

_LEAF_SIZE = 128
_QUERIES_PER_SCAN = 2_048
_MAX_SINGLE_TREE_SHARDS = 32


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right)


class _Node(NamedTuple):
    vantage: np.uint64
    limit: int
    inner: "_Node | np.ndarray"
    outer: "_Node | np.ndarray"


class VantagePointTree:
    """A vantage-point tree over distinct unsigned fingerprints."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self._random = np.random.default_rng(0)
        self._root = self._grow(np.arange(len(points)))

    def _grow(self, indices: np.ndarray) -> _Node | np.ndarray:
        if len(indices) <= _LEAF_SIZE:
            return indices
        vantage = self.points[self._random.choice(indices)]
        distances = _hamming_distances(self.points[indices], vantage)
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        limit = int(np.abs(2 * cumulative_counts - len(indices)).argmin())
        inner = indices[distances <= limit]
        outer = indices[distances > limit]
        return _Node(vantage, limit, self._grow(inner), self._grow(outer))

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all pairs within ``radius`` in batches of (query indices, point indices)."""
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, active = stack.pop()
            if isinstance(node, _Node):
                distances = _hamming_distances(queries[active], node.vantage)
                inner = active[distances <= node.limit + radius]
                outer = active[distances + radius > node.limit]
                branches = [(node.inner, inner), (node.outer, outer)]
                stack += [
                    (branch, indices) for branch, indices in branches if len(indices)
                ]
                continue
            for start in range(0, len(active), _QUERIES_PER_SCAN):
                batch = active[start : start + _QUERIES_PER_SCAN]
                is_match = (
                    _hamming_distances(self.points[node, None], queries[batch])
                    <= radius
                )
                if is_match.any():
                    point_indices, query_indices = np.divmod(
                        np.flatnonzero(is_match), len(batch)
                    )
                    yield batch[query_indices], node[point_indices]


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the root of each node in a union-find forest, applying path halving."""
    while ((parent_nodes := parents[nodes]) != nodes).any():
        parents[nodes] = parents[parent_nodes]
        nodes = parents[nodes]
    return nodes


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _build_link_batch(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    is_distinct = left != right
    return pa.record_batch(
        {
            "left": left[is_distinct].view(np.int64),
            "right": right[is_distinct].view(np.int64),
        }
    )


def _link_shard(
    members: np.ndarray, probe_batches: Iterable[np.ndarray], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most one link per member or probe, preserving the shard's connected components."""
    tree = VantagePointTree(members)
    parents = np.arange(len(members))

    def link_neighbours(queries: np.ndarray) -> pa.RecordBatch:
        neighbour = np.full(len(queries), -1)
        for query_indices, member_indices in tree.search(queries, radius):
            is_unmatched = neighbour[query_indices] < 0
            neighbour[query_indices[is_unmatched]] = member_indices[is_unmatched]
            _union_sets(parents, neighbour[query_indices], member_indices)
        return _build_link_batch(
            queries[neighbour >= 0], members[neighbour[neighbour >= 0]]
        )

    link_neighbours(members)
    yield from map(link_neighbours, probe_batches)
    yield _build_link_batch(
        members, members[_find_roots(parents, np.arange(len(members)))]
    )


class _Chunk(NamedTuple):
    shard: tuple[int, str]
    visits: bool
    points: np.ndarray


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[_Chunk]:
    """Chunk sorted rows by shard: all members first, then about ``chunk_size`` probes at a time."""

    def iter_runs() -> Iterator[_Chunk]:
        for batch in batches:
            trees, paths, is_probe, points = (
                col.to_numpy(zero_copy_only=False) for col in batch
            )
            for start, end in pairwise(
                [*find_run_starts(trees, paths, is_probe), len(points)]
            ):
                shard = (trees[start], paths[start])
                yield _Chunk(shard, is_probe[start], points[start:end].view(np.uint64))

    for (shard, is_probe), runs in groupby(
        iter_runs(), lambda run: (run.shard, run.visits)
    ):
        buffer = []
        for run in runs:
            if is_probe and sum(map(len, buffer)) >= chunk_size:
                yield _Chunk(shard, is_probe, np.concatenate(buffer))
                buffer = []
            buffer.append(run.points)
        yield _Chunk(shard, is_probe, np.concatenate(buffer))


def _assign_to_trees(points_df: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Assign fingerprints to the root of a single tree, or of multiple trees for large inputs.

    Random fingerprints are nearly equidistant, so probes multiply by about 1.7 per level. When that
    would exceed ``radius + 1`` copies, the bits are split into that many blocks instead. Matching
    fingerprints agree on at least one block, so hashing it routes them to the same tree.
    """
    n_shards = -(-points_df.count() // shard_size)
    tree_ids = [F.lit(0).cast("long")]
    if n_shards > _MAX_SINGLE_TREE_SHARDS:
        n_trees = 2 * n_shards
        boundaries = np.linspace(0, 64, radius + 2).astype(int).tolist()
        blocks = [
            F.shiftrightunsigned(F.shiftleft("fingerprint", start), 64 - (end - start))
            for start, end in pairwise(boundaries)
        ]
        tree_ids = [
            i * n_trees + F.pmod(F.xxhash64(bits), n_trees)
            for i, bits in enumerate(blocks)
        ]
    return points_df.select(
        F.explode(F.array(*tree_ids)).alias("tree"),
        F.lit("").alias("path"),
        F.lit(False).alias("visits"),
        "fingerprint",
    )


def _split_nodes(df: DataFrame, radius: int) -> DataFrame:
    """Route rows to child nodes. Each row must include its node's ``vantage`` and ``size``."""
    node_keys = ["tree", "path"]
    is_probe = F.col("visits")
    distance = F.col("distance")
    limit = F.col("limit")
    df = df.withColumn("distance", F.bit_count(F.expr("fingerprint ^ vantage")))
    histogram_df = df.filter(~is_probe).groupBy(*node_keys, "size", "distance").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*node_keys).orderBy("distance")
    )
    limits_df = (
        histogram_df.withColumn(
            "imbalance", F.abs(2 * cumulative_count - F.col("size"))
        )
        .groupBy(*node_keys)
        .agg(F.min_by("distance", F.struct("imbalance", "distance")).alias("limit"))
    )

    # Cross-boundary pairs only need to be found once, so only inner members are sent as probes.
    inner = F.when(
        distance <= limit + F.when(is_probe, radius).otherwise(0),
        F.struct(F.concat("path", F.lit("i")).alias("path"), is_probe),
    )
    outer = F.when(
        distance + radius > limit,
        F.struct(
            F.concat("path", F.lit("o")).alias("path"),
            (is_probe | (distance <= limit)).alias("visits"),
        ),
    )
    branches = F.array_compact(F.array(inner, outer))
    return attach(df, limits_df, node_keys).select(
        "tree", F.inline(branches), "fingerprint"
    )


def shard_fingerprints(points_df: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Return the members and probes (``visits``) of each shard, keyed by ``tree`` and ``path``."""
    node_keys, shard_dfs = ["tree", "path"], []
    df = _assign_to_trees(points_df, radius, shard_size)
    while True:
        nodes = df.filter(~F.col("visits")).groupBy(*node_keys)
        vantage = F.min_by("fingerprint", F.xxhash64("fingerprint", "path")).alias(
            "vantage"
        )
        oversized_df = nodes.agg(vantage, F.count("*").alias("size")).filter(
            F.col("size") > shard_size
        )
        oversized_df = materialize(oversized_df, "vantage-points")
        if oversized_df.isEmpty():
            return union_all([*shard_dfs, df])
        shard_dfs.append(attach(df, oversized_df, node_keys, "left_anti"))
        df = materialize(
            _split_nodes(attach(df, oversized_df, node_keys), radius), "vantage-level"
        )


def link_fingerprints(
    points_df: DataFrame, radius: int, shard_size: int = 65_536
) -> DataFrame:
    """Return (``left``, ``right``) links between materialized, distinct ``fingerprint`` values.

    The links form the same connected components as all pairs within Hamming distance ``radius``.
    No task holds more than about twice ``shard_size`` fingerprints, regardless of skew.
    """
    if not 0 <= radius < 64:
        raise ValueError("The radius must be from 0 to 63 bits.")

    def link_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in groupby(
            _iter_chunks(batches, shard_size), lambda chunk: chunk.shard
        ):
            members = next(chunks).points
            yield from _link_shard(members, (chunk.points for chunk in chunks), radius)

    # Fix the partition count to prevent coalescing: these rows are small but compute-intensive.
    return (
        shard_fingerprints(points_df, radius, shard_size)
        .repartition(shuffle_partitions(points_df), "tree", "path")
        .sortWithinPartitions("tree", "path", "visits")
        .mapInArrow(link_shards, "left long, right long")
    )
