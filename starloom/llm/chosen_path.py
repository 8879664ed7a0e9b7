"""Generate set similarity candidates using Chosen Path trees over MinHash tokens.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). All sets
start at the root of each tree. A node samples 1 / threshold token positions on average, and routes
each set to one child per position, keyed by the set's token at that position. A pair at the
threshold therefore shares one child in expectation, while less similar pairs separate quickly.
Small nodes compare their members' tokens pairwise. Independent trees are added until the target
recall is met.

A large node is *dense* if it retains at least the threshold fraction of its parent's sets, or is at
the maximum depth. Its sets are so similar that branching would only replicate them, so they are
emitted as one candidate group without being compared here.
"""

from math import ceil, comb, floor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.functions.sql import exprs, extend, project, struct
from starloom.llm.batches import Columns, map_chunks
from starloom.llm.census import with_repeated_keys
from starloom.llm.ragged import Ragged
from starloom.llm.shingles import NUM_PERMUTATIONS, find_spanning_edges
from starloom.llm.words import mix64
from starloom.operators.components import connected_components
from starloom.operators.joins import semi_join, lookup, not_among, union
from starloom.sources.scratch import CheckpointFn


class ForestConfig(NamedTuple):
    """Parameters of the Chosen Path search.

    Attributes:
        recall: Minimum probability that a pair at the threshold becomes a candidate. It is much
            higher for pairs above the threshold and for pairs that reach a small node early.
        leaf_size: Maximum number of sets in a node that is compared pairwise.
        depth: Maximum tree depth.
        merged_size: Maximum number of sets in a group merged from overlapping candidates. Merging
            lets them be verified once instead of once per tree. Larger components stay split into
            their smaller groups.
    """

    recall: float = 0.9999
    leaf_size: int = 64
    depth: int = 4
    merged_size: int = 4096

    def least_agreement(self, threshold: float) -> int:
        """Return the minimum matching tokens per pair, using 10% of the false negative budget."""
        cdf = np.cumsum(_token_match_probabilities(threshold))
        return max(1, int(np.searchsorted(cdf, (1 - self.recall) / 10)))

    def trees(self, threshold: float) -> int:
        """Return the fewest trees that meet the recall, even if every node reaches full depth."""
        match_counts = np.arange(self.least_agreement(threshold), NUM_PERMUTATIONS + 1)
        pmf = _token_match_probabilities(threshold)[match_counts]
        match_rate = match_counts / NUM_PERMUTATIONS
        p_collision = 1.0
        min_branches = floor(1 / threshold)
        p_extra_branch = 1 / threshold % 1
        for _ in range(self.depth):
            p_collision = 1 - (1 - match_rate * p_collision) ** min_branches * (
                1 - p_extra_branch * match_rate * p_collision
            )
        for num_trees in range(1, 1000):
            if pmf @ (1 - (1 - p_collision) ** num_trees) >= self.recall:
                return num_trees
        raise ValueError(f"no forest reaches a recall of {self.recall} at {threshold}")


def _token_match_probabilities(similarity: float) -> np.ndarray:
    """Return the binomial distribution of the number of matching tokens between two sets."""
    matches = np.arange(NUM_PERMUTATIONS + 1)
    coefficients = np.array([comb(NUM_PERMUTATIONS, count) for count in matches], float)
    return (
        coefficients
        * similarity**matches
        * (1 - similarity) ** (NUM_PERMUTATIONS - matches)
    )


def find_candidate_groups(
    sketches: DataFrame,
    threshold: float,
    config: ForestConfig,
    checkpoint_fn: CheckpointFn,
) -> DataFrame:
    """Return ``id`` and ``group`` rows such that similar sets share at least one group.

    Args:
        sketches: One row per distinct set, with its ``id`` and binary-encoded ``tokens``.
    """
    edges = _find_candidate_edges(sketches, threshold, config, checkpoint_fn)
    merged = _merge_linked_groups(edges, checkpoint_fn)
    oversized = merged.groupBy("group").count().filter(f"count > {config.merged_size}")
    if oversized.isEmpty():
        return merged

    oversized_edges = checkpoint_fn(
        semi_join(edges, semi_join(merged, oversized, ["group"]), {"node": "id"})
    )
    leaf_groups = project(
        oversized_edges.filter("leaf IS NOT NULL"),
        id="explode(array(node, other))",
        group="xxhash64(leaf, other)",
    )
    dense_groups = _merge_linked_groups(
        oversized_edges.filter("leaf IS NULL"), checkpoint_fn
    )
    return union(
        [not_among(merged, oversized, ["group"]), leaf_groups.distinct(), dense_groups]
    )


def _merge_linked_groups(edges: DataFrame, checkpoint_fn: CheckpointFn) -> DataFrame:
    """Return each ``id`` with the minimum id of its connected component as its ``group``."""
    members = project(
        connected_components(edges, checkpoint_fn), id="node", group="component"
    )
    return union([members, project(members, id="group", group="group").distinct()])


def _find_candidate_edges(
    sketches: DataFrame,
    threshold: float,
    config: ForestConfig,
    checkpoint_fn: CheckpointFn,
) -> DataFrame:
    """Return edges (``node``, ``other``) linking the candidates in each ``leaf`` or dense node."""
    min_matches = config.least_agreement(threshold)
    # Prune sets that share too few tokens with all other sets combined to match any single one.
    overlapping = with_repeated_keys(
        project(sketches, "id", text="tokens"), ["id"], _token_keys, checkpoint_fn
    )
    overlapping = overlapping.filter(f"size(places) >= {min_matches}")
    candidates = checkpoint_fn(project(overlapping, "id", tokens="text"))

    roots = f"explode(sequence(1L, {config.trees(threshold)}L))"
    levels = [
        checkpoint_fn(
            _expand_shared_children(
                extend(candidates, node=roots, size="bigint(NULL)"), threshold
            )
        )
    ]
    is_leaf = f"size <= {config.leaf_size}"
    is_dense = f"(size >= {threshold} * parent_size) IS TRUE"
    while len(levels) < config.depth:
        frontier = (
            levels[-1]
            .filter(f"NOT ({is_leaf} OR {is_dense})")
            .select("id", "node", "size")
        )
        if frontier.isEmpty():
            break
        levels.append(
            checkpoint_fn(
                _expand_shared_children(_with_tokens(frontier, candidates), threshold)
            )
        )

    terminal_members = union(
        [*(level.filter(is_dense) for level in levels[:-1]), levels[-1]]
    )
    dense_edges = project(
        terminal_members.filter(f"NOT {is_leaf}"), node="id", other="least_id"
    )
    return union(
        [
            _find_edges_within_leaves(
                union(levels).filter(is_leaf), candidates, min_matches
            ),
            dense_edges,
        ]
    )


def _token_keys(tokens: pa.Array) -> Ragged:
    matrix = np.frombuffer(b"".join(tokens.to_pylist()), np.uint32).reshape(
        -1, NUM_PERMUTATIONS
    )
    keys = mix64(matrix + (np.arange(NUM_PERMUTATIONS, dtype=np.uint64) << 32))
    return Ragged.of_sizes(keys.ravel(), np.full(len(matrix), NUM_PERMUTATIONS))


def _with_tokens(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Add each set's ``tokens`` to its member rows, joining once per set instead of once per node.

    A set with many near-duplicates belongs to several non-singleton nodes in every tree.
    """
    membership = struct(name for name in members.columns if name != "id")
    sets = members.groupBy("id").agg(*exprs(places=f"collect_list({membership})"))
    return project(sets.join(sketches, "id"), "id", "tokens", "inline(places)")


def _expand_shared_children(members: DataFrame, threshold: float) -> DataFrame:
    """Return the members of non-singleton child nodes, with the node ``size`` and ``least_id``."""
    # Stochastically round each node's number of positions to preserve the mean.
    num_choices = f"int({1 / threshold}D + pmod(xxhash64(node), 1024) / 1024D)"
    exploded = extend(members, choice=f"explode(sequence(1, {ceil(1 / threshold)}))")
    token = f"substring(tokens, 1 + 4 * int(pmod(xxhash64(node, choice), {NUM_PERMUTATIONS})), 4)"
    child_exprs = {"node": f"xxhash64(node, choice, {token})", "parent_size": "size"}
    children = project(exploded.filter(f"choice <= {num_choices}"), "id", **child_exprs)
    node_stats = children.groupBy("node").agg(
        *exprs(size="count(*)", least_id="min(id)")
    )
    with_stats = lookup(
        children, node_stats.filter("size > 1"), ["node"], ["size", "least_id"]
    )
    return with_stats.filter("size IS NOT NULL")


def _find_edges_within_leaves(
    leaves: DataFrame, sketches: DataFrame, min_matches: int
) -> DataFrame:
    """Compare the members of each leaf pairwise, deduplicating leaves with identical members."""

    def compare_members(batch: pa.RecordBatch) -> Columns:
        leaf_edges = []
        for ids, token_bytes in zip(
            Ragged.from_arrow(batch["ids"]), batch["text"], strict=True
        ):
            tokens = np.frombuffer(token_bytes.as_py(), np.uint32).reshape(
                -1, NUM_PERMUTATIONS
            )
            match_counts = np.count_nonzero(tokens[:, None] == tokens, axis=2)
            leaf_edges.append(find_spanning_edges(ids, match_counts >= min_matches))
        endpoints = {
            name: np.concatenate([edges[name] for edges in leaf_edges])
            for name in ("node", "other")
        }
        edge_counts = [len(edges["node"]) for edges in leaf_edges]
        return {**endpoints, "leaf": np.repeat(batch["leaf"].to_numpy(), edge_counts)}

    ids_by_leaf = leaves.groupBy("node").agg(*exprs(ids="sort_array(collect_set(id))"))
    distinct_leaves = ids_by_leaf.groupBy("ids").agg(*exprs(leaf="min(node)"))
    members = _with_tokens(
        project(distinct_leaves, "leaf", id="explode(ids)"), sketches
    )
    grouped = members.groupBy("leaf").agg(
        *exprs(sets="collect_list(struct(id, tokens))")
    )
    all_tokens = "aggregate(sets.tokens, X'', (a, b) -> a || b)"
    packed = project(grouped, "leaf", ids="sets.id", text=all_tokens)
    return map_chunks(packed, compare_members, "node bigint, other bigint, leaf bigint")
