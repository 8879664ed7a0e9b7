"""Verify candidate groups of near-duplicate texts using their full shingle sets.

Each task compares two bounded-size *tiles* (hash buckets) of a group and returns only spanning
edges, so its memory use and output size are independent of the group size.
Almost all groups fit in a single tile. For larger groups:

1. Compare adjacent tiles, which connects most of a near-duplicate group in linear time.
2. Prune members with too many unique shingles to match any other member. This resolves groups
   whose documents only share a long passage.
3. Compare the remaining *outliers*, the members outside the largest component, with every tile.
   Pairs within that component need no comparison, since they are already connected.

No connection is missed. The cost of the last step is the number of outliers times the group size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.functions.sql import exprs, extend, project
from starloom.llm.batches import Columns, map_groups
from starloom.llm.census import with_repeated_keys
from starloom.llm.ragged import Ragged, group_duplicate_indexes
from starloom.llm.shingles import shingle_sets, find_spanning_edges
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup, union
from starloom.sources.scratch import CheckpointFn

# Target number of shingles per tile. Each set counts as at least 256 to bound the rows per tile.
TILE_SHINGLES = 1 << 17

_WEIGHT = "greatest(n_shingles, 256)"
_SHINGLES_PER_MATMUL = 4096


def find_verified_components(
    members: DataFrame,
    width: int,
    percent: int,
    save: CheckpointFn,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Map each ``node`` to its ``component`` (the smallest reachable id), omitting self-mappings.

    Args:
        members: The ``id``, ``text`` and ``n_shingles`` of each member of each candidate ``group``.
        percent: Minimum Jaccard similarity, as a percentage, to connect two members of a group.
    """

    def compare_tiles(tile_pairs: DataFrame) -> DataFrame:
        find_edges = partial(_find_verified_edges, width=width, percent=percent)
        rows = tile_pairs.select("group", "left", "right", "id", "text")
        return map_groups(
            rows, ["group", "left", "right"], find_edges, "node bigint, other bigint"
        )

    tiled = save(_assign_tiles(members, tile_shingles))
    pair_ids_sql = (
        "sequence(greatest(tile - 1, 0), least(tile, greatest(tiles - 2, 0)))"
    )
    adjacent_pairs = extend(tiled, left=f"explode({pair_ids_sql})", right="0")
    components = connected_components(compare_tiles(adjacent_pairs), save)
    large_groups = tiled.filter("tiles > 2")
    if large_groups.isEmpty():
        return components

    large_groups = save(_prune_candidates(large_groups, width, percent, save))
    with_component = lookup(
        large_groups, components, {"id": "node"}, ["component"], otherwise="id"
    )
    sizes = with_component.groupBy("group", "component").count()
    largest_components = sizes.groupBy("group").agg(
        *exprs(bulk="max(struct(count, component)).component")
    )
    outliers = lookup(with_component, largest_components, ["group"], ["bulk"]).filter(
        "component <> bulk"
    )
    outliers = save(
        _assign_tiles(
            project(outliers, *members.columns, targets="tiles"), tile_shingles
        )
    )
    outlier_tile_counts = outliers.groupBy("group").agg(*exprs(visitors="max(tiles)"))
    candidates = lookup(large_groups, outlier_tile_counts, ["group"], ["visitors"])
    tile_pairs = [
        extend(outliers, left="tile", right="explode(sequence(0, targets - 1))"),
        extend(candidates, left="explode(sequence(0, visitors - 1))", right="tile"),
    ]
    known_edges = project(components, "node", other="component")
    return connected_components(
        union([known_edges, compare_tiles(union(tile_pairs))]), save
    )


def _assign_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Add the group's tile count (``tiles``) and each member's hash-assigned ``tile``."""
    tile_count_sql = f"least(count(*), ceil(sum({_WEIGHT}) / {tile_shingles}))"
    tile_counts = members.groupBy("group").agg(*exprs(tiles=tile_count_sql))
    return extend(
        lookup(members, tile_counts, ["group"], ["tiles"]),
        tile="pmod(xxhash64(id), tiles)",
    )


def _prune_candidates(
    members: DataFrame, width: int, percent: int, save: CheckpointFn
) -> DataFrame:
    """Drop members with too many unshared shingles to meet the Jaccard similarity threshold."""
    with_shared = with_repeated_keys(
        members, ["id"], partial(shingle_sets, width=width), save
    )
    with_counts = extend(with_shared, own="n_shingles - size(places)").drop("places")
    group_minimums = with_counts.groupBy("group").agg(*exprs(least_own="min(own)"))
    can_meet_threshold = (
        f"100 * (n_shingles - own) >= {percent} * (n_shingles + least_own)"
    )
    return lookup(with_counts, group_minimums, ["group"], ["least_own"]).filter(
        can_meet_threshold
    )


def _find_verified_edges(batch: pa.RecordBatch, width: int, percent: int) -> Columns:
    ids, first_indexes = np.unique(batch["id"].to_numpy(), return_index=True)
    sets = shingle_sets(batch["text"].take(first_indexes), width)
    overlaps = intersection_sizes(sets)
    sizes = sets.sizes()
    return find_spanning_edges(
        ids, 100 * overlaps >= percent * (sizes[:, None] + sizes - overlaps)
    )


def intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes by blockwise multiplication of the incidence matrix."""
    postings = group_duplicate_indexes(sets.values)
    rows = sets.owners_of(postings.values)
    columns = postings.owners()
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(postings), _SHINGLES_PER_MATMUL):
        stop = min(start + _SHINGLES_PER_MATMUL, len(postings))
        block = slice(postings.offsets[start], postings.offsets[stop])
        incidence = np.zeros((len(sets), stop - start), np.float32)
        incidence[rows[block], columns[block] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, sets.sizes())
    return overlaps
