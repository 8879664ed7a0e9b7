"""Represent texts as sets of hashed word shingles and compute their MinHash signatures."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.batches import slice_by_size
from starloom.llm.ragged import Ragged, run_start_mask
from starloom.llm.words import mix64, window_hashes, word_hashes

NUM_PERMUTATIONS = 128

_SHINGLES_IN_CACHE = 1 << 16


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, and a
    text with no words yields none.
    """
    words = word_hashes(pc.ascii_lower(texts))
    shingles = window_hashes(words, words.sizes().clip(1, width))
    for doc_shingles in shingles:
        doc_shingles.sort()
    keep_mask = run_start_mask(shingles.values) | run_start_mask(shingles.owners())
    return Ragged.of_sizes(
        shingles.values[keep_mask], Ragged(keep_mask, shingles.offsets).sums()
    )


def compute_minhash_signatures(sets: Ragged) -> np.ndarray:
    """Return a MinHash signature of ``NUM_PERMUTATIONS`` values per set, or zeros for an empty set.

    Two signatures match at a given position with probability equal to the sets' Jaccard similarity.
    """
    multipliers = (
        mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    hashes = sets.values.astype(np.uint32) | 1
    signatures = np.zeros((len(sets), NUM_PERMUTATIONS), np.uint32)
    nonempty_rows = np.flatnonzero(sets.sizes())
    for chunk in slice_by_size(sets.sizes()[nonempty_rows], _SHINGLES_IN_CACHE):
        rows = nonempty_rows[chunk]
        starts = sets.offsets[rows]
        block, block_offsets = (
            hashes[starts[0] : sets.offsets[rows[-1] + 1]],
            starts - starts[0],
        )
        min_hashes = [
            np.minimum.reduceat(block * multiplier, block_offsets)
            for multiplier in multipliers
        ]
        signatures[rows] = np.transpose(min_hashes)
    return signatures


def find_spanning_edges(
    ids: np.ndarray, adjacency: np.ndarray
) -> dict[str, np.ndarray]:
    """Return an edge from each non-root ``node`` to the smallest id in its component (``other``).

    The adjacency matrix must be symmetric. The result preserves its connected components using
    fewer edges than there are ids.
    """
    roots = ids.copy()
    unvisited = adjacency.any(axis=1)
    for source in np.argsort(ids):
        frontier = [source] if unvisited[source] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[source], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    is_non_root = roots != ids
    return {"node": ids[is_non_root], "other": roots[is_non_root]}
