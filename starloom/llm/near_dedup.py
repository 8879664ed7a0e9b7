"""Group near-duplicate documents and keep one document per group.

Two documents match if the Jaccard similarity of their word shingles reaches a threshold. Groups are
the connected components of these matches. Identical shingle sets are deduplicated first, so each is
processed once. Chosen Path trees generate candidates, which are then verified on the full sets:
there are no false positives, and the false negative rate is bounded by ``ForestConfig.recall``.
"""

from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from starloom.functions.sql import exprs, project, struct
from starloom.llm.batches import Columns, map_chunks
from starloom.llm.chosen_path import ForestConfig, find_candidate_groups
from starloom.llm.corpus import (
    KEY,
    NULL_DOC_NO,
    TEXT,
    select_with_key,
    pack_rows_with_key,
)
from starloom.llm.interim import interim_results
from starloom.llm.set_overlap import find_verified_components
from starloom.llm.shingles import compute_minhash_signatures, shingle_sets
from starloom.operators.joins import semi_join, lookup
from starloom.sources.scratch import CheckpointFn


class SimilarityConfig(NamedTuple):
    """Parameters that define when two documents are near duplicates.

    Attributes:
        width: Words per shingle. A shorter text is one shingle. ASCII letters are lower-cased.
        percent: Minimum Jaccard similarity (intersection over union), as a percentage.
    """

    width: int = 5
    percent: int = 75


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the group, or null if all its ids are null. The first
    document of each group is kept. A null or blank text has no shingles and forms its own group.
    Rows with the same id and text get the same result.
    """
    return project(
        _assign_duplicate_groups(docs, similarity, forest),
        doc_id=f"nullif(doc_no, {NULL_DOC_NO})",
        n_shingles="n_shingles",
        component_id=f"nullif(first.doc_no, {NULL_DOC_NO})",
        kept=f"first = {struct(KEY)}",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, with all its columns.

    Ties between rows with the same id and text are broken by the smallest row hash.
    """
    first_keys = (
        _assign_duplicate_groups(docs, similarity, forest)
        .filter(f"first = {struct(KEY)}")
        .select(*KEY)
    )
    # The join reuses the aggregate's partitioning, so the rows are shuffled only once.
    rows = (
        pack_rows_with_key(docs)
        .groupBy(*KEY)
        .agg(*exprs(row="min_by(row, xxhash64(string(row)))"))
    )
    return rows.join(first_keys.distinct(), KEY).select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, forest: ForestConfig
) -> DataFrame:
    """Return each row's ``KEY``, ``n_shingles`` and the key of its group's ``first`` document."""
    if similarity.width < 1 or not 0 < similarity.percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the threshold must be from 1 to 100 percent"
        )
    texts = select_with_key(docs, text=TEXT)
    schema = "doc_no bigint, text_hash bigint, n_shingles bigint, digest binary, tokens binary"
    with interim_results(docs.sparkSession, "near-dedup") as checkpoint:
        sketches = checkpoint(
            map_chunks(
                texts, partial(_compute_sketches, width=similarity.width), schema
            )
        )
        by_digest = sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles")
        by_digest = by_digest.agg(
            *exprs(first=f"min({struct(KEY)})", tokens="first(tokens)")
        )
        sets = checkpoint.numbered(by_digest, "id")

        components = _find_components(sets, texts, similarity, forest, checkpoint)
        labelled_sets = lookup(
            sets, components, {"id": "node"}, ["component"], otherwise="id"
        )
        first_by_component = labelled_sets.groupBy("component").agg(
            *exprs(first="min(first)")
        )
        first_by_digest = lookup(
            labelled_sets.select("digest", "component"),
            first_by_component,
            ["component"],
            ["first"],
        )
        assignments = lookup(
            sketches, first_by_digest, ["digest"], ["first"], otherwise=struct(KEY)
        )
        return checkpoint.result(assignments.select(*KEY, "n_shingles", "first"))


def _compute_sketches(batch: pa.RecordBatch, width: int) -> Columns:
    sets = shingle_sets(batch["text"], width)
    return {
        **{name: batch[name] for name in KEY},
        "n_shingles": sets.sizes(),
        "digest": list(map(xxh3_128_digest, sets)),
        "tokens": [
            signature.tobytes() for signature in compute_minhash_signatures(sets)
        ],
    }


def _find_components(
    sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    forest: ForestConfig,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Find the sets' connected components by verifying candidate groups against their texts."""
    candidate_groups = find_candidate_groups(
        sets, similarity.percent / 100, forest, checkpoint
    )
    candidate_sets = semi_join(sets, candidate_groups, ["id"]).select(
        "id", "n_shingles", "first.*"
    )
    candidate_texts = checkpoint(
        candidate_sets.join(texts, KEY).drop(*KEY).dropDuplicates(["id"])
    )
    return find_verified_components(
        candidate_groups.join(candidate_texts, "id"), *similarity, checkpoint
    )
