"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Two lines are within k word edits if and only if deleting words from each yields the same *variant*
and the deletions cover at most k positions in total (Bocek et al., "Fast Similarity Search in Large
Dictionaries", 2007). Each line emits all its variants as hashed join keys. Lines that share a key
are joined only to the earliest line with that key, so a million instances of a template produce a
million pairs rather than a quadratic number. Each pair is then verified by word edit distance.
"""

from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.functions.sql import exprs, extend, project, struct
from starloom.llm.batches import Columns, map_chunks, apply_text_udf
from starloom.llm.census import flatten_positions, with_repeated_keys
from starloom.llm.corpus import KEY, TEXT, select_with_key, pack_rows_with_key
from starloom.llm.interim import interim_results
from starloom.llm.ragged import Ragged, concat_ranges
from starloom.llm.words import RollingHasher, mix64, normalize_whitespace, word_hashes
from starloom.operators.joins import lookup
from starloom.sources.scratch import CheckpointFn

_LINE_KEY = [*KEY, "line_no"]


class EditBound(NamedTuple):
    """Thresholds for matching lines. Matching ignores spacing and is case-sensitive.

    Attributes:
        edits: Maximum number of word insertions, deletions and substitutions. A line of n words
            has about ``n ** edits`` variants, so values above 1 only suit short lines.
        min_words: Minimum word count for fuzzy matching. Shorter lines must match exactly.
    """

    edits: int = 1
    min_words: int = 5


def dedup_lines(docs: DataFrame, bound: EditBound = EditBound()) -> DataFrame:
    """Return each row's ``doc_id``, ``n_lines``, 0-based ``removed_lines`` and remaining ``text``.

    Text is split on line feeds. A line is removed if it matches any earlier line in the same or an
    earlier document, even one that is itself removed. Blank lines are kept. A null text has no
    lines and stays null. Rows with the same id and text are one document and get the same result.
    """
    deduplicated = _with_deduplicated_text(docs.select("doc_id", "text"), bound)
    return project(
        deduplicated,
        "row.doc_id",
        n_lines="size(lines)",
        removed_lines="removed",
        text="remaining",
    )


def drop_repeated_lines(docs: DataFrame, bound: EditBound = EditBound()) -> DataFrame:
    """Remove duplicate lines as in ``dedup_lines``, dropping rows that lose all their words.

    Other columns are preserved, except that ``n_chars``, if present, is updated for changed texts.
    """
    deduplicated = _with_deduplicated_text(docs, bound).filter(
        r"size(removed) = 0 OR remaining RLIKE r'\S'"
    )
    row = deduplicated["row"].withField("text", deduplicated["remaining"])
    if dtype := dict(docs.dtypes).get("n_chars"):
        (length,) = exprs(
            f"IF(size(removed) = 0, row.n_chars, CAST(length(remaining) AS {dtype}))"
        )
        row = row.withField("n_chars", length)
    return deduplicated.select(row.alias("row")).select("row.*")


def _with_deduplicated_text(docs: DataFrame, bound: EditBound) -> DataFrame:
    """Return each ``row`` with its ``lines``, ``removed`` line numbers and ``remaining`` text."""
    texts = select_with_key(docs, text=TEXT)
    lines = project(texts, *KEY, r"posexplode(split(text, '\n')) AS (line_no, text)")
    with interim_results(docs.sparkSession, "line-dedup") as checkpoint:
        duplicates_by_doc = _find_duplicate_lines(lines, bound, checkpoint).groupBy(
            *KEY
        )
        removals = checkpoint.result(
            duplicates_by_doc.agg(*exprs(removed="sort_array(collect_set(line_no))"))
        )
    rows = lookup(
        pack_rows_with_key(docs), removals, KEY, ["removed"], otherwise="array()"
    )
    remaining_lines = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n])"
    )
    return extend(
        # Use a generator so that filter pushdown cannot inline the split into the per-line lambda.
        extend(rows, lines=r"explode(array(coalesce(split(row.text, '\n'), array())))"),
        remaining=rf"IF(size(removed) = 0, row.text, array_join({remaining_lines}, '\n'))",
    )


def _find_duplicate_lines(
    lines: DataFrame, bound: EditBound, checkpoint: CheckpointFn
) -> DataFrame:
    """Return the keys of the lines that match an earlier line."""
    key_fn = partial(_variant_keys, bound=bound)
    shared_key_lines = with_repeated_keys(lines, _LINE_KEY, key_fn, checkpoint)
    candidates = checkpoint(
        project(
            shared_key_lines, line=struct(_LINE_KEY), text=normalize_whitespace("text")
        )
    )
    # Exact duplicates share all their variants, so only the earliest needs to be compared.
    distinct_lines = checkpoint(
        candidates.groupBy("text").agg(*exprs(line="min(line)"))
    )
    variants = map_chunks(
        with_repeated_keys(distinct_lines, ["line"], key_fn, checkpoint),
        partial(_expand_shared_variants, bound=bound),
        f"line {dict(distinct_lines.dtypes)['line']}, key bigint, deleted int, common int",
    )
    near_duplicates = _verify_candidate_pairs(
        _find_candidate_pairs(checkpoint(variants), bound.edits),
        distinct_lines,
        bound.edits,
    )
    retained_lines = distinct_lines.select("line").join(
        near_duplicates, "line", "left_anti"
    )
    return candidates.join(retained_lines, "line", "left_anti").select("line.*")


def _find_candidate_pairs(variants: DataFrame, max_edits: int) -> DataFrame:
    """Pair each ``line`` with the ``earlier`` line in which each of its keys first occurs."""
    by_key = variants.groupBy(*exprs(first_key="key", first_deleted="deleted"))
    (join_condition,) = exprs(
        f"key = first_key AND deleted + first_deleted - common <= {max_edits}"
    )
    joined = variants.join(by_key.agg(*exprs(earlier="min(line)")), join_condition)
    return joined.filter("earlier < line").select("line", "earlier").distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the lines whose edit distance to a paired earlier line is at most ``max_edits``."""

    def check_distance(texts: pa.Array, earlier_texts: pa.Array) -> Columns:
        text_pairs = zip(texts.to_pylist(), earlier_texts.to_pylist(), strict=True)
        return {
            "close": [
                is_within_edit_distance(a.split(" "), b.split(" "), max_edits)
                for a, b in text_pairs
            ]
        }

    texts = lookup(pairs, lines, {"earlier": "line"}, {"other": "text"}).join(
        lines, "line"
    )
    return texts.filter(
        apply_text_udf(texts, check_distance, "close boolean", "other")["close"]
    ).select("line")


def is_within_edit_distance(left: list[str], right: list[str], max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two word lists is at most ``max_edits``."""
    if left == right or max_edits == 0:
        return left == right
    mismatches = (
        index for index, pair in enumerate(zip(left, right)) if pair[0] != pair[1]
    )
    prefix_len = next(mismatches, min(len(left), len(right)))
    skips = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in skips
    )


class _Variants(NamedTuple):
    """All variants in a batch with the same number of deleted words, ordered by line.

    Attributes:
        deletions: One array per deletion, with the deleted word's index in the flattened batch.
    """

    lines: np.ndarray
    keys: np.ndarray
    deletions: list[np.ndarray]


def _build_deletion_neighbourhoods(words: Ragged, bound: EditBound) -> list[_Variants]:
    """Build the variants with 0 to ``bound.edits`` deleted words, hashing each in constant time."""
    hasher = RollingHasher(words.values)
    starts = words.offsets[:-1]
    stops = words.offsets[1:]
    has_min_words = words.sizes() >= max(bound.min_words, 1)
    lines = np.flatnonzero(words.sizes())
    # Add 1 to a short line's hash so that it does not match the variants of a long line.
    line_hashes = (
        hasher(starts[lines], stops[lines], starts[lines]) + ~has_min_words[lines]
    )
    neighbourhoods = [_Variants(lines, mix64(line_hashes), [])]

    lines = np.flatnonzero(has_min_words)
    suffix_starts, prefix_hashes, deletions = (
        starts[lines],
        np.zeros(len(lines), np.uint64),
        [],
    )
    for n_deleted in range(bound.edits):
        n_choices = stops[lines] - suffix_starts
        deleted = concat_ranges(suffix_starts, n_choices)
        lines, suffix_starts, prefix_hashes = (
            np.repeat(values, n_choices)
            for values in (lines, suffix_starts, prefix_hashes)
        )
        deletions = [*(np.repeat(indexes, n_choices) for indexes in deletions), deleted]
        origins = starts[lines] + n_deleted
        prefix_hashes, suffix_starts = (
            prefix_hashes + hasher(suffix_starts, deleted, origins),
            deleted + 1,
        )
        keys = mix64(prefix_hashes + hasher(suffix_starts, stops[lines], origins + 1))
        neighbourhoods.append(_Variants(lines, keys, deletions))
    return neighbourhoods


def _group_keys_by_line(neighbourhoods: list[_Variants], n_lines: int) -> Ragged:
    lines = np.concatenate([variants.lines for variants in neighbourhoods])
    keys = np.concatenate([variants.keys for variants in neighbourhoods])
    sizes = np.bincount(lines, minlength=n_lines)
    return Ragged.of_sizes(keys[np.argsort(lines, kind="stable")], sizes)


def _variant_keys(texts: pa.Array, bound: EditBound) -> Ragged:
    return _group_keys_by_line(
        _build_deletion_neighbourhoods(word_hashes(texts), bound), len(texts)
    )


def _expand_shared_variants(batch: pa.RecordBatch, bound: EditBound) -> Columns:
    """Emit one join key per subset of deletions for each variant whose key is at ``places``.

    Two lines that match on a key have that subset in ``common``. Deleting a word at the same
    position in both lines is a substitution, so it counts as one edit instead of two.
    """
    words = word_hashes(batch["text"])
    neighbourhoods = _build_deletion_neighbourhoods(words, bound)
    keys_by_line = _group_keys_by_line(neighbourhoods, len(batch))
    shared_keys = pa.array(
        keys_by_line.values[flatten_positions(batch["places"], keys_by_line)]
    )

    rows = []
    for variants in neighbourhoods:
        # Match by key: deleting either of two equal words gives the same key, for which
        # with_repeated_keys reports only one position.
        shared = np.flatnonzero(pc.is_in(variants.keys, shared_keys))
        lines = variants.lines[shared]
        # A deletion's position is the number of words that precede it in the variant.
        positions = [
            indexes[shared] - words.offsets[lines] - n
            for n, indexes in enumerate(variants.deletions)
        ]
        position_hashes = [
            mix64(position.astype(np.uint64) + 1) for position in positions
        ]
        for n_common in range(len(position_hashes) + 1):
            for subset in combinations(position_hashes, n_common):
                keys = variants.keys[shared] + sum(subset)
                rows.append(
                    np.broadcast_arrays(
                        lines, keys.view(np.int64), len(positions), n_common
                    )
                )
    lines, keys, n_deleted, n_common = np.hstack(rows)
    return {
        "line": batch["line"].take(lines),
        "key": keys,
        "deleted": n_deleted,
        "common": n_common,
    }
