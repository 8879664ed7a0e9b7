"""Find documents that contain an exact or approximate match of a benchmark item.

An item allowed k edits is split into k + 1 pieces. By the pigeonhole principle, every match
contains at least one piece unchanged. Tasks look up each word n-gram hash in the piece index, then
compute the edit distance around each hit with the bit-parallel algorithm of Myers,
"A Fast Bit-Vector Algorithm for Approximate String Matching" (1999). Documents are never shuffled.

A document may contain only part of an item, for example after line deduplication. Passages within
an item can therefore be indexed and matched in the same way, each with its own edit budget.

Case, punctuation and spacing are ignored. In scripts without spaces, each character is a word.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat

from starloom.functions.sql import exprs, project
from starloom.llm.batches import apply_text_udf
from starloom.llm.corpus import TEXT
from starloom.llm.ragged import Ragged, concat_ranges
from starloom.llm.words import RollingHasher, word_hashes
from starloom.sources.scratch import checkpoint

_MATCHES_SCHEMA = "array<struct<distance: int, item_id: bigint>>"
_FILTER_BITS = 24


class MatchTolerance(NamedTuple):
    """Thresholds for matching a benchmark item.

    Attributes:
        error_percent: Maximum word insertions, deletions and substitutions, as a percentage of the
            item's word count, rounded down.
        min_words: Minimum item length. Shorter items, including empty and null ones, never match
            because they can occur by chance.
        window_words: If set, the two thresholds above also apply to these passages of an item:
            every window of this many consecutive words, each line extended with following lines
            as needed to reach ``min_words``, and the first line joined to the last.
    """

    error_percent: int = 20
    min_words: int = 8
    window_words: int | None = None


PARTIAL_MATCH_TOLERANCE = MatchTolerance(window_words=13)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches`` (``distance``, ``item_id``), closest first.

    Null or empty text has no matches. Rows are searched independently, regardless of id or length.
    Items are deduplicated by text, keeping the minimum ``item_id``. The distance is always measured
    against the whole item, so it exceeds the item's edit budget when only a passage matches.

    Args:
        benchmark: Benchmark items, with ``item_id`` and ``text`` columns.
        block_bytes: Maximum bytes of benchmark text to index and broadcast at once. A larger
            benchmark takes one pass over the documents per block, with the same result.
    """
    matched = _with_matches(docs, "doc_id", benchmark, tolerance, block_bytes)
    return project(matched, doc_id="carried", matches="sort_array(matches)")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = PARTIAL_MATCH_TOLERANCE,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` matches at this tolerance, keeping all columns.

    Partial matches count by default, since training on part of an item also leaks it.
    """
    matched = _with_matches(docs, "struct(*)", benchmark, tolerance, block_bytes)
    return matched.filter("size(matches) = 0").select("carried.*")


def _with_matches(
    docs: DataFrame,
    passthrough_expr: str,
    benchmark: DataFrame,
    tolerance: MatchTolerance,
    block_bytes: int,
) -> DataFrame:
    if not 0 <= tolerance.error_percent < 100 or tolerance.min_words < 1:
        raise ValueError("an item must keep at least one of its words")
    if (
        tolerance.window_words is not None
        and tolerance.window_words < tolerance.min_words
    ):
        raise ValueError("a window must have at least min_words words")
    df = project(
        docs,
        "text",
        carried=passthrough_expr,
        matches=f"CAST(array() AS {_MATCHES_SCHEMA})",
    )
    index = None
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        if index is not None:
            df = checkpoint(df)
            index.destroy()
        index = docs.sparkSession.sparkContext.broadcast(PieceIndex(items, tolerance))
        df = df.withColumn(
            "matches", concat("matches", _build_matches_column(df, index))
        )
    return df


def _build_matches_column(df: DataFrame, index: Broadcast) -> Column:
    result = apply_text_udf(
        df, lambda texts: {"all": index.value.search(texts)}, f"all {_MATCHES_SCHEMA}"
    )
    return result["all"]


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield deduplicated items in size-bounded blocks, fetched to the driver one at a time."""
    texts = project(benchmark, "item_id", text=TEXT)
    items = texts.groupBy("text").agg(*exprs(item_id="min(item_id)"))
    items = project(items, "item_id", "text", size="octet_length(text)")
    (total_bytes,) = items.agg(F.sum("size")).first()
    block, used_bytes = [], 0
    for item_id, text, size in items.repartition(
        (total_bytes or 0) // block_bytes + 1
    ).toLocalIterator():
        if block and used_bytes + size > block_bytes:
            yield block
            block, used_bytes = [], 0
        block.append((item_id, text))
        used_bytes += size
    if block:
        yield block


def hash_normalized_words(texts: pa.Array) -> Ragged:
    """Lowercase each text and hash its alphanumeric words."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " "
    )
    unspaced_scripts = (
        r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
    )
    return word_hashes(
        pc.replace_substring_regex(normalized, unspaced_scripts, r" \0 ")
    )


def _passages(
    texts: Sequence[str], tolerance: MatchTolerance
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and an (item, start, stop) span for each matchable passage.

    Whole items come first and in input order, so an item's index is also its passage index.
    """
    words = hash_normalized_words(pa.array(texts, pa.string()))
    item_indexes = np.arange(len(texts))
    item_spans = np.stack([item_indexes, words.offsets[:-1], words.offsets[1:]], 1)
    if tolerance.window_words is None:
        return words.values, item_spans

    item_lines = [text.strip().split("\n") for text in texts]
    line_words = hash_normalized_words(
        pa.array([line for lines in item_lines for line in lines], pa.string())
    )
    line_offsets = np.unique(line_words.offsets)
    starts = line_offsets[line_offsets + tolerance.min_words <= line_offsets[-1]]
    stops = line_offsets[np.searchsorted(line_offsets, starts + tolerance.min_words)]
    line_spans = _filter_spans_within_items(words, starts, stops)

    starts = np.arange(len(words.values))
    window_spans = _filter_spans_within_items(
        words, starts, starts + tolerance.window_words
    )

    # A quoted item's first and last lines merge with the surrounding text, so they survive line
    # deduplication when its inner lines do not.
    boundary_texts = [
        f"{lines[0]} {lines[-1]}" if len(lines) > 2 else "" for lines in item_lines
    ]
    boundary_words = hash_normalized_words(pa.array(boundary_texts, pa.string()))
    offsets = len(words.values) + boundary_words.offsets
    boundary_spans = np.stack([item_indexes, offsets[:-1], offsets[1:]], 1)
    return np.append(words.values, boundary_words.values), np.vstack(
        [item_spans, line_spans, window_spans, boundary_spans]
    )


def _filter_spans_within_items(
    words: Ragged, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return (item, start, stop) for each span that does not cross an item boundary."""
    item_indexes = words.owners_of(starts)
    return np.stack([item_indexes, starts, stops], 1)[
        stops <= words.offsets[item_indexes + 1]
    ]


class PieceIndex:
    """An index of the pieces of benchmark items and their passages, sorted by hash."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], tolerance: MatchTolerance
    ):
        self._item_ids = [item_id for item_id, _ in items]
        self._words, passages = _passages([text for _, text in items], tolerance)
        self._passages = passages.astype(np.int32)
        offsets = passages[:, 1]
        sizes = passages[:, 2] - passages[:, 1]
        self._budgets = sizes * tolerance.error_percent // 100

        piece_counts = np.where(sizes >= tolerance.min_words, self._budgets + 1, 0)
        passage_idx = np.repeat(np.arange(len(passages), dtype=np.int32), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        start, stop = (
            (piece_idx + shift) * sizes[passage_idx] // piece_counts[passage_idx]
            for shift in (0, 1)
        )
        start, stop, base = (
            positions.astype(np.int32)
            for positions in (start, stop, offsets[passage_idx])
        )
        hashes = RollingHasher(self._words)(base + start, base + stop, base + start)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._owners = passage_idx[order]
        self._starts = start[order]
        self._widths = np.unique(stop - start).tolist()
        # Prefilter on the hash prefix: one lookup rejects most n-grams before the binary search.
        self._may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self._may_hold[hashes >> (64 - _FILTER_BITS)] = True

    def search(self, texts: pa.Array) -> list[list[tuple[int, int | None]]]:
        """Return the edit distance and id of every matching item, for each text."""
        words = hash_normalized_words(texts)
        matches_by_text = [{} for _ in range(len(words))]
        # Sorting puts each whole item before its passages, which are skipped once it has matched.
        for (text_idx, passage_idx), alignments in sorted(
            self._alignments(words).items()
        ):
            item_idx = int(self._passages[passage_idx, 0])
            if item_idx in matches_by_text[text_idx]:
                continue
            pattern, max_edits = self._pattern(passage_idx), int(
                self._budgets[passage_idx]
            )
            windows = _merge_search_windows(
                alignments, max_edits, len(pattern) + max_edits
            )
            distance = min(
                min_substring_edit_distance(pattern, words[text_idx][window].tolist())
                for window in windows
            )
            if distance <= max_edits:
                if passage_idx != item_idx:
                    distance = min_substring_edit_distance(
                        self._pattern(item_idx), words[text_idx].tolist()
                    )
                matches_by_text[text_idx][item_idx] = (
                    distance,
                    self._item_ids[item_idx],
                )
        return [list(matches.values()) for matches in matches_by_text]

    def _pattern(self, passage_idx: int) -> list[int]:
        _, start, stop = self._passages[passage_idx]
        return self._words[start:stop].tolist()

    def _alignments(self, words: Ragged) -> dict[tuple[int, int], set[int]]:
        """Map each (text, passage) pair to the start positions implied by its exact piece hits."""
        hasher = RollingHasher(words.values)
        alignments = defaultdict(set)
        for width in self._widths:
            positions = np.arange(len(words.values) - width + 1)
            hashes = hasher(positions, positions + width, positions)
            positions = np.flatnonzero(self._may_hold[hashes >> (64 - _FILTER_BITS)])
            first_hits = np.searchsorted(self._hashes, hashes[positions], side="left")
            counts = (
                np.searchsorted(self._hashes, hashes[positions], side="right")
                - first_hits
            )
            piece_indexes = concat_ranges(first_hits, counts)
            positions = np.repeat(positions, counts)
            text_indexes = words.owners_of(positions)
            starts = (
                positions - words.offsets[text_indexes] - self._starts[piece_indexes]
            )
            for text_idx, passage_idx, start in np.stack(
                [text_indexes, self._owners[piece_indexes], starts], 1
            ).tolist():
                alignments[text_idx, passage_idx].add(start)
        return alignments


def _merge_search_windows(
    positions: Iterable[int], before: int, after: int
) -> Iterator[slice]:
    """Yield a search window around each position, merging windows that overlap."""
    first, *rest = sorted(positions)
    last = first
    for position in rest:
        if position - before > last + after:
            yield slice(max(first - before, 0), last + after)
            first = position
        last = position
    yield slice(max(first - before, 0), last + after)


def min_substring_edit_distance(pattern: Sequence[int], text: Iterable[int]) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of a text.

    ``vp`` and ``vn`` are the vertical deltas: bit i is set when row i + 1 of the current column of
    the distance matrix is one more or one less than row i. ``hp`` and ``hn`` are the horizontal
    deltas, relative to the previous column.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vp, vn = all_rows_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp = vn | ~(diagonal_zero | vp)
        hn = vp & diagonal_zero
        distance += bool(hp & last_row_mask) - bool(hn & last_row_mask)
        min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(diagonal_zero | hp << 1)) & all_rows_mask
        vn = diagonal_zero & hp << 1 & all_rows_mask
    return min_distance
