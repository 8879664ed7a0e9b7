"""Remove every passage of k or more words that occurs more than once in the corpus.

Each k-mer (k consecutive words) is an edge of a De Bruijn graph, and each document is a walk in it.

1. Drop edges that occur only once, leaving each document's *walks* over repeated edges. Identical
   walks are deduplicated and counted, so copies and frequently quoted passages cost one walk each.
2. Group by edge to find the junctions where walks diverge, converge, start or end. Join these back
   to split the walks into *unitigs*: non-branching paths that a walk traverses fully or not at
   all. This compacts the graph in a single pass, regardless of path length.
3. Reconstruct each unitig's text from its source words. A unitig is a duplicate only if the same
   text occurs at least twice, so k-mer hash collisions cannot cause false removals.
"""

from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.functions.sql import exprs, extend, project
from starloom.llm.batches import Columns, map_chunks
from starloom.llm.census import with_repeated_keys
from starloom.llm.corpus import KEY, TEXT, select_with_key, get_shuffle_partitions
from starloom.llm.interim import Materializer, interim_results
from starloom.llm.ragged import Ragged, sizes_to_offsets, concat_ranges, run_start_mask
from starloom.llm.words import is_in_word, split_words, window_hashes, word_hashes
from starloom.operators.joins import semi_join, lookup
from starloom.sources.scratch import CheckpointFn

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def dedup_substrings(docs: DataFrame, k: int = 35) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, removed ``spans`` and remaining ``text`` per row.

    A word is removed if it belongs to a ``k``-word sequence that also occurs elsewhere in the
    input, including in the same document. All occurrences are removed, even the first. Spans are
    zero-based word offsets with an exclusive end, and their trailing whitespace is removed too.

    Null text becomes an empty string, and text with fewer than ``k`` words is unchanged. Ids do not
    affect matching: rows with null or equal ids are separate documents, and identical rows count
    as duplicates.
    """
    if k < 1:
        raise ValueError("a passage has at least one word")
    texts = select_with_key(docs, doc_id="doc_id", text=TEXT)
    with interim_results(docs.sparkSession, "substring-dedup") as save:
        repeated_spans = save.result(
            _find_repeated_spans(texts.drop("doc_id"), k, save)
        )
    with_spans = lookup(
        texts, repeated_spans, KEY, ["spans"], otherwise="array()"
    ).drop(*KEY)
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, spans {_SPANS_SCHEMA}, text string"
    return map_chunks(with_spans, _remove_batch_spans, schema)


def _edges_of(texts: pa.Array, k: int) -> Ragged:
    return window_hashes(word_hashes(texts), k)


def _find_repeated_spans(texts: DataFrame, k: int, save: Materializer) -> DataFrame:
    """Return sorted ``spans`` for each document that contains repeated text. Spans may overlap."""
    candidates = with_repeated_keys(
        texts, KEY, partial(_edges_of, k=k), save, within_rows=True
    )
    schema = "doc_no bigint, text_hash bigint, first_word int, text string"
    raw_walks = map_chunks(candidates, partial(_extract_walks, k=k), schema)
    occurrences = save(extend(raw_walks, spelling="unhex(sha2(text, 256))"))
    distinct_walks = occurrences.groupBy("spelling").agg(
        *exprs(text="first(text)", copies="count(*)")
    )
    walks = save.numbered(distinct_walks, "walk")

    unitigs = save(_split_into_unitigs(walks, _find_cut_points(walks, k, save), k))
    unitig_counts = unitigs.groupBy("unitig").agg(*exprs(crossings="sum(copies)"))
    repeated = semi_join(unitigs, unitig_counts.filter("crossings > 1"), ["unitig"])
    bounds = repeated.groupBy("walk").agg(
        *exprs(a="collect_list(start)", b="collect_list(stop)")
    )
    # Merge adjacent unitigs into one interval by dropping their shared boundaries.
    intervals = project(
        bounds.join(walks.select("walk", "spelling"), "walk"),
        "spelling",
        starts="sort_array(array_except(a, b))",
        stops="sort_array(array_except(b, a))",
    )
    with_intervals = lookup(
        occurrences.drop("text"), intervals, ["spelling"], ["starts", "stops"]
    )
    span_sql = f"named_struct('start', first_word + a, 'end', first_word + b + {k - 1})"
    spans = project(
        with_intervals,
        *KEY,
        span=f"explode(zip_with(starts, stops, (a, b) -> {span_sql}))",
    )
    return spans.groupBy(*KEY).agg(*exprs(spans="sort_array(collect_set(span))"))


def _extract_walks(batch: pa.RecordBatch, k: int) -> Columns:
    """Return the text and starting word offset of each maximal run of repeated edges."""
    words = split_words(batch["text"])
    positions = Ragged.from_arrow(batch["places"])
    row_indexes = positions.owners()
    is_run_start = run_start_mask(
        positions.values - np.arange(len(row_indexes))
    ) | run_start_mask(row_indexes)
    rows = row_indexes[is_run_start]
    word_offsets = positions.values[is_run_start]
    sizes = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start)) + k - 1
    codes = words.codes.values[
        concat_ranges(words.codes.offsets[rows] + word_offsets, sizes)
    ]
    walk_words = pa.LargeListArray.from_arrays(
        sizes_to_offsets(sizes), words.distinct.take(codes)
    )
    doc_keys = {name: batch[name].take(rows) for name in KEY}
    return {
        **doc_keys,
        "first_word": word_offsets,
        "text": pc.binary_join(walk_words, " "),
    }


def _find_cut_points(walks: DataFrame, k: int, save: CheckpointFn) -> DataFrame:
    """Return ``cuts``, the step indexes to split before, for each walk that crosses a junction."""

    def explode_steps(batch: pa.RecordBatch) -> Columns:
        edges = _edges_of(batch["text"], k)
        keys = edges.values.view(np.int64)
        row_indexes = edges.owners()
        prev_keys = np.roll(keys, 1)
        next_keys = np.roll(keys, -1)
        prev_keys[edges.offsets[:-1]] = next_keys[edges.offsets[1:] - 1] = 0
        return {
            "walk": batch["walk"].to_numpy()[row_indexes],
            "step": np.arange(len(keys)) - edges.offsets[row_indexes],
            **{"edge": keys, "before": prev_keys, "after": next_keys},
        }

    partitioned = walks.select("walk", "text").repartition(
        get_shuffle_partitions(walks), "walk"
    )
    steps = map_chunks(
        partitioned,
        explode_steps,
        "walk long, step int, edge long, before long, after long",
    )
    branch_flags = exprs(
        joins="min(before) <> max(before)", parts="min(after) <> max(after)"
    )
    junctions = save(steps.groupBy("edge").agg(*branch_flags).filter("joins OR parts"))
    junction_steps = steps.select("walk", "step", "edge").join(junctions, "edge")
    starts_sql = "collect_list(IF(joins, step, NULL))"
    stops_sql = "collect_list(IF(parts, step + 1, NULL))"
    return junction_steps.groupBy("walk").agg(
        *exprs(cuts=f"array_union({starts_sql}, {stops_sql})")
    )


def _split_into_unitigs(walks: DataFrame, cuts: DataFrame, k: int) -> DataFrame:
    """Split walks into unitigs, each with its ``start`` and ``stop`` steps and SHA-256 text hash."""

    def split_batch(batch: pa.RecordBatch) -> Columns:
        rows = []
        for walk, copies, text, cut_points in zip(
            *batch.to_pydict().values(), strict=True
        ):
            data = text.encode()
            offsets = _word_starts(data + b" ").tolist()
            for start, stop in pairwise(sorted({0, *cut_points, len(offsets) - k})):
                unitig_bytes = data[offsets[start] : offsets[stop + k - 1] - 1]
                rows.append((walk, copies, start, stop, sha256(unitig_bytes).digest()))
        column_names = ("walk", "copies", "start", "stop", "unitig")
        return dict(zip(column_names, zip(*rows, strict=True), strict=True))

    with_cuts = lookup(
        walks.select("walk", "copies", "text"), cuts, ["walk"], ["cuts"], "array()"
    )
    return map_chunks(
        with_cuts,
        split_batch,
        "walk long, copies long, start int, stop int, unitig binary",
    )


def _remove_batch_spans(batch: pa.RecordBatch) -> Columns:
    spans = [_merge_spans(doc_spans) for doc_spans in batch["spans"].to_pylist()]
    return {
        "doc_id": batch["doc_id"],
        "n_words": word_hashes(batch["text"]).sizes(),
        "n_removed": [
            sum(end - start for start, end in doc_spans) for doc_spans in spans
        ],
        "spans": spans,
        "text": list(map(_remove_text_spans, batch["text"].to_pylist(), spans)),
    }


def _merge_spans(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping spans. The input must be sorted by start."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["end"]))
        else:
            merged.append((span["start"], span["end"]))
    return merged


def _remove_text_spans(text: str, spans: list[tuple[int, int]]) -> str:
    if not spans:
        return text
    data = text.encode()
    bounds = [0, *_word_starts(data)[np.ravel(spans)].tolist(), len(data)]
    return b"".join(
        data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
    ).decode()


def _word_starts(data: bytes) -> np.ndarray:
    """Return the starting byte offset of each word, followed by ``len(data)``."""
    in_word = is_in_word(np.frombuffer(data, np.uint8))
    return np.append(np.flatnonzero(in_word & run_start_mask(in_word)), len(data))
