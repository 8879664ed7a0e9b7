"""Find duplicate hashed keys in a corpus, shuffling about six bytes per key.

Several operators derive one key per word, and most of those keys are unique and can be ignored.
Joining on one row per key would shuffle many times the corpus size, so keys are packed into arrays:

1. Each task splits its texts into size-bounded batches called *runs*, and indexes each run's keys.
2. Each distinct key in a run is assigned to a bucket by its high 32 bits, and is shuffled as its
   low 32 bits plus its index. Even a hot key covering a third of the corpus is sent once per run.
3. Each bucket returns the indexes of the keys it received more than once.
4. A *metadata record* for each run, shuffled with the keys, maps indexes to rows and positions.

The bucket count scales with the corpus, which keeps both the bucket size and the false positive
rate from hash collisions constant. That rate is below 0.1%, and there are no false negatives.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starloom.functions.sql import exprs, extend, project, struct
from starloom.llm.batches import Columns, chunks, map_groups, map_partitions
from starloom.llm.corpus import get_shuffle_partitions
from starloom.llm.ragged import Ragged, group_duplicate_indexes, run_start_mask
from starloom.operators.joins import lookup
from starloom.sources.scratch import CheckpointFn

# Returns the keys of each text in an array, as uniformly distributed unsigned 64-bit hashes.
KeyExtractor = Callable[[pa.Array], Ragged]

_RUN_BYTES = 8 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20
_MIN_BUCKETS = 48
_TEXT_BYTES_IN_CACHE = 256 << 10
_LOW_32_BITS_MASK = 2**32 - 1


def with_repeated_keys(
    rows: DataFrame,
    unit: Sequence[str],
    key_fn: KeyExtractor,
    checkpoint_fn: CheckpointFn,
    *,
    within_rows: bool = False,
) -> DataFrame:
    """Return rows that may share a key with another row, with sorted key positions in ``places``.

    Args:
        rows: DataFrame with a non-null ``text`` column, which may be binary.
        unit: Identifying columns. Rows with equal values in them must have the same text.
        within_rows: Also report keys duplicated within a single row. If False, such a key may be
            reported at only one of its positions when it also occurs in another row.
    """
    texts = project(rows, "text", unit=struct(unit))
    (total_bytes,) = texts.agg(*exprs("sum(octet_length(text))")).first()
    buckets = max(_MIN_BUCKETS, (total_bytes or 0) // _TEXT_BYTES_PER_BUCKET)
    num_tasks = min(buckets, get_shuffle_partitions(rows))
    unit_type = texts.schema["unit"].dataType.simpleString()
    message_schema = (
        f"run bigint, steps binary, units array<{unit_type}>, sizes array<int>"
    )

    def bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_run = TaskContext.get().partitionId() << 32
        for run, batch in enumerate(chunks(batches, _RUN_BYTES), first_run):
            yield from _partition_keys(
                run,
                batch["unit"],
                _extract_run_keys(batch, key_fn),
                buckets,
                within_rows,
            )

    # Sort so that a retried task produces the same runs and key indexes.
    sorted_texts = project(rows.sortWithinPartitions(*unit), "text", unit=struct(unit))
    bucketed = map_partitions(
        sorted_texts, bucket_keys, f"bucket bigint, keys binary, {message_schema}"
    )
    # Buckets are equal in size, so assign them round-robin. Hash partitioning would cause skew.
    partitioned = extend(
        bucketed, task=f"int(pmod(bucket, {num_tasks}))"
    ).repartitionById(num_tasks, "task")
    messages = map_groups(
        partitioned, ["task", "bucket"], _find_bucket_duplicates, message_schema
    )
    positions = map_groups(
        messages,
        ["run"],
        _resolve_duplicate_positions,
        f"unit {unit_type}, places array<int>",
    )
    # Checkpoint to free the disk space used by the keys before the rows are shuffled.
    deduplicated = checkpoint_fn(
        positions.select("unit.*", "places").dropDuplicates(list(unit))
    )
    return lookup(rows, deduplicated, unit, ["places"]).filter("places IS NOT NULL")


def flatten_positions(places: pa.Array, keys: Ragged) -> np.ndarray:
    """Convert the per-row positions in ``places`` to indexes into the flattened ``keys``."""
    positions = Ragged.from_arrow(places)
    return positions.values + keys.offsets[positions.owners()]


def _extract_run_keys(run: pa.RecordBatch, key_fn: KeyExtractor) -> Ragged:
    """Extract the keys of a run's texts, in chunks small enough to fit in the CPU cache."""
    parts = [key_fn(chunk["text"]) for chunk in chunks([run], _TEXT_BYTES_IN_CACHE)]
    sizes = np.concatenate([part.sizes() for part in parts])
    return Ragged.of_sizes(np.concatenate([part.values for part in parts]), sizes)


def _partition_keys(
    run: int, units: pa.Array, keys: Ragged, buckets: int, within_rows: bool
) -> Iterator[Columns]:
    """Yield a run's metadata record with its local duplicates, then its distinct keys by bucket."""
    groups = group_duplicate_indexes(keys.values)
    group_starts = groups.offsets[:-1]
    duplicates = groups.values
    if not within_rows and len(groups):
        row_indexes = keys.owners_of(duplicates)
        spans_rows = np.minimum.reduceat(
            row_indexes, group_starts
        ) != np.maximum.reduceat(row_indexes, group_starts)
        duplicates = duplicates[np.repeat(spans_rows, groups.sizes())]
    yield {
        "bucket": [-1 - run],
        "keys": [None],
        "run": [run],
        "steps": _delta_encode(Ragged.of_sizes(np.sort(duplicates), [len(duplicates)])),
        "units": pa.ListArray.from_arrays([0, len(units)], units),
        "sizes": [keys.sizes()],
    }

    should_emit = np.ones(len(keys.values), bool)
    should_emit[groups.values] = False
    should_emit[groups.values[group_starts]] = True
    key_indexes = np.flatnonzero(should_emit)
    bucket_ids = ((keys.values[key_indexes] >> 32) * buckets >> 32).view(np.int64)
    packed = np.sort(bucket_ids << 32 | key_indexes)
    bucket_ids = packed >> 32
    key_indexes = packed & _LOW_32_BITS_MASK
    offsets = np.append(np.flatnonzero(run_start_mask(bucket_ids)), len(bucket_ids))
    yield {
        "bucket": bucket_ids[offsets[:-1]],
        "keys": Ragged(keys.values[key_indexes].astype(np.int32), offsets).to_bytes(),
        **_build_message(np.full(len(offsets) - 1, run), Ragged(key_indexes, offsets)),
    }


def _find_bucket_duplicates(bucket: pa.RecordBatch) -> Columns:
    """Return the indexes of the keys that occur more than once in a bucket, grouped by run."""
    if bucket["bucket"][0].as_py() < 0:
        return {name: bucket[name] for name in ("run", "steps", "units", "sizes")}
    key_indexes = _delta_decode(bucket["steps"])
    duplicates = np.sort(
        group_duplicate_indexes(
            Ragged.from_bytes(bucket["keys"], np.int32).values
        ).values
    )
    row_indexes, counts = np.unique(
        key_indexes.owners_of(duplicates), return_counts=True
    )
    run_ids = bucket["run"].to_numpy()[row_indexes]
    return _build_message(
        run_ids, Ragged.of_sizes(key_indexes.values[duplicates], counts)
    )


def _resolve_duplicate_positions(messages: pa.RecordBatch) -> Columns:
    """Return the duplicate key positions for each row of a run, omitting rows with none."""
    sizes = messages["sizes"].flatten().to_numpy()
    is_duplicate = Ragged.of_sizes(np.zeros(sizes.sum(), bool), sizes)
    is_duplicate.values[_delta_decode(messages["steps"]).values] = True
    key_indexes = np.flatnonzero(is_duplicate.values)
    row_indexes = is_duplicate.owners_of(key_indexes)
    unique_rows, counts = np.unique(row_indexes, return_counts=True)
    positions = Ragged.of_sizes(key_indexes - is_duplicate.offsets[row_indexes], counts)
    return {
        "unit": messages["units"].flatten().take(unique_rows),
        "places": positions.to_arrow(),
    }


def _build_message(run_ids: np.ndarray, key_indexes: Ragged) -> Columns:
    nulls = [None] * len(run_ids)
    return {
        "run": run_ids,
        "steps": _delta_encode(key_indexes),
        "units": nulls,
        "sizes": nulls,
    }


def _delta_encode(indexes: Ragged) -> pa.BinaryArray:
    """Delta-encode each ascending list, since deltas compress far better than the raw values."""
    deltas = np.diff(indexes.values, prepend=0)
    list_starts = indexes.offsets[:-1][indexes.sizes() > 0]
    deltas[list_starts] = indexes.values[list_starts]
    return Ragged(deltas.astype(np.int32), indexes.offsets).to_bytes()


def _delta_decode(encoded: pa.BinaryArray) -> Ragged:
    deltas = Ragged.from_bytes(encoded, np.int32)
    totals = np.cumulative_sum(deltas.values, dtype=np.int64, include_initial=True)
    return Ragged(
        totals[1:] - np.repeat(totals[deltas.offsets[:-1]], deltas.sizes()),
        deltas.offsets,
    )
