"""Bloom filters that avoid shuffling a large table when anti-joining a small batch against it.

An anti-join can only broadcast its right side, the stored table, so loading one day of sales would
shuffle years of keys. A Bloom filter of the batch's keys drops nearly all of them during the scan.
Similarly, a filter of the duplicate keys lets the rest of a batch skip the shuffle by key.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from starloom.functions.sql import exprs, extend, project
from starloom.operators.joins import union
from starloom.sources.scratch import checkpoint

# The filter is capped at 2 ** 22 64-bit words, regardless of batch size. Its false positive rate
# is 1% for a batch of ten million keys and 30% for a hundred million.
_ADDRESS_BITS = 22

# Duplicate keys are rare and every load builds their filter, so it is a quarter of the size.
_CONTESTED_ADDRESS_BITS = 20

# Building the filter takes an extra pass over the batch, which only pays off for large tables.
SIFT_ABOVE_BYTES = 256 << 20
SIFT_ABOVE_RATIO = 20


def get_candidate_keys(
    existing_df: DataFrame,
    rows: DataFrame,
    key: Sequence[str],
    sources: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return a superset of the existing keys that match ``rows``. ``key`` is SQL over both sides.

    A Bloom filter is applied if the files of ``existing_df`` are much larger than those of the
    ``sources`` that ``rows`` is derived from, or of ``rows`` itself if no sources are given.
    """
    keys = existing_df.selectExpr(*key)
    size_bytes = _estimate_size_bytes(existing_df)
    input_dfs = sources or [rows]
    if size_bytes > SIFT_ABOVE_BYTES and size_bytes > SIFT_ABOVE_RATIO * sum(
        map(_estimate_size_bytes, input_dfs)
    ):
        return checkpoint(sifted(keys, rows.selectExpr(*key)))
    return keys


def sifted(keys: DataFrame, build_df: DataFrame) -> DataFrame:
    """Return the rows of ``keys`` found in ``build_df``, plus any Bloom filter false positives."""
    bloom_filter, might_contain = _build_bloom_filter(
        build_df, _digest(keys.columns, keys), _ADDRESS_BITS
    )
    return keys.join(broadcast(bloom_filter), might_contain, "left_semi")


def split_possible_duplicates(
    rows: DataFrame, key: Mapping[str, str], *existing_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key is definitely new and unique, and possible duplicates.

    Only key hashes are shuffled. Rows with the same key always land in the same output. The more
    duplicate keys there are, the more unique rows land in the second output as false positives.

    Args:
        key: The columns of ``existing_keys``, mapped to SQL over ``rows``. Nulls compare equal.
    """
    keys = union([project(rows, **key), *existing_keys])
    hash_counts = keys.groupBy(*exprs(_digest=_digest(key, keys))).count()
    bloom_filter, might_contain = _build_bloom_filter(
        hash_counts.filter("count > 1"), "_digest", _CONTESTED_ADDRESS_BITS
    )
    bloom_filter = broadcast(checkpoint(bloom_filter))
    hashed_df = extend(rows, _digest=_digest(key.values(), keys))
    unique_df, possible_duplicates_df = (
        hashed_df.join(bloom_filter, might_contain, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.drop("_digest"), possible_duplicates_df.drop("_digest")


def _digest(key_exprs: Iterable[str], keys: DataFrame) -> str:
    """Return SQL that hashes ``key_exprs`` after casting them to the column types of ``keys``."""
    typed_exprs = zip(key_exprs, dict(keys.dtypes).values(), strict=True)
    return f"xxhash64({', '.join(f'CAST({expr} AS {dtype})' for expr, dtype in typed_exprs)})"


def _build_bloom_filter(
    build_df: DataFrame, digest: str, address_bits: int
) -> tuple[DataFrame, Column]:
    """Return a Bloom filter of ``build_df`` as 64-bit words, and the join condition to probe it."""
    word_index = f"shiftrightunsigned({digest}, {64 - address_bits})"
    bitmask = f"(shiftleft(1L, INT({digest} & 63)) | shiftleft(1L, INT(shiftright({digest}, 6) & 63)))"
    bloom_filter = build_df.groupBy(*exprs(_address=word_index)).agg(
        *exprs(_word=f"bit_or({bitmask})")
    )
    return bloom_filter, F.expr(f"{word_index} = _address AND ({bitmask} & ~_word) = 0")


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate based on file sizes, without triggering a job."""
    return int(rows._jdf.queryExecution().analyzed().stats().sizeInBytes())
