"""Generate surrogate keys, row numbers and ranks without shuffling to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from starloom.functions.sql import exprs, extend
from starloom.operators.joins import lookup
from starloom.sources.scratch import checkpoint

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33

# A range holds 2 ** 24 keys, and an allocation round holds one range for each of 2 ** 20 tasks.
_RANGE_BITS = 24
_ROUND_BITS = 20


def with_surrogate_keys(
    df: DataFrame, key_col: str, order_by: Sequence[str], after: int
) -> DataFrame:
    """Sort within partitions and fill missing ``key_col`` values with unique keys above ``after``.

    Each task allocates from its own key ranges, so no shuffle is needed and, as with a database
    sequence, the keys have gaps. This must be the last transformation before a write, so that a
    retried task stays within its ranges, only one attempt's files are committed, and downstream
    steps read the keys from those files.
    """
    existing_key = key_col if key_col in df.columns else "NULL"
    indexed_df = extend(
        df.sortWithinPartitions(*order_by), _slot="monotonically_increasing_id()"
    )
    key_expr = f"coalesce({existing_key}, {after}L + 1 + {key_offset('_slot')})"
    return extend(indexed_df, **{key_col: key_expr}).drop("_slot")


def key_offset(id_expr: str) -> str:
    """Return SQL that compacts ``monotonically_increasing_id`` values, keeping them unique.

    Spark reserves eight billion ids per task. After 130 writes of 8,000 tasks the keys would exceed
    2 ** 53 and lose precision in tools that store numbers as doubles. Instead, each task gets a
    range 512 times smaller, plus one from the next allocation round whenever it runs out.
    """
    bit_fields = (  # (offset, width) of each id field, from least significant in the output.
        (0, _RANGE_BITS),
        (_ROW_INDEX_BITS, _ROUND_BITS),
        (_RANGE_BITS, _ROW_INDEX_BITS - _RANGE_BITS),
        (_ROW_INDEX_BITS + _ROUND_BITS, 63 - _ROW_INDEX_BITS - _ROUND_BITS),
    )
    field_exprs, dest_offset = [], 0
    for src_offset, width in bit_fields:
        field_exprs.append(
            f"shiftleft(shiftright({id_expr}, {src_offset}) & {2**width - 1}, {dest_offset})"
        )
        dest_offset += width
    return f"({' | '.join(field_exprs)})"


def with_row_numbers(
    df: DataFrame, output_col: str, order_by: Sequence[str | Column], after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``. ``order_by`` must have no ties.

    The rows are range partitioned, sorted and checkpointed, so each row's position in its partition
    is stable even if an executor is lost. Only the partition sizes are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(extend(sorted_df, _slot="monotonically_increasing_id()"))
    partition_expr = f"CAST(shiftright(_slot, {_ROW_INDEX_BITS}) AS INT)"
    partition_sizes = dict(indexed_df.groupBy(expr(partition_expr)).count().collect())

    offsets = [after + 1]
    for partition_id in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
    )
    return extend(
        indexed_df, **{output_col: f"{offset_expr} + _slot % {2**_ROW_INDEX_BITS}"}
    ).drop("_slot")


def with_rank(
    df: DataFrame,
    output_col: str,
    by: str,
    unique_by: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Rank the rows of each ``within`` group by ``by`` descending, with SQL ``RANK`` semantics.

    Unlike a ranking window, this distributes large groups and large sets of ties across tasks.
    """
    numbered_df = with_row_numbers(df, "_number", [*within, desc(by), *unique_by])
    ranks = numbered_df.groupBy(*within, by).agg(*exprs(_rank="min(_number)"))
    if within:
        group_offsets = ranks.groupBy(*within).agg(*exprs(_first="min(_rank)"))
        ranks = extend(
            lookup(ranks, group_offsets, within, ["_first"]), _rank="_rank - _first + 1"
        )
    return lookup(numbered_df, ranks, [*within, by], {output_col: "_rank"}).drop(
        "_number"
    )
