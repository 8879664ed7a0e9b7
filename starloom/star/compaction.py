"""Compact the small loads that streaming and late-arriving sales add to the sales fact table.

Each load adds a folder to every monthly partition it writes to, and an entry to every later commit.
Periodic compaction keeps both partition listings and commit records small.
"""

from collections import Counter

from starloom.model.star import FCT_SALES
from starloom.sources.warehouse import Warehouse

_JOB = "compact_fact_sales"


def compact_sales(warehouse: Warehouse, most_loads: int = 1) -> list[str]:
    """Compact partitions with more than ``most_loads`` loads into one load; return their months.

    Rows are unchanged, including keys and timestamps, and other partitions keep their files. The
    single commit preserves batch and streaming offsets, so both resume where they left off.
    Attached exports don't count as loads, but their rows are rewritten with a compacted partition.
    """
    if most_loads < 1:
        raise ValueError("a month lies in at least one load")
    load_counts = Counter(
        month
        for load in warehouse.latest(FCT_SALES).loads
        for month in set(load.partitions).difference(load.superseded)
    )
    months = sorted(month for month, count in load_counts.items() if count > most_loads)
    rows_rewritten = 0
    with warehouse.log.errors_of(_JOB):
        if months:
            facts_df = warehouse.read_partitions(FCT_SALES, months)
            rows_rewritten = warehouse.write(
                FCT_SALES, facts_df, replace_partitions=months
            ).counts["rows"]
    warehouse.log.loaded(_JOB, rows_rewritten, f"months merged={len(months)}")
    return months
