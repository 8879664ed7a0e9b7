"""Point-in-time lookup of versions whose validity intervals may overlap or have gaps.

A range join would pair every date of a member with every one of its versions, so this uses a
relational interval tree instead. An interval's *level* is the highest bit in which its start and
end day numbers differ. With the calendar split into blocks of ``2 ** level`` days, the interval
starts in an even block and ends in the following odd block. A date in an even block is therefore
covered by the intervals that start on or before it in that block, and a date in an odd block by
those that end on or after it. Both cases reduce to a running maximum within one block.
"""

from pyspark.sql import DataFrame

from starloom.functions.sql import exprs, extend, project
from starloom.operators.joins import union


def _day_number_expr(date_col: str) -> str:
    return f"datediff({date_col}, DATE '0001-01-01')"


def lookup_version_as_of(
    dates: DataFrame, versions: DataFrame, on: str, date_col: str, key_col: str
) -> DataFrame:
    """Return the ``key_col`` of the valid version for each distinct member and date.

    A version is valid from ``start_dt`` to ``end_dt`` inclusive. Overlaps resolve to the latest
    start, then the highest key. Dates with no valid version are omitted. Each date is probed once
    per level its member uses: at most 22 times, and never more than the member's version count.
    """
    start_day = _day_number_expr("start_dt")
    end_day = _day_number_expr("end_dt")
    intervals = extend(
        versions.filter("start_dt <= end_dt"),
        _level=f"length(bin({start_day} ^ {end_day})) - 1",
    )
    endpoints = project(
        intervals,
        on,
        "_level",
        f"explode(array(start_dt, end_dt)) AS {date_col}",
        _version=f"struct(start_dt, {key_col})",
    )
    levels = intervals.select(on, "_level").distinct()
    probes = (
        dates.filter(f"{date_col} IS NOT NULL")
        .select(on, date_col)
        .distinct()
        .join(levels, on)
    )

    points = union([endpoints, extend(probes, _probed="true")])
    daily_df = points.groupBy(on, "_level", date_col).agg(
        *exprs(_version="max(_version)", _probed="bool_or(_probed)")
    )
    block_expr = f"shiftright({_day_number_expr(date_col)}, _level)"
    sort_expr = f"IF({block_expr} % 2 = 0, 1, -1) * {_day_number_expr(date_col)}"
    window = f"OVER (PARTITION BY {on}, _level, {block_expr} ORDER BY {sort_expr})"
    # Each member now has one row per level and date, so the remaining steps can share one shuffle.
    running_max_df = extend(daily_df.repartition(on), _valid=f"max(_version) {window}")
    matched_df = running_max_df.filter("_probed AND _valid IS NOT NULL")
    return matched_df.groupBy(on, date_col).agg(
        *exprs(**{key_col: f"max(_valid).{key_col}"})
    )
