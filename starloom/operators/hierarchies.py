"""Roll up totals over a hierarchy of any depth, keeping one row per node throughout.

Uses pointer doubling: each node propagates its totals to ``jump``, its ancestor 1, 2, 4, ... levels
up, so the iteration count is logarithmic in the depth. Checkpoints truncate lineage each iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from starloom.functions.sql import exprs, extend, project
from starloom.operators.joins import lookup, union, unseen
from starloom.sources.scratch import checkpoint

# ``least`` is the minimum node on the path to ``jump``, and ``steps`` is the distance to that node.
# On a cycle, they converge to a cycle identifier and the node's position in the cycle.
_TRAVERSAL_COLUMNS = ("parent", "jump", "least", "steps")


def subtree_totals(nodes: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Sum ``amount_cols`` over each ``node`` and all of its descendants.

    ``parent`` is another row's node, or null. Each node counts once, even in a cycle. ``height`` is
    the maximum shortest-path distance from any descendant. ``nodes`` is read several times.
    """
    state = extend(nodes, height="0", jump="parent", least="node", steps="0")
    stride, prev_progress = 1, None
    # In a tree the pointers eventually become null. In a cycle they never do: stop on convergence.
    while (
        progress := _measure_progress(state)
    ).jumped_to and progress != prev_progress:
        state = checkpoint(_double_pointers(state, amount_cols, stride))
        stride = stride * 2
        prev_progress = progress
    if progress.jumped_to:
        state = _correct_cycle_totals(nodes, state, amount_cols)
    return state.select("node", "height", *amount_cols)


def _measure_progress(state: DataFrame) -> Row:
    return state.agg(
        *exprs(jumped_to="count(DISTINCT jump)", steps="sum(steps)")
    ).first()


def _double_pointers(
    state: DataFrame, amount_cols: Sequence[str], stride: int
) -> DataFrame:
    joined_df = lookup(
        state, state, {"jump": "node"}, {"ahead": "struct(jump, least, steps)"}
    )
    advanced_df = extend(
        joined_df,
        jump="ahead.jump",
        least="IF(ahead.least < least, ahead.least, least)",
        steps=f"IF(ahead.least < least, ahead.steps + {stride}, steps)",
    )
    return _aggregate_amounts(
        advanced_df,
        _propagate_to_ancestor(state, "jump", amount_cols, stride),
        amount_cols,
        *_TRAVERSAL_COLUMNS,
    )


def _propagate_to_ancestor(
    state: DataFrame, ancestor_col: str, amount_cols: Sequence[str], distance: int
) -> DataFrame:
    descendants = state.filter(f"{ancestor_col} IS NOT NULL")
    return project(
        descendants, *amount_cols, node=ancestor_col, height=f"height + {distance}"
    )


def _aggregate_amounts(
    base_df: DataFrame,
    propagated_df: DataFrame,
    amount_cols: Sequence[str],
    *passthrough_cols: str,
) -> DataFrame:
    agg_exprs = {name: f"sum({name})" for name in amount_cols}
    agg_exprs |= {name: f"max({name})" for name in ("height", *passthrough_cols)}
    return union([base_df, propagated_df]).groupBy("node").agg(*exprs(**agg_exprs))


def _correct_cycle_totals(
    nodes: DataFrame, state: DataFrame, amount_cols: Sequence[str]
) -> DataFrame:
    """Recompute totals for cycle nodes (the remaining ``jump`` targets) from their subtrees."""
    cycle_nodes = project(state.filter("jump IS NOT NULL"), node="jump").distinct()
    tree_totals = unseen(state, cycle_nodes, ["node"])
    propagated_df = _propagate_to_ancestor(tree_totals, "parent", amount_cols, 1)
    partial_totals = _aggregate_amounts(
        extend(nodes, height="0"), propagated_df, amount_cols
    )
    cycles = partial_totals.join(cycle_nodes, "node").join(
        state.select("node", "least", "steps"), "node"
    )

    by_cycle = "PARTITION BY least"
    direct_height = f"max(height + steps) OVER ({by_cycle} ORDER BY steps DESC)"
    preceding_frame = "ORDER BY steps ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    wraparound_height = f"max(height + steps) OVER ({by_cycle} {preceding_frame}) + INT(count(*) OVER ({by_cycle}))"
    cycle_totals = extend(
        cycles,
        height=f"greatest({direct_height}, {wraparound_height}) - steps",
        **{name: f"sum({name}) OVER ({by_cycle})" for name in amount_cols},
    )
    return union([tree_totals, cycle_totals])
