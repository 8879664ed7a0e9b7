"""Monetary measures. Amounts remain exact decimals and nulls are treated as zero."""

from starloom.model.table import TOTAL

TOTALS = ("sale_count", "sales", "cost", "profit")


def total(amount: str) -> str:
    """Sum ``amount``, returning zero if there are no non-null values."""
    return f"CAST(coalesce(sum({amount}), 0) AS {TOTAL})"


def build_sales_aggregates(
    amount: str = "sales_amount", cost: str = "cost"
) -> dict[str, str]:
    """Return the four standard aggregates over individual sales, keyed by output column."""
    return {
        "sale_count": "count(*)",
        "sales": total(amount),
        "cost": total(cost),
        "profit": f"{total(amount)} - {total(cost)}",
    }


def build_rollup_aggregates() -> dict[str, str]:
    """Return expressions that roll up the four columns from ``build_sales_aggregates``."""
    return {name: f"sum({name})" for name in TOTALS}


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if ``denominator`` is zero or null."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
