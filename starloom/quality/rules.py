"""Database-style constraint checks for the core and star tables, since Parquet enforces none."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame

from starloom.functions.sql import exprs, project
from starloom.model import star
from starloom.model.table import VALIDITY_COLUMNS, Table
from starloom.operators.constraints import find_orphaned_foreign_keys, repeated_keys
from starloom.operators.joins import union

# Declared maximum lengths, in characters, of the text columns in the core and star tables.
_MAX_LENGTHS = {
    "europe_season": 50,
    "north_america_season": 50,
    "asia_season": 50,
    "quarter": 10,
    "city": 100,
    "state": 100,
    "country": 100,
    "geography_type": 50,
    "employee_business_id": 50,
    "name": 200,
    "title": 100,
    "email": 200,
    "reseller_name": 200,
    "reseller_business_type": 100,
    "store_key": 100,
    "store_status": 50,
    "store_parent_entity": 200,
    "entity_description": 200,
    "entity_type": 50,
    "entity_status": 50,
    "product_category_description": 200,
    "product_subcategory_label": 200,
    "product_subcategory_description": 200,
    "product_description": 255,
    "manufacturer": 100,
    "brand_name": 100,
    "class_name": 100,
    "style_name": 100,
    "size": 50,
    "stock_type": 50,
    "status_product": 50,
    "customer_label": 200,
    "customer_name": 200,
    "gender": 50,
    "education": 100,
    "occupation": 100,
    "house_owner_flag": 10,
    "sales_order_id": 200,
    "source_system": 50,
    "source_entity": 50,
    "source_id": 200,
}

# Core requires only its keys and _REQUIRED_IN_CORE. Star requires all but _NULLABLE_IN_STAR.
_REQUIRED_IN_CORE = {"customer_label", *VALIDITY_COLUMNS, "insert_dt", "update_dt"}
_NULLABLE_IN_STAR = {
    *("weight", "birth_date", "yearly_income"),
    *("total_children", "number_children_at_home", "number_cars_owned"),
    *(
        "sales_3nf_id",
        "sales_month",
        "sales_amount",
        "quantity",
        "unit_price",
        "cost",
        "profit",
    ),
}


def find_rule_violations(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return a ``violations`` count for each table, rule and column that has any.

    The rules are 'required', 'width', 'flag', 'unique' and 'link'. 'unique' counts duplicates after
    the first occurrence. A foreign key is checked only if its parent table is in ``table_dfs``.
    """
    violation_dfs = [
        project(
            df, f"'{table.name}' AS table_name", "rule", "column_name", "violations"
        )
        for table in table_dfs
        for df in _find_table_violations(table, table_dfs)
    ]
    by_rule = (
        union(violation_dfs)
        .filter("violations > 0")
        .groupBy("table_name", "rule", "column_name")
    )
    return by_rule.agg(*exprs(violations="sum(violations)"))


def _find_table_violations(
    table: Table, table_dfs: Mapping[Table, DataFrame]
) -> Iterator[DataFrame]:
    yield _count_invalid_values(table, table_dfs[table])
    if table.key:
        yield _count_duplicate_keys(table, table_dfs[table])
    parent_dfs = {
        name: table_dfs[parent].select(parent.key)
        for name, parent in table.links.items()
        if parent in table_dfs
    }
    if parent_dfs:
        orphans_df = find_orphaned_foreign_keys(table_dfs[table], parent_dfs).filter(
            "id IS NOT NULL"
        )
        yield project(orphans_df, rule="'link'", column_name="link", violations="cnt")


def _is_required(table: Table, column: str) -> bool:
    if table in (*star.DIMENSIONS, *star.FACTS):
        return column not in _NULLABLE_IN_STAR
    return column == table.key or column in _REQUIRED_IN_CORE


def _count_invalid_values(table: Table, df: DataFrame) -> DataFrame:
    conditions = {}
    for column in table.columns:
        if _is_required(table, column):
            conditions["required", column] = f"{column} IS NULL"
        if column in _MAX_LENGTHS:
            conditions["width", column] = (
                f"length(rtrim({column})) > {_MAX_LENGTHS[column]}"
            )
        if column == "is_active":
            conditions["flag", column] = "is_active NOT IN ('Y', 'N')"
    counts_sql = ", ".join(
        f"struct('{rule}' AS rule, '{column}' AS column_name, count_if({condition}) AS violations)"
        for (rule, column), condition in conditions.items()
    )
    return df.selectExpr(f"inline(array({counts_sql}))")


def _count_duplicate_keys(table: Table, df: DataFrame) -> DataFrame:
    """Count duplicate surrogate keys, and duplicate core IDs among a dimension's current rows."""
    key_exprs = {table.key: table.key}
    if table in star.DIMENSIONS:
        is_current = "is_active = 'Y'" if "is_active" in table.columns else "true"
        key_exprs[star.core_id(table)] = (
            f"IF({is_current}, {star.core_id(table)}, NULL)"
        )
    stack_args = ", ".join(
        f"'{column}', {key_expr}" for column, key_expr in key_exprs.items()
    )
    keys_df = df.selectExpr(
        f"stack({len(key_exprs)}, {stack_args}) AS (column_name, id)"
    )
    duplicates_df = repeated_keys(
        keys_df.filter("id IS NOT NULL"), ["column_name", "id"]
    )
    return project(duplicates_df, "column_name", rule="'unique'", violations="cnt - 1")
