"""DataFrames built from SQL literals, which the optimizer can fold and need no Python worker."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.sql import alias_exprs


def single_row_df(
    spark: SparkSession, columns: Mapping[str, str], **values: str
) -> DataFrame:
    """Create a single-row DataFrame of typed ``columns`` from SQL values, defaulting to null."""
    casts = {
        name: f"CAST({values.get(name, 'NULL')} AS {data_type})"
        for name, data_type in columns.items()
    }
    return spark.sql(f"SELECT {', '.join(alias_exprs(**casts))}")


def empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame of typed ``columns``. The optimizer eliminates joins against it."""
    return single_row_df(spark, columns).limit(0)
