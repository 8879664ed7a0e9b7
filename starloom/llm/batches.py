"""Run NumPy and Arrow code inside Spark tasks, on size-bounded batches of text."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from io import BytesIO
from pathlib import Path
from typing import Any
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.llm.corpus import TEXT
from starloom.sources.files import Folder
from starloom.sources.scratch import create_scratch_folder

# Maps column names to equal-length Arrow arrays, NumPy arrays or lists.
Columns = Mapping[str, Any]

CHUNK_BYTES = 2 << 20

# A task holds several copies of each batch outside the JVM heap. Spark's default batch size is
# tuned for short rows, so it is lowered unless the session sets it explicitly.
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. An oversized item gets its own."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(ends):
        cutoff = np.searchsorted(
            ends, ends[start] - sizes[start] + max_size, side="right"
        )
        stop = max(start + 1, int(cutoff))
        yield slice(start, stop)
        start = stop


def chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``max_bytes`` of ``text``, or one oversized row."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""
    _prepare_session(df.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each size-bounded chunk of a DataFrame with a ``text`` column."""
    return map_partitions(df, lambda batches: map(func, chunks(batches)), schema)


def map_groups(
    df: DataFrame,
    group_cols: list[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding the group size."""
    _prepare_session(df.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        (batch,) = group.combine_chunks().to_batches()
        return pa.Table.from_pydict(func(batch), arrow_schema)

    return df.groupBy(*group_cols).applyInArrow(process_group, schema)


def apply_text_udf(
    docs: DataFrame, func: Callable[..., Columns], schema: str, *extra_exprs: str
) -> Column:
    """Apply ``func`` to the text and any SQL ``extra_exprs``, returning a struct column."""
    _prepare_session(docs.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(columns[0]).to_numpy(), CHUNK_BYTES)
        results = (
            func(*(column[row_slice] for column in columns)) for row_slice in slices
        )
        batches = [
            pa.RecordBatch.from_pydict(values, arrow_schema) for values in results
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so the optimiser can't copy it into a filter and run it twice.
    text_udf = arrow_udf(process_batch, schema).asNondeterministic()
    return text_udf(*map(expr, (TEXT, *extra_exprs)))


def report(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Return each document's ``doc_id`` with the fields of ``struct_col`` as columns."""
    return docs.select("doc_id", struct_col.alias("findings")).select(
        "doc_id", "findings.*"
    )


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


@lru_cache(maxsize=1)
def _prepare_session(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors so they can import it without having it installed."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Loaded from an archive, which Spark already distributes to the executors.
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, create_scratch_folder(spark, "code"))
    archive_name = f"{Path(folder.path).name}.zip"
    folder.create(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.full_path}/{archive_name}")
