"""Read and write CSV extract files.

A *delivery* is the set of files for one feed and one date. The date is the yyyy-MM-dd in the file
or parent folder name, falling back to the file's modification date. All records in a file use the
line ending of its first line (LF, CRLF or CR). Line breaks inside quoted values are preserved.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.sql import project
from starloom.model.feeds import Feed
from starloom.model.table import DATE, to_ddl, texts
from starloom.operators.joins import union
from starloom.sources.files import read_first_bytes
from starloom.sources.literals import empty_df
from starloom.sources.scratch import working_tables

# Holds the raw text of records with too few or too many fields; null for all other records.
MALFORMED_COLUMN = "malformed_record"

# File format: comma-separated UTF-8 with a header. Quotes are doubled and whitespace is preserved.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "header": True,
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "recursiveFileLookup": True,
    # The default is NUL, which would strip NUL characters from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": MALFORMED_COLUMN,
}
_HEADER_BYTES = 8192
_ROW_GROUP_BYTES = 8 << 20
_FIRST_LINE_END = re.compile(rb'(?:"[^"]*"|[^\r\n])*(\r?\n?)')
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Match the last date in the folder and file name. Matching the dashes first halves the work.
_LAST_DATE_PATTERN = r"^.*-\d\d-\d\d(?<=(\d{4}-\d\d-\d\d))"
_DATE_FROM_PATH = f"regexp_extract(substring_index(_metadata.file_path, '/', -2), r'{_LAST_DATE_PATTERN}')"
_DELIVERY_DATE = (
    f"coalesce(try_cast(nullif({_DATE_FROM_PATH}, '') AS DATE),"
    " CAST(_metadata.file_modification_time AS DATE))"
)


def read_deliveries(
    spark: SparkSession, feed: Feed, paths: str | Sequence[str]
) -> DataFrame:
    """Read the files, folders or globs in ``paths`` as string columns and add ``delivery_dt``."""
    listing = spark.read.load(
        _validate_paths(paths), "binaryFile", recursiveFileLookup=True
    )
    return _read_files(spark, feed, list(map(unquote, listing.inputFiles())))


def watch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a streaming DataFrame with the ``path`` of each file that arrives in ``folder``.

    Each micro-batch includes all available files. Move a multi-file delivery into the folder
    atomically so that it is not split across batches.
    """
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.load(
        *_validate_paths(folder), "binaryFile", _FILE_LISTING_SCHEMA
    ).select("path")


def read_batch_deliveries(
    spark: SparkSession, feed: Feed, batch_df: DataFrame
) -> DataFrame:
    """Read the files in one ``watch_files`` micro-batch the same way as ``read_deliveries``."""
    return _read_files(spark, feed, [row.path for row in batch_df.collect()])


@contextmanager
def parsed_once(raw_df: DataFrame) -> Iterator[DataFrame]:
    """Temporarily materialize parsed rows as evenly partitioned Parquet in shared scratch storage.

    Values may contain line breaks, so each CSV file must be parsed by a single task. Parsing once
    lets validation and casting run in parallel regardless of file size. Small row groups make the
    Parquet copy splittable without a shuffle. It is rebalanced only if it fits in a single split.
    """
    options = {"parquet.block.size": _ROW_GROUP_BYTES}
    with working_tables(raw_df.sparkSession, "parsed", **options) as materialize:
        parsed_df = materialize(raw_df)
        yield (
            parsed_df
            if parsed_df.rdd.getNumPartitions() > 1
            else materialize(parsed_df.hint("rebalance"))
        )


def write_deliveries(archived_df: DataFrame, folder: str) -> None:
    """Write archived feed rows as compressed CSV extracts, partitioned by delivery date."""
    writer = archived_df.write.options(**_CSV_OPTIONS, compression="lz4")
    writer.partitionBy("delivery_dt").mode("append").csv(folder)


def _read_files(spark: SparkSession, feed: Feed, files: list[str]) -> DataFrame:
    """Read each file with its own line ending, as auto-detection rewrites line breaks in values."""
    patterns_by_line_sep = defaultdict(list)
    for file, header_bytes in zip(
        files, read_first_bytes(spark, files, _HEADER_BYTES), strict=True
    ):
        line_sep = _FIRST_LINE_END.match(header_bytes)[1].decode() or "\n"
        patterns_by_line_sep[line_sep].append(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file))

    columns = texts(*feed.headers, MALFORMED_COLUMN)
    raw_dfs = [
        spark.read.schema(to_ddl(columns))
        .options(**_CSV_READ_OPTIONS, lineSep=line_sep)
        .csv(patterns)
        for line_sep, patterns in patterns_by_line_sep.items()
    ]
    dated_dfs = [project(df, "*", delivery_dt=_DELIVERY_DATE) for df in raw_dfs]
    return (
        union(dated_dfs)
        if dated_dfs
        else empty_df(spark, {**columns, "delivery_dt": DATE})
    )


def _validate_paths(paths: str | Sequence[str] | None) -> list[str]:
    paths = [paths] if isinstance(paths, str) else list(paths or ())
    if not paths or not all(path and path.strip() for path in paths):
        raise ValueError("a source path must be given and must not be blank")
    return paths
