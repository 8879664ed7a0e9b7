"""Working space that every executor can reach: the folder named in ``spark.checkpoint.dir``."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from tempfile import TemporaryDirectory
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.files import Folder

# Materializes a DataFrame and returns it read back from shared storage.
CheckpointFn = Callable[[DataFrame], DataFrame]

_CONFIG_LOCK = Lock()
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Configure and return the checkpoint folder. Only local mode falls back to a temp folder."""
    sc = spark.sparkContext
    with _CONFIG_LOCK:
        current_folder = sc.getCheckpointDir() or ""
        folder = spark.conf.get("spark.checkpoint.dir", None) or current_folder
        if not folder:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = _get_process_temp_folder().name
        if not current_folder.startswith(Folder(spark, folder).full_path):
            sc.setCheckpointDir(folder)
    return folder


@cache
def _get_process_temp_folder() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="starloom-", ignore_cleanup_errors=True)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder in shared scratch storage that is deleted when the application exits."""
    return Folder(spark, get_checkpoint_folder(spark)).subfolder_until_exit(
        f"starloom-{purpose}"
    )


def temporary_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Create a folder in shared scratch storage that is deleted on context exit."""
    return Folder(spark, get_checkpoint_folder(spark)).temporary_subfolder(
        f"starloom-{purpose}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so it survives executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def working_tables(
    spark: SparkSession, purpose: str, **options: str | int
) -> Iterator[CheckpointFn]:
    """Yield a function that materializes intermediate results as Parquet, deleted on context exit.

    Unlike checkpoints, these tables are compressed, support column pruning and have size
    statistics. Once a table is written, retries no longer need its upstream shuffle files, so they
    are cleaned up immediately. ``options`` are passed to the Parquet writer.
    """
    with temporary_folder(spark, purpose) as folder:

        def materialize(rows: DataFrame) -> DataFrame:
            path = f"{folder}/{uuid4().hex}"
            with _enable_shuffle_cleanup(spark):
                rows.write.options(**options).parquet(path, compression="zstd")
            return spark.read.schema(rows.schema).parquet(path)

        yield materialize


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    with _CONFIG_LOCK:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _CONFIG_LOCK:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
