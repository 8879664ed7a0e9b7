"""Read input tables and locate tokenizer files for the queries and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus in ``data_dir``, with ``doc_id``, ``text``, ``lang`` and any other column."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) that must be excluded from training."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def get_tokenizer_dir() -> str:
    """Return the vocabulary directory set by the TOKENIZER_DIR environment variable."""
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError("set TOKENIZER_DIR to the folder of vocabulary files")
    return tokenizer_dir


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file in TOKENIZER_DIR."""
    return str(Path(get_tokenizer_dir(), filename))
