"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate, encode.

Each stage consumes the output of the previous one, and all but the last preserve their input
columns. Every stage accepts null ids, duplicate ids and empty DataFrames.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.decontamination import drop_contaminated
from starloom.llm.inputs import (
    PIECE_MODEL,
    read_benchmark,
    read_documents,
    get_tokenizer_dir,
    get_tokenizer_path,
)
from starloom.llm.line_dedup import drop_repeated_lines
from starloom.llm.near_dedup import drop_near_duplicates
from starloom.llm.quality_rules import drop_low_quality
from starloom.llm.sentence_pieces import encode_pieces
from starloom.session import build_session
from starloom.sources.scratch import create_scratch_folder, working_tables


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop null, empty, short, repetitive and non-prose documents."""
    return drop_low_quality(docs, get_tokenizer_dir())


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words.

    Null and empty texts are unchanged, and duplicate rows are treated identically.
    """
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, by lowest id. Null and empty texts never match."""
    return drop_near_duplicates(docs)


def remove_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that quote the benchmark in ``data_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, data_dir))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens``, ``ids`` and ``decoded`` text.

    Null text is treated as empty.
    """
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL), decode=True)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_quotes),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the final stage's output.

    Each stage is written as Parquet to shared scratch storage, so losing an executor recomputes at
    most part of one stage. The final result goes to the new directory ``output`` if given, and is
    otherwise kept for the lifetime of the application. Intermediate results are deleted.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    output = output or f"{create_scratch_folder(spark, 'corpus')}/encoded"
    docs = read_documents(spark, data_dir)
    with working_tables(spark, "corpus-stages") as save:
        for _, stage in cleaning_stages:
            docs = save(stage(spark, docs, data_dir))
        final_stage(spark, docs, data_dir).write.parquet(output)
    return spark.read.parquet(output)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    print(f"{run(build_session(), args.folder, args.output).count()} documents encoded")


if __name__ == "__main__":
    main()
