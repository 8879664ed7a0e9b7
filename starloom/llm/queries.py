"""Queries that run each corpus operator with production settings on a directory of documents."""

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.sql import project
from starloom.llm.decontamination import find_contamination
from starloom.llm.inputs import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_benchmark,
    read_documents,
    get_tokenizer_dir,
    get_tokenizer_path,
)
from starloom.llm.language_id import fit_language_model, predict_languages
from starloom.llm.line_dedup import dedup_lines
from starloom.llm.near_dedup import group_near_duplicates
from starloom.llm.quality_rules import evaluate_quality
from starloom.llm.secret_scan import STRONG_KINDS, scan_secrets
from starloom.llm.sentence_pieces import encode_pieces
from starloom.llm.substring_dedup import dedup_substrings
from starloom.llm.token_counts import count_tokens
from starloom.llm.token_store import EncodingConfig, read_tokens, write_tokens
from starloom.llm.words import normalize_whitespace
from starloom.sources.scratch import checkpoint, temporary_folder

# Hold out a quarter of the documents from training so that they can be used to measure accuracy.
HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    return project(
        encode_pieces(
            read_documents(spark, data_dir),
            get_tokenizer_path(PIECE_MODEL),
            decode=True,
        ),
        "doc_id",
        "n_tokens",
        ids_sha256="sha2(array_join(CAST(ids AS array<string>), ','), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, plus counts and a digest for ``STRONG_KINDS``."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_spans(kind: str) -> str:
        return f"bigint(size(filter(spans, s -> s.kind = '{kind}')))"

    strong_spans = f"filter(spans, s -> s.kind IN {STRONG_KINDS})"
    return project(
        scan_secrets(read_documents(spark, data_dir)),
        "doc_id",
        **{f"n_{kind}": count_spans(kind) for kind in STRONG_KINDS},
        base_sha256=f"sha2({format_spans(strong_spans)}, 256)",
        spans=format_spans("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, match count, and closest item and distance."""
    matches = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return project(
        matches,
        "doc_id",
        contaminated="size(matches) > 0",
        n_items="bigint(size(matches))",
        item_id="get(matches, 0).item_id",
        distance="get(matches, 0).distance",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines of each document that are within one word edit of an earlier line."""
    return project(
        dedup_lines(read_documents(spark, data_dir)),
        "doc_id",
        n_lines="bigint(n_lines)",
        n_removed="bigint(size(removed_lines))",
        text="text",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_documents(spark, data_dir)
    predictions = predict_languages(
        docs, fit_language_model(docs.filter(f"NOT ({HELD_OUT})"))
    )
    return project(
        predictions, "doc_id", held_out=HELD_OUT, lang_pred="lang_pred", score="score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return group_near_duplicates(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, fertility metrics and filter result."""
    return evaluate_quality(read_documents(spark, data_dir), get_tokenizer_dir())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word spans, and hash the remaining text."""
    deduplicated = dedup_substrings(read_documents(spark, data_dir))
    digest = f"sha2({normalize_whitespace('text')}, 256)"
    return project(deduplicated, "doc_id", "n_words", "n_removed", kept_sha256=digest)


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token count and likelihood of each document's most likely segmentation."""
    return count_tokens(
        read_documents(spark, data_dir), get_tokenizer_path(PIECE_MODEL)
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a temporary token store and read back each document's offset, length and checksum."""
    encoding = EncodingConfig(
        get_tokenizer_path(WORD_TOKENIZER), end_id=1, by_word=True
    )
    with temporary_folder(spark, "token-store") as store_dir:
        write_tokens(read_documents(spark, data_dir), store_dir, encoding)
        tokens = read_tokens(spark, store_dir, packed=True)
        return checkpoint(
            project(tokens, "doc_id", "start", "n_tokens", ids_crc32="crc32(ids)")
        )
