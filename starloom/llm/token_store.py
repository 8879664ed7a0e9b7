"""Compressed token ID storage with random access by document.

Each document is a separate zstandard frame. Short documents compress poorly on their own, so all
frames share a dictionary trained on the serialised token IDs of a sample. Directory layout::

    dictionary.zstd    the shared compression dictionary
    shards/*.bin       concatenated frames in doc_id order, holding little-endian unsigned IDs
    index/             Parquet: doc_id, start, n_tokens, shard, offset, length
    manifest.json      bytes per ID, end token ID, and SHA-256 of the dictionary and the tokenizer

Each task attempt writes a uniquely named shard, and only the attempt that Spark commits is indexed,
so an executor failure leaves at worst an orphaned file. The manifest is written last.
"""

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from starloom.functions.sql import exprs, project
from starloom.llm.batches import (
    Columns,
    chunks,
    map_chunks,
    map_partitions,
    slice_by_size,
)
from starloom.llm.corpus import KEY, NULL_DOC_NO, TEXT, select_with_key
from starloom.llm.ragged import Ragged, sizes_to_offsets, run_start_mask
from starloom.llm.words import WordTokenCache, split_words
from starloom.sources.files import Folder
from starloom.sources.scratch import working_tables

# Maximum document size for dictionary training. Longer documents gain little from the dictionary.
SHORT_TEXT_BYTES = 8192

_COMPRESSION_LEVEL = 3
_WORDS_PER_CALL = 500
_IDS_PER_READ = 1 << 20
_WORD_SEPARATOR = "\x7f"


class EncodingConfig(NamedTuple):
    """Settings for encoding text as token IDs.

    Attributes:
        tokenizer_path: Path to a ``tokenizers`` definition file. No special tokens are added.
        end_id: The token ID appended to each document.
        by_word: Encode each distinct word once, which is several times faster. The output is
            identical only if the tokenizer splits on whitespace and discards it.
    """

    tokenizer_path: str
    end_id: int
    by_word: bool = False


def write_tokens(
    docs_df: DataFrame,
    folder: str,
    encoding: EncodingConfig,
    *,
    sample_size: int = 2000,
    dictionary_bytes: int = 110 << 10,
) -> None:
    """Tokenize documents into a new store in ``folder``, which must be accessible to all executors.

    Every row is stored; null or empty text is stored as just the end token. Null document IDs sort
    last, and rows with the same document ID are adjacent. Empty input produces an empty store.

    Args:
        sample_size: Maximum number of documents used to train the dictionary. The sample affects
            only the compression ratio, not the stored tokens.
    """
    store = Folder(docs_df.sparkSession, folder)
    if store.exists("dictionary.zstd"):
        raise FileExistsError(f"{folder} already holds a token store, or part of one")
    definition = Path(encoding.tokenizer_path).read_bytes()
    serialiser = _Serialiser(definition, encoding.end_id, encoding.by_word)
    id_bytes = serialiser.id_type().itemsize
    texts_df = select_with_key(docs_df, text=TEXT)
    dictionary = _train_dictionary(
        _sample_short_texts(texts_df, serialiser, sample_size), dictionary_bytes
    )
    store.create("dictionary.zstd", dictionary)

    sorted_df = texts_df.repartitionByRange(*KEY).sortWithinPartitions(*KEY)
    with working_tables(docs_df.sparkSession, "token-index") as materialise:
        entries_df = materialise(
            _write_shards(sorted_df, store.full_path, serialiser, dictionary)
        )
        _with_global_offsets(entries_df).write.parquet(f"{store.path}/index")
    manifest = {
        "id_bytes": id_bytes,
        "end_id": encoding.end_id,
        "dictionary_sha256": sha256(dictionary).hexdigest(),
        "tokenizer_sha256": sha256(definition).hexdigest(),
    }
    store.create("manifest.json", json.dumps(manifest, indent=2))


def read_tokens(
    spark: SparkSession, folder: str, where: str = "true", *, packed: bool = False
) -> DataFrame:
    """Read the ``doc_id``, ``start``, ``n_tokens`` and ``ids`` of the documents in a store.

    ``start`` is the global token offset. Raises on a dictionary mismatch or a corrupt frame.

    Args:
        where: SQL predicate on the index. Only matching frames are read.
        packed: Return token IDs as binary (little-endian 32-bit integers) instead of as an array.
    """
    store = Folder(spark, folder)
    manifest = json.loads(store.read("manifest.json"))
    dictionary = store.read("dictionary.zstd")
    if sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary in {folder} is not the one that the store was made with"
        )
    root = store.full_path
    id_dtype = f"<u{manifest['id_bytes']}"

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for entries in chain.from_iterable(map(_group_contiguous_entries, batches)):
            frames = _read_frames(root, entries)
            rows = [
                np.frombuffer(decompressor.decompress(frame), id_dtype)
                for frame in frames
            ]
            token_counts = np.fromiter(map(len, rows), np.int64)
            ids = Ragged.of_sizes(np.concatenate(rows).astype("<i4"), token_counts)
            yield {
                "doc_id": entries["doc_id"],
                "start": entries["start"],
                "n_tokens": token_counts,
                "ids": [row.tobytes() for row in ids] if packed else ids.to_arrow(),
            }

    index_df = spark.read.parquet(f"{store.path}/index").filter(where)
    spark_type = "binary" if packed else "array<int>"
    return map_partitions(
        index_df,
        read_partition,
        f"doc_id bigint, start bigint, n_tokens bigint, ids {spark_type}",
    )


class _Encoder:
    """Wrapper around a loaded tokenizer, cached once per worker process."""

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._separator = self.whole([_WORD_SEPARATOR])[0]
        self._memo = WordTokenCache(self._encode_words)

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, np.int32) for encoding in encodings]

    def by_word(self, texts: pa.Array) -> Ragged:
        return self._memo.ids(split_words(texts))

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode each batch of words as one string to halve the cost, then split on the separator."""
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            (ids,) = self.whole([f" {_WORD_SEPARATOR} ".join(batch)])
            sep_indices = np.flatnonzero(np.isin(ids, self._separator))
            if len(self._separator) == 1 and len(sep_indices) == len(batch) - 1:
                data, bounds = ids.tobytes(), [
                    -4,
                    *(sep_indices * 4).tolist(),
                    ids.nbytes,
                ]
                yield from [
                    data[prev_sep + 4 : next_sep]
                    for prev_sep, next_sep in pairwise(bounds)
                ]
            else:
                yield from (word_ids.tobytes() for word_ids in self.whole(batch))


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> _Encoder:
    return _Encoder(definition)


class _Serialiser(NamedTuple):
    """Serialises texts as token ID bytes. Shipped to executors with the tokenizer definition."""

    definition: bytes
    end_id: int
    by_word: bool

    def id_type(self) -> np.dtype:
        max_id = max(self.end_id, _get_max_token_id(self.definition))
        return np.dtype("<u2" if max_id < 2**16 else "<u4")

    def __call__(self, texts: pa.Array) -> list[bytes]:
        encoder = _get_encoder(self.definition)
        id_dtype = self.id_type()
        rows = (
            encoder.by_word(texts) if self.by_word else encoder.whole(texts.to_pylist())
        )
        end_bytes = np.array(self.end_id, id_dtype).tobytes()
        return [ids.astype(id_dtype).tobytes() + end_bytes for ids in rows]


@lru_cache(maxsize=1)
def _get_max_token_id(definition: bytes) -> int:
    return max(_get_encoder(definition).tokenizer.get_vocab().values())


def _sample_short_texts(
    texts_df: DataFrame, serialiser: _Serialiser, size: int
) -> list[bytes]:
    """Sample up to ``size`` short texts by hash and return their serialised token IDs."""
    modulus = max(1, texts_df.count() // (2 * size))
    candidates_df = texts_df.filter(
        f"pmod(xxhash64(doc_no, text_hash), {modulus}) = 0"
        f" AND octet_length(text) <= {SHORT_TEXT_BYTES}"
    )
    sample_df = candidates_df.orderBy("text_hash").limit(size)
    serialised_df = map_chunks(
        sample_df, lambda batch: {"ids": serialiser(batch["text"])}, "ids binary"
    )
    return [bytes(row.ids) for row in serialised_df.collect()]


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the raw samples as the dictionary.
        return b"".join(samples)[-size:]


def _write_shards(
    sorted_df: DataFrame, root: str, serialiser: _Serialiser, dictionary: bytes
) -> DataFrame:
    """Write one shard per task and return index entries with shard-relative token offsets."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        shard = f"{partition_id:06d}-{uuid4().hex}.bin"
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        fs, shard_dir = _resolve_shard_folder(root)
        fs.create_dir(shard_dir)
        token_offset = byte_offset = 0
        with fs.open_output_stream(f"{shard_dir}/{shard}") as file:
            for batch in chunks(chain([first_batch], batches)):
                serialised = serialiser(batch["text"])
                frames = list(map(compressor.compress, serialised))
                file.write(b"".join(frames))
                token_counts = (
                    np.fromiter(map(len, serialised), int)
                    // serialiser.id_type().itemsize
                )
                frame_lengths = np.fromiter(map(len, frames), int)
                yield {
                    "part": [partition_id] * len(frames),
                    "doc_no": batch["doc_no"],
                    "start": token_offset + sizes_to_offsets(token_counts)[:-1],
                    "n_tokens": token_counts,
                    "shard": [shard] * len(frames),
                    "offset": byte_offset + sizes_to_offsets(frame_lengths)[:-1],
                    "length": frame_lengths,
                }
                token_offset, byte_offset = (
                    token_offset + token_counts.sum(),
                    byte_offset + frame_lengths.sum(),
                )

    entry_schema = "start long, n_tokens long, shard string, offset long, length long"
    return map_partitions(
        sorted_df, write_partition, f"part int, doc_no long, {entry_schema}"
    )


def _with_global_offsets(entries_df: DataFrame) -> DataFrame:
    """Build the index with global token offsets, using a running total per shard, not per document."""
    totals_df = entries_df.groupBy("part").agg(*exprs(total="sum(n_tokens)"))
    offsets_df = project(
        totals_df, "part", earlier="sum(total) OVER (ORDER BY part) - total"
    )
    return (
        entries_df.join(offsets_df, "part")
        .selectExpr(
            f"nullif(doc_no, {NULL_DOC_NO}) AS doc_id",
            "earlier + start AS start",
            *("n_tokens", "shard", "offset", "length"),
        )
        .repartition(max(1, totals_df.count()), "shard")
        .sortWithinPartitions("start")
    )


def _group_contiguous_entries(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield size-bounded groups of index entries whose frames are contiguous within a shard."""
    gaps = (
        entries["offset"].to_numpy()
        - sizes_to_offsets(entries["length"].to_numpy())[:-1]
    )
    shard_codes = entries["shard"].dictionary_encode().indices.to_numpy()
    run_starts = np.flatnonzero(run_start_mask(gaps) | run_start_mask(shard_codes))
    for start, stop in pairwise([*run_starts.tolist(), len(entries)]):
        run = entries[start:stop]
        yield from (
            run[chunk]
            for chunk in slice_by_size(run["n_tokens"].to_numpy(), _IDS_PER_READ)
        )


def _read_frames(root: str, entries: pa.RecordBatch) -> list[bytes]:
    fs, shard_dir = _resolve_shard_folder(root)
    bounds = sizes_to_offsets(entries["length"].to_numpy()).tolist()
    with fs.open_input_file(f"{shard_dir}/{entries['shard'][0]}") as file:
        data = file.read_at(bounds[-1], entries["offset"][0].as_py())
    return [data[start:stop] for start, stop in pairwise(bounds)]


@lru_cache(maxsize=1)
def _resolve_shard_folder(root: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and shard directory, mapping Hadoop's s3a scheme to Arrow's s3."""
    return FileSystem.from_uri(
        quote(f"{root.replace('s3a://', 's3://', 1)}/shards", safe="/:@")
    )
