"""A compressed token id store with random access by document.

Short documents compress poorly alone, so all share one Zstandard dictionary. Directory layout:

- `dictionary.zstd`: the dictionary, trained on serialized id arrays;
- `shards/*.bin`: a header (magic bytes `QLTS`, a one-byte id width and the dictionary's SHA-256),
  then one checksummed frame of little-endian ids per document, in ascending order of `doc_id`;
- `index/`: a Parquet table with each document's `doc_id`, `start` (its global token offset),
  `n_tokens`, and the `shard`, `offset` and `size` of its frame.

Each task attempt writes a uniquely named shard. The index is written last and references only
shards from successful attempts, so failed or retried tasks can't corrupt a store.
"""

import hashlib
import os
import uuid
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64, zeroifnull

from questlens.llm.batch_tokenizer import BatchTokenizer
from questlens.llm.batches import (
    to_list_array,
    limit_batch_bytes,
    balanced_slices,
    flatten,
    lengths_to_offsets,
)
from questlens.llm.corpus import broadcast_if_small, select_texts
from questlens.sources.folders import Folder
from questlens.workspace import materialize

_MAGIC = b"QLTS"
_HEADER_BYTES = len(_MAGIC) + 1 + hashlib.sha256().digest_size
_DICTIONARY_FILE = "dictionary.zstd"
_INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, shard string, offset long, size long"
)

_BATCH_BYTES = 18 << 20
_MAX_READ_BATCH_IDS = 2_000_000
_SHORT_DOCUMENT_BYTES = 4096
_MAX_BROADCAST_SHARDS = 500_000


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    dictionary_bytes: int = 64 << 10,
    dictionary_samples: int = 1000,
) -> None:
    """Tokenize every `text`, append `end_id`, and write a new store on shared storage.

    The dictionary is trained on at most `dictionary_samples` documents of up to 4 KB; it affects
    only the size of the store. Null or empty text is stored as just `end_id`, and long texts are
    not truncated. Null ids sort first, and rows with duplicate ids are all stored, ordered by a
    hash of their text. Empty input produces an empty store. Other columns are ignored.
    """
    rows = documents.select(col("doc_id").cast("long"), "text")
    uri = Folder(documents.sparkSession, path).uri
    fs, root = FileSystem.from_uri(uri)
    if fs.get_file_info(f"{root}/{_DICTIONARY_FILE}").type != FileType.NotFound:
        raise FileExistsError(f"{path} already holds a token store.")

    serializer = _TokenSerializer(
        Path(tokenizer_file).read_text(encoding="utf-8"), end_id
    )
    dictionary = _train_dictionary(
        rows, serializer, dictionary_bytes, dictionary_samples
    )
    fs.create_dir(f"{root}/shards")
    with fs.open_output_stream(f"{root}/{_DICTIONARY_FILE}", compression=None) as file:
        file.write(dictionary)

    sort_keys = ("doc_id", xxhash64("text"))
    sorted_rows = select_texts(
        rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )
    frames = sorted_rows.mapInArrow(
        _make_shard_writer(uri, serializer, dictionary), _INDEX_SCHEMA
    )
    frames = materialize(frames, "token-frames")
    # Shard names sort in document order, and there is one shard per task.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards = frames.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    shards = shards.select(
        "shard", zeroifnull(F.sum("n_tokens").over(preceding_shards)).alias("before")
    )
    shards = broadcast_if_small(
        materialize(shards, "token-shards"), _MAX_BROADCAST_SHARDS
    )
    index = frames.join(shards, "shard").withColumn(
        "start", col("start") + col("before")
    )
    index.select(*frames.columns).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's index. Filter or join it to select the documents to read."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_tokens(index: DataFrame, path: str, with_ids: bool = True) -> DataFrame:
    """Read only the frames in `index`, returning `doc_id`, `start`, `n_tokens`, `ids_crc32`, `ids`.

    `ids_crc32` is computed over the ids as little-endian 32-bit integers. Reading fails if a frame
    is corrupt or a shard was written with a different dictionary.
    """
    uri = Folder(index.sparkSession, path).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        with fs.open_input_file(f"{root}/{_DICTIONARY_FILE}") as file:
            dictionary = file.read()
        for batch in batches:
            for row_slice in balanced_slices(
                batch["n_tokens"].to_numpy(), _MAX_READ_BATCH_IDS
            ):
                entries = batch[row_slice]
                id_arrays = list(_read_frames(fs, root, dictionary, entries))
                lengths = [len(ids) for ids in id_arrays]
                columns = {
                    "doc_id": entries["doc_id"],
                    "start": entries["start"],
                    "n_tokens": lengths,
                    "ids_crc32": [crc32(ids) for ids in id_arrays],
                }
                if with_ids:
                    columns["ids"] = to_list_array(
                        np.concatenate(id_arrays), lengths_to_offsets(lengths)
                    )
                yield pa.record_batch(columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    entries = index.select("doc_id", "start", "n_tokens", "shard", "offset", "size")
    return entries.mapInArrow(
        read_partition, f"{schema}, ids array<int>" if with_ids else schema
    )


class _TokenSerializer:
    """Tokenizes texts and serializes each token id array to bytes."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = BatchTokenizer(tokenizer_json)
        self.id_bytes = 2 if max(end_id, self._tokenizer.greatest_id) < 2**16 else 4
        self._end = end_id.to_bytes(self.id_bytes, "little")

    def __call__(self, texts: pa.Array) -> list[bytes]:
        ids, lengths = flatten(self._tokenizer.encode(texts))
        id_arrays = np.split(ids.astype(f"<u{self.id_bytes}"), np.cumsum(lengths))[:-1]
        return [id_array.tobytes() + self._end for id_array in id_arrays]


def _train_dictionary(
    rows: DataFrame, serializer: _TokenSerializer, size: int, n_samples: int
) -> bytes:
    sample_key = pmod(xxhash64("doc_id", "text"), lit(max(rows.count(), 1)))
    is_short = octet_length("text") <= _SHORT_DOCUMENT_BYTES
    sampled_rows = select_texts(
        rows.filter(is_short & (sample_key < 2 * n_samples))
    ).orderBy(sample_key, "text")
    samples = serializer(
        pa.array([row.text for row in sampled_rows.take(n_samples)], pa.string())
    )
    try:
        return zstandard.train_dictionary(size, samples, k=200, d=6).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data; Zstandard accepts any bytes as a raw content dictionary.
        return b"".join(samples)[:size]


def _make_shard_writer(
    uri: str, serializer: _TokenSerializer, dictionary: bytes
) -> Callable:
    """Return a function that writes a partition as one shard and yields its index rows.

    `start` is relative to the beginning of the shard.
    """
    header = _MAGIC + bytes([serializer.id_bytes]) + hashlib.sha256(dictionary).digest()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = limit_batch_bytes(batches, _BATCH_BYTES)
        first_batch = next(batches, None)
        if first_batch is None:
            return
        # Disable tokenizer parallelism by default, since each task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            dict_data=compression_dict, write_checksum=True, write_dict_id=False
        )
        fs, root = FileSystem.from_uri(uri)
        shard = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
        with fs.open_output_stream(f"{root}/shards/{shard}") as file:
            file.write(header)
            tokens_written = 0
            for batch in chain([first_batch], batches):
                payloads = serializer(batch["text"])
                frames = [compressor.compress(payload) for payload in payloads]
                starts = (
                    tokens_written
                    + lengths_to_offsets(list(map(len, payloads)))
                    // serializer.id_bytes
                )
                offsets = file.tell() + lengths_to_offsets(list(map(len, frames)))
                file.write(b"".join(frames))
                tokens_written = starts[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "start": starts[:-1],
                        "n_tokens": np.diff(starts),
                        "shard": pa.repeat(
                            pa.scalar(shard, batch["text"].type), len(batch)
                        ),
                        "offset": offsets[:-1],
                        "size": np.diff(offsets),
                    }
                )

    return write_partition


def _read_frames(
    fs: FileSystem, root: str, dictionary: bytes, entries: pa.RecordBatch
) -> Iterator[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )
    digest = hashlib.sha256(dictionary).digest()
    for shard, frames in groupby(entries.to_pylist(), lambda entry: entry["shard"]):
        with fs.open_input_file(f"{root}/shards/{shard}") as file:
            header = file.read(_HEADER_BYTES)
            if not (header.startswith(_MAGIC) and header.endswith(digest)):
                raise ValueError(
                    f"Shard {shard} wasn't written with this store's dictionary."
                )
            for frame in frames:
                payload = decompressor.decompress(
                    file.read_at(frame["size"], frame["offset"])
                )
                yield np.frombuffer(payload, f"<u{header[len(_MAGIC)]}").astype("<i4")
