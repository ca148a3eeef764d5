"""Compressed binary storage for a tokenized corpus, with random access by token offset.

A corpus is a directory with ``shards/*.pfor`` and a Parquet ``manifest`` that lists each shard with
its global token offset. Shards are little-endian and have the following layout:

    data: concatenated token IDs of all documents, in patched frame-of-reference blocks (``pfor``)
    block index: the start offset of each block and the end offset of the last, 8 bytes each
    document index, per document: doc_id, 8 bytes | null flag, 1 | token count, 4
    footer: block count, 8 bytes | document count, 8 | ``TLPFOR01``

Executors read and write shards directly, so the directory must be on a file system accessible to
both Spark and Arrow. Each task attempt writes to a unique file name, and only files in the
committed manifest belong to the corpus, so a lost executor leaves at worst an orphan file.
"""

import struct
from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from textlens.executors import resolve_arrow_path
from textlens.filesystem import Location
from textlens.llm.arrays import lengths_to_offsets
from textlens.llm.documents import text_bytes
from textlens.llm.pfor import IDS_PER_BLOCK, decode_blocks, encode_blocks
from textlens.llm.tasks import iter_blocks, map_partitions
from textlens.llm.tokenizer import ID_DTYPE, broadcast_tokenizer, worker_encoder
from textlens.scratch import materialize

_SHARD_SCHEMA = "shard int, file string, n_docs long, n_tokens long, n_bytes long"
MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, start long"

_MAGIC = b"TLPFOR01"
_FOOTER = struct.Struct("<qq8s")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])
_ID_BATCH_SIZE = 1 << 18


class ShardWriter:
    """Appends documents to a shard. Only the block and document indexes are kept in memory."""

    def __init__(self, sink: pa.NativeFile, percentile: float):
        self._sink = sink
        self._percentile = percentile
        self._pending = np.empty(0, ID_DTYPE)
        self._block_starts: list[np.ndarray] = []
        self._documents: list[np.ndarray] = []

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
        fields = [doc_ids.fill_null(0).to_numpy(), is_null, np.diff(offsets)]
        self._documents.append(np.rec.fromarrays(fields, _DOCUMENT_DTYPE))
        token_ids = np.concatenate([self._pending, token_ids])
        full_blocks, self._pending = np.split(
            token_ids, [len(token_ids) - len(token_ids) % IDS_PER_BLOCK]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> tuple[int, int, int]:
        """Flush, write the indexes and footer, and return the document, token and byte counts."""
        self._write_blocks(self._pending)
        block_index = np.concatenate([*self._block_starts, [self._sink.tell()]]).astype(
            "<i8"
        )
        documents = np.concatenate(self._documents)
        self._sink.write(block_index.tobytes() + documents.tobytes())
        self._sink.write(_FOOTER.pack(len(block_index) - 1, len(documents), _MAGIC))
        return len(documents), int(documents["n_tokens"].sum()), self._sink.tell()

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        for start in range(0, len(token_ids), _ID_BATCH_SIZE):
            data, block_starts = encode_blocks(
                token_ids[start : start + _ID_BATCH_SIZE], self._percentile
            )
            self._block_starts.append(block_starts + self._sink.tell())
            self._sink.write(data)


class ShardReader:
    """Random-access reader for one shard. ``offsets`` holds the token offset of each document."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - _FOOTER.size
        footer = source.read_at(_FOOTER.size, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        n_blocks, n_docs, _ = _FOOTER.unpack(footer)
        index_size = 8 * (n_blocks + 1) + _DOCUMENT_DTYPE.itemsize * n_docs
        indexes = source.read_at(index_size, footer_offset - index_size)
        self._block_starts = np.frombuffer(indexes, "<i8", n_blocks + 1)
        documents = np.frombuffer(indexes, _DOCUMENT_DTYPE, offset=8 * (n_blocks + 1))
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["is_null"].copy()
        )
        self.offsets = lengths_to_offsets(documents["n_tokens"])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs in ``[start, end)``, reading only the blocks that contain them."""
        first_block, offset_in_block = divmod(start, IDS_PER_BLOCK)
        block_offsets = self._block_starts[first_block : -(-end // IDS_PER_BLOCK) + 1]
        data = np.frombuffer(
            self._source.read_at(
                block_offsets[-1] - block_offsets[0], block_offsets[0]
            ),
            np.uint8,
        )
        return decode_blocks(data, block_offsets[:-1] - block_offsets[0])[
            offset_in_block : offset_in_block + end - start
        ]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, percentile: float = 90
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them sorted by ``doc_id``.

    Each block is packed at the bit width that fits ``percentile`` percent of its token IDs.
    ``path`` must not already contain a corpus. One shard is written per non-empty range partition.

    A null or empty text is written as just ``end_id``, and long texts are not truncated. Every row
    is written, including duplicates. Null document IDs sort first, and ties are broken by a hash of
    the text. Empty input produces a corpus with no shards. Other columns are not read.
    """
    if not 0 < percentile <= 100:
        raise ValueError(
            f"percentile must be above 0 and at most 100, not {percentile}"
        )
    spark = docs.sparkSession
    if Location(spark, f"{path}/manifest").exists():
        raise FileExistsError(path)
    shards_dir = Location(spark, f"{path}/shards")
    shards_dir.make_folder()
    shards_uri = shards_dir.qualified()
    definition = broadcast_tokenizer(spark, tokenizer_path)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        blocks = iter_blocks(batches)
        if (first_block := next(blocks, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"{shard_id:06d}-{uuid4().hex}.pfor"
        fs, file_path = resolve_arrow_path(f"{shards_uri}/{file_name}")
        with fs.open_output_stream(file_path) as sink:
            writer = ShardWriter(sink, percentile)
            for texts, doc_ids in chain([first_block], blocks):
                writer.append(
                    doc_ids, *worker_encoder(definition.value).encode(texts, end_id)
                )
            shard_stats = writer.finish()
        yield [[value] for value in (shard_id, file_name, *shard_stats)]

    texts_df = docs.select(text_bytes().alias("text"), col("doc_id").cast("long"))
    sort_keys = col("doc_id"), xxhash64("text")
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards_df = materialize(map_partitions(sorted_df, write_shard, _SHARD_SCHEMA))
    # An unpartitioned window is safe here because there is only one row per shard.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards_df.withColumn("start", start_offset).write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a tokenized corpus using one task per shard.

    Returns one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens``
    and ``ids`` (the token IDs as little-endian unsigned 32-bit integers).
    """
    shards_uri = Location(spark, f"{path}/shards").qualified()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, file_path = resolve_arrow_path(f"{shards_uri}/{shard['file']}")
            with fs.open_input_file(file_path) as source:
                yield from _documents(ShardReader(source), shard["start"])

    manifest_df = read_manifest(spark, path)
    (max_shard_id,) = manifest_df.agg(F.max("shard")).first()
    partitioned_df = manifest_df.repartitionById((max_shard_id or 0) + 1, "shard")
    return map_partitions(
        partitioned_df,
        read_shards,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _documents(reader: ShardReader, shard_offset: int) -> Iterator[tuple]:
    batch_ids = reader.offsets[:-1] // _ID_BATCH_SIZE
    boundaries = [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(batch_ids)]
    for start, end in zip(boundaries, boundaries[1:]):
        offsets = reader.offsets[start : end + 1]
        token_ids = np.split(
            reader.ids(offsets[0], offsets[-1]), offsets[1:-1] - offsets[0]
        )
        encoded = [doc_tokens.tobytes() for doc_tokens in token_ids]
        yield reader.doc_ids[start:end], offsets[:-1] + shard_offset, np.diff(
            offsets
        ), encoded
