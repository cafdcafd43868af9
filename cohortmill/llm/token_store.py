"""On-disk storage for token ids: one zstandard frame per document, compressed with a shared dictionary.

A store is a directory of three tables, written by Spark so any file system works and failed tasks leave no output:

- ``dictionary``: the trained dictionary and the tokenizer version.
- ``blocks``: consecutive documents in ascending doc_id order. ``frames`` holds their concatenated frames, ``offsets``
  indexes into it, and ``dictionary_sha256`` identifies the required dictionary. A frame holds little-endian unsigned
  integers of ``id_bytes`` bytes: two if the token ids fit, otherwise four.
- ``parts``: for each write partition, the global token offset of its first block.

The shared dictionary lets even short documents compress well individually, so each can be read independently.
"""

import hashlib
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    asc,
    asc_nulls_last,
    col,
    lit,
    spark_partition_id,
    struct,
    substring,
)

from cohortmill.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    chunk_by_size,
    split_batches,
)
from cohortmill.llm.tables import bounded_sample, select_id_and_text
from cohortmill.llm.tokenization import Encoder, TokenizerFile, append_end_id
from cohortmill.operators.joins import dimension_join
from cohortmill.runtime import create_small_dataframe

_BLOCK_BYTES = 2**18
_MAX_SAMPLE_BYTES = 2**13

_BLOCKS_SCHEMA = """dictionary_sha256 string, id_bytes long, first_doc_id long, last_doc_id long, start_in_part long,
    block_tokens long, doc_ids array<long>, n_tokens array<long>, offsets array<long>, frames binary"""
_DOCUMENTS_SCHEMA = (
    "doc_id long, start long, n_tokens long, ids binary, frame_bytes long"
)

# The frames are already compressed. Small pages and row groups let a lookup skip most of a file.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary#frames": "false",
    "parquet.column.statistics.enabled#frames": "false",
}


@dataclass(frozen=True)
class TokenStore:
    """A compressed token store in a directory accessible to all executors."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer: TokenizerFile,
        end_id: int,
        sample_size: int = 2000,
        dictionary_bytes: int = 2**16,
        level: int = 3,
    ) -> "TokenStore":
        """Tokenize every text, append ``end_id``, and write a new store. An existing store is never overwritten.

        The dictionary is trained on up to 8 KB of token ids from each of at most ``sample_size`` documents, and is empty
        if there are too few samples. Null or empty text is stored as just ``end_id``. Every row is stored as a document:
        rows with the same doc_id are ordered by text, and null ids sort last. Other columns are ignored. Empty input
        gives an empty store.
        """
        texts = select_id_and_text(docs)
        get_encoder = tokenizer.on_workers(self.spark)
        sample = bounded_sample(texts, struct("doc_id", "text"), sample_size)
        dictionary = _train_dictionary(
            sample, get_encoder, end_id, dictionary_bytes, level
        )
        header = {"dictionary": dictionary, "tokenizer_version": tokenizer.version}
        create_small_dataframe(
            self.spark, [header], "dictionary binary, tokenizer_version string"
        ).write.parquet(f"{self.folder}/dictionary")

        sort_keys = [asc_nulls_last("doc_id"), asc("text")]
        sorted_df = texts.repartitionByRange(
            sort_keys[0], substring("text", 1, 64)
        ).sortWithinPartitions(*sort_keys)
        blocks = sorted_df.mapInArrow(
            lambda batches: _compress(
                batches, get_encoder(), end_id, dictionary, level
            ),
            _BLOCKS_SCHEMA,
        )
        blocks.withColumn("part", spark_partition_id()).write.options(
            **_BLOCK_WRITE_OPTIONS
        ).parquet(f"{self.folder}/blocks")

        tokens_by_part = dict(
            sorted(self._blocks().groupBy("part").agg(F.sum("block_tokens")).collect())
        )
        part_starts = zip(
            tokens_by_part, accumulate(tokens_by_part.values(), initial=0)
        )
        parts = [{"part": part, "part_start": start} for part, start in part_starts]
        create_small_dataframe(self.spark, parts, "part int, part_start long").coalesce(
            1
        ).write.parquet(f"{self.folder}/parts")
        return self

    def read(self, doc_ids: Collection[int] | None = None) -> DataFrame:
        """Read all documents, or a small set selected by ``doc_ids``. Only the requested frames are decompressed.

        Returns doc_id, start (the global token offset), n_tokens, ``ids`` as little-endian 32-bit integers, and
        frame_bytes. A mismatched dictionary or a corrupt frame raises an error.
        """
        dictionary = bytes(
            self.spark.read.parquet(f"{self.folder}/dictionary").first()["dictionary"]
        )
        blocks, requested_ids = self._blocks(), None
        if doc_ids is not None:
            requested_ids = pa.array(sorted(doc_ids), pa.int64())
            min_doc_id = min(doc_ids, default=0)
            max_doc_id = max(doc_ids, default=0)
            blocks = blocks.filter(
                (col("first_doc_id") <= max_doc_id) & (col("last_doc_id") >= min_doc_id)
            )
            blocks = blocks.filter(
                arrays_overlap("doc_ids", lit(list(doc_ids)).cast("array<long>"))
            )
        joined_df = dimension_join(
            blocks, self.spark.read.parquet(f"{self.folder}/parts"), ["part"]
        )
        return joined_df.mapInArrow(
            lambda batches: _decompress(batches, dictionary, requested_ids),
            _DOCUMENTS_SCHEMA,
        )

    def _blocks(self) -> DataFrame:
        return self.spark.read.schema(f"{_BLOCKS_SCHEMA}, part int").parquet(
            f"{self.folder}/blocks"
        )


def _serialize_token_ids(encoded: pa.ListArray, end_id: int) -> list[np.ndarray]:
    """Return each document's token ids plus ``end_id``, in the narrowest dtype that fits the whole batch."""
    ids, offsets = append_end_id(encoded, end_id)
    ids = ids.astype("<u2") if ids.max() < 2**16 else ids
    return [ids[start:stop] for start, stop in pairwise(offsets.tolist())]


def _train_dictionary(
    sample: DataFrame,
    get_encoder: Callable[[], Encoder],
    end_id: int,
    size: int,
    level: int,
) -> bytes:
    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            documents = _serialize_token_ids(get_encoder()(batch["text"]), end_id)
            yield pa.record_batch(
                {"ids": [ids.tobytes()[:_MAX_SAMPLE_BYTES] for ids in documents]}
            )

    training_samples = [
        bytes(row.ids) for row in sample.mapInArrow(serialize, "ids binary").collect()
    ]
    try:
        return zstandard.train_dictionary(
            size, training_samples, k=256, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compress(
    batches: Iterator[pa.RecordBatch],
    encode: Encoder,
    end_id: int,
    dictionary: bytes,
    level: int,
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    digest = hashlib.sha256(dictionary).hexdigest()
    token_offset = 0
    for batch in split_batches(batches):
        documents = _serialize_token_ids(encode(batch["text"]), end_id)
        frames = [compressor.compress(ids) for ids in documents]
        n_tokens, frame_sizes = (
            np.fromiter(map(len, items), np.int64) for items in (documents, frames)
        )
        for rows in chunk_by_size(frame_sizes, _BLOCK_BYTES):
            doc_ids = batch["doc_id"][rows]
            block_tokens = int(n_tokens[rows].sum())
            block = {
                "dictionary_sha256": digest,
                "id_bytes": documents[0].itemsize,
                "first_doc_id": pc.min(doc_ids),
                "last_doc_id": pc.max(doc_ids),
                "start_in_part": token_offset,
                "block_tokens": block_tokens,
                "doc_ids": pa.scalar(doc_ids, pa.list_(pa.int64())),
                "n_tokens": n_tokens[rows],
                "offsets": sizes_to_offsets(frame_sizes[rows]),
                "frames": b"".join(frames[rows]),
            }
            yield pa.RecordBatch.from_pylist([block])
            token_offset += block_tokens


def _decompress(
    batches: Iterator[pa.RecordBatch], dictionary: bytes, requested_ids: pa.Array | None
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    digest = hashlib.sha256(dictionary).hexdigest()
    for batch in batches:
        for block in batch.to_struct_array():
            if block["dictionary_sha256"].as_py() != digest:
                raise ValueError(
                    "the blocks were compressed with another dictionary than the store holds"
                )
            doc_ids, frames = block["doc_ids"].values, memoryview(
                block["frames"].as_buffer()
            )
            offsets, n_tokens = (
                block["offsets"].values.to_numpy(),
                block["n_tokens"].values.to_numpy(),
            )
            rows = (
                np.arange(len(doc_ids))
                if requested_ids is None
                else np.flatnonzero(pc.is_in(doc_ids, requested_ids))
            )
            documents = [
                decompressor.decompress(frames[offsets[row] : offsets[row + 1]])
                for row in rows
            ]
            id_bytes = block["id_bytes"].as_py()
            token_counts = np.fromiter(map(len, documents), np.int64) // id_bytes
            ids = np.frombuffer(b"".join(documents), f"<u{id_bytes}").astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(rows),
                    "start": block["part_start"].as_py()
                    + block["start_in_part"].as_py()
                    + sizes_to_offsets(n_tokens)[rows],
                    "n_tokens": token_counts,
                    "ids": binary_array(ids, sizes_to_offsets(token_counts)),
                    "frame_bytes": np.diff(offsets)[rows],
                }
            )
