"""Read and write token ids as flat binary files that a trainer can memory-map.

A dataset is a folder of shards and a manifest. Read in manifest order, the shards hold all documents by ascending id:

    <shard>.bin   token ids, little-endian unsigned, 16-bit if the vocabulary fits and 32-bit otherwise
    <shard>.idx   little-endian unsigned 64-bit token offsets: the start of each document, plus the end of the last
    <shard>.doc   document ids, little-endian signed 64-bit; null ids sort first and are counted but not stored
    manifest/     Parquet with one row per shard, where ``base`` is the number of tokens in all earlier shards

Each task attempt writes to unique file names, and the manifest is written last, listing only successful attempts.
Retried and speculative tasks therefore cannot corrupt a dataset, and a dataset without a manifest is treated as absent.
"""

import uuid
from collections.abc import Iterator
from itertools import accumulate, chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from tillwatch.llm.batches import to_binary_array, slice_by_size
from tillwatch.llm.expressions import valid_utf8_text
from tillwatch.llm.tokenizing import ID_TYPE, EncodedBatch, Encoder, Vocabulary
from tillwatch.session import parallelism
from tillwatch.sources.files import exists, to_qualified_url, write_parquet_if_absent

SHARDS_SCHEMA = "shard_no long, name string, id_bytes long, documents long, null_ids long, tokens long"
MANIFEST_SCHEMA = f"{SHARDS_SCHEMA}, base long"
DOCUMENTS_PER_SHARD = 10_000
_TOKENS_PER_BATCH = 2 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    eos_id: int,
    vocab_path: str | None = None,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Tokenize each text without truncation, append ``eos_id``, write the dataset and return its manifest.

    The folder must be accessible to all executors and must not already contain a dataset. A null or empty text is
    encoded as just ``eos_id``. Duplicate rows are all written; rows with the same id are ordered by text hash.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a token dataset")
    url = to_qualified_url(spark, folder)
    vocabulary = Vocabulary(vocab_path)
    id_bytes = 2 if max(eos_id + 1, len(vocabulary)) <= 2**16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            yield _write_shard(
                Encoder(vocabulary).documents(chain([first_batch], batches), eos_id),
                url,
                id_bytes,
            )

    # The row number only spreads identical rows across partitions, so it does not affect the data written.
    rows = docs.select(
        col("doc_id").cast("long"),
        valid_utf8_text(),
        monotonically_increasing_id().alias("row_no"),
    )
    sort_keys = ["doc_id", xxhash64("text"), "row_no"]
    partition_count = max(
        spark.sparkContext.defaultParallelism, ceil(docs.count() / documents_per_shard)
    )
    sorted_rows = rows.repartitionByRange(
        partition_count, *sort_keys
    ).sortWithinPartitions(*sort_keys[:2])
    shards = (
        sorted_rows.mapInArrow(write_partition, SHARDS_SCHEMA)
        .toArrow()
        .sort_by("shard_no")
    )
    base_offsets = pa.array(
        accumulate(shards["tokens"].to_pylist(), initial=0), pa.int64()
    )[:-1]
    manifest = spark.createDataFrame(
        shards.append_column("base", base_offsets), MANIFEST_SCHEMA
    )
    write_parquet_if_absent(spark, manifest.repartition(1).write, f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset's manifest, which has one row per shard."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary value of packed little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    url = to_qualified_url(spark, folder)
    manifest = read_manifest(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from Shard(url, entry).batches()

    partitioned = manifest.repartition(
        max(1, min(manifest.count(), 64 * parallelism(spark)))
    )
    return partitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class Shard:
    """Reader for one shard, given the dataset URL and its manifest entry. ``shard[n]`` returns document n's token ids.

    Files on a mounted file system are memory-mapped. Files in a remote store are fetched with range reads.
    """

    def __init__(self, url: str, entry: dict):
        fs, folder = FileSystem.from_uri(url)
        open_file = (
            pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
        )
        stem = f"{folder}/{entry['name']}"
        self.base = entry["base"]
        self.offsets = np.frombuffer(
            open_file(f"{stem}.idx").read_buffer(), "<u8"
        ).view("<i8")
        non_null_ids = pa.array(
            np.frombuffer(open_file(f"{stem}.doc").read_buffer(), "<i8")
        )
        self.doc_ids = pa.concat_arrays(
            [pa.nulls(entry["null_ids"], pa.int64()), non_null_ids]
        )
        self._type = np.dtype(f"<u{entry['id_bytes']}")
        self._tokens = open_file(f"{stem}.bin")
        counts_match = len(self.doc_ids) == len(self.offsets) - 1 == entry["documents"]
        if (
            not counts_match
            or self._tokens.size() != entry["tokens"] * self._type.itemsize
        ):
            raise OSError(
                f"The files of {stem} do not have the sizes that the manifest states"
            )

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, index: int) -> np.ndarray:
        index = range(len(self))[index]
        return self.tokens(self.offsets[index], self.offsets[index + 1])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in the shard-relative range ``[start, stop)``."""
        self._tokens.seek(start * self._type.itemsize)
        return np.frombuffer(
            self._tokens.read_buffer((stop - start) * self._type.itemsize), self._type
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield this shard's documents as record batches with the ``read_token_files`` schema."""
        for chunk in slice_by_size(np.diff(self.offsets), _TOKENS_PER_BATCH):
            offsets = self.offsets[chunk.start : chunk.stop + 1]
            ids = to_binary_array(
                self.tokens(offsets[0], offsets[-1]).astype(ID_TYPE),
                offsets - offsets[0],
            )
            columns = {
                "doc_id": self.doc_ids[chunk],
                "start": self.base + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(columns | {"ids": ids.cast(pa.binary())})


def _write_shard(
    batches: Iterator[EncodedBatch], url: str, id_bytes: int
) -> pa.RecordBatch:
    shard_no = TaskContext.get().partitionId()
    name = f"shard-{shard_no:06d}-{uuid.uuid4().hex}"
    fs, folder = FileSystem.from_uri(url)
    fs.create_dir(folder)
    n_docs = n_null_ids = n_tokens = 0
    with (
        fs.open_output_stream(f"{folder}/{name}.bin") as token_file,
        fs.open_output_stream(f"{folder}/{name}.idx") as offset_file,
        fs.open_output_stream(f"{folder}/{name}.doc") as doc_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for doc_ids, ids, offsets in batches:
            token_file.write(ids.astype(f"<u{id_bytes}"))
            offset_file.write((n_tokens + offsets[1:]).astype("<u8"))
            doc_file.write(doc_ids.drop_null().to_numpy().astype("<i8"))
            n_docs, n_null_ids, n_tokens = (
                n_docs + len(doc_ids),
                n_null_ids + doc_ids.null_count,
                n_tokens + len(ids),
            )
    entry = {"shard_no": shard_no, "name": name, "id_bytes": id_bytes}
    return pa.RecordBatch.from_pylist(
        [entry | {"documents": n_docs, "null_ids": n_null_ids, "tokens": n_tokens}]
    )
