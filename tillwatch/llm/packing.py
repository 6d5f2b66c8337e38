"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

``chunk_documents`` tokenizes, ``pack_chunks`` assigns each chunk a sequence and offset, and ``assemble_sequences``
concatenates the token IDs.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillwatch.llm.batches import to_binary_array, explode_counts, sizes_to_offsets
from tillwatch.llm.bin_search import pack_items
from tillwatch.llm.expressions import valid_utf8_text
from tillwatch.llm.tokenizing import Encoder, Vocabulary
from tillwatch.operators.joins import unique_column_name
from tillwatch.session import parallelism, stored

CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
CHUNKS_PER_GROUP = 20_000

_TASKS_PER_CORE = 8
_PLACEMENT_SCHEMA = "key long, sequence_id long, offset long"


def chunk_documents(
    docs: DataFrame, capacity: int, end_id: int, vocabulary: str | None = None
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split the result into chunks of at most ``capacity`` tokens.

    Only a document's first chunk can be partial. Each row has ``doc_id``, ``piece`` (zero-based chunk index),
    ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32). A null or empty text
    yields one chunk containing only ``end_id``. Duplicate rows produce duplicate chunks.
    """
    if capacity < 1:
        raise ValueError("The capacity must be at least one token")
    vocab = Vocabulary(vocabulary)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in Encoder(vocab).documents(batches, end_id):
            doc_lengths = np.diff(offsets)
            chunk_counts = -(-doc_lengths // capacity)
            doc_indices, chunk_indices = explode_counts(chunk_counts)
            starts = np.maximum(
                0,
                doc_lengths[doc_indices]
                - (chunk_counts[doc_indices] - chunk_indices) * capacity,
            )
            boundaries = np.append(offsets[doc_indices] + starts, len(token_ids))
            columns = {
                "doc_id": doc_ids.take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": starts,
            }
            columns |= {
                "length": np.diff(boundaries),
                "ids": to_binary_array(token_ids, boundaries).cast(pa.binary()),
            }
            yield pa.record_batch(columns)

    return docs.select(col("doc_id").cast("long"), valid_utf8_text()).mapInArrow(
        chunk_batches, CHUNKS_SCHEMA
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, pieces_per_group: int = CHUNKS_PER_GROUP
) -> DataFrame:
    """Bin-pack chunks into contiguous sequences of at most ``capacity`` tokens, adding ``sequence_id`` and ``offset``.

    Every ``length`` must be between 1 and ``capacity``. Each full chunk gets its own sequence. Partial chunks are
    hashed into groups of about ``pieces_per_group``, which ``bin_search`` packs independently. Groups have similar
    length distributions regardless of input order or skew, so packing them separately costs little efficiency.
    Only lengths and row IDs are sent to Python. Duplicate rows are each placed separately.
    """
    id_col = unique_column_name("_piece_no", chunks)
    # Materialize first so that row IDs are assigned once and stay stable across task retries.
    indexed = stored(
        chunks.drop("sequence_id", "offset").withColumn(
            id_col, monotonically_increasing_id()
        )
    )
    length = col("length")
    is_invalid = length.isNull() | ~length.between(1, capacity)
    num_partial, num_invalid = indexed.agg(
        count_if(length < capacity), count_if(is_invalid)
    ).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} pieces do not have a length between 1 and {capacity}"
        )
    num_groups = max(1, ceil(num_partial / pieces_per_group))
    group_id = pmod(xxhash64(id_col), lit(num_groups)).cast("int")
    projected = indexed.filter(length < capacity).select(
        col(id_col).alias("key"), length.cast("long"), group_id.alias("group")
    )
    # Spark sizes partitions by bytes, so with rows this narrow it would assign too many groups to one task.
    partitioned = projected.repartitionById(
        min(num_groups, _TASKS_PER_CORE * parallelism(chunks.sparkSession)), "group"
    )
    placements = partitioned.groupBy("group").applyInArrow(
        lambda group: _place(group, capacity), _PLACEMENT_SCHEMA
    )
    packed = indexed.join(placements.withColumnRenamed("key", id_col), id_col, "left")
    placement_columns = {
        "sequence_id": coalesce("sequence_id", id_col),
        "offset": coalesce("offset", lit(0)),
    }
    return packed.withColumns(placement_columns).drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``length``, ``ids`` and ``pieces`` (chunk spans for attention masks)."""
    ids = expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    chunks = sort_array(collect_list(struct("offset", "length", "doc_id", "piece")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), ids.alias("ids"), chunks.alias("pieces")
    )


def _place(group: pa.Table, capacity: int) -> pa.Table:
    """Pack one group of chunks. Each sequence uses its first chunk's row ID, which is unique across groups."""
    group = group.sort_by("key")
    keys = group["key"].to_numpy()
    lengths = group["length"].to_numpy()
    bins = pack_items(lengths, capacity)
    order = np.concatenate(bins)
    _, positions = explode_counts(np.array([len(members) for members in bins]))
    bin_starts = np.arange(len(order)) - positions
    offsets = sizes_to_offsets(lengths[order])[:-1]
    return pa.table(
        {
            "key": keys[order],
            "sequence_id": keys[order[bin_starts]],
            "offset": offsets - offsets[bin_starts],
        }
    )
