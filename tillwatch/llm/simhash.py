"""SimHash near-duplicate detection using a segment-popcount embedding.

Each fingerprint is split into segments, and each segment's popcount is one coordinate of a point. Flipping a bit
changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming distance
between their fingerprints. The range join builds unit-cell grids over subsets of the axes, chosen so that two points
within range share a cell in at least one grid. Within a cell, candidate pairs are filtered by Manhattan distance and
verified by Hamming distance.

Fingerprints are deduplicated before the join, and each task emits a spanning forest instead of all its edges.
Oversized cells are split into blocks of bounded size. Edges within blocks already connect most of a large cluster of
near-duplicates, so only the points left outside that cluster are then compared with the rest of their cell.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.batches import coalesce_batches
from tillwatch.llm.components import connected_components, union_edges
from tillwatch.llm.expressions import text_or_empty
from tillwatch.llm.lookups import join_lookup
from tillwatch.operators.joins import unique_column_name
from tillwatch.session import stored

BITS = 64
HASH_SEED = 42
# Popcounts of wider segments concentrate around their mean, which makes the grids much less selective.
SEGMENT_BITS = 2
BLOCK_POINTS = 1024
_WANTED_CELL_POINTS = 64
_MAX_GRIDS = 512
_ROWS_AT_ONCE = 65_536
_BYTES_AT_ONCE = 1 << 18
_SPACE = re.compile(rb"\s")


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a UTF-8 text as a signed long. A bit is set if over half of the shingle hashes set it.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    bit_counts, shingle_count, words = np.zeros(BITS, np.int64), 0, []
    for chunk in _iter_text_chunks(text):
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk.lower().split()
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_words))),
        )
        bits = _hash_bits(shingles)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.int32)
        shingle_count = shingle_count + len(bits)
    if words and not shingle_count:
        bit_counts = _hash_bits([b" ".join(words)])[0]
        shingle_count = 1
    return int(np.packbits(2 * bit_counts > shingle_count).view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Apply ``simhash`` to a column of non-null texts."""

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash_udf(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for every row.

    Documents are connected if their fingerprints differ in at most ``max_bits`` bits. ``component_id`` is the smallest
    id in the connected component, including the document's own. Null, empty and blank texts have fingerprint 0 and
    are matched like any other. Rows with null ids are matched too, but ``component_id`` is null only if every id in
    the component is null.
    """
    fingerprints = stored(
        docs.select(
            "doc_id", fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
        )
    )
    grouped = _with_component_min(fingerprints, col("doc_id"), max_bits)
    return grouped.select("doc_id", "fingerprint", col("first").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Keep the row with the smallest id (nulls last), unchanged, from each ``find_near_duplicate_groups`` group.

    Rows with the same id and text are also deduplicated.
    """
    digest_col = unique_column_name("_digest", docs)
    keep_col = unique_column_name("_stays", docs)
    keys = ["doc_id", digest_col]
    keyed = docs.withColumn(digest_col, xxhash64(text_or_empty()))
    fingerprints = stored(
        keyed.select(
            *keys, fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("nameless"), *keys)
    grouped = _with_component_min(fingerprints, sort_key, max_bits)
    keep_flags = grouped.groupBy(
        *keys, sort_key.eqNullSafe(col("first")).alias(keep_col)
    ).count()
    # Most rows are kept as is, so only the keys to drop or deduplicate are joined back to the documents.
    duplicates = stored(
        keep_flags.filter(~col(keep_col) | (col("count") > 1)).drop("count")
    )
    lookup_size, repeated_key_count = duplicates.agg(
        F.count("*"), count_if(keep_col)
    ).first()
    flagged = join_lookup(keyed, duplicates, keys, lookup_size, keys_from=fingerprints)
    deduplicated = flagged.filter(col(keep_col).isNull())
    if repeated_key_count:
        deduplicated = deduplicated.unionByName(
            flagged.filter(col(keep_col)).dropDuplicates(keys)
        )
    return deduplicated.drop(digest_col, keep_col)


def link_fingerprints(
    fingerprints: DataFrame,
    max_bits: int,
    segment_bits: int = SEGMENT_BITS,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Given distinct ``fingerprint`` values, return edges (``a``, ``b``) with the full match graph's connectivity."""
    grids = lit(build_grid_masks(fingerprints.count(), max_bits, segment_bits))
    points = fingerprints.select(
        "fingerprint",
        segment_popcounts(col("fingerprint"), segment_bits).alias("point"),
    )
    grid_points = points.select("*", explode(grids).alias("grid"))
    cell = xxhash64("grid", col("point").bitwiseAND(col("grid")))
    cells = grid_points.select("fingerprint", "point", cell.alias("cell"))
    oversized = stored(
        cells.groupBy("cell")
        .agg(ceil(F.count("*") / block_points).alias("blocks"))
        .filter("blocks > 1")
    )
    oversized_count = oversized.count()
    sized_cells = join_lookup(
        cells, oversized, ["cell"], oversized_count, spread_by="fingerprint"
    ).fillna(1, ["blocks"])
    edges = _links_inside(
        sized_cells, xxhash64("cell", _assign_block("blocks")), lit(False), max_bits
    )
    if not oversized_count:
        return edges
    components = stored(connected_components(edges).filter("node != root"))
    cross_block_edges = _find_cross_block_links(
        sized_cells.filter("blocks > 1"), components, max_bits, block_points
    )
    return components.toDF("a", "b").union(cross_block_edges)


def segment_popcounts(fingerprint: Column, segment_bits: int) -> Column:
    """Return the embedding as a single long in which each segment stores its popcount in unary.

    With this encoding, the Manhattan distance between two points is the number of bits in which they differ.
    """
    segment_mask = (1 << segment_bits) - 1
    point = lit(0).cast("long")
    for shift in range(0, BITS, segment_bits):
        count = bit_count(
            shiftrightunsigned(fingerprint, shift).bitwiseAND(segment_mask)
        )
        unary = call_function("shiftleft", lit(1).cast("long"), count) - 1
        point = point.bitwiseOR(shiftleft(unary, shift))
    return point


def build_grid_masks(points: int, max_bits: int, segment_bits: int) -> list[int]:
    """Return one bitmask per grid that selects its axes from ``segment_popcounts``.

    Axes are assigned to bands round-robin. Points within range differ in at most ``max_bits`` bands, so there is one
    grid for each way to omit that many bands. Larger inputs use more bands, giving finer cells with no loss of recall.
    """
    axes = range(0, BITS, segment_bits)
    if not 0 <= max_bits < len(axes):
        raise ValueError(f"The bit distance must be between 0 and {len(axes) - 1}")
    collision_prob = comb(2 * segment_bits, segment_bits) / 4**segment_bits
    bands = min(max_bits + 2, len(axes))
    while (
        points * collision_prob ** (len(axes) * (1 - max_bits / bands))
        > _WANTED_CELL_POINTS
        and bands < len(axes)
        and comb(bands + 1, max_bits) <= _MAX_GRIDS
    ):
        bands += 1
    masks = [
        sum((1 << segment_bits) - 1 << shift for shift in axes[band::bands]) % 2**BITS
        for band in range(bands)
    ]
    grids = [sum(subset) for subset in combinations(masks, bands - max_bits)]
    return np.array(grids, np.uint64).view(np.int64).tolist()


def _iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Yield chunks split at whitespace, so the words of a very long text are never all in memory at once."""
    start = 0
    while separator := _SPACE.search(text, start + _BYTES_AT_ONCE):
        yield text[start : separator.start()]
        start = separator.end()
    yield text[start:]


def _hash_bits(shingles: Iterable[bytes]) -> np.ndarray:
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    return np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)


def _with_component_min(df: DataFrame, order: Column, max_bits: int) -> DataFrame:
    """Add a ``first`` column with the minimum value of ``order`` in each row's connected component."""
    distinct = stored(
        df.groupBy("fingerprint").agg(
            F.min(order).alias("first"), F.count("*").alias("copies")
        )
    )
    roots = connected_components(
        link_fingerprints(distinct, max_bits)
    ).withColumnRenamed("node", "fingerprint")
    matched = stored(
        distinct.join(roots, "fingerprint", "left").filter(
            "root IS NOT NULL OR copies > 1"
        )
    )
    matched = matched.withColumn("root", coalesce("root", "fingerprint"))
    lookup_size = matched.count()
    min_by_root = matched.groupBy("root").agg(F.min("first").alias("first"))
    lookup = join_lookup(
        matched.select("fingerprint", "root"),
        min_by_root,
        ["root"],
        lookup_size,
        spread_by="fingerprint",
    )
    return join_lookup(
        df, lookup.drop("root"), ["fingerprint"], lookup_size
    ).withColumn("first", coalesce("first", order))


def _assign_block(block_count_col: str) -> Column:
    """Hash points into blocks, salting by cell so that blocks from different grids overlap and connect a cluster."""
    return pmod(xxhash64("fingerprint", "cell"), col(block_count_col))


def _find_cross_block_links(
    oversized_cells: DataFrame, components: DataFrame, max_bits: int, block_points: int
) -> DataFrame:
    """Find the edges in oversized cells that may still merge two of the existing ``components``.

    A cell's *core* is its largest component. Core and non-core points are split into separate blocks, with the non-core
    blocks (``stray_blocks``) numbered first. Each tile pairs a non-core block with one other block, so any two points
    are compared unless both are in the core.
    """
    with_roots = oversized_cells.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = stored(
        with_roots.select(
            "cell",
            "point",
            "fingerprint",
            coalesce("root", "fingerprint").alias("root"),
        )
    )
    largest = F.max(struct("count", "root"))
    layouts = (
        members.groupBy("cell", "root")
        .count()
        .groupBy("cell")
        .agg(
            largest["root"].alias("core"),
            ceil(largest["count"] / block_points).alias("core_blocks"),
            ceil((F.sum("count") - largest["count"]) / block_points).alias(
                "stray_blocks"
            ),
        )
    )
    pending = stored(layouts.filter("stray_blocks > 0"))
    with_layout = join_lookup(
        members, pending, ["cell"], pending.count(), spread_by="fingerprint"
    ).filter("core IS NOT NULL")
    in_core = col("root") == col("core")
    non_core_blocks = col("stray_blocks")
    block = when(in_core, non_core_blocks + _assign_block("core_blocks")).otherwise(
        _assign_block("stray_blocks")
    )
    paired_block_count = when(in_core, non_core_blocks).otherwise(
        non_core_blocks + col("core_blocks")
    )
    tiled = with_layout.select(
        "*", explode(sequence(lit(0), paired_block_count - 1)).alias("other")
    )
    tile = xxhash64("cell", least(block, "other"), greatest(block, "other"))
    return _links_inside(tiled.filter(block != col("other")), tile, in_core, max_bits)


def _links_inside(
    points: DataFrame, tile: Column, in_core: Column, max_bits: int
) -> DataFrame:
    """Return spanning forest edges for the points in each tile, skipping pairs where both are ``in_core``."""
    tiles = points.select(
        tile.alias("tile"),
        in_core.cast("byte").alias("in_core"),
        "point",
        "fingerprint",
    )
    partitioned = tiles.repartition("tile").sortWithinPartitions("tile", "in_core")
    return partitioned.mapInArrow(
        lambda batches: _link_tiles(batches, max_bits), "a long, b long"
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from rows sorted by tile. Each batch's last tile is buffered, as it may continue in the next."""
    buffered = np.empty((4, 0), np.int64)
    for columns in coalesce_batches(batches, _ROWS_AT_ONCE):
        rows = np.hstack([buffered, columns])
        last_tile_start = np.searchsorted(rows[0], rows[0, -1])
        buffered = rows[:, last_tile_start:]
        yield _find_spanning_links(*rows[:, :last_tile_start], max_bits)
    yield _find_spanning_links(*buffered, max_bits)


def _find_spanning_links(
    tiles: np.ndarray,
    in_core: np.ndarray,
    points: np.ndarray,
    fingerprints: np.ndarray,
    max_bits: int,
) -> pa.RecordBatch:
    """Compare each non-core row with every later row in its tile and return a spanning forest of the matches."""
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    points = points.view(np.uint64)
    fingerprints = fingerprints.view(np.uint64)
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    rows, offset = np.flatnonzero(in_core == 0), 1
    while len(rows := rows[rows + offset < tile_ends[rows]]):
        candidates = rows[
            np.bitwise_count(points[rows] ^ points[rows + offset]) <= max_bits
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_bits
        ]
        if len(matches):
            roots = union_edges(roots, nodes[matches], nodes[matches + offset])
        offset += 1
    has_parent = roots != np.arange(len(distinct))
    return pa.record_batch(
        {"a": distinct[roots[has_parent]], "b": distinct[has_parent]}
    )
