"""Join lookup tables of computed results back to the documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillwatch.operators.joins import lookup_join, null_safe_join

MAX_BROADCAST_ENTRIES = 250_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    entries: int,
    spread_by: str = "doc_id",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``lookup``, which must have one row per key, to ``rows`` using null-safe equality.

    ``entries`` is the precomputed size of the lookup table: its row count, or its total number of array elements if
    it contains arrays. A small table is broadcast to avoid shuffling ``rows``. Otherwise both sides are shuffled
    and skewed keys are salted by ``spread_by``; see ``lookup_join``.
    """
    if entries <= MAX_BROADCAST_ENTRIES:
        return null_safe_join(rows, broadcast(lookup), keys, "left")
    return lookup_join(rows, lookup, keys, [spread_by], keys_from)
