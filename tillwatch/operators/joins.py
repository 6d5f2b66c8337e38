"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from tillwatch.functions.numbers import literal
from tillwatch.session import parallelism

MAX_SALT_BUCKETS = 4000
HOT_KEY_SAMPLE_FRACTION = 0.02


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``lookup_df``, which must have one row per key, to ``rows`` using null-safe equality.

    Hot keys found in a sample of ``rows`` are salted: their rows are distributed across tasks by hashing
    the ``salt_by`` columns, which should identify a row, and their lookup row is replicated for each salt
    bucket. Sampling affects only partition balance, never the result.

    Spark broadcasts the lookup instead if it knows it is small; ``session.stored`` provides accurate size statistics.
    If ``rows`` is expensive to compute, pass a cheaper DataFrame with the same keys as ``keys_from`` for sampling.
    """
    num_salts_sql = _salts_per_key(
        keys_from or rows, f"xxhash64({', '.join(join_keys)})"
    )
    # Key types must match so that equal keys hash to the same value on both sides.
    cast_lookup_df = lookup_df.withColumns(
        {key: col(key).cast(rows.schema[key].dataType) for key in join_keys}
    )
    salt_col = unique_column_name("_salt", rows, lookup_df)
    replicated_df = cast_lookup_df.withColumn(
        salt_col, expr(f"explode(sequence(0L, {num_salts_sql} - 1))")
    )
    salted_df = rows.withColumn(
        salt_col, expr(f"pmod(xxhash64({', '.join(salt_by)}), {num_salts_sql})")
    )
    return null_safe_join(
        salted_df, replicated_df, [*join_keys, salt_col], "left"
    ).drop(salt_col)


def broadcast_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the same result as ``lookup_join`` without a shuffle. The caller must check that ``rows`` is small.

    The keys of ``rows`` are broadcast in a semi join, which leaves at most that many lookup rows to broadcast back.
    """
    matched_df = null_safe_join(
        lookup_df, broadcast(rows.select(*join_keys)), join_keys, "left_semi"
    )
    return null_safe_join(rows, broadcast(matched_df), join_keys, "left")


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join on identically named keys using null-safe equality."""
    right_key_aliases = {
        key: unique_column_name(f"_of_{key}", left_df, right_df) for key in join_keys
    }
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_key_aliases.items())
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_key_aliases), join_condition, how
    ).drop(*right_key_aliases.values())


def _salts_per_key(rows: DataFrame, key_hash: str) -> str:
    """Return a SQL expression for each key's salt bucket count, proportional to its sampled frequency.

    Salting therefore adds at most MAX_SALT_BUCKETS rows to the lookup table across all keys.
    """
    num_buckets = min(4 * parallelism(rows.sparkSession), MAX_SALT_BUCKETS)
    sample_df = rows.selectExpr(f"{key_hash} AS key").sample(
        HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    key_counts = dict(
        sample_df.rollup("key").count().orderBy(desc("count")).take(num_buckets + 1)
    )
    total = key_counts.pop(None, 0)
    hot_key_salts = {
        key: ceil(num_buckets * count / total)
        for key, count in key_counts.items()
        if count > max(1, total / num_buckets)
    }
    if not hot_key_salts:
        return "1"
    map_args = ", ".join(
        f"{literal(key)}, {num_salts}" for key, num_salts in hot_key_salts.items()
    )
    return f"IF({key_hash} IN ({', '.join(map(literal, hot_key_salts))}), map({map_args})[{key_hash}], 1)"
