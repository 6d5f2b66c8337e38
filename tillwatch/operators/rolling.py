"""Rolling amount statistics for the scorer, computed over a trailing window of rows.

A SQL window would re-sort its 10,000 values for every row. Instead, rows are ranked and partitioned into
blocks of bounded size. Each block also receives the preceding window's rows as overlap, and computes its
statistics in a single sliding-window pass.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, sort_array
from pyspark.sql.types import DoubleType, StructField, StructType

from tillwatch.functions.numbers import is_finite, literal
from tillwatch.operators.features import (
    AMOUNT_LEVELS,
    AmountStats,
    with_amount_features,
    with_zero_time_gaps,
)
from tillwatch.operators.ordering import with_rank
from tillwatch.session import parallelism

WINDOW_ROWS = 10_000
WARM_UP_ROWS = 100
# Fallback values used during warm-up, and afterwards for any statistic that is not positive.
DEFAULT_STATS = AmountStats(mean_amt=1.0, median_amt=1.0, threshold_95=1000.0)

MAX_BLOCK_ROWS = 250_000


def filter_valid_amounts(df: DataFrame) -> DataFrame:
    """Keep rows with a finite, non-negative amount, as the scorer requires."""
    return df.where(f"amount >= 0 AND {is_finite('amount')}")


def with_rolling_stats(
    df: DataFrame,
    sort_key: str,
    group_cols: Sequence[str] = (),
    window: int = WINDOW_ROWS,
    warm_up_rows: int = WARM_UP_ROWS,
    rank_error: float = 0.0,
) -> DataFrame:
    """Add window_rows and statistics over the group's last ``window`` amounts, including the current row.

    Amounts must not be null. The mean is always exact. A positive ``rank_error`` allows quantile ranks to be
    off by that fraction of the window, so many rows can reuse one computation.
    """
    row_count = df.count()
    block_size = max(
        window, min(ceil(row_count / parallelism(df.sparkSession)), MAX_BLOCK_ROWS)
    )
    last_dependent_rank = f"least(_rank + {window - 1}, {row_count})"
    block_ids = f"sequence((_rank - 1) DIV {block_size}, ({last_dependent_rank} - 1) DIV {block_size})"
    exploded = with_rank(df, [sort_key], "_rank", group_cols, row_count).withColumn(
        "_block", explode(F.expr(block_ids))
    )

    def compute_stats(block: pa.Table) -> pa.Table:
        block = block.sort_by("_rank")
        overlap_rows = (
            block["_block"][0].as_py() * block_size + 1 - block["_rank"][0].as_py()
        )
        amounts = block["amount"].to_numpy()
        quantiles = (
            _approx_rolling_quantiles(amounts, window, rank_error)
            if rank_error
            else _rolling_quantiles(amounts, window)
        )
        for name, values in zip(
            AmountStats._fields, [_rolling_means(amounts, window), *quantiles]
        ):
            block = block.append_column(name, pa.array(values))
        return block.slice(min(overlap_rows, len(block)))

    schema = StructType(
        [
            *exploded.schema,
            *[StructField(name, DoubleType()) for name in AmountStats._fields],
        ]
    )
    num_partitions = max(
        parallelism(df.sparkSession), ceil(row_count / (8 * MAX_BLOCK_ROWS))
    )
    stats_df = (
        exploded.repartition(num_partitions, *group_cols, "_block")
        .groupBy(*group_cols, "_block")
        .applyInArrow(compute_stats, schema)
    )
    window_rows = f"int(least(_rank, {window}))"
    stats_with_defaults = {
        name: F.expr(
            f"IF({window_rows} >= {warm_up_rows} AND {name} > 0, {name}, {literal(default)})"
        )
        for name, default in DEFAULT_STATS._asdict().items()
    }
    return stats_df.withColumns(
        {"window_rows": F.expr(window_rows), **stats_with_defaults}
    ).drop("_rank", "_block")


def with_adaptive_features(df: DataFrame) -> DataFrame:
    """Add the six features that the scorer derives from the output of ``with_rolling_stats``.

    The scorer treats the three rolling statistics as a sample of three amounts, and compares each transaction
    with that sample's mean, median and 95th percentile: ref_mean, ref_median and ref_q95.
    """
    low, middle, high = (f"_three[{index}]" for index in range(3))
    reference_stats = {
        "ref_mean": f"({low} + {middle} + {high}) / 3",
        "ref_median": middle,
        "ref_q95": f"{middle} + 0.9D * ({high} - {middle})",
    }
    df = df.withColumn("_three", sort_array(array(*AmountStats._fields)))
    df = df.withColumns(
        {name: F.expr(expr) for name, expr in reference_stats.items()}
    ).drop("_three")
    return with_zero_time_gaps(with_amount_features(df, list(reference_stats)))


def _rolling_means(amounts: np.ndarray, window: int) -> np.ndarray:
    """Compute rolling means without subtraction, so a huge amount causes no precision loss after leaving the window.

    Amounts are reshaped into chunks of ``window``, so each window is a suffix of one chunk plus a prefix of the next.
    """
    chunks = np.pad(amounts, (0, -len(amounts) % window)).reshape(-1, window)
    sums = chunks.cumsum(axis=1)
    sums[1:, :-1] += chunks[:-1, :0:-1].cumsum(axis=1)[:, ::-1]
    return sums.ravel()[: len(amounts)] / np.minimum(
        np.arange(1, len(amounts) + 1), window
    )


def _rolling_quantiles(amounts: np.ndarray, window: int) -> list[np.ndarray]:
    rolling = pd.Series(amounts).rolling(window, min_periods=1)
    return [rolling.quantile(level).to_numpy() for level in AMOUNT_LEVELS.values()]


def _approx_rolling_quantiles(
    amounts: np.ndarray, window: int, rank_error: float
) -> list[np.ndarray]:
    """Reuse one window's quantiles for neighboring rows, since sliding by one row shifts a rank by at most one."""
    levels = np.array(list(AMOUNT_LEVELS.values()))
    quantiles = np.empty((len(levels), len(amounts)))
    start = 0
    while start < len(amounts):
        radius = int(rank_error * min(start + 1, window))
        center = min(start + radius, len(amounts) - 1)
        values = np.sort(amounts[max(0, center + 1 - window) : center + 1])
        quantiles[:, start : center + radius + 1] = values[
            (levels * len(values)).astype(int), None
        ]
        start = center + radius + 1
    return list(quantiles)
