"""Utilities for backfilling a streaming job from a stored table."""

from collections.abc import Callable, Sequence
from datetime import date
from itertools import batched, pairwise
from math import ceil, inf

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.numbers import literal
from tillwatch.sources.files import write_parquet_if_absent


def append_files(rows: DataFrame, folder: str) -> None:
    """Append rows to ``folder`` as plain Parquet files."""
    rows.write.mode("append").parquet(folder)


def replay(
    df: DataFrame,
    order_expr: str,
    input_dir: str,
    start_query: Callable[[], StreamingQuery],
    deliveries: int = 3,
    deliver: Callable[[DataFrame, str], None] = append_files,
) -> None:
    """Replay all rows of ``df``, unchanged, into a streaming job's input directory in roughly equal batches.

    Batches are ordered by the numeric, non-null expression ``order_expr``, and tied rows go in the same batch.
    After each batch, ``start_query`` runs the job from its checkpoint until all available data is processed.
    """
    position_expr = f"double({order_expr})"
    probabilities = [i / deliveries for i in range(1, deliveries)]
    boundaries = sorted(
        set(
            df.selectExpr(f"{position_expr} AS position").approxQuantile(
                "position", probabilities, 0.01
            )
        )
    )
    for lower, upper in pairwise([-inf, *boundaries, inf]):
        deliver(
            df.filter(
                f"{position_expr} > {literal(lower)} AND {position_expr} <= {literal(upper)}"
            ),
            input_dir,
        )
        start_query().awaitTermination()


def replay_staging_days(
    staged_df: DataFrame,
    days: Sequence[date],
    input_dir: str,
    start_query: Callable[[], StreamingQuery],
    on_day_start: Callable[[date], None],
) -> None:
    """Replay staged rows into a running query as one batch per day, waiting for each batch to be processed.

    ``on_day_start`` is called before each batch is written. The query is stopped once, halfway through, and
    restarted from its checkpoint.
    """
    for day_chunk in batched(days, ceil(len(days) / 2) or 1):
        query = start_query()
        try:
            for day in day_chunk:
                on_day_start(day)
                day_df = staged_df.filter(to_date("staged_at") == day)
                write_parquet_if_absent(
                    staged_df.sparkSession,
                    day_df.write,
                    f"{input_dir}/staging_batch_{day}.parquet",
                )
                query.processAllAvailable()
        finally:
            query.stop()
