"""Throttling: keep each group's first event, then each event at least one period after the last kept event.

Each kept event depends on the previous one, so a naive implementation processes a whole group in one task.
Instead, time is divided into tumbling windows of one period (``lap``), and events are bucketed by their offset
within the window (``band``). The next kept event is either in the same bucket of the next window, or is the first
event of a later bucket. Each bucket can therefore independently compute the sequence of kept events (``run``) that
starts at its first event in each window. The remaining per-group step chains these runs, of which there is at most
one per window and bucket.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwatch.functions.times import MICROS_PER_SECOND, floor_div, to_micros
from tillwatch.operators.frames import aggregate
from tillwatch.session import materialize, stored


def throttle_events(
    events: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    period_seconds: int,
    event_id: str = "0L",
) -> DataFrame:
    """Return each group's kept events, at most one per period, as a time-ordered ``picks`` array of (micros, id).

    Ties on event time are broken by the smallest ``event_id``.
    """
    period = period_seconds * MICROS_PER_SECOND
    event_times = events.selectExpr(
        *group_cols, f"{to_micros(time_col)} AS micros", f"{event_id} AS id"
    )
    deduplicated = materialize(
        aggregate(event_times, [*group_cols, "micros"], "min(id) AS id")
    )

    # The bucket count balances events per bucket against runs per group, at about sqrt(events * windows) each.
    # Bursts cannot overload a bucket either, because events are deduplicated by microsecond.
    window_index = floor_div("micros", period)
    num_events, num_windows = deduplicated.selectExpr(
        "count(*)", f"size(collect_set({window_index}))"
    ).first()
    num_buckets = min(isqrt(num_events // max(num_windows, 1)) + 1, period)
    bucketed = deduplicated.selectExpr(
        *group_cols,
        f"pmod(micros, {period}) DIV {period // num_buckets} AS band",
        f"struct(micros, id, {window_index} AS lap) AS event",
    )
    first_per_window = (
        "filter(events, (event, i) -> NOT event.lap <=> get(events, i - 1).lap)"
    )
    extends_run = f"event.lap = element_at(run, -1).lap + 1 AND event.micros >= element_at(run, -1).micros + {period}"
    run_expr = f"aggregate(events, array(opener), (run, event) -> IF({extends_run}, concat(run, array(event)), run))"
    runs = aggregate(
        bucketed, [*group_cols, "band"], "sort_array(collect_list(event)) AS events"
    )
    runs = runs.selectExpr(
        *group_cols,
        f"explode(transform({first_per_window}, opener -> {run_expr})) AS run",
    )
    runs = materialize(
        runs.selectExpr(
            "*", "run[0].micros AS opens", "element_at(run, -1).micros AS closes"
        )
    )

    is_next = (
        f"size(chain) = 0 OR span.opens >= try_element_at(chain, -1).closes + {period}"
    )
    chain = f"aggregate(spans, slice(spans, 1, 0), (chain, span) -> IF({is_next}, concat(chain, array(span)), chain))"
    spans = aggregate(
        runs, group_cols, "sort_array(collect_list(struct(opens, closes))) AS spans"
    )
    selected_starts = spans.selectExpr(
        f"struct({', '.join(group_cols)}) AS chosen_group",
        f"explode({chain}.opens) AS chosen_opens",
    )
    selected_runs = runs.join(
        selected_starts,
        expr(
            f"struct({', '.join(group_cols)}) = chosen_group AND opens = chosen_opens"
        ),
        "left_semi",
    )
    picks_expr = "transform(sort_array(flatten(collect_list(run))), pick -> struct(pick.micros, pick.id)) AS picks"
    return stored(aggregate(selected_runs, group_cols, picks_expr))
