"""Alert routing: turn alerts into notifications using inhibition, grouping and a repeat interval."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillwatch.functions.times import MICROS_PER_SECOND, to_micros
from tillwatch.operators.frames import aggregate
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.series import with_time_blocks
from tillwatch.operators.spacing import throttle_events
from tillwatch.session import materialize

ALERT_KEY = ("alertname", "instance", "severity", "fired_at")
ACTIVE_SECONDS = 5 * 60
REPEAT_SECONDS = 12 * 3600


def with_inhibition(
    events: DataFrame, active_seconds: int = ACTIVE_SECONDS
) -> DataFrame:
    """Deduplicate alerts, adding each alert's occurrence count and whether it is muted.

    A warning is muted while a critical alert of the same name is active on the same instance. A null
    instance or severity is treated as an empty string.
    """
    alerts = aggregate(
        events.fillna("", ["instance", "severity"]), ALERT_KEY, "count(*) AS copies"
    )
    running_window = Window.partitionBy("alertname", "instance", "_block").orderBy(
        "_micros"
    )
    last_critical = F.max(expr("IF(severity = 'critical', _micros, NULL)")).over(
        running_window
    )
    blocks_df = with_time_blocks(alerts, "fired_at", active_seconds).withColumn(
        "_critical", last_critical
    )
    is_muted = f"coalesce(severity = 'warning' AND _micros - _critical < {active_seconds * MICROS_PER_SECOND}, false)"
    return blocks_df.filter("_own").selectExpr(
        *ALERT_KEY, "copies", f"{is_muted} AS muted"
    )


def build_notifications(
    events: DataFrame, repeat_seconds: int = REPEAT_SECONDS
) -> DataFrame:
    """Build notifications per alert name: at the first unmuted alert, then at the first after each repeat interval.

    A notification covers the alerts up to the end of its interval, so every unmuted alert is counted exactly once.
    """
    alerts = materialize(with_inhibition(events).filter("NOT muted").select(*ALERT_KEY))
    throttled = throttle_events(alerts, ["alertname"], "fired_at", repeat_seconds)
    micros_df = alerts.withColumn("_micros", expr(to_micros("fired_at")))
    notification_no = expr(
        "bigint(size(filter(picks, pick -> pick.micros <= _micros)))"
    )
    joined = lookup_join(micros_df, throttled, ["alertname"], ALERT_KEY).withColumn(
        "notification_no", notification_no
    )
    return aggregate(
        joined,
        ["alertname", "notification_no"],
        "min(fired_at) AS notified_at",
        "count(*) AS alert_count",
        "count(DISTINCT instance) AS instance_count",
        "bool_or(severity = 'critical') AS has_critical",
    ).select(
        "alertname",
        "notified_at",
        "notification_no",
        "alert_count",
        "instance_count",
        "has_critical",
    )


def with_notified_at(alerts: DataFrame, outbox: DataFrame) -> DataFrame:
    """Add the time of the notification that covers each alert. An alert name has at most one per repeat interval."""
    notification_times = aggregate(
        outbox, ["alertname"], "collect_list(notified_at) AS _times"
    )
    notified_at = expr("array_max(filter(_times, time -> time <= fired_at))")
    joined = lookup_join(
        alerts, notification_times, ["alertname"], ["instance", "fired_at"]
    )
    return joined.withColumn("notified_at", notified_at).drop("_times")
