"""Streaming jobs that score messages using fixed or rolling amount statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.times import make_timestamped_name
from tillwatch.operators.features import AmountStats
from tillwatch.operators.frames import aggregate, last_n_per_group, union_by_name
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.messages import (
    ARRIVAL_ORDER,
    decode_messages,
    deduplicate_messages,
    rejected_messages,
    valid_messages,
)
from tillwatch.operators.ordering import with_rank
from tillwatch.operators.rolling import (
    WINDOW_ROWS,
    with_adaptive_features,
    with_rolling_stats,
)
from tillwatch.operators.scoring import score_messages, with_prediction
from tillwatch.operators.serving import score_by_service, serving_models
from tillwatch.schemas import (
    AMOUNT_FEATURES,
    MESSAGE_ID_COLUMNS,
    MODEL_RUNS,
    RUN_ARTIFACTS,
)
from tillwatch.session import materialize, run_concurrently, stored
from tillwatch.sources.files import append_load_if_absent, read_folder
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.sources.live import append_live
from tillwatch.sources.models import (
    ModelNotFoundError,
    load_bundle,
    load_serving_bundle,
)
from tillwatch.sources.topics import watch_topic
from tillwatch.streaming.runner import start_stream

# Additional live table columns for rows that originate from messages.
MESSAGE_FIELDS = (
    "msg_partition int, msg_offset bigint, msg_key string, "
    "log_amount double, amt_to_mean_ratio double, amt_to_median_ratio double, is_high_amount int"
)
SERVICE_FIELDS = f"{MESSAGE_FIELDS}, service string, model_source string, run_id string, threshold double"
RUNNING_STATS_SCHEMA = (
    "msg_partition int, msg_offset bigint, amount double, window_rows int, "
    "mean_amt double, median_amt double, threshold_95 double"
)


def score_message_stream(
    spark: SparkSession,
    topic: str,
    bundle_path: str,
    live_dir: str,
    error_dir: str,
    progress_dir: str,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Score each valid message once with the serving model, and route rejected messages to ``error_dir``."""
    bundle = load_serving_bundle(spark, bundle_path)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        write_scoring_outputs(
            valid_messages(batch_df), batch_df, load_id, live_dir, error_dir
        )

    scored_df = score_messages(
        decode_messages(deduplicate_messages(watch_topic(spark, topic))), bundle
    )
    return start_stream(scored_df, process_batch, progress_dir, every_seconds)


def score_for_services(
    spark: SparkSession,
    topic: str,
    runs_path: str,
    artifacts_path: str,
    bundle_path: str,
    live_dir: str,
    error_dir: str,
    fallback_dir: str,
    progress_dir: str,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Assign valid messages to services round-robin by offset, and score each once with its service's model.

    Each service uses its best run, falling back to the local bundle. On every start, the services that fall back
    and their reasons are written to ``fallback_dir``. Raises ``ModelNotFoundError`` if a fallback is needed and
    there is no local bundle.
    """
    try:
        local_bundle = load_bundle(spark, bundle_path)
    except ModelNotFoundError:
        local_bundle = None
    runs_df = read_folder(spark, runs_path, MODEL_RUNS)
    artifacts_df = read_folder(spark, artifacts_path, RUN_ARTIFACTS)
    models_df = stored(serving_models(runs_df, artifacts_df, local_bundle))
    service_count, fallback_count = models_df.selectExpr(
        "count(*)", "count(fallback_reason)"
    ).first()
    append_load_if_absent(
        models_df.select("service", "fallback_reason").dropna(),
        fallback_dir,
        make_timestamped_name(),
    )
    if fallback_count and not local_bundle:
        raise ModelNotFoundError(
            f"{fallback_count} services can load neither their best run nor {bundle_path}"
        )

    def process_batch(decoded_df: DataFrame, load_id: str) -> None:
        valid_df = valid_messages(decoded_df)
        if not service_count and not valid_df.isEmpty():
            raise ModelNotFoundError(
                f"There is no service to score with in {runs_path}"
            )
        assigned_df = valid_df.withColumn(
            "service_no", pmod("msg_offset", lit(max(service_count, 1)))
        )
        scored_df = materialize(
            score_by_service(
                assigned_df, list(MESSAGE_ID_COLUMNS), models_df, local_bundle
            )
        )
        write_scoring_outputs(
            scored_df,
            decoded_df,
            load_id,
            live_dir,
            error_dir,
            ("service", "model_source", "run_id", "threshold"),
        )

    messages_df = decode_messages(deduplicate_messages(watch_topic(spark, topic)))
    return start_stream(messages_df, process_batch, progress_dir, every_seconds)


def score_with_running_stats(
    spark: SparkSession,
    topic: str,
    bundle_path: str,
    live_dir: str,
    error_dir: str,
    progress_dir: str,
    window: int = WINDOW_ROWS,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Score each valid message once, deriving amount features from its topic partition's rolling statistics."""
    bundle = load_serving_bundle(spark, bundle_path)
    rolling_state = RollingAmountState(spark, f"{progress_dir}/windows", window)

    def process_batch(messages_df: DataFrame, load_id: str) -> None:
        decoded_df, stats_df = rolling_state.advance(messages_df, load_id)
        scored_df = materialize(
            with_prediction(with_adaptive_features(stats_df), bundle)
        )
        write_scoring_outputs(scored_df, decoded_df, load_id, live_dir, error_dir)

    return start_stream(
        watch_topic(spark, topic, in_order=True),
        process_batch,
        progress_dir,
        every_seconds,
    )


def track_running_stats(
    spark: SparkSession,
    topic: str,
    output_dir: str,
    progress_dir: str,
    window: int = WINDOW_ROWS,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Emit one row per valid message with statistics over the last ``window`` valid amounts in its topic partition."""
    rolling_state = RollingAmountState(spark, f"{progress_dir}/windows", window)

    def process_batch(messages_df: DataFrame, load_id: str) -> None:
        _, stats_df = rolling_state.advance(
            messages_df, load_id, keep=[*MESSAGE_ID_COLUMNS, "amount"]
        )
        append_load_if_absent(
            stats_df.select(
                *MESSAGE_ID_COLUMNS, "amount", "window_rows", *AmountStats._fields
            ),
            output_dir,
            load_id,
        )

    return start_stream(
        watch_topic(spark, topic, in_order=True),
        process_batch,
        progress_dir,
        every_seconds,
    )


def write_scoring_outputs(
    scored_df: DataFrame,
    decoded_df: DataFrame,
    load_id: str,
    live_dir: str,
    error_dir: str,
    extra_columns: Sequence[str] = (),
) -> None:
    """Append a load's scored messages to the live table and the rejected rows of ``decoded_df`` to ``error_dir``."""

    def append_scored() -> None:
        row_count = scored_df.count()
        ranked_df = with_rank(scored_df, ARRIVAL_ORDER, "serving_no", rows=row_count)
        append_live(
            ranked_df,
            row_count,
            live_dir,
            load_id,
            [*MESSAGE_ID_COLUMNS, "msg_key", *AMOUNT_FEATURES, *extra_columns],
        )

    run_concurrently(
        scored_df.sparkSession,
        append_scored,
        lambda: append_load_if_absent(
            rejected_messages(decoded_df), error_dir, load_id
        ),
    )


class RollingAmountState:
    """Tracks the last ``window`` valid amounts and the highest offset seen for each topic partition.

    Messages are first delivered in offset order, so the highest offset is enough to detect redeliveries. State is
    stored in a table rather than as per-key streaming state, so a skewed partition is still processed by many tasks.
    """

    def __init__(self, spark: SparkSession, folder: str, window: int):
        self.window = window
        self.table = KeyedTable(
            spark,
            folder,
            "msg_partition int, msg_offset bigint, amount double",
            MESSAGE_ID_COLUMNS,
        )

    def advance(
        self, messages_df: DataFrame, load_id: str, keep: Sequence[str] = ("*",)
    ) -> tuple[DataFrame, DataFrame]:
        """Apply one load to the state. Return its new decoded messages and the valid subset with rolling statistics."""
        state_df = self.table.read(before=load_id)
        prev_offsets_df = aggregate(
            state_df, ["msg_partition"], "max(msg_offset) AS _seen"
        )
        joined_df = lookup_join(
            messages_df, prev_offsets_df, ["msg_partition"], ["msg_offset"]
        )
        unseen_df = joined_df.filter("_seen IS NULL OR msg_offset > _seen")
        decoded_df = materialize(
            decode_messages(deduplicate_messages(unseen_df.drop("_seen")))
        )

        valid_df = valid_messages(decoded_df).selectExpr(*keep, "true AS _new")
        amounts_df = union_by_name([valid_df, state_df.filter("amount IS NOT NULL")])
        # A state row with a null amount only records the highest offset, in case that message was rejected.
        offsets_df = union_by_name(
            [
                decoded_df.select(*MESSAGE_ID_COLUMNS),
                state_df.select(*MESSAGE_ID_COLUMNS),
            ]
        )
        max_offsets_df = aggregate(
            offsets_df, ["msg_partition"], "max(msg_offset) AS msg_offset"
        )
        recent_df = last_n_per_group(
            amounts_df.select(*MESSAGE_ID_COLUMNS, "amount"),
            ["msg_partition"],
            "msg_offset",
            self.window,
        )
        stats_df, _ = run_concurrently(
            messages_df.sparkSession,
            lambda: with_rolling_stats(
                amounts_df, "msg_offset", ["msg_partition"], self.window
            ),
            lambda: self.table.replace(
                aggregate(
                    union_by_name([recent_df, max_offsets_df]),
                    MESSAGE_ID_COLUMNS,
                    "max(amount) AS amount",
                ),
                load_id,
            ),
        )
        return decoded_df, stats_df.filter("_new").drop("_new")
