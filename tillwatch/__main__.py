"""CLI entry point: ``python -m tillwatch <job> <paths> [options]``. Arguments come from each job's signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from datetime import datetime
from types import NoneType
from typing import get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.scoring import ModelBundle
from tillwatch.plans import (
    backtest,
    drift,
    ingest,
    labeling,
    mixing,
    monitor,
    scoring,
    telemetry,
    training,
    versions,
)
from tillwatch.session import get_session
from tillwatch.streaming import decisions, learning, metrics, staging
from tillwatch.streaming import drift as drift_streams
from tillwatch.streaming import scoring as scoring_streams

JOBS = (
    ingest.ingest_csv,
    ingest.import_csv,
    ingest.split_history,
    ingest.sample_staging_batch,
    ingest.publish_events,
    labeling.label_batches,
    labeling.extend_current_version,
    versions.save_version,
    versions.load_version,
    versions.rollback_version,
    versions.list_versions,
    versions.describe_version,
    mixing.prepare_training_set,
    training.train_model,
    training.retrain_model,
    training.refresh_model,
    scoring.score_staging,
    backtest.backtest,
    drift.report_drift,
    drift.export_gauges,
    monitor.check_and_retrain,
    telemetry.export_metrics,
    telemetry.export_quality_gauges,
    telemetry.backfill_metric_samples,
    telemetry.raise_alerts,
    telemetry.write_alert_history,
    telemetry.write_outbox,
    staging.stage_messages,
    staging.label_arriving_batches,
    scoring_streams.score_message_stream,
    scoring_streams.score_for_services,
    scoring_streams.score_with_running_stats,
    scoring_streams.track_running_stats,
    drift_streams.monitor_drift,
    drift_streams.monitor_deployments,
    drift_streams.track_daily_psi,
    metrics.track_live_quality,
    metrics.track_prediction_windows,
    metrics.track_recent_predictions,
    metrics.track_latest_gauges,
    decisions.watch_gauge_alerts,
    decisions.decide_retrains,
    learning.run_learning_loop,
)

_CONVERTERS = {str: str, int: int, float: float, datetime: datetime.fromisoformat}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Data jobs behind a card-fraud model."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        name, annotation, flag = (
            parameter.name,
            parameter.annotation,
            f"--{parameter.name.replace('_', '-')}",
        )
        arg_type = next(
            (member for member in get_args(annotation) if member is not NoneType),
            annotation,
        )
        if parameter.default is parameter.empty:
            parser.add_argument(name, type=_CONVERTERS[arg_type])
        elif arg_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif isinstance(arg_type, type) and arg_type in _CONVERTERS:
            nargs = "+" if get_origin(annotation) is Sequence else None
            parser.add_argument(
                flag, type=_CONVERTERS[arg_type], nargs=nargs, default=parameter.default
            )
        if name == "every_seconds":
            parser.add_argument(
                "--once",
                dest=name,
                action="store_const",
                const=None,
                help="stop when caught up",
            )


def _handle_result(result: object) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif isinstance(result, ModelBundle):
        _handle_result({"threshold": result.threshold, **result.metrics})
    elif is_dataclass(result):
        for field in fields(result):
            print(f"{field.name}:")
            _handle_result(getattr(result, field.name))
    elif result is not None:
        print(json.dumps(result, indent=2, default=str))


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print its result. Return exit code 1 if the job reports a failure or rejects the request."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    result = options.pop("job")(get_session(), **options)
    _handle_result(result)
    return int(
        result is False
        or (isinstance(result, labeling.LabelingResult) and result.failure is not None)
    )


if __name__ == "__main__":
    raise SystemExit(main())
