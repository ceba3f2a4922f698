"""Command-line interface. Each job and service is a subcommand with options generated from its function signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.jobs.alerts import (
    backfill_alerts,
    latest_alerts,
    queue_notifications,
    route_anomalies,
    store_alert_days,
)
from tillwatch.jobs.compaction import compact_closed_days, user_history
from tillwatch.jobs.drift import announce_phases, request_retraining, watch_for_drift
from tillwatch.jobs.enrich import enrich_traffic
from tillwatch.jobs.event_path import alert_on_transactions, replay_closed_loop
from tillwatch.jobs.history import rescore_history, store_history_days
from tillwatch.jobs.ingest import ingest_messages, quarantine_messages
from tillwatch.jobs.retrain import import_models, retrain_once, train_model
from tillwatch.jobs.score import save_deviation_states, score_events
from tillwatch.jobs.users import update_profiles
from tillwatch.plans import get_queries
from tillwatch.session import build_session
from tillwatch.streaming import (
    alerts,
    archive,
    charts,
    counters,
    drift,
    enrich,
    kafka,
    retrain,
    score,
    system,
    traffic,
)
from tillwatch.streaming.dashboard import read_refreshes, start_dashboard
from tillwatch.streaming.intake import run_service, start_folder_intake
from tillwatch.streaming.runner import Feed


def run_query(
    spark: SparkSession, name: str, data: str, output: str = ""
) -> DataFrame | None:
    """Run a named query on a data directory and write the result as Parquet, or show its first rows."""
    queries = get_queries()
    if name not in queries:
        raise SystemExit(f"There is no query {name}. The command 'queries' lists them.")
    result = queries[name](spark, data)
    return result.write.parquet(output) if output else result


COMMANDS: dict[str, Callable] = {
    "query": run_query,
    "ingest": ingest_messages,
    "quarantine": quarantine_messages,
    "enrich": enrich_traffic,
    "score": score_events,
    "save-deviation-states": save_deviation_states,
    "detect-drift": watch_for_drift,
    "request-retraining": request_retraining,
    "announce-phases": announce_phases,
    "import-models": import_models,
    "train": train_model,
    "retrain": retrain_once,
    "route-alerts": route_anomalies,
    "store-alerts": store_alert_days,
    "backfill-alerts": backfill_alerts,
    "notify": queue_notifications,
    "store-history": store_history_days,
    "rescore-history": rescore_history,
    "compact-history": compact_closed_days,
    "user-history": user_history,
    "update-profiles": update_profiles,
    "event-path": alert_on_transactions,
    "closed-loop": replay_closed_loop,
    "stream-all": system.run_services,
    "stream-counts": system.written_counts,
    "stream-dashboard": system.live_dashboard,
    "show-counters": counters.read_counters,
    "show-chart": charts.read_chart,
    "show-refreshes": read_refreshes,
    "show-alerts": latest_alerts,
    "stream-intake": start_folder_intake,
    "stream-enrich": enrich.start_enricher,
    "stream-label": traffic.start_labeller,
    "stream-velocity": traffic.start_velocity_counter,
    "stream-phases": traffic.start_phase_announcer,
    "stream-score": score.start_scorer,
    "stream-score-saved": score.start_saved_model_scorer,
    "stream-merchant-thresholds": score.start_merchant_thresholds,
    "stream-drift": drift.start_drift_watcher,
    "stream-drift-finish": drift.finish_drift_watcher,
    "stream-retrain": retrain.start_retrainer,
    "stream-forward": alerts.start_forwarder,
    "stream-alerts": alerts.start_alert_router,
    "stream-archive": archive.start_archiver,
    "stream-anomaly-rates": charts.start_anomaly_rates,
    "stream-throughput": charts.start_throughput,
    "stream-counters": counters.start_counters,
    "stream-refreshes": start_dashboard,
    "stream-heatmap": charts.start_score_heatmap,
    "stream-histogram": charts.start_score_histogram,
    "stream-alert-rates": charts.start_alert_rates,
    "stream-drift-increase": charts.start_drift_increase,
    "stream-durations": charts.start_duration_quantiles,
    "stream-gauges": charts.start_gauges,
    "stream-from-kafka": kafka.start_intake,
    "stream-to-kafka": kafka.start_outlet,
}


def _cli_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.annotation is not SparkSession
    ]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _cli_parameters(function):
        option = f"--{parameter.name.replace('_', '-')}"
        option_type = parameter.annotation
        if option_type is Feed:
            _add_options(parser, Feed)
        elif option_type is bool:
            parser.add_argument(option, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(option, type=option_type, required=True)
        else:
            parser.add_argument(
                option,
                type=option_type,
                default=parameter.default,
                help="default: %(default)r",
            )


def _build_arguments(function: Callable, options: argparse.Namespace) -> dict:
    arguments = {}
    for parameter in _cli_parameters(function):
        is_feed = parameter.annotation is Feed
        arguments[parameter.name] = (
            Feed(**_build_arguments(Feed, options))
            if is_feed
            else getattr(options, parameter.name)
        )
    return arguments


def _is_consumer(function: Callable) -> bool:
    """Return whether the function starts a streaming service that consumes a feed subject to ``max_messages``."""
    is_service = (
        inspect.signature(function, eval_str=True).return_annotation is StreamingQuery
    )
    return (
        is_service
        and _cli_parameters(function)[0].annotation is Feed
        and function is not start_folder_intake
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Payment fraud scoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the named queries.")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            function,
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Batch jobs show the first rows of their result; streaming services run until stopped."""
    options = build_parser().parse_args(arguments)
    if options.command == "queries":
        for name, query in get_queries().items():
            print(f"{name:30} {inspect.getdoc(query)}")
        return
    function = COMMANDS[options.command]
    spark = SparkSession.getActiveSession() or build_session()
    arguments = _build_arguments(function, options)
    result = (
        run_service(spark, function, **arguments)
        if _is_consumer(function)
        else function(spark, **arguments)
    )
    if isinstance(result, StreamingQuery):
        try:
            result.awaitTermination()
        finally:
            result.stop()
    elif result is not None:
        result.show()
