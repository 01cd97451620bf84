"""The command line: one command per job. The exit code is 0 if the job succeeded and 1 if it failed."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from weekfeat.features.backfill import backfill
from weekfeat.history.policy import require_passed_run
from weekfeat.models.click_propensity import score_showings, train_click_model
from weekfeat.models.regression import LinearModel
from weekfeat.models.weekly_spend import predict_spend, train_spend_model
from weekfeat.operators.activity import last_print_week
from weekfeat.plans.archive import archive_deliveries
from weekfeat.plans.load import load_deliveries
from weekfeat.plans.recurring import RecurringJob
from weekfeat.plans.runs import (
    load_accepted_sources,
    build_and_export,
    run_from_files,
    run_unchecked,
)
from weekfeat.quality.gate import Gate
from weekfeat.quality.reports import DataQualityError
from weekfeat.session import session_builder
from weekfeat.sources.files import read_deliveries
from weekfeat.sources.staging import read_recent_weeks, stage_sources_incrementally
from weekfeat.sources.tables import read_activity, read_sources, read_table
from weekfeat.streaming.delivery_ingest import DeliveryIngest
from weekfeat.streaming.distinct_prints import DistinctPrints
from weekfeat.streaming.feature_refresh import FeatureRefresh
from weekfeat.streaming.replay import BACKLOG_BATCHES, replay
from weekfeat.streaming.tap_match import PrintTapMatch
from weekfeat.streaming.totals import DailyTotals, LineQuality

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]

_QUERY_PACKAGES = (
    "plans",
    "sources",
    "quality",
    "history",
    "features",
    "streaming",
    "analytics",
    "models",
)
_STREAM_JOBS = {
    "daily-totals": DailyTotals,
    "features": FeatureRefresh,
    "deliveries": DeliveryIngest,
    "line-quality": LineQuality,
    "distinct-prints": DistinctPrints,
    "tap-match": PrintTapMatch,
}
_TRAINERS = {"click": train_click_model, "spend": train_spend_model}
_SCORERS = {"click": score_showings, "spend": predict_spend}


def _monday_of(text: str) -> date:
    day = date.fromisoformat(text)
    return day - timedelta(days=day.weekday())


_OPTIONS = {
    "--input": {
        "help": "a delivery folder, or a folder with any number of them below it"
    },
    "--tables": {"help": "a folder of Parquet tables, each named <table>.parquet"},
    "--weeks": {"help": "a folder in which the command 'stage' has stored the sources"},
    "--inbox": {
        "help": "the folder in which Parquet files land, in folders named <table>.parquet"
    },
    "--staging": {
        "help": "where the load stage leaves its tables for the export stage"
    },
    "--output": {"help": "where the result goes"},
    "--reports": {"help": "where each run gets a folder for its quality reports"},
    "--model": {"help": "a folder in which the command 'train' has saved a model"},
    "--run-id": {"help": "names the run; a stage that it has finished is not repeated"},
    "--feed-id": {"type": int, "help": "the sender"},
    "--run-ts": {"type": datetime.fromisoformat, "help": "when the run started"},
    "--cutoff": {
        "type": date.fromisoformat,
        "help": "disregard rows dated after this day",
    },
    "--week": {"type": _monday_of, "help": "any day of the one week to work on"},
    "--run-date": {
        "type": date.fromisoformat,
        "help": "the date to export under; today by default",
    },
    "--retry-delay": {
        "type": float,
        "default": 300.0,
        "help": "seconds before a failed stage is tried again",
    },
    "--files-per-batch": {
        "type": int,
        "help": "work off a backlog in batches of this many files per table",
    },
    "--portions": {
        "type": int,
        "default": BACKLOG_BATCHES,
        "help": "replay the tables in this many batches",
    },
    "--close": {
        "action": "store_true",
        "help": "for tap-match: the input has ended, so label all waiting prints",
    },
    "--lenient": {
        "action": "store_true",
        "help": "report failed checks, but reject only unreadable files",
    },
    "--all-or-nothing": {
        "action": "store_true",
        "help": "fail, and load nothing, if any delivery is rejected",
    },
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, log any error, and return the exit code."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("weekfeat").setLevel(logging.INFO)
    try:
        options.command(
            SparkSession.getActiveSession() or session_builder().getOrCreate(), options
        )
    except DataQualityError as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("the job failed")
        return 1
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of each package's ``queries`` module."""
    modules = [
        importlib.import_module(f"weekfeat.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check raw deliveries, load those that pass, and export their feature table."""
    run_from_files(
        spark,
        options.input,
        options.output,
        options.reports,
        options.cutoff,
        not options.lenient,
    )


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the raw reports of deliveries, and fail if any delivery would be rejected."""
    gate = Gate.check(
        read_deliveries(spark, options.input),
        options.reports,
        strict=not options.lenient,
    )
    gate.require_all_accepted()


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check raw deliveries, and store those that pass as flat typed tables."""
    load_deliveries(
        read_deliveries(spark, options.input),
        options.output,
        options.reports,
        strict=not options.lenient,
        all_or_nothing=options.all_or_nothing,
    )


def _explore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the feature table of all raw files, without checks, under a date."""
    run_unchecked(
        read_deliveries(spark, options.input),
        options.output,
        options.run_date or date.today(),
    )


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn raw deliveries into the folder of tables that the commands with --tables read."""
    archive_deliveries(
        read_deliveries(spark, options.input),
        options.output,
        options.reports,
        not options.lenient,
    )


def _stage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the typed sources with a folder per week, replacing only the weeks that have got new rows."""
    stage_sources_incrementally(read_sources(spark, options.tables), options.output)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the feature table of typed sources, or of sources staged by week."""
    if options.weeks:
        sources = read_recent_weeks(spark, options.weeks, options.cutoff)
    else:
        sources = read_sources(spark, options.tables)
    build_and_export(sources, options.output, options.cutoff)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the features of every past week, or redo those of one week."""
    backfill(read_activity(spark, options.tables), options.output, options.week)


def _recurring(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one stage of the recurring job, or both with a retry each, on raw deliveries or typed sources."""

    def read() -> Mapping[str, DataFrame]:
        if options.tables:
            return read_sources(spark, options.tables)
        return load_accepted_sources(
            read_deliveries(spark, options.input),
            options.reports or f"{options.staging}/reports",
        )

    job = RecurringJob(
        spark, options.staging, options.output, timedelta(seconds=options.retry_delay)
    )
    if options.stage == "load":
        job.load(options.run_id, read)
    elif options.stage == "export":
        job.export(options.run_id)
    else:
        job.run(options.run_id, read)


def _gate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Succeed only if the stored reports of a feed's run allow the work that depends on it to start."""
    require_passed_run(
        read_table(spark, options.tables, "report_history"),
        options.feed_id,
        options.run_ts,
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Let an incremental job process the files that have landed since its last refresh."""
    job = _STREAM_JOBS[options.job](spark, options.inbox, options.output)
    job.refresh(options.files_per_batch)
    if options.close and isinstance(job, PrintTapMatch):
        job.close()


def _replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring a new incremental job up to date from a folder of tables; later refreshes go on from there."""
    job_type = _STREAM_JOBS[options.job]
    extra = {"lines_dir": options.tables} if job_type is DeliveryIngest else {}
    replay(
        job_type(spark, options.inbox, options.output, **extra),
        options.tables,
        options.portions,
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a model, and save it with its quality on the held-out last week."""
    _TRAINERS[options.kind](read_activity(spark, options.tables), options.output)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a saved model's predictions for a week, by default the last, to a new Parquet table."""
    activity = read_activity(spark, options.tables)
    model = LinearModel.load(spark, options.model)
    _SCORERS[options.kind](
        model, activity, options.week or last_print_week(activity)
    ).write.parquet(options.output)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the result of a named query to a new Parquet table."""
    discover_queries()[options.name](spark, options.tables).write.parquet(
        options.output
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="weekfeat", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, required: str, optional: str = "", one_of: str = ""
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        own.set_defaults(command=command)
        if one_of:
            alternatives = own.add_mutually_exclusive_group(required=True)
            for flag in one_of.split():
                alternatives.add_argument(flag, **_OPTIONS[flag])
        for flag in required.split():
            own.add_argument(flag, required=True, **_OPTIONS[flag])
        for flag in optional.split():
            own.add_argument(flag, **_OPTIONS[flag])
        return own

    add(_run, "--input --output --reports", "--cutoff --lenient")
    add(_check, "--input --reports", "--lenient")
    add(_load, "--input --output --reports", "--lenient --all-or-nothing")
    add(_explore, "--input --output", "--run-date")
    add(_archive, "--input --output --reports", "--lenient")
    add(_stage, "--tables --output")
    add(_export, "--output", "--cutoff", one_of="--tables --weeks")
    add(_backfill, "--tables --output", "--week")
    recurring = add(
        _recurring,
        "--run-id --staging --output",
        "--reports --retry-delay",
        one_of="--input --tables",
    )
    recurring.add_argument("stage", choices=("load", "export", "both"))
    add(_gate, "--tables --feed-id --run-ts")
    add(_refresh, "--inbox --output", "--files-per-batch --close").add_argument(
        "job", choices=list(_STREAM_JOBS)
    )
    add(_replay, "--tables --inbox --output", "--portions").add_argument(
        "job", choices=list(_STREAM_JOBS)
    )
    add(_train, "--tables --output").add_argument("kind", choices=list(_TRAINERS))
    add(_score, "--tables --model --output", "--week").add_argument(
        "kind", choices=list(_SCORERS)
    )
    query = add(_query, "--tables --output")
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    return parser
