"""Command-line interface for batch reports, streaming jobs, warehouse loads and merges, and running jobs by name."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlens import models, plans, streaming
from cartlens.plans import warehouse
from cartlens.plans.blacklist import CLICK_LIMIT
from cartlens.plans.reports import offline_report_run
from cartlens.plans.requests import STANDARD_PARAMETERS, UnreadableRequest
from cartlens.session import build_session
from cartlens.sinks.results import open_results
from cartlens.sources.schemas import SCHEMAS
from cartlens.sources.tables import SchemaMismatch
from cartlens.sources.topic import read_ad_stream, read_clock, read_folder_stream
from cartlens.streaming.ad_history import history_job
from cartlens.streaming.browsing import CategoryLeaderboard, PathConversion
from cartlens.streaming.dashboard import realtime_job
from cartlens.streaming.job import StreamJob
from cartlens.streaming.orders import AdConversions, UnpaidOrders
from cartlens.streaming.publishing import PublishedDashboard

_SOURCE_HELP = "a folder of <table>.parquet, or catalog:<database>"
_OUTPUT_HELP = "a folder, catalog:<database> or a jdbc: address"
_MISSING_INPUT = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")

_LOG_HELP = {
    "ads": "the ad log: a folder of Parquet files, or kafka://host:port/topic",
    "actions": "the action log: a folder of Parquet files",
}

# Maps each ``stream`` subcommand to its job factory and input logs.
_STREAMS = {
    "ad-history": (history_job, ["ads"]),
    "ad-conversions": (AdConversions, ["ads", "actions"]),
    "leaderboard": (CategoryLeaderboard, ["actions"]),
    "path-conversion": (PathConversion, ["actions"]),
    "unpaid-orders": (UnpaidOrders, ["actions"]),
}


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the library's jobs: public functions that require only ``(spark, source)``, excluding readers."""
    jobs = {}
    for package in (plans, models, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if required == ["spark", "source"] and not name.startswith(
                    ("_", "read_")
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _job_description(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def _offline(spark: SparkSession, options: argparse.Namespace) -> None:
    overview_df = offline_report_run(
        spark, options.input, options.params, options.output, options.task_id
    )
    overview_df.groupBy("report").count().orderBy("report").show(truncate=False)


def _realtime(spark: SparkSession, options: argparse.Namespace) -> None:
    job = realtime_job(spark, options.store, options.click_limit, options.start_from)
    # A checkpoint is tied to its sources, so --drain keeps the clock stream and filters out its rows.
    clock_df = read_clock(spark).where(lit(not options.drain))
    streams = [read_ad_stream(spark, options.source, "realtime"), clock_df]
    if options.from_latest:
        job.skip_backlog(*streams, progress=options.progress)
    _keep_running(
        PublishedDashboard(job, options.publish) if options.publish else job,
        streams,
        options,
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    readers = {
        "ads": partial(read_ad_stream, group=options.stream),
        "actions": partial(read_folder_stream, schema=SCHEMAS["user_visit_action"]),
    }
    make_job, logs = _STREAMS[options.stream]
    _keep_running(
        make_job(spark, options.store),
        [readers[log](spark, getattr(options, log)) for log in logs],
        options,
    )


def _keep_running(
    job: StreamJob, streams: Sequence[DataFrame], options: argparse.Namespace
) -> None:
    trigger = (
        {"availableNow": True} if options.drain else {"processingTime": options.every}
    )
    job.start(*streams, progress=options.progress, **trigger).awaitTermination()


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    actions_df = spark.read.schema(SCHEMAS["user_visit_action"]).parquet(
        options.delivery
    )
    counts_table = warehouse.open_daily_category_table(
        spark, f"{options.output}/daily_categories"
    )
    warehouse.merge_category_counts(counts_table, options.name, actions_df)
    warehouse.merge_actions(
        warehouse.open_daily_actions_table(spark, f"{options.output}/daily_actions"),
        actions_df,
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse.warehouse_load(
        spark, options.input, options.database, options.location
    ).show(100, truncate=False)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = open_results(spark, options.output).recreate(
        options.job, available_jobs()[options.job](spark, options.input)
    )
    print(f"{options.job}: {result_df.count()} rows")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cartlens", description="Clickstream and ad-click analytics on Spark."
    )
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    offline = commands.add_parser("offline", help="store the four batch reports")
    offline.add_argument("--input", required=True, help=_SOURCE_HELP)
    offline.add_argument("--output", required=True, help=_OUTPUT_HELP)
    offline.add_argument(
        "--params",
        default=STANDARD_PARAMETERS,
        help="the request as JSON (default: %(default)s)",
    )
    offline.add_argument(
        "--task-id", help="the id stamped on the reports (default: a random one)"
    )
    offline.set_defaults(action=_offline)

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--store", required=True, help="the folder of the job's tables")
    common.add_argument(
        "--progress",
        help="the folder of the stream's position (default: <store>/progress)",
    )
    common.add_argument(
        "--every", default="2 seconds", help="the time between micro-batches"
    )
    common.add_argument(
        "--drain", action="store_true", help="process what has arrived, then stop"
    )

    realtime = commands.add_parser(
        "realtime",
        parents=[common],
        help="block abusers and keep the ad dashboard current",
    )
    realtime.add_argument("--source", required=True, help=_LOG_HELP["ads"])
    realtime.add_argument(
        "--click-limit",
        type=int,
        default=CLICK_LIMIT,
        help="clicks per day, user and ad",
    )
    realtime.add_argument(
        "--start-from",
        help=f"where a new store finds its blacklist and counters: {_SOURCE_HELP}",
    )
    realtime.add_argument(
        "--from-latest",
        action="store_true",
        help="on the first start, skip the folder's backlog",
    )
    realtime.add_argument(
        "--publish",
        metavar="DATABASE",
        help="keep the results current as views of this database",
    )
    realtime.set_defaults(action=_realtime)

    streams = commands.add_parser("stream", help="run another live job").add_subparsers(
        dest="stream", required=True
    )
    for name, (make_job, logs) in _STREAMS.items():
        stream = streams.add_parser(
            name, parents=[common], help=_job_description(make_job)
        )
        for log in logs:
            stream.add_argument(f"--{log}", required=True, help=_LOG_HELP[log])
        stream.set_defaults(action=_stream)

    merge = commands.add_parser(
        "merge", help="merge a delivery of actions into the tables kept by day"
    )
    merge.add_argument(
        "--delivery", required=True, help="the delivery's Parquet file or folder"
    )
    merge.add_argument(
        "--name",
        required=True,
        help="the name by which a repeat of this delivery is recognised",
    )
    merge.add_argument("--output", required=True, help="the folder of the tables")
    merge.set_defaults(action=_merge)

    load = commands.add_parser("load", help="replace the warehouse tables")
    load.add_argument("--input", required=True, help=_SOURCE_HELP)
    load.add_argument("--database", required=True)
    load.add_argument(
        "--location",
        required=True,
        help="the database's folder, should it have to be created",
    )
    load.set_defaults(action=_load)

    run = commands.add_parser(
        "run", help="run any job and store its result in a table of the job's name"
    )
    run.add_argument("job", choices=available_jobs(), metavar="job")
    run.add_argument("--input", required=True, help=_SOURCE_HELP)
    run.add_argument("--output", required=True, help=_OUTPUT_HELP)
    run.set_defaults(action=_run)

    commands.add_parser("jobs", help="list the jobs that run accepts")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 2 for invalid or missing input."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in available_jobs().items():
            print(f"{name}: {_job_description(job)}")
        return 0
    try:
        options.action(
            build_session(f"cartlens {options.command}", hive=options.hive), options
        )
    except (UnreadableRequest, SchemaMismatch, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() not in _MISSING_INPUT
        ):
            raise
        print(f"cartlens: {error}", file=sys.stderr)
        return 2
    return 0
