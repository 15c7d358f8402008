"""The command line: list the jobs, run a batch job, follow the streams, or find old copies."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from poolscope.analytics import queries as analytics
from poolscope.learning import queries as learning
from poolscope.models import queries as models
from poolscope.plans import queries as plans
from poolscope.runtime import build_session
from poolscope.sources.expiry import list_superseded_folders
from poolscope.sources.store import Store
from poolscope.sources.tables import open_streams, open_tables
from poolscope.sources.uploads import BATCH_BYTES, holds_upload_table
from poolscope.streaming.alerts import RangeExitAlerts, ReserveDropAlerts
from poolscope.streaming.current import DepthCurves, HourlyPositionTotals, PoolStates
from poolscope.streaming.ingest import AccountDecoder, SnapshotIngest
from poolscope.streaming.refresh import MartRefresher
from poolscope.streaming.service import HourlyService

BATCH_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (models, plans, analytics, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
STREAM_JOBS = {
    "service": HourlyService,
    "ingest": SnapshotIngest,
    "refresh": MartRefresher,
    "decode": AccountDecoder,
    "pool-states": PoolStates,
    "curves": DepthCurves,
    "hourly-totals": HourlyPositionTotals,
    "reserve-drops": ReserveDropAlerts,
    "range-exits": RangeExitAlerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for command, jobs in (("run", BATCH_JOBS), ("stream", STREAM_JOBS)):
            for name, job in jobs.items():
                print(f"{command} {name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return
    if options.command == "run":
        signature = inspect.signature(BATCH_JOBS[options.job])
        if options.target and "target" not in signature.parameters:
            parser.error(
                f"{options.job} keeps no tables; use --output to store its result"
            )
        try:
            signature.bind(None, options.source, **_job_arguments(options))
        except TypeError as error:
            parser.error(f"{options.job}: {error}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("poolscope").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    result = options.action(spark, options)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=48)


def _job_arguments(options: argparse.Namespace) -> dict:
    kwargs = {
        name: getattr(options, name) for name in ("target", "horizon_hours", "prefixes")
    }
    return {name: value for name, value in kwargs.items() if value is not None}


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return BATCH_JOBS[options.job](spark, options.source, **_job_arguments(options))


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job_cls = STREAM_JOBS[options.job]
    source = options.source
    target = options.target
    if job_cls in (MartRefresher, HourlyService):
        job = job_cls(
            spark,
            target,
            open_tables(spark, options.raw or source),
            expire=options.expire,
        )
    elif job_cls is SnapshotIngest and not holds_upload_table(spark, source):
        job = job_cls(spark, target, source, options.max_bytes)
    else:
        job = job_cls(spark, target)
    # No batch size limit for the service: an account dump must not be split across micro-batches.
    streams = open_streams(
        spark, source, None if job_cls is HourlyService else options.max_bytes
    )
    if options.every:
        job.start(streams, options.every).awaitTermination()
    else:
        job.catch_up(streams)
    return job.result()


def _superseded(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return list_superseded_folders(Store(spark, options.source))


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--source", required=True, help="location of the input")
    common.add_argument("--output", help="write the result to this new Parquet folder")
    common.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )

    parser = argparse.ArgumentParser(prog="poolscope", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe every job")
    run = commands.add_parser("run", parents=[common], help="run a batch job")
    run.add_argument("job", choices=BATCH_JOBS, metavar="JOB")
    run.add_argument("--target", help="where the job keeps its tables")
    run.add_argument(
        "--horizon-hours", type=float, help="for retention: how much stays in full"
    )
    run.add_argument(
        "--prefixes", nargs="+", help="for the manifest: list only these keys"
    )
    run.set_defaults(action=_run)
    stream = commands.add_parser("stream", parents=[common], help="run a streaming job")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--target", required=True, help="where the job keeps tables and progress"
    )
    stream.add_argument(
        "--every", help="trigger interval; without it, stop once caught up"
    )
    stream.add_argument(
        "--raw", help="for refresh: the raw tables, if they are not in --source"
    )
    stream.add_argument(
        "--max-bytes", type=int, default=BATCH_BYTES, help="input per batch"
    )
    stream.add_argument(
        "--expire", action="store_true", help="remove the marts it supersedes"
    )
    stream.set_defaults(action=_stream)
    superseded = commands.add_parser(
        "superseded", parents=[common], help="list folders that can go"
    )
    superseded.set_defaults(action=_superseded)
    return parser
