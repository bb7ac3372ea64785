"""Command-line interface to list jobs, run a batch job or start a streaming job."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from stancelens import streaming
from stancelens.plans.catalog import JOBS
from stancelens.plans.enrichment import EnrichmentError
from stancelens.sources.deliveries import read_stop_words
from stancelens.sources.store import StoredTable
from stancelens.sources.tables import SchemaMismatch, read_table, stream_table

DEFAULT_JOB = "top_hashtags"

STREAMS = {
    "import_tweets": streaming.TweetImportStream,
    "late_tweets": streaming.LateTweetStream,
    "daily_sentiment": streaming.DailySentimentStream,
    "top_hashtags": streaming.TopHashtagStream,
    "hashtag_windows": streaming.HashtagWindowStream,
    "word_counts": streaming.WordCountStream,
    "match_labels": streaming.LabelMatchStream,
    "current_labels": streaming.CurrentLabelStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The session takes its master and configuration from ``spark-submit``."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (
        EnrichmentError,
        SchemaMismatch,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        raise SystemExit(f"stancelens: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stancelens", description="Opinion analytics for tweets."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("data_dir", help="the folder of input tables")
    common_parser.add_argument(
        "--rows", type=int, default=40, help="how many result rows to show"
    )
    common_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_option,
        dest="options",
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or plain text",
    )

    run = subparsers.add_parser("run", parents=[common_parser], help="run a batch job")
    run.add_argument("job", nargs="?", default=DEFAULT_JOB, choices=JOBS, metavar="job")
    run.add_argument(
        "--out", help="the folder for the result and the job's other tables"
    )
    run.set_defaults(command=_run_batch_job)

    stream = subparsers.add_parser(
        "stream", parents=[common_parser], help="run a streaming job"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--out", required=True, help="the folder for the job's progress and tables"
    )
    stream.add_argument(
        "--every", help="keep running with this interval, such as '1 minute'"
    )
    stream.set_defaults(command=_run_streaming_job)
    return parser


def _parse_option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _get_job_options(job: Callable, arguments: argparse.Namespace) -> dict[str, object]:
    """Return the ``--set`` options, checking that each names a job parameter with a default."""
    parameters = inspect.signature(job).parameters.values()
    allowed = [
        p.name for p in parameters if p.default is not p.empty and p.name != "out_dir"
    ]
    options = dict(arguments.options)
    if unknown := sorted(options.keys() - allowed):
        raise SystemExit(
            f"{arguments.job} has no parameter {unknown[0]}; it takes {allowed}"
        )
    return options


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("stancelens").getOrCreate()


def _list_jobs(_: argparse.Namespace) -> None:
    for command, jobs in (("run", JOBS), ("stream", STREAMS)):
        for name, job in jobs.items():
            print(
                f"{command:<7}{name:<31}{inspect.getdoc(job).splitlines()[0].replace('``', '')}"
            )


def _run_batch_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = _get_job_options(job, arguments)
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = arguments.out
    spark = _get_spark_session()
    result = job(spark, arguments.data_dir, **options)
    if arguments.out:
        table = StoredTable(spark, f"{arguments.out}/results/{arguments.job}")
        table.replace(result)
        result = table.read()
    result.show(arguments.rows, truncate=60)


def _run_streaming_job(arguments: argparse.Namespace) -> None:
    job_class = STREAMS[arguments.job]
    options = _get_job_options(job_class, arguments)
    spark = _get_spark_session()
    data_dir = arguments.data_dir
    parameters = inspect.signature(job_class).parameters
    if "labeled" in parameters:
        options["labeled"] = read_table(spark, data_dir, "labeled")
    if "stop_words" in parameters:
        options["stop_words"] = read_stop_words(spark, data_dir)
    job = job_class(spark, arguments.out, **options)
    inputs = (stream_table(spark, data_dir, name) for name in job.inputs)
    job.start(*inputs, every=arguments.every).awaitTermination()
    job.result().show(arguments.rows, truncate=60)
