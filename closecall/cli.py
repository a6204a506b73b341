"""Command-line interface with one subcommand per job or stream. Keyword-only parameters become options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from closecall.plans import (
    articles,
    features,
    listing,
    models,
    picks,
    prices,
    sentiment,
    studies,
)
from closecall.settings import ClassWeights
from closecall.sources.price_csv import stream_download_folder
from closecall.sources.tables import check_tables, stream_table, table_path
from closecall.streaming.job import StreamJob
from closecall.streaming.news import (
    ArticleScoring,
    DailyPolarity,
    HitPageMatch,
    SentimentAlerts,
)
from closecall.streaming.prices import (
    BarSentimentJoin,
    BarsUpsert,
    DailyMovers,
    LatestFeatures,
    ModelScoring,
    PriceFiles,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        picks,
        studies,
        listing,
        prices,
        features,
        articles,
        sentiment,
        models,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__
    and "data_dir" in inspect.signature(job).parameters
}
STREAMS: tuple[type[StreamJob], ...] = (
    BarsUpsert,
    PriceFiles,
    LatestFeatures,
    DailyMovers,
    BarSentimentJoin,
    ModelScoring,
    ArticleScoring,
    DailyPolarity,
    SentimentAlerts,
    HitPageMatch,
)

# Always required: omitting the run date would report on the wrong day, and omitting the output would lose results.
_REQUIRED_OPTIONS = {"run_date", "output"}


def class_weights(text: str) -> ClassWeights:
    """Parse comma-separated positive, neutral and negative weights."""
    positive, neutral, negative = map(float, text.split(","))
    return ClassWeights(positive, neutral, negative)


_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    list[str]: {"nargs": "+"},
    ClassWeights: {"type": class_weights, "metavar": "POSITIVE,NEUTRAL,NEGATIVE"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run``, which takes a SparkSession and the options."""
    parser = argparse.ArgumentParser(
        prog="closecall", description="Price and news analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_keyword_options(_add_command(subparsers, name, job, run=job), job)
    for stream in STREAMS:
        subparser = _add_command(
            subparsers, stream.name, stream, run=partial(_run_stream, stream)
        )
        _add_keyword_options(subparser, stream)
        subparser.add_argument(
            "--interval", help="keep running, with a batch every e.g. '1 minute'"
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="default: all that have arrived"
        )
        if stream is PriceFiles:
            subparser.add_argument(
                "--downloads", help="watch this folder of CSV files, not the table"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then show its result or save it as Parquet."""
    options = vars(build_parser().parse_args(argv))
    run = options.pop("run")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("closecall").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("closecall").getOrCreate()
    check_tables(spark, options["data_dir"])
    result_df = run(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)


def _add_command(
    subparsers, name: str, job: Callable, run: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(job).replace("``", "")
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.add_argument(
        "--data", dest="data_dir", required=True, help="the folder of input tables"
    )
    subparser.add_argument(
        "--save", help="write the result to this new Parquet folder, not the screen"
    )
    subparser.set_defaults(run=run)
    return subparser


def _add_keyword_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            type_args = typing.get_args(parameter.annotation)
            option_type = (
                type_args[0] if type(None) in type_args else parameter.annotation
            )
            required = name in _REQUIRED_OPTIONS or parameter.default is parameter.empty
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                default=parameter.default,
                help=(
                    None
                    if required or parameter.default is None
                    else "default: %(default)s"
                ),
                **_ARGPARSE_KWARGS_BY_TYPE.get(option_type, {"type": option_type}),
            )


def _run_stream(
    stream: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    interval: str | None,
    files_per_batch: int | None,
    downloads: str | None = None,
    **keywords: object,
) -> DataFrame:
    if downloads:
        source_dfs = [stream_download_folder(spark, downloads, files_per_batch)]
    else:
        source_paths = {name: table_path(data_dir, name) for name in stream.sources}
        source_dfs = [
            stream_table(spark, path, name, files_per_batch)
            for name, path in source_paths.items()
        ]
    return stream(spark, data_dir, **keywords).run(*source_dfs, interval=interval)
