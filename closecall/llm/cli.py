"""Command-line interface for the corpus jobs, with one subcommand per job."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from closecall.llm import jobs

JOBS: tuple[Callable[..., DataFrame], ...] = (
    jobs.quality_scores,
    jobs.simhash_duplicates,
    jobs.repeated_passages,
    jobs.embedding_duplicates,
    jobs.embedding_neighbours,
    jobs.language_model_scores,
    jobs.pii_surrogates,
    jobs.secret_findings,
    jobs.source_mix,
    jobs.packed_sequences,
)

_OPTION_HELP = {
    "ledger": "keep the record of scanned texts in this folder, and skip those that it has",
    "tokenizer_dir": "the folder of the tokenizer file; default: TOKENIZER_DIR",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run``, which takes a SparkSession and the options."""
    parser = argparse.ArgumentParser(
        prog="closecall.llm", description="Prepare training data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--save", required=True, help="write the result to this new Parquet folder"
        )
        for name in _OPTION_HELP.keys() & inspect.signature(job).parameters.keys():
            subparser.add_argument(
                f"--{name.replace('_', '-')}", help=_OPTION_HELP[name]
            )
        subparser.set_defaults(run=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and save its result as Parquet. An existing directory is never overwritten."""
    options = vars(build_parser().parse_args(argv))
    run = options.pop("run")
    output_path = options.pop("save")
    run(
        SparkSession.builder.appName("closecall.llm").getOrCreate(), **options
    ).write.parquet(output_path)
