"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from cartlens.jobs import exports
from cartlens.jobs.churn_mart import run_churn_mart
from cartlens.jobs.cleaning import run_cleaning
from cartlens.jobs.exploration import run_exploration
from cartlens.jobs.incremental import run_incremental
from cartlens.jobs.ingest import run_ingest, run_marker_ingest
from cartlens.jobs.outputs import log
from cartlens.jobs.profile import run_preview, run_profile
from cartlens.jobs.quarantine import run_quarantine
from cartlens.jobs.refresh import run_refresh
from cartlens.jobs.statistics import run_statistics
from cartlens.plans.fact import Grain
from cartlens.queries import (
    customers,
    delivery,
    estimates,
    models,
    quality,
    revenue,
    statistics,
    tables,
)
from cartlens.session import create_session_builder, tune_shuffle_partitions
from cartlens.sources.catalog import Catalog, Source
from cartlens.sources.csv_files import COMMON_NULL_TOKENS
from cartlens.sources.storage import MissingInputError, join_path, write_table
from cartlens.streaming.runner import STREAMS, run_stream
from cartlens.streaming.runtime import CheckpointMismatchError

QUERIES: dict[str, Callable[[SparkSession, Source], DataFrame]] = {
    name: function
    for module in (
        tables,
        quality,
        customers,
        revenue,
        delivery,
        statistics,
        models,
        estimates,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}


def run_query(
    spark: SparkSession, query: str, source: Source, target: str
) -> DataFrame:
    """Run a named query on the raw exports and write the result to a table of the same name."""
    return write_table(QUERIES[query](spark, source), join_path(target, query))


COMMANDS: dict[str, Callable] = {
    "churn-mart": run_churn_mart,
    "refresh": run_refresh,
    "ingest": run_ingest,
    "ingest-markers": run_marker_ingest,
    "quarantine": run_quarantine,
    "preview": run_preview,
    "profile": run_profile,
    "clean": run_cleaning,
    "explore": run_exploration,
    "statistics": run_statistics,
    "export-orders": exports.run_order_export,
    "export-customers": exports.run_customer_export,
    "export-fact": exports.run_fact_export,
    "order-mart": exports.run_order_kpi_mart,
    "merge-loads": run_incremental,
    "stream": run_stream,
    "query": run_query,
}

# argparse settings for each job parameter. Defaults come from the job's signature.
_POSITIONAL_ARGS = {
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of those below",
    },
    "stream": {"choices": list(STREAMS)},
}
_OPTIONS = {
    "source": {"help": "folder of the raw tables"},
    "target": {"help": "folder of the outputs and of the saved fact"},
    "loads": {"help": "folder with one subfolder per load"},
    "inbox": {"help": "folder with one subfolder per arriving table"},
    "interval": {"help": "keep running, with a batch this often, as in '1 minute'"},
    "state_partitions": {
        "type": int,
        "help": "set for good at the first start (Spark's 200)",
    },
    "rows": {"type": int, "help": "rows from each end of a table (%(default)s)"},
    "churn_days": {
        "type": int,
        "help": "idle days after which a person has churned (%(default)s)",
    },
    "grain": {
        "choices": get_args(Grain),
        "help": "count a payment per row or once (%(default)s)",
    },
    "resume": {
        "action": argparse.BooleanOptionalAction,
        "help": "continue a stopped run",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving each subcommand's arguments from its job's signature."""
    parser = argparse.ArgumentParser(
        prog="cartlens", description="Marketplace analytics on Spark"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        if job is run_query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{key}: {QUERIES[key].__doc__}" for key in sorted(QUERIES)
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    paths = arguments.pop("table", None)
    null_tokens = arguments.pop("null_token", None) or []
    if arguments.pop("common_null_tokens", False):
        null_tokens += COMMON_NULL_TOKENS
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)

    spark = create_session_builder(f"cartlens {command}").getOrCreate()
    # Skip tuning for streams, whose state will outgrow the current input size.
    if command != "stream":
        tune_shuffle_partitions(spark, arguments.get("source") or arguments["target"])
    if arguments.get("source"):
        arguments["source"] = Catalog(
            spark, arguments["source"], dict(paths or ()), null_tokens
        )
    try:
        COMMANDS[command](spark, **arguments)
    except (MissingInputError, FileExistsError, CheckpointMismatchError) as error:
        log.error("%s", error)
        return 1
    log.info("%s finished; outputs are in %s", command, arguments["target"])
    return 0


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    if name in _POSITIONAL_ARGS:
        parser.add_argument(name, **_POSITIONAL_ARGS[name])
        return
    kwargs = {"required": True} if default is parameter.empty else {"default": default}
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs, **_OPTIONS[name])
    if name == "source":
        parser.add_argument(
            "--table",
            nargs=2,
            action="append",
            metavar=("NAME", "PATH"),
            help="read this table from a .csv or .parquet path of its own",
        )
        parser.add_argument(
            "--null-token",
            action="append",
            help="a word, such as NA, that means null in CSV input",
        )
        parser.add_argument(
            "--common-null-tokens",
            action="store_true",
            help="add NA, NULL, #N/A and the like",
        )
