"""Command-line interface: one subcommand per job, plus `query` to run any built-in query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hopwright.jobs.property_graph import property_graph_build
from hopwright.jobs.rank_study import rank_study
from hopwright.jobs.weighted import (
    max_value_job,
    shortest_cost_report,
    shortest_path_report,
)
from hopwright.queries import (
    connectivity,
    loading,
    models,
    propagation,
    ranking,
    routing,
    streams,
    structure,
)
from hopwright.session import start_session
from hopwright.sources.outputs import write_table
from hopwright.sources.tables import SOURCE_ID

_QUERY_MODULES = (
    loading,
    structure,
    propagation,
    routing,
    ranking,
    connectivity,
    models,
    streams,
)

_CLI_OPTIONS = {
    "data_dir": ("--data", {"required": True, "help": "folder of the input tables"}),
    "output_dir": ("--output", {"required": True, "help": "folder for the results"}),
    "vertex_path": (
        "--vertices",
        {"required": True, "help": "text file of id<TAB>name lines"},
    ),
    "edge_path": (
        "--edges",
        {"required": True, "help": "text file of src<TAB>dst lines"},
    ),
    "source": (
        "--source",
        {"type": int, "default": SOURCE_ID, "help": "vertex that paths start at"},
    ),
    "time_budget_ms": (
        "--time-budget-ms",
        {"type": int, "help": "time that a ranking may take"},
    ),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str,
    time_budget_ms: int | None = None,
) -> DataFrame:
    """Run a built-in query and write its output to the `result` table."""
    query = discover_queries()[name]
    query_params = inspect.signature(query).parameters
    if time_budget_ms is not None and "time_budget_ms" not in query_params:
        raise ValueError(f"{name} takes no time budget")
    available_options = {"output_dir": output_dir, "time_budget_ms": time_budget_ms}
    options = {
        key: value for key, value in available_options.items() if key in query_params
    }
    return write_table(query(spark, data_dir, **options), f"{output_dir}/result")


COMMANDS = {
    "max-value": max_value_job,
    "shortest-costs": shortest_cost_report,
    "shortest-paths": shortest_path_report,
    "property-graph": property_graph_build,
    "rank-study": rank_study,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving each subcommand's options from its function signature."""
    parser = argparse.ArgumentParser(
        prog="hopwright", description="Graph analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        if job is run_query:
            queries = discover_queries()
            subparser.add_argument(
                "name", choices=queries, metavar="NAME", help="see below"
            )
            subparser.epilog = "\n".join(
                f"{key}: {_get_docstring_summary(query)}"
                for key, query in queries.items()
            )
        for parameter in inspect.signature(job).parameters:
            if parameter in _CLI_OPTIONS:
                flag, settings = _CLI_OPTIONS[parameter]
                subparser.add_argument(flag, dest=parameter, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show its first rows. A missing or unknown name exits with status 2."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("hopwright").setLevel(logging.INFO)
    COMMANDS[command](start_session(f"hopwright {command}"), **options).show(
        truncate=100
    )


def _get_docstring_summary(function: Callable[..., DataFrame]) -> str:
    return inspect.getdoc(function).splitlines()[0]
