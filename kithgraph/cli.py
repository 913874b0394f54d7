"""Command-line interface for running text reports, data loads and named queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgraph.jobs import loads, reports
from kithgraph.operators.parsing import ON_ERROR_MODES
from kithgraph.plans.scratch import scratch_scope
from kithgraph.queries import (
    learned,
    network,
    pairs,
    people,
    stages,
    streams,
    text_jobs,
    upkeep,
)
from kithgraph.session import build_session
from kithgraph.sources import files
from kithgraph.sources.tables import write_table
from kithgraph.sources.text import stream_lines
from kithgraph.streaming import feeds

log = logging.getLogger("kithgraph")


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            text_jobs,
            pairs,
            people,
            upkeep,
            streams,
            network,
            learned,
            stages,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, result_path: str, **options
) -> None:
    """Run a named query on a data folder and write its result as Parquet.

    Artifacts such as models are written to `output`, which defaults to `<result_path>_stored`.
    """
    query = get_named_queries()[name]
    parameters = inspect.signature(query).parameters
    if unknown_options := options.keys() - parameters.keys():
        raise ValueError(f"{name} does not take: {', '.join(sorted(unknown_options))}")
    if "output" in parameters:
        options.setdefault("output", f"{result_path.rstrip('/')}_stored")
    files.require_absent(spark, result_path)
    with scratch_scope(spark):
        write_table(query(spark, data_dir, **options), result_path)


def run_ingest(
    spark: SparkSession, text_path: str, view_path: str, on_error: str = "fail"
) -> None:
    """Merge the adjacency files that have landed since the last run into the stored friend lists."""
    feeds.build_adjacency_feed(
        stream_lines(spark, text_path), view_path, on_error
    ).start().awaitTermination()


def _pair(text: str) -> tuple[int, int]:
    first, second = text.split(",")
    return int(first), int(second)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


_ARGUMENTS = {
    "adjacency_path": {"help": "file or folder of user<TAB>id,id,... lines"},
    "profiles_path": {"help": "file or folder of profile lines with ten comma fields"},
    "counts_path": {"help": "new folder for the counts of all pairs"},
    "output_path": {"help": "folder for the text output"},
    "text_path": {"help": "folder of text files"},
    "table_path": {"help": "new folder for the Parquet table"},
    "view_path": {"help": "folder of the stored view, new or from an earlier run"},
    "first": {"type": int, "help": "one user of the pair"},
    "second": {"type": int, "help": "the other user of the pair"},
    "name": {
        "choices": get_named_queries(),
        "metavar": "name",
        "help": "a name shown by the list command",
    },
    "data_dir": {"help": "folder of the Parquet tables"},
    "result_path": {"help": "new folder for the result"},
    "--pair": {
        "type": _pair,
        "action": "append",
        "dest": "pairs",
        "metavar": "A,B",
        "help": "may be repeated",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "the day on which ages are taken",
    },
    "--on-error": {
        "choices": ON_ERROR_MODES,
        "help": "what a non-integer id does: fail the job (default) or drop its line",
    },
    "--output": {
        "help": "folder for the tables, model or stream state that the job stores; default RESULT_stored"
    },
    "--conf": {
        "type": _setting,
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "a Spark setting, repeatable",
    },
}

_COMMANDS = {
    "mutual-friends": (
        reports.run_mutual_friends,
        "adjacency_path output_path --pair --on-error",
    ),
    "max-mutual-pairs": (
        reports.run_max_mutual_pairs,
        "adjacency_path counts_path output_path --on-error",
    ),
    "mutual-friend-details": (
        reports.run_mutual_friend_details,
        "adjacency_path profiles_path first second output_path --on-error",
    ),
    "max-friend-age": (
        reports.run_max_friend_age,
        "adjacency_path profiles_path output_path --as-of --on-error",
    ),
    "all-reports": (
        reports.run_all_reports,
        "adjacency_path profiles_path first second output_path --pair --as-of --on-error",
    ),
    "pair-counts": (reports.run_pair_counts, "adjacency_path counts_path --on-error"),
    "load-adjacency": (loads.load_adjacency, "text_path table_path --on-error"),
    "load-profiles": (loads.load_profiles, "text_path table_path --on-error"),
    "ingest-adjacency": (run_ingest, "text_path view_path --on-error"),
    "query": (run_query, "name data_dir result_path --as-of --output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kithgraph", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Show the ready-made jobs.")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(job), argument_default=argparse.SUPPRESS
        )
        for argument in [*arguments.split(), "--conf"]:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 0 only if every stage succeeded."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in get_named_queries().items():
            print(f"{name}: {_get_doc_summary(query)}")
        return 0
    logging.basicConfig()
    log.setLevel(logging.INFO)
    try:
        spark, settings = SparkSession.getActiveSession(), dict(options.pop("conf", []))
        if settings or not spark:
            spark = build_session(f"kithgraph {command}", settings)
        _COMMANDS[command][0](spark, **options)
    except Exception:
        log.exception("%s failed", command)
        return 1
    return 0
