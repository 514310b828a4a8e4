"""The command line: one command per job, for a scheduler or a person to run.

Every command reads the source that ``SPOKELEDGER_SOURCE`` names (see ``sources.settings``).
"""

import argparse
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from datetime import date, datetime

from pyspark.errors import AnalysisException

from spokeledger import commands
from spokeledger.jobs.extract import IncompleteCopy
from spokeledger.named_queries import NAMED_QUERIES
from spokeledger.period import CALENDAR_START
from spokeledger.sources.settings import MissingSettings

# Faults in what the user gave, which a message explains better than a stack trace.
_USER_ERRORS = (
    MissingSettings,
    IncompleteCopy,
    ValueError,
    FileNotFoundError,
    FileExistsError,
    AnalysisException,
)

_BOOLEAN_FLAG = {"action": "store_true"}


def iso_day(text: str) -> date:
    """An argument such as ``2024-03-31``."""
    return date.fromisoformat(text)


def iso_time(text: str) -> datetime:
    """An argument such as ``2024-03-31T23:30``, in UTC unless it states an offset."""
    return datetime.fromisoformat(text)


def _build_report_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument_group("departures from the report's rules").add_argument
    add("--carry-forward", **_BOOLEAN_FLAG, help="keep running totals on quiet days")
    add(
        "--unlisted-to-unknown",
        **_BOOLEAN_FLAG,
        help="book facts without a listed city to Unknown",
    )
    add(
        "--fresh-positions",
        **_BOOLEAN_FLAG,
        help="count only vehicles located in the last 15 minutes",
    )
    add(
        "--share-digits",
        type=int,
        metavar="N",
        help="round shares of rides to N decimals",
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each stores the function that runs it as ``run``."""
    parser = argparse.ArgumentParser(
        "spokeledger", description=__doc__.replace("``", "")
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    timed = argparse.ArgumentParser(add_help=False)
    timed.add_argument("--run-time", type=iso_time, help="in UTC; by default the clock")
    delivered = argparse.ArgumentParser(add_help=False)
    delivered.add_argument("--output", help="a new folder for all rows, as Parquet")
    dated = argparse.ArgumentParser(add_help=False)
    add = dated.add_argument
    add("--first", type=iso_day, default=CALENDAR_START, help="by default %(default)s")
    add("--last", type=iso_day, help="by default the run day")
    reporting = (timed, _build_report_options_parser())

    def command(run: Callable, *parents: argparse.ArgumentParser) -> Callable:
        name = run.__name__.replace("_", "-")
        summary = commands.get_docstring_summary(run)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=run)
        return subparser.add_argument

    command(commands.snapshot, *reporting)
    command(commands.audit_history, *reporting, dated, delivered)
    command(commands.compact_history, timed)
    command(commands.backfill, *reporting, dated)(
        "table", help="path of the report table"
    )

    add = command(commands.rerun, *reporting)
    add("table", help="path of the report table")
    add("first", type=iso_day, help="the day to replace")
    add("--last", type=iso_day, help="replace all days through this one")

    add = command(commands.close_books)
    add("books", help="path of the books")
    add("through", type=iso_day, help="the last day to close")
    add(
        "--restate",
        **_BOOLEAN_FLAG,
        help="close all days afresh, even if none has changed",
    )
    add(
        "--unchecked",
        **_BOOLEAN_FLAG,
        help="read only open days, and trust that no closed one changed",
    )

    add = command(commands.extract, timed)
    add("folder", help="path of the copy")
    add(
        "--last-days",
        type=int,
        metavar="N",
        help="look only at events of the last N days",
    )

    add = command(commands.validate, timed)
    add("quarantine", help="a new folder for the failing rows")

    add = command(commands.load_rides)
    add("table", help="path of the stored rollup")
    add("batch", help="a Parquet file or folder of new rides; each path is loaded once")

    add = command(commands.merge_rides)
    add("table", help="path of the stored rides")
    add(
        "--compact",
        **_BOOLEAN_FLAG,
        help="then rewrite the rides with all changes applied",
    )
    command(commands.read_rides, delivered)("table", help="path of the stored rides")

    add = command(commands.upsert_vehicles)
    add("table", help="path of the stored states")

    for export in (commands.export_rides, commands.export_days):
        command(export)("folder", help="a new folder")

    add = command(commands.stream)
    add("name", choices=commands.STREAMS)
    add("folder", help="path of the stream's checkpoint and tables")
    add(
        "--interval",
        help='such as "1 minute"; without it, consume what has arrived and end',
    )

    add = command(commands.query, timed, delivered)
    add("name", choices=NAMED_QUERIES, metavar="name", help="see list-queries")

    command(commands.read_table, delivered)("table", help="path of the table")
    command(commands.list_superseded)("table", help="path of the table")
    command(commands.list_queries)
    return parser


def main(
    words: Sequence[str] | None = None, environ: Mapping[str, str] = os.environ
) -> None:
    """Run one command. Exits with a message and a status other than 0 if it cannot be done."""
    arguments = build_parser().parse_args(words)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spokeledger").setLevel(logging.INFO)
    try:
        with ExitStack() as cleanup:
            arguments.run(commands.Invocation(arguments, environ, cleanup))
    except _USER_ERRORS as fault:
        raise SystemExit(f"spokeledger: {fault}") from fault
