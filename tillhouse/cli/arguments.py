"""The commands and their options. The help text of a command is its function's docstring."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Iterable
from datetime import date, datetime

from tillhouse.catalog import (
    RAW_AUDITS,
    RECONCILIATIONS,
    REPORTS,
    discover_extract_queries,
)
from tillhouse.cli import commands
from tillhouse.functions.clock import utc_now
from tillhouse.models.catalog import MODELS
from tillhouse.plans.incremental import EVENT_LOOKBACK
from tillhouse.plans.refresh import STAGES
from tillhouse.quality.data_tests import SUITE
from tillhouse.serving.lookups import ENDPOINTS
from tillhouse.sources.warehouse import GRAIN_PREFIX_LENGTHS

type Options = Callable[[ArgumentParser], object]


def build_parser() -> ArgumentParser:
    """A parser whose result has the chosen function of ``commands`` as ``command``."""
    parser = ArgumentParser(
        prog="tillhouse", description="A web shop's event warehouse on Apache Spark."
    )
    subparsers = parser.add_subparsers(
        dest="command_name", required=True, metavar="COMMAND"
    )

    def add(command: Callable[..., int], *option_groups: Options) -> None:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__.splitlines()[0],
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)

    add(
        commands.refresh,
        _warehouse,
        _landing_days,
        _extra_columns,
        _refresh_options,
        _output,
    )
    add(commands.rebuild, _warehouse, _raw_input, _extra_columns, _output)
    add(commands.run_models, _warehouse, _raw_input, _model_names, _output)
    add(commands.run_tagged, _tags, _warehouse, _output)
    add(commands.check_keys, _warehouse, _output)
    add(commands.replay_quarantine, _warehouse, _extra_columns, _output)
    add(commands.compact_raw, _warehouse, _output)
    add(commands.erase_customers, _write_requests, _warehouse, _extra_columns, _output)
    add(commands.test_models, _warehouse, _model_names)
    add(
        commands.failing_rows,
        _make_choice_argument("test", [test.label for test in SUITE]),
        _warehouse,
        _output,
    )
    add(
        commands.reconcile,
        _make_choice_argument("model", RECONCILIATIONS),
        _warehouse,
        _raw_input,
        _output,
    )
    add(
        commands.adopt_raw,
        _make_path_argument("raw", "Parquet data with the raw table's four columns"),
        _warehouse,
    )
    add(commands.list_files, _landing, _output)
    add(commands.new_files, _warehouse, _landing, _landing_days, _output)
    add(commands.load_files, _warehouse, _landing, _load_target, _output)
    add(
        commands.load_tables,
        _make_path_argument("specs", "JSON file with a list of loads"),
        _warehouse,
        _load_date,
        _output,
    )
    add(commands.snapshot, _warehouse, _any_change)
    add(commands.freshness, _warehouse)
    add(
        commands.audit,
        _make_choice_argument("name", RAW_AUDITS),
        _warehouse,
        _raw_input,
        _output,
    )
    add(commands.report, _make_choice_argument("name", REPORTS), _warehouse, _output)
    add(commands.score_buyers, _warehouse, _horizon, _output)
    add(commands.recommend, _warehouse, _output)
    add(
        commands.look_up,
        _make_choice_argument("endpoint", ENDPOINTS),
        _warehouse,
        _lookup_keys,
        _output,
    )
    add(commands.edit_customers, _write_requests, _warehouse)
    add(commands.ingest, _warehouse, _landing, _trigger)
    add(
        commands.stream,
        _make_choice_argument("name", commands.STREAMS),
        _warehouse,
        _inbox,
        _trigger,
    )
    add(commands.sql, _statement, _warehouse, _output)
    add(commands.unused_folders, _warehouse)
    add(
        commands.query,
        _make_choice_argument("name", discover_extract_queries()),
        _make_path_argument("extract", "folder of Parquet tables"),
        _output,
    )
    return parser


def _clock_reading(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    if time.tzinfo:
        raise ArgumentTypeError("times are clock readings and take no zone")
    return time


def _named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not (name and path):
        raise ArgumentTypeError("expected NAME=PATH")
    return name, path


def _make_choice_argument(name: str, choices: Iterable[str]) -> Options:
    return lambda parser: parser.add_argument(
        name, choices=list(choices), metavar=name.upper(), help="%(choices)s"
    )


def _make_path_argument(name: str, meaning: str) -> Options:
    return lambda parser: parser.add_argument(name, metavar=name.upper(), help=meaning)


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    parser.add_argument(
        "--grain",
        choices=GRAIN_PREFIX_LENGTHS,
        default="day",
        help="period of new partitions; default: day",
    )
    parser.add_argument(
        "--run-at",
        type=_clock_reading,
        default=utc_now(),
        help="time of the run; default: now in UTC",
    )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of printing it",
    )
    parser.add_argument(
        "--show", type=int, default=50, help="number of rows to print; default: 50"
    )


def _landing(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--landing",
        required=True,
        help="folder into which gzip JSON files are delivered",
    )


def _landing_days(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--landing-days",
        type=int,
        help="search only this many day folders, up to the run's own",
    )


def _raw_input(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--raw", help="Parquet data to read instead of the warehouse's raw table"
    )


def _model_names(parser: ArgumentParser) -> None:
    parser.add_argument(
        "models",
        nargs="*",
        choices=list(MODELS),
        metavar="MODEL",
        help="%(choices)s; default: all",
    )


def _tags(parser: ArgumentParser) -> None:
    known = sorted({tag for model in MODELS.values() for tag in model.tags})
    parser.add_argument(
        "tags", nargs="+", choices=known, metavar="TAG", help="%(choices)s"
    )


def _write_requests(parser: ArgumentParser) -> None:
    parser.add_argument(
        "requests", metavar="REQUESTS", help="Parquet log of write requests"
    )


def _extra_columns(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--extra-column",
        type=_named_path,
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="a further text column for staging, such as campaign=session.campaign",
    )


def _refresh_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--landing",
        help="folder of the gzip JSON files; without it, the raw table is taken as it is",
    )
    reach = parser.add_mutually_exclusive_group()
    reach.add_argument(
        "--lookback-days",
        type=float,
        default=EVENT_LOOKBACK.span.days,
        help="how far before the newest staged event a late one is still merged; default: %(default)s",
    )
    reach.add_argument(
        "--lossless",
        action="store_true",
        help="merge events of any age and recompute all customers",
    )
    reach.add_argument(
        "--incremental",
        action="store_true",
        help="as --lossless, but recompute only what has changed",
    )
    parser.add_argument(
        "--check-keys",
        action="store_true",
        help="also test the keys of the raw and staging tables",
    )
    parser.add_argument(
        "--ignore-future",
        action="store_true",
        help="don't let times after the run move the lookback",
    )
    parser.add_argument(
        "--customer-requests",
        help="Parquet log of write requests to apply to the customer summary",
    )
    parser.add_argument(
        "--order-history",
        action="store_true",
        help="also record the versions of orders",
    )
    parser.add_argument(
        "--stop-after",
        choices=STAGES,
        help="stop after this stage; the same --run-at resumes",
    )


def _load_target(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table", default="raw_events", help="table to fill; default: raw_events"
    )
    parser.add_argument(
        "--columns",
        nargs="+",
        help="spread records over these columns instead of storing them whole",
    )


def _load_date(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--load-date", type=date.fromisoformat, help="default: the day of the run"
    )


def _any_change(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--any-change",
        action="store_true",
        help="version every difference, not only a later time",
    )


def _horizon(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--days",
        type=int,
        default=60,
        help="how far ahead an order counts; default: 60",
    )


def _lookup_keys(parser: ArgumentParser) -> None:
    asked = parser.add_mutually_exclusive_group(required=True)
    asked.add_argument("--keys", nargs="+", help="order ids, customer ids or dates")
    asked.add_argument("--requests", help="Parquet log of read requests")


def _trigger(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        help='keep running at an interval such as "5 minutes"; default: catch up and stop',
    )


def _inbox(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--inbox",
        help="folder of arriving Parquet files to read instead of the warehouse's raw table",
    )


def _statement(parser: ArgumentParser) -> None:
    parser.add_argument("statement", metavar="STATEMENT")
