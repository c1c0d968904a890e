"""Ingest page-creation events, report on them and query them."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from pagetide import commands
from pagetide.functions.times import to_utc
from pagetide.plans.catalog import PLANS
from pagetide.reads import single
from pagetide.reports import recent
from pagetide.reports.store import REPORT_TABLES
from pagetide.session import build_session
from pagetide.store.cassandra import create_table_statements
from pagetide.tables import SERVING_TABLES


def _moment(text: str) -> datetime:
    try:
        return to_utc(text)
    except ValueError as exc:
        raise argparse.ArgumentTypeError(str(exc)) from None


TIME_OPTION = {"type": _moment, "help": "ISO 8601 date or time, UTC without an offset"}
OPTIONS = {
    "--feed": {"required": True, "help": "folder in which the raw feed lands"},
    "--sse": {
        "action": "store_true",
        "help": "the feed is server-sent event text, not Parquet",
    },
    "--log": {
        "required": True,
        "help": "message log: a folder, or a topic if --kafka is given",
    },
    "--kafka": {"metavar": "SERVERS", "help": "bootstrap servers"},
    "--store": {"required": True, "help": "folder of the tables and the quarantine"},
    "--cassandra": {"metavar": "HOSTS", "help": "keep the tables in Cassandra instead"},
    "--keyspace": {
        "default": "pagetide",
        "help": "Cassandra keyspace (default: %(default)s)",
    },
    "--archive": {"required": True, "help": "folder of the archive"},
    "--with-archive": {
        "metavar": "ARCHIVE",
        "help": "folder of an archive to erase from too",
    },
    "--cold": {"required": True, "help": "folder of the expired rows"},
    "--accounts": {"required": True, "help": "Parquet table with a column user_id"},
    "--since": {"type": date.fromisoformat, "help": "first day of creation to take"},
    "--progress": {
        "required": True,
        "help": "folder in which the job records its progress",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--data": {"required": True, "help": "folder of tables named <table>.parquet"},
    "--runs": {
        "required": True,
        "help": "Parquet table of run_id, started_at and exit_code",
    },
    "--run-id": {"type": int, "help": "id to record in the reports"},
    "--days-only": {
        "action": "store_true",
        "help": "compact only the tables split by day",
    },
    "--output": {
        "help": "save the result as Parquet in this new folder instead of printing it"
    },
    "--location": {"help": "folder to store in, or to resume from"},
    "--model-location": {"help": "new folder to save the model in"},
    "--seed": {"type": int},
    **dict.fromkeys(
        ["--as-of", "--before", "--reported-at", "--train-before"], TIME_OPTION
    ),
    **dict.fromkeys(["--day", "--start", "--end", "start", "end", "cut"], TIME_OPTION),
    "view": {"choices": commands.LIVE_VIEWS},
    "user_id": {"type": int},
    "page_id": {"type": int},
    "domain": {},
}

FEED_OPTIONS = ["--feed", "--sse"]
LOG_OPTIONS = ["--log", "--kafka"]
STORE_OPTIONS = ["--store", "--cassandra", "--keyspace"]
JOBS = {
    commands.publish: [*FEED_OPTIONS, *LOG_OPTIONS, "--progress", "--every"],
    commands.ingest: [*LOG_OPTIONS, *STORE_OPTIONS, "--progress", "--every"],
    commands.report: [*STORE_OPTIONS, "--as-of", "--run-id"],
    commands.backfill: [*STORE_OPTIONS, "--runs"],
    commands.rebuild: [*STORE_OPTIONS, "--as-of"],
    commands.all_stages: [*FEED_OPTIONS, "--store"],
    commands.follow: ["view", *LOG_OPTIONS, "--store", "--every", "--output"],
    commands.decode: [*LOG_OPTIONS, "--data", "--progress", "--every"],
    commands.archive: [*LOG_OPTIONS, "--archive", "--every"],
    commands.replay: ["--archive", "--store", "--since"],
    commands.load: ["--data", "--store"],
    commands.settle: ["--store", "--as-of", "--days-only"],
    commands.expire: ["cut", "--store", "--cold"],
    commands.recover: ["--store"],
    commands.erase: ["--accounts", "--store", "--with-archive"],
    commands.superseded: ["--store"],
}
REPORT_QUERIES = (recent.domain_stats, recent.bot_stats, recent.top_users)
# Maps each ad-hoc query to its source table, followed by its parameter names.
TABLE_QUERIES = {
    single.domains: ["domain_table"],
    single.pages_of_user: ["user_table", "user_id"],
    single.article_count: ["domain_table", "domain"],
    single.page: ["page_table", "page_id"],
    single.active_users: ["user_time_table", "start", "end"],
    single.activity_moments: ["user_time_table", "start", "end"],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` and print any result as JSON lines or write it to Parquet."""
    args = build_parser().parse_args(argv)
    if args.command == "cql":
        for statement in create_table_statements(
            args.keyspace, SERVING_TABLES + REPORT_TABLES
        ):
            print(f"{statement};")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pagetide").setLevel(logging.INFO)
    try:
        result_df = args.run(build_session(f"pagetide {args.command}"), args)
    except FileNotFoundError as exc:
        raise SystemExit(f"pagetide: {exc}") from None
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        json_df = result_df.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
        for (line,) in json_df.toLocalIterator():
            print(line)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each command's help is the first line of its function's docstring."""
    parser = argparse.ArgumentParser(prog="pagetide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for job, options in JOBS.items():
        _add_subcommand(subparsers, job, job, options)
    cql_parser = subparsers.add_parser(
        "cql", help="Print the CQL that makes the tables in Cassandra."
    )
    cql_parser.add_argument("--keyspace", **OPTIONS["--keyspace"])

    read_parser = subparsers.add_parser(
        "read", help="Answer one question from a store."
    )
    read_subparsers = read_parser.add_subparsers(metavar="QUESTION", required=True)
    for query in REPORT_QUERIES:
        _add_subcommand(
            read_subparsers,
            query,
            partial(_read_report, query),
            [*STORE_OPTIONS, "--as-of", "--output"],
        )
    for query, (table, *param_names) in TABLE_QUERIES.items():
        run = partial(_read_table, query, table, param_names)
        _add_subcommand(
            read_subparsers, query, run, [*param_names, *STORE_OPTIONS, "--output"]
        )

    plan_parser = subparsers.add_parser(
        "plan", help="Run a plan over a folder of tables."
    )
    plan_subparsers = plan_parser.add_subparsers(metavar="PLAN", required=True)
    for plan in PLANS.values():
        param_names = list(inspect.signature(plan).parameters)[2:]
        options = [f"--{name.replace('_', '-')}" for name in param_names]
        _add_subcommand(
            plan_subparsers,
            plan,
            partial(_run_plan, plan, param_names),
            ["--data", *options, "--output"],
        )
    return parser


def _add_subcommand(
    subparsers, func: Callable, run: Callable, options: Sequence[str]
) -> None:
    summary = inspect.getdoc(func).splitlines()[0].replace("``", "")
    name = func.__name__.replace("_", "-")
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.set_defaults(run=run)
    for option in options:
        parser.add_argument(option, **OPTIONS[option])


def _read_report(
    read: Callable, spark: SparkSession, given: argparse.Namespace
) -> DataFrame:
    return read(commands.open_report_store(spark, given), given.as_of)


def _read_table(
    read: Callable,
    table: str,
    names: Sequence[str],
    spark: SparkSession,
    given: argparse.Namespace,
) -> DataFrame:
    df = commands.open_serving_store(spark, given).read(table)
    return read(df, *(getattr(given, name) for name in names))


def _run_plan(
    plan: Callable, names: Sequence[str], spark: SparkSession, given: argparse.Namespace
) -> DataFrame:
    kwargs = {
        name: getattr(given, name) for name in names if getattr(given, name) is not None
    }
    return plan(spark, given.data, **kwargs)
