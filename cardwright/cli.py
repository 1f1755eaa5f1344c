"""Command-line interface for running batch jobs, streams, named queries and SQL statements."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cardwright.errors import CardwrightError
from cardwright.jobs import (
    back_office,
    cards,
    closing,
    customers,
    duplicates,
    loading,
    models,
    payments,
    upkeep,
)
from cardwright.model.entities import ENTITIES, Entity
from cardwright.model.tables import (
    TABLES_BY_NAME,
    DUPLICATE_REVIEWS,
    INTAKE_LINES,
    LEDGER,
    OFFICE_EVENTS,
    REGISTRY_RECORDS,
    TERMINAL_REQUESTS,
    TOKENS,
)
from cardwright.queries.catalog import QUERIES
from cardwright.session import build_session
from cardwright.sources.extract import table_path, read_with_schema, verify_schema
from cardwright.sources.warehouse import Warehouse, open_tables
from cardwright.streaming import history, ledger, monitoring
from cardwright.streaming import payments as payment_streams
from cardwright.streaming.runner import read_feed
from cardwright.views import register_views

JOBS = (
    loading.initial_load,
    loading.publish_code_lists,
    loading.report_intake_violations,
    loading.load_ledger_lines,
    loading.load_master_data,
    loading.load_registry_records,
    loading.insert_rows,
    upkeep.tidy_up,
    upkeep.fold_corrections,
    upkeep.cluster_recent_rows,
    upkeep.summarize_unclosed_days,
    upkeep.compact,
    closing.close_statements,
    closing.restate_statements,
    closing.refresh_snapshot,
    closing.publish_risk_report,
    closing.nightly_close,
    payments.issue_tokens,
    payments.mark_tokens,
    payments.authorize_payments,
    payments.process_payments,
    payments.post_reversals,
    duplicates.log_duplicates,
    duplicates.resolve_duplicates,
    duplicates.apply_duplicate_reviews,
    back_office.apply_office_changes,
    back_office.apply_changes,
    back_office.deactivate,
    back_office.merge_accounts,
    back_office.publish_versions,
    back_office.extract_as_of,
    cards.apply_blocks,
    cards.issue_cards,
    cards.renew_expiring_cards,
    customers.publish_golden_records,
    models.train_fraud_model,
    models.score_fraud,
    models.train_payment_model,
    models.score_payments,
    models.train_category_model,
    models.segment_accounts,
    monitoring.expire_waiting_tokens,
)

STREAMS = (
    payment_streams.stream_authorize,
    payment_streams.stream_idempotent,
    history.stream_history,
    ledger.stream_ledger_intake,
    ledger.stream_balance,
    ledger.stream_duplicate_alerts,
    ledger.stream_travel_alerts,
    monitoring.stream_request_windows,
    monitoring.stream_card_bursts,
    monitoring.stream_abandoned_tokens,
)

# A parameter with one of these names receives the corresponding table from the input directory.
FEED_PARAMETERS = {
    "lines": INTAKE_LINES,
    "requests": TERMINAL_REQUESTS,
    "events": OFFICE_EVENTS,
    "postings": LEDGER,
    "tokens": TOKENS,
    "reviews": DUPLICATE_REVIEWS,
    "records": REGISTRY_RECORDS,
}


def _entity(name: str) -> Entity:
    entities_by_name = {entity.name.lower(): entity for entity in ENTITIES}
    if name not in entities_by_name:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(entities_by_name)}")
    return entities_by_name[name]


_TIME_ARG = {"type": datetime.fromisoformat, "metavar": "TIME"}
_DATE_ARG = {"type": date.fromisoformat, "metavar": "DATE"}

# A parameter with one of these names becomes a CLI option, required unless the parameter has a default.
OPTION_PARAMETERS = {
    **dict.fromkeys(("run_time", "as_of", "since", "split"), _TIME_ARG),
    **dict.fromkeys(("run_date", "first_day", "final_day"), _DATE_ARG),
    "draw": {"type": int, "help": "the number of the random draw"},
    "strict": {"action": "store_true", "help": "fail if any line breaks a rule"},
    "entity": {"type": _entity},
    "table": {"type": lambda name: TABLES_BY_NAME.get(name, name)},
    "label": {
        "help": "a name for these rows; rows under a name that was used before are not inserted again"
    },
    "output_dir": {"help": "the folder to publish the result to"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '30 seconds'"
    },
    "delay": {"type": lambda hours: timedelta(hours=float(hours)), "metavar": "HOURS"},
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        args.run(build_session(args.master, dict(args.setting)), args)
    except CardwrightError as error:
        print(f"cardwright: {error}", file=sys.stderr)
        return 1
    return 0


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = {}
    for name in inspect.signature(args.function).parameters:
        if name == "input_dir":
            inputs[name] = args.input
        elif name == "rows":
            inputs[name] = spark.read.parquet(args.input)
        elif name in FEED_PARAMETERS:
            verify_schema(spark, args.input, FEED_PARAMETERS[name])
            inputs[name] = read_with_schema(spark, args.input, FEED_PARAMETERS[name])
    warehouse = _open_warehouse(spark, args)
    args.function(warehouse, **inputs, **_extract_options(args))
    output_warehouse = (
        Warehouse(spark, args.output_dir) if "output_dir" in args else warehouse
    )
    print(f"{output_warehouse.root} is at version {output_warehouse.tables().version}")


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _open_warehouse(spark, args)
    feeds = {
        name: read_feed(
            spark, table_path(args.input, table), table, args.files_per_batch
        )
        for name, table in FEED_PARAMETERS.items()
        if name in inspect.signature(args.function).parameters
    }
    args.function(warehouse, **feeds, **_extract_options(args)).awaitTermination()
    print(f"{warehouse.root} is at version {warehouse.tables().version}")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(args.function(spark, args.data, **_extract_options(args)), args)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    register_views(open_tables(spark, args.data))
    _write_or_show(spark.sql(args.statement), args)


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.start_from, dict(args.location))


def _extract_options(args: argparse.Namespace) -> dict[str, object]:
    return {
        name: value for name, value in vars(args).items() if name in OPTION_PARAMETERS
    }


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.format(args.format).option("header", True).save(args.output)
    else:
        df.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    write_parser = argparse.ArgumentParser(add_help=False)
    write_parser.add_argument(
        "--warehouse", required=True, help="the folder to publish to"
    )
    write_parser.add_argument(
        "--start-from",
        help="the extract or warehouse whose tables a new warehouse starts with",
    )
    write_parser.add_argument(
        "--location",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "FOLDER"),
        help="keep a table elsewhere",
    )
    stream_parser = argparse.ArgumentParser(add_help=False, parents=[write_parser])
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="take at most this many files into one batch",
    )
    read_parser = argparse.ArgumentParser(add_help=False)
    read_parser.add_argument("--data", required=True, help="an extract or a warehouse")
    read_parser.add_argument("--output", help="a new folder for the whole result")
    read_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "csv", "json"]
    )
    read_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print without --output",
    )

    parser = argparse.ArgumentParser(prog="cardwright", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--setting",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="override a Spark setting",
    )
    commands = parser.add_subparsers(required=True)
    for command, summary, functions, parent_parser, handler in [
        (
            "job",
            "run a batch job that changes a warehouse",
            JOBS,
            write_parser,
            _run_job,
        ),
        (
            "stream",
            "run a stream into a warehouse",
            STREAMS,
            stream_parser,
            _run_stream,
        ),
        (
            "query",
            "compute a named result without changing anything",
            QUERIES.values(),
            read_parser,
            _run_query,
        ),
    ]:
        subparsers = commands.add_parser(command, help=summary).add_subparsers(
            required=True, metavar="NAME"
        )
        for function in functions:
            doc = inspect.getdoc(function)
            first_line = doc.splitlines()[0].replace("%", "%%")
            subparser = subparsers.add_parser(
                function.__name__,
                parents=[parent_parser],
                help=first_line,
                description=doc,
            )
            _add_parameters(subparser, function)
            subparser.set_defaults(function=function, run=handler)
    sql_parser = commands.add_parser(
        "sql", parents=[read_parser], help="run a Spark SQL statement over the tables"
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(run=_run_sql)
    return parser


def _add_parameters(parser: argparse.ArgumentParser, function: Callable) -> None:
    parameters = inspect.signature(function).parameters
    feeds = [
        f"{table.name}.parquet"
        for name, table in FEED_PARAMETERS.items()
        if name in parameters
    ]
    if "rows" in parameters:
        parser.add_argument(
            "--input", required=True, help="the Parquet file or folder with the rows"
        )
    elif feeds or "input_dir" in parameters:
        parser.add_argument(
            "--input",
            required=True,
            help=f"the folder with {' and '.join(feeds) or 'the extract'}",
        )
    for name, parameter in parameters.items():
        if name in OPTION_PARAMETERS:
            flag = f"--{name.replace('_', '-')}"
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                required=required,
                default=argparse.SUPPRESS,
                **OPTION_PARAMETERS[name],
            )
