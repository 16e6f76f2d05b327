"""Game telemetry analytics on Spark: run the stream jobs, maintain their tables, ask questions."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from questlens.plans.catalog import all_queries
from questlens.plans.reports.countries import build_country_report
from questlens.plans.reports.standing import (
    count_by_reason,
    get_latest_activity,
    top_players,
)
from questlens.session import build_session
from questlens.sources import warehouse
from questlens.sources.json_lines import stream_json_lines
from questlens.sources.tables import Table
from questlens.sources.topics import Broker, FolderBroker, KafkaBroker
from questlens.streaming import routes
from questlens.streaming.catalog import LIVE_VIEWS, STREAMED_TABLES
from questlens.streaming.service import CHECKPOINT_INTERVAL, IngestService
from questlens.workspace import resolve_output_folders

_REPORTS = {
    "top-players": lambda tables: top_players(tables.player_revenue.read_stored()),
    "activity": lambda tables: get_latest_activity(tables.session_metrics),
    "dead-letters": lambda tables: count_by_reason(tables.dead_letter_events.read()),
}


def _get_spark(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master)


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=False)


def _open_warehouse(args: argparse.Namespace) -> warehouse.Warehouse:
    spark = _get_spark(args)
    return warehouse.Warehouse(spark, resolve_output_folders(spark, args.output).tables)


def _create_broker(args: argparse.Namespace, default_topics_dir: str) -> Broker:
    if args.kafka:
        return KafkaBroker(args.kafka, args.max_offsets, dict(args.kafka_option))
    return FolderBroker(args.topics or default_topics_dir)


def _run_serve(args: argparse.Namespace) -> None:
    spark = _get_spark(args)
    folders = resolve_output_folders(spark, args.output)
    tables = _open_warehouse(args).create()
    broker = _create_broker(args, folders.topics)
    configured_routes = [
        routes.build_raw_events_route(args.keep_identity),
        routes.build_session_metrics_route(args.max_clock_lead),
        routes.PLAYER_REVENUE,
        routes.build_dead_letter_route(args.strict, args.keep_message),
    ]
    views = [
        LIVE_VIEWS[name].with_clock_guard(args.max_clock_lead) for name in args.view
    ]
    if args.allowed_lateness:
        views = [view.with_lateness(args.allowed_lateness) for view in views]
    service = IngestService.on_broker(
        spark,
        broker,
        folders.tables,
        args.checkpoints or folders.checkpoints,
        configured_routes,
        views,
    )
    if args.job:
        service = service.only(args.job)
    if args.json:
        service = replace(
            service, open_events=lambda job: stream_json_lines(spark, args.json)
        )
    for status in service.catch_up() if args.once else service.serve(args.interval):
        print(
            f"{status.name}: {status.state}, {status.input_rows} in, {status.late_rows} late"
        )
    tables.event_counts().show(truncate=False)


def _run_lag(args: argparse.Namespace) -> None:
    spark = _get_spark(args)
    folders = resolve_output_folders(spark, args.output)
    broker = _create_broker(args, folders.topics)
    checkpoint_dir = args.checkpoints or folders.checkpoints
    _output_result(
        IngestService.on_broker(spark, broker, folders.tables, checkpoint_dir).lag(),
        args,
    )


def _run_report(args: argparse.Namespace) -> None:
    _output_result(_REPORTS[args.name](_open_warehouse(args)), args)


def _run_countries(args: argparse.Namespace) -> None:
    _output_result(
        build_country_report(_open_warehouse(args), args.date, args.country), args
    )


def _open_table(args: argparse.Namespace) -> Table:
    spark = _get_spark(args)
    return Table(
        spark,
        STREAMED_TABLES[args.table],
        resolve_output_folders(spark, args.output).tables,
    )


def _run_read(args: argparse.Namespace) -> None:
    _output_result(_open_table(args).read(args.partition), args)


def _run_sql(args: argparse.Namespace) -> None:
    spark = _get_spark(args)
    for name, spec in STREAMED_TABLES.items():
        if name in re.findall(r"\w+", args.statement.lower()):
            table = Table(
                spark, spec, resolve_output_folders(spark, args.output).tables
            )
            table.read().createOrReplaceTempView(name)
    _output_result(spark.sql(args.statement), args)


def _run_compact(args: argparse.Namespace) -> None:
    table = _open_table(args)
    table.compact(args.min_loads)
    for folder in table.superseded_folders():
        print(folder)


def _run_query(args: argparse.Namespace) -> None:
    query = all_queries()[args.name]
    options = {
        name: value for name in ("output", "as_of") if (value := getattr(args, name))
    }
    for name in options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no --{name.replace('_', '-')}")
    _output_result(query(_get_spark(args), args.data, **options), args)


def _run_list(args: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _add_broker_options(parser: argparse.ArgumentParser, json_lines: bool) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    source_group.add_argument(
        "--topics", metavar="FOLDER", help="topics as folders of Parquet files"
    )
    if json_lines:
        source_group.add_argument(
            "--json", metavar="FOLDER", help="files with one JSON event per line"
        )
    parser.add_argument(
        "--checkpoints", help="the jobs' progress; default: OUTPUT/checkpoints"
    )
    parser.add_argument(
        "--max-offsets", type=int, help="the most Kafka messages in one batch"
    )
    parser.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a further option of the Kafka connector",
    )


def _add_serve_options(parser: argparse.ArgumentParser) -> None:
    _add_broker_options(parser, json_lines=True)
    job_names = [route.name for route in routes.ROUTES]
    parser.add_argument(
        "--job", action="append", choices=job_names, help="run only this job and loader"
    )
    parser.add_argument(
        "--once", action="store_true", help="end when the backlog is done"
    )
    parser.add_argument(
        "--interval", default=CHECKPOINT_INTERVAL, help="time between batches"
    )
    parser.add_argument(
        "--keep-identity", action="store_true", help="store username and device"
    )
    parser.add_argument(
        "--strict", action="store_true", help="reject events without a time"
    )
    parser.add_argument(
        "--keep-message", action="store_true", help="store rejects unabridged"
    )
    parser.add_argument(
        "--max-clock-lead",
        type=int,
        metavar="SECONDS",
        help="keep events that are dated this far after their arrival out of all time windows",
    )
    parser.add_argument(
        "--view",
        action="append",
        default=[],
        choices=LIVE_VIEWS,
        help="also keep this live view",
    )
    parser.add_argument(
        "--allowed-lateness", help="how long views revise rows, such as '2 days'"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="questlens", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    storage_opts = argparse.ArgumentParser(add_help=False)
    storage_opts.add_argument(
        "--output", required=True, help="the folder that holds tables/"
    )
    result_opts = argparse.ArgumentParser(add_help=False)
    result_opts.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    result_opts.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    _add_serve_options(
        add_command(
            "serve", _run_serve, "run the four jobs and their loaders", storage_opts
        )
    )

    lag = add_command(
        "lag", _run_lag, "show how far each job is behind", storage_opts, result_opts
    )
    _add_broker_options(lag, json_lines=False)

    report = add_command(
        "report", _run_report, "answer a standing report", storage_opts, result_opts
    )
    report.add_argument("name", choices=_REPORTS)

    countries = add_command(
        "countries",
        _run_countries,
        "report play by date and country",
        storage_opts,
        result_opts,
    )
    countries.add_argument(
        "--date", action="append", type=date.fromisoformat, help="only this one"
    )
    countries.add_argument("--country", action="append", help="only this one")

    read = add_command(
        "read", _run_read, "show or export a stored table", storage_opts, result_opts
    )
    read.add_argument("table", choices=STREAMED_TABLES)
    read.add_argument(
        "--partition", action="append", help="only this date or country code"
    )

    sql = add_command(
        "sql",
        _run_sql,
        "run Spark SQL over the stored tables",
        storage_opts,
        result_opts,
    )
    sql.add_argument("statement")

    compact = add_command(
        "compact",
        _run_compact,
        "compact a table and list superseded folders",
        storage_opts,
    )
    compact.add_argument("table", choices=STREAMED_TABLES)
    compact.add_argument(
        "--min-loads", type=int, default=2, help="skip partitions with fewer"
    )

    query = add_command(
        "query", _run_query, "run one query over a folder of input tables", result_opts
    )
    query.add_argument("name", choices=all_queries(), metavar="NAME", help="see `list`")
    query.add_argument(
        "--data", required=True, help="input tables, or the output of `serve`"
    )
    query.add_argument(
        "--output", help="where the query keeps its tables, models and progress"
    )
    query.add_argument(
        "--as-of", type=date.fromisoformat, help="a scoring or cutoff date"
    )

    add_command("list", _run_list, "list the queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("questlens").setLevel(logging.INFO)
    args.run(args)
