"""Command-line interface for ingestion, publishing responses, live views and queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickfold.catalog import get_queries
from tickfold.jobs import medallion
from tickfold.jobs.concurrency import await_all
from tickfold.jobs.file_gate import gate_files
from tickfold.jobs.gold import refresh_gold
from tickfold.jobs.landing import land_files
from tickfold.jobs.named_tables import register_views
from tickfold.jobs.publish import MessageFolder, publish
from tickfold.jobs.replay import start_replay
from tickfold.session import build_session
from tickfold.sinks.warehouse import WAREHOUSE_SETTING, Warehouse
from tickfold.sources.dataset import stream_parquet
from tickfold.sources.kafka import KafkaTopic
from tickfold.streaming.views import LIVE_VIEWS, start_view


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        build_session(), options.tables, options.checkpoints, options.every
    )


def _read_record_stream(spark: SparkSession, path: str | None) -> DataFrame:
    if path:
        return stream_parquet(spark, path, "topic_records")
    return KafkaTopic.from_conf(spark).read_stream(spark)


def _run_ingest(options: argparse.Namespace) -> None:
    """Ingest the topic into the bronze, silver and gold layers."""
    warehouse = _build_warehouse(options)
    records = _read_record_stream(warehouse.spark, options.records)
    if options.every:
        medallion.await_live(warehouse, medallion.start_live(warehouse, records))
        return
    report = medallion.run(warehouse, records, gold=not options.no_gold)
    print(
        json.dumps({"run_number": report.run_number, "rule_counts": report.rule_counts})
    )


def _run_gold(options: argparse.Namespace) -> None:
    """Refresh the gold tables from silver, for use alongside a live ingest."""
    refresh_gold(Warehouse(build_session(), options.tables, options.checkpoints))


def _run_sql(options: argparse.Namespace) -> None:
    """Run an SQL statement with the silver and gold tables registered as views."""
    warehouse = Warehouse(build_session(), options.tables, options.checkpoints)
    register_views(warehouse)
    warehouse.spark.sql(options.statement).show()


def _run_land_files(options: argparse.Namespace) -> None:
    """Land new capture files in bronze."""
    land_files(_build_warehouse(options), options.capture)


def _run_gate_files(options: argparse.Namespace) -> None:
    """Load new capture files into silver, accepting or rejecting each file as a whole."""
    gate_files(_build_warehouse(options), options.capture)


def _run_views(options: argparse.Namespace) -> None:
    """Update live views from the ingested tables."""
    warehouse = _build_warehouse(options)
    await_all([start_view(warehouse, name) for name in options.names])


def _run_replay(options: argparse.Namespace) -> None:
    """Repair the tags of the stored dead letters and load those messages into silver."""
    start_replay(_build_warehouse(options)).awaitTermination()


def _publish(options: argparse.Namespace) -> None:
    """Publish a table of fetched responses as envelopes."""
    spark = build_session()
    destination = (
        MessageFolder(options.folder) if options.folder else KafkaTopic.from_conf(spark)
    )
    sent_count = publish(
        spark.read.parquet(options.responses), destination, options.products
    )
    print(json.dumps({"sent": sent_count}))


def _run_list(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in get_queries().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a query over a dataset."""
    spark = build_session()
    if options.keep:
        spark.conf.set(WAREHOUSE_SETTING, f"{options.keep}/{options.name}")
    result = get_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    storage_args = argparse.ArgumentParser(add_help=False)
    storage_args.add_argument(
        "--tables", required=True, help="folder of the stored tables"
    )
    storage_args.add_argument(
        "--checkpoints", required=True, help="folder of the streams' progress"
    )
    stream_args = argparse.ArgumentParser(add_help=False, parents=[storage_args])
    stream_args.add_argument(
        "--every", help="keep running at this interval, such as '30 seconds'"
    )

    parser = argparse.ArgumentParser(prog="tickfold", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = action.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(action=action)
        return subparser

    ingest_parser = add_command("ingest", _run_ingest, stream_args)
    ingest_parser.add_argument(
        "--records", help="Parquet broker records to read instead of Kafka"
    )
    ingest_parser.add_argument(
        "--no-gold", action="store_true", help="stop after silver"
    )

    add_command("gold", _run_gold, storage_args)
    add_command("sql", _run_sql, storage_args).add_argument("statement")
    add_command("land-files", _run_land_files, stream_args).add_argument(
        "capture", help="folder of the files"
    )
    add_command("gate-files", _run_gate_files, stream_args).add_argument(
        "capture", help="folder of the files"
    )
    add_command("replay", _run_replay, stream_args)
    add_command("views", _run_views, stream_args).add_argument(
        "names", nargs="+", choices=list(LIVE_VIEWS)
    )

    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument("responses", help="Parquet table of responses")
    publish_parser.add_argument(
        "--folder", help="message folder to write instead of Kafka"
    )
    publish_parser.add_argument(
        "--products", nargs="+", help="product ids to publish (default: all)"
    )

    add_command("list", _run_list)
    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=list(get_queries()), metavar="name")
    query_parser.add_argument("--data", required=True, help="folder of <table>.parquet")
    query_parser.add_argument(
        "--keep", help="folder that keeps its tables, so that a rerun carries on"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result (default: show its first rows)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickfold").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.action(options)
