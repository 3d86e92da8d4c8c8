"""Command-line interface with one subcommand per job, for use from a scheduler or ``spark-submit``.

Commands exit with status 0 on success, and 1 on an error or a failed data quality check.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tapewatch.jobs.backfill import backfill_alerts
from tapewatch.jobs.compaction import compact_history
from tapewatch.jobs.daily import run_daily
from tapewatch.jobs.evidence import export_evidence
from tapewatch.jobs.merging import TradeLedger, TraderFeatureStore
from tapewatch.jobs.order_log import rebuild_orders
from tapewatch.jobs.publishing import publish_feed, publish_stream, quarantine_stream
from tapewatch.jobs.reporting import (
    build_reports,
    check_trades,
    register_sql_views,
    publish_band_history,
    read_staged,
)
from tapewatch.jobs.stages import RETRY_DELAY_SECONDS, StageLimits
from tapewatch.jobs.training import train_abuse_type_model, train_suspicion_model
from tapewatch.operators.cleaning import filter_valid_trades, with_ingestion_time
from tapewatch.operators.scoring import Thresholds
from tapewatch.queries import catalog
from tapewatch.schema import FEED, HISTORY, ORDER_EVENTS, RUNS
from tapewatch.session import get_or_create_session
from tapewatch.sources.inbox import Inbox
from tapewatch.sources.tables import read_table
from tapewatch.sources.topics import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic
from tapewatch.sources.warehouse import Warehouse
from tapewatch.streaming.aggregates import FeedTotals, SymbolWindows
from tapewatch.streaming.carry_over import LateTrades, RepeatOffenders, RunningBaselines
from tapewatch.streaming.ingest import ingest_topic
from tapewatch.streaming.lookups import FirstSeenTrades, TraderBursts
from tapewatch.streaming.model_scoring import ModelScoring
from tapewatch.streaming.patterns import SpoofSequences, TraderSessions, WashPairs

MONITORS = {
    "feed-totals": FeedTotals,
    "first-seen-trades": FirstSeenTrades,
    "symbol-windows": SymbolWindows,
    "trader-bursts": TraderBursts,
    "trader-sessions": TraderSessions,
    "wash-pairs": WashPairs,
    "spoof-sequences": SpoofSequences,
    "running-baselines": RunningBaselines,
    "repeat-offenders": RepeatOffenders,
    "late-trades": LateTrades,
}

TRAINERS = {"suspicion": train_suspicion_model, "abuse-type": train_abuse_type_model}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tapewatch").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in catalog().items():
            print(f"{name:30}{query.__doc__}")
        return 0
    return (
        options.run(get_or_create_session(f"tapewatch-{options.command}"), options) or 0
    )


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Send trade records to a topic as JSON messages keyed by symbol."""
    if options.checkpoint:
        publish_stream(
            Inbox(spark, options.feed, FEED).stream(),
            _build_topic(options),
            options.checkpoint,
        )
    else:
        publish_feed(read_table(spark, options.feed, FEED), _build_topic(options))


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Decode, clean and score a topic's backlog into the three fact tables, then stop."""
    ingest_topic(
        _build_topic(options),
        Warehouse(spark, options.warehouse),
        _read_runs(spark, options),
        _build_thresholds(options),
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the trader features, both risk reports and the trader risk band history."""
    warehouse = Warehouse(spark, options.warehouse)
    reports = build_reports(warehouse, options.raw_trades, _build_thresholds(options))
    publish_band_history(reports.staged, warehouse)
    reports.overview().orderBy("model", "band").show(truncate=False)


def _check(spark: SparkSession, options: Namespace) -> int:
    """Run the data quality checks and exit with status 1 if any fail."""
    results = check_trades(Warehouse(spark, options.warehouse), options.raw_trades)
    results.report.orderBy("check_name", "column_name").show(truncate=False)
    return 1 if results.failed else 0


def _daily(spark: SparkSession, options: Namespace) -> int:
    """Publish, ingest, report and check, retrying each stage once on failure or timeout."""
    result = run_daily(
        read_table(spark, options.feed, FEED),
        _build_topic(options),
        Warehouse(spark, options.warehouse),
        _read_runs(spark, options),
        _build_thresholds(options),
        options.retry_delay,
        StageLimits(
            **{
                stage.name: getattr(options, f"{stage.name}_limit")
                for stage in fields(StageLimits)
            }
        ),
    )
    result.summary().show(truncate=False)
    return 0 if result.succeeded else 1


def _import_history(spark: SparkSession, options: Namespace) -> None:
    """Import an external table of raw trades into the warehouse."""
    Warehouse(spark, options.warehouse).import_history(
        read_table(spark, options.history, HISTORY)
    )


def _quarantine(spark: SparkSession, options: Namespace) -> None:
    """Quarantine a topic's new messages that ingestion rejects, with their rejection reasons."""
    quarantine_stream(
        _build_topic(options).subscribe(spark), Warehouse(spark, options.warehouse)
    )


def _monitor(spark: SparkSession, options: Namespace) -> None:
    """Run one streaming monitor over a topic's backlog."""
    monitor = MONITORS[options.name](
        spark, Warehouse(spark, options.warehouse).path(f"monitors/{options.name}")
    )
    monitor.drain(_build_topic(options).subscribe(spark))
    if options.output:
        monitor.result().write.parquet(options.output)


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train a classifier on historical trades, save it, and evaluate it on the feed."""
    TRAINERS[options.kind](
        _read_valid_history(spark, options),
        _read_valid_feed(spark, options),
        options.model_folder,
    )


def _predict(spark: SparkSession, options: Namespace) -> None:
    """Score a topic's new messages with a saved suspicion model."""
    monitor_dir = Warehouse(spark, options.warehouse).path("monitors/model-scoring")
    ModelScoring(spark, monitor_dir, f"{options.model_folder}/model").drain(
        _build_topic(options).subscribe(spark)
    )


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge the feed's new batches into the trade ledger and the trader totals."""
    warehouse = Warehouse(spark, options.warehouse)
    trades = _read_valid_feed(spark, options)
    ledger = TradeLedger(warehouse)
    feature_store = TraderFeatureStore(warehouse)
    ledger.start_from(_read_valid_history(spark, options))
    ledger.merge(trades)
    feature_store.start_from(read_staged(spark, options.history))
    feature_store.merge(with_ingestion_time(trades, _read_runs(spark, options)))


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill alerts for the feed's batches using new thresholds, and write the score changes."""
    warehouse = Warehouse(spark, options.warehouse)
    old = _build_thresholds(options, "old_")
    new = _build_thresholds(options)
    warehouse.replace(
        "score_changes",
        backfill_alerts(_read_valid_feed(spark, options), warehouse, old, new),
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite the raw trades without exact duplicates, partitioned by ingestion date."""
    daily_stats = compact_history(
        Warehouse(spark, options.warehouse), options.raw_trades
    )
    daily_stats.orderBy("ingestion_date", ascending=False).show(truncate=False)


def _export_evidence(spark: SparkSession, options: Namespace) -> None:
    """Export each high-risk trade and its surrounding trades as JSON."""
    export_evidence(
        _read_valid_feed(spark, options),
        Warehouse(spark, options.warehouse),
        _build_thresholds(options),
    )


def _orders(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the orders table from order events, and quarantine invalid events."""
    rebuild_orders(
        read_table(spark, options.events, ORDER_EVENTS),
        Warehouse(spark, options.warehouse),
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query over a data directory."""
    _write_or_show(catalog()[options.name](spark, options.data), options)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query over the warehouse's tables and reports."""
    register_sql_views(Warehouse(spark, options.warehouse))
    _write_or_show(spark.sql(options.statement), options)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show()


def _read_valid_feed(spark: SparkSession, options: Namespace) -> DataFrame:
    return filter_valid_trades(read_table(spark, options.feed, FEED))


def _read_valid_history(spark: SparkSession, options: Namespace) -> DataFrame:
    return filter_valid_trades(read_table(spark, options.history, HISTORY))


def _read_runs(spark: SparkSession, options: Namespace) -> DataFrame | None:
    return read_table(spark, options.runs, RUNS) if options.runs else None


def _build_topic(options: Namespace) -> Topic:
    if options.brokers:
        return KafkaTopic(options.brokers, options.topic, options.fail_on_data_loss)
    return FolderTopic(options.topic_folder)


def _build_thresholds(options: Namespace, prefix: str = "") -> Thresholds:
    return Thresholds(
        **{
            field.name: getattr(options, prefix + field.name)
            for field in fields(Thresholds)
        }
    )


def _path_option(name: str, description: str, required: bool = True) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(name, metavar="PATH", required=required, help=description)
    return parser


def _topic_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    location_group = parser.add_mutually_exclusive_group(required=True)
    location_group.add_argument(
        "--brokers", metavar="HOST:PORT", help="Kafka bootstrap servers"
    )
    location_group.add_argument(
        "--topic-folder", metavar="PATH", help="folder that stands in for a broker"
    )
    parser.add_argument(
        "--topic", default=DEFAULT_TOPIC, help="Kafka topic (default: %(default)s)"
    )
    parser.add_argument(
        "--fail-on-data-loss",
        action="store_true",
        help="stop if the broker has lost offsets",
    )
    return parser


def _threshold_options(prefix: str = "") -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    for field in fields(Thresholds):
        flag = f"--{prefix}{field.name}".replace("_", "-")
        parser.add_argument(
            flag,
            type=field.type,
            default=field.default,
            metavar="LIMIT",
            help="default: %(default)s",
        )
    return parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tapewatch", description="Market-abuse monitoring for securities trades."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], int | None],
        *parents: ArgumentParser,
    ):
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    topic = _topic_options()
    thresholds = _threshold_options()
    warehouse = _path_option("--warehouse", "folder of the stored tables and reports")
    feed = _path_option(
        "--feed", "Parquet table of trade records with record_id and batch_id"
    )
    history = _path_option(
        "--history", "Parquet table of raw trades with ingestion_timestamp"
    )
    runs = _path_option(
        "--runs",
        "Parquet table of each batch's start time (default: the clock)",
        required=False,
    )
    raw_trades = _path_option(
        "--raw-trades", "raw trades to use instead of the warehouse's", required=False
    )
    model = _path_option(
        "--model-folder", "folder of a trained model; training needs a new one"
    )
    data = _path_option("--data", "folder with the input tables")
    output = _path_option(
        "--output", "new folder for the whole result, as Parquet", required=False
    )
    checkpoint = _path_option(
        "--checkpoint",
        "follow the feed as a stream, with its progress here",
        required=False,
    )

    add_command("publish", _publish, feed, topic, checkpoint)
    add_command("ingest", _ingest, topic, warehouse, runs, thresholds)
    add_command("report", _report, warehouse, raw_trades, thresholds)
    add_command("check", _check, warehouse, raw_trades)
    daily_parser = add_command(
        "daily", _daily, feed, topic, warehouse, runs, thresholds
    )
    daily_parser.add_argument(
        "--retry-delay", type=float, default=RETRY_DELAY_SECONDS, metavar="SECONDS"
    )
    for stage in fields(StageLimits):
        daily_parser.add_argument(
            f"--{stage.name}-limit",
            type=float,
            default=stage.default,
            metavar="SECONDS",
        )
    add_command("import-history", _import_history, history, warehouse)
    add_command("quarantine", _quarantine, topic, warehouse)
    add_command("monitor", _monitor, topic, warehouse, output).add_argument(
        "name", choices=MONITORS
    )
    add_command("train", _train, history, feed, model).add_argument(
        "kind", choices=TRAINERS
    )
    add_command("predict", _predict, topic, warehouse, model)
    add_command("merge", _merge, history, feed, warehouse, runs)
    add_command(
        "backfill", _backfill, feed, warehouse, _threshold_options("old_"), thresholds
    )
    add_command("compact", _compact, warehouse, raw_trades)
    add_command("export-evidence", _export_evidence, feed, warehouse, thresholds)
    add_command(
        "orders",
        _orders,
        _path_option("--events", "Parquet table of order events"),
        warehouse,
    )
    add_command("query", _query, data, output).add_argument(
        "name", choices=catalog(), metavar="name"
    )
    add_command("sql", _sql, warehouse, output).add_argument("statement")
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser
