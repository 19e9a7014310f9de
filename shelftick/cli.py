"""Command-line interface for running jobs manually or from a scheduler."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftick.catalogue import discover_queries, parse_query_params
from shelftick.config import ENVIRONMENTS, DayRange, Settings, utc_now
from shelftick.plans import (
    analysis,
    current_state,
    dashboard,
    health,
    ingestion,
    landing,
    market_data,
    retention,
    summaries,
    validation,
)
from shelftick.plans.backfill import backfill
from shelftick.plans.categories import collect_categories
from shelftick.plans.collection import collect_days
from shelftick.plans.datasets import DATASETS
from shelftick.quality.monitor import ISSUES_FOUND, check_quality
from shelftick.session import build_session
from shelftick.sources import samples, shop_offers
from shelftick.sources.feeds import Feeds
from shelftick.storage import tables
from shelftick.storage.warehouse import Warehouse
from shelftick.streaming import ingestion as streamed_ingestion
from shelftick.streaming import summaries as streamed_summaries

STREAMS = {
    "replies": (streamed_ingestion.start_reply_ingestion, ["search_responses"]),
    "unique-sightings": (streamed_ingestion.start_sighting_dedup, ["raw_products"]),
    "latest-stocks": (streamed_summaries.start_latest_stocks, ["raw_stock_data"]),
    "categories": (streamed_summaries.start_category_summary, ["raw_products"]),
    "summaries": (
        streamed_summaries.start_daily_summaries,
        ["raw_products", "raw_stock_data"],
    ),
    "alerts": (
        streamed_summaries.start_quality_alerts,
        ["raw_products", "raw_stock_data"],
    ),
}

OPTIONS = {
    "--feeds": {"required": True, "help": "folder that holds the input feeds"},
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--day": {"type": date.fromisoformat, "help": "a single load day"},
    "--first": {
        "type": date.fromisoformat,
        "help": "first load day (default: the earliest)",
    },
    "--last": {
        "type": date.fromisoformat,
        "help": "last load day (default: the latest)",
    },
    "--threshold": {
        "type": float,
        "help": "quality score below which to warn or alert",
    },
    "--categories": {"nargs": "+", "help": "categories to collect (default: all)"},
    "--products-per-category": {
        "type": int,
        "help": "daily quota of listings (default: none)",
    },
    "--batches": {
        "nargs": "+",
        "type": int,
        "help": "ids of the batches to load (default: all)",
    },
    "--symbols": {
        "nargs": "+",
        "default": (),
        "help": "symbols (default: all tracked ones)",
    },
    "--period": {
        "default": "1mo",
        "help": "how far back to keep bars: 5d, 3mo, 1y, ytd or max",
    },
    "--interval": {
        "default": "1d",
        "help": "the interval of the bars to keep, as fetched",
    },
    "--set": {
        "nargs": "+",
        "default": (),
        "metavar": "NAME=VALUE",
        "help": "the query's settings",
    },
    "--days-to-keep": {
        "type": int,
        "help": "retention period (default: the environment's)",
    },
    "--every": {"help": "keep running, with a batch this often, such as '5 minutes'"},
    "--output": {
        "help": "new folder for the whole result as Parquet (default: show its start)"
    },
    "chosen": {"nargs": "+", "metavar": "CATEGORY"},
    "stream": {"choices": list(STREAMS)},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "SQL with a ? for each value"},
    "values": {"nargs": "*"},
}
LOAD_OPTIONS = ("--feeds", "--warehouse")
DAYS = ("--day", "--first", "--last")


@dataclass(frozen=True)
class CommandContext:
    """Spark session, parsed options and derived resources for one CLI invocation."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def feeds(self) -> Feeds:
        """Reader for the input feeds directory."""
        return Feeds(self.spark, self.options.feeds)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse. Only ingestion commands may create it, so others fail on a path typo."""
        options = self.options
        is_ingestion = "feeds" in options or options.command == "samples"
        return Warehouse(
            self.spark,
            options.warehouse,
            database=options.database,
            now=options.now,
            must_exist=not is_ingestion,
        )

    @property
    def days(self) -> DayRange:
        """The requested range of load dates."""
        options = self.options
        return DayRange(options.day or options.first, options.day or options.last)

    @property
    def now(self) -> datetime:
        """The `--now` override if given, otherwise the current UTC time."""
        return self.options.now or utc_now()

    def setting(self, option_name: str, setting_name: str) -> float:
        """Return the CLI option if given, falling back to the environment's setting."""
        value = getattr(self.options, option_name)
        return (
            getattr(Settings.for_environment(self.options.env), setting_name)
            if value is None
            else value
        )

    def deliver(self, df: DataFrame) -> None:
        """Write the DataFrame to `--output` as Parquet if given, otherwise show its first rows."""
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show(truncate=False)


# A command returns True to report a problem, which sets the exit status to 1.
Command = Callable[[CommandContext], bool | None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        COMMANDS[name] = (command, options)
        return command

    return register


@_register_command("setup", *LOAD_OPTIONS)
def _setup(run: CommandContext) -> None:
    """Create the core tables if they do not exist and load the raw feeds into them."""
    analysis.create_and_load(run.warehouse, run.feeds)


@_register_command("collect", *LOAD_OPTIONS, *DAYS, "--threshold", "--categories")
def _collect(run: CommandContext) -> None:
    """Run the daily collection and print the last day's quality reports and digest."""
    threshold = run.setting("threshold", "quality_threshold")
    collect_days(run.feeds, run.warehouse, run.days, threshold, run.options.categories)
    digests_df = run.days.select(run.warehouse.read(tables.DAILY_DIGESTS))
    latest_date = digests_df.select(F.max("partition_date")).first()[0]
    if latest_date:
        reports_df = run.warehouse.read_days(
            tables.COLLECTION_AUDIT, [latest_date]
        ).select("report")
        latest_digest_df = (
            DayRange.single(latest_date)
            .select(digests_df)
            .select(F.to_json(F.struct("*")))
        )
        print(
            *(text for (text,) in reports_df.union(latest_digest_df).collect()),
            sep="\n\n",
        )


@_register_command(
    "collect-categories",
    "chosen",
    *LOAD_OPTIONS,
    *DAYS,
    "--products-per-category",
    "--threshold",
)
def _collect_categories(run: CommandContext) -> bool:
    """Collect listings for the given categories; exit with status 1 if any category fails."""
    categories = run.options.chosen
    quota = run.options.products_per_category
    threshold = run.setting("threshold", "quality_threshold")
    return bool(
        collect_categories(
            run.feeds, run.warehouse, categories, run.days, quota, threshold
        )
    )


@_register_command("load", *LOAD_OPTIONS, *DAYS)
def _load(run: CommandContext) -> None:
    """Overwrite date partitions of the raw tables with data from the raw feeds."""
    for dataset in DATASETS:
        ingestion.load_days(
            run.warehouse, dataset.raw, run.feeds.read(dataset.raw.name), run.days
        )


@_register_command("backfill", *LOAD_OPTIONS, *DAYS)
def _backfill(run: CommandContext) -> None:
    """Backfill from the raw feeds, skipping dates completed by an earlier backfill."""
    backfill(run.feeds, run.warehouse, run.days)


@_register_command("validate", "--warehouse", *DAYS, "--threshold")
def _validate(run: CommandContext) -> None:
    """Validate raw partitions and write to the validated, quarantine and report tables."""
    raw_dfs = {
        dataset: run.days.select(run.warehouse.read(dataset.raw))
        for dataset in DATASETS
    }
    threshold = run.setting("threshold", "quality_threshold")
    validation.validate_and_explain(run.warehouse, raw_dfs, threshold)


@_register_command("summarise", "--warehouse", *DAYS)
def _summarise(run: CommandContext) -> None:
    """Build daily summaries, price history and current products from raw partitions."""
    products_df, quotes_df = (
        run.days.select(run.warehouse.read(dataset.raw)) for dataset in DATASETS
    )
    summaries.store_daily_summaries(
        run.warehouse, dashboard.compute_daily_metrics(products_df, quotes_df)
    )
    summaries.store_price_history(run.warehouse, products_df, quotes_df)
    current_state.merge_products(
        current_state.current_products(run.warehouse), products_df
    )


@_register_command("market-data", *LOAD_OPTIONS, "--symbols", "--period", "--interval")
def _refresh_market_data(run: CommandContext) -> None:
    """Refresh quotes, earnings, recommendations, bars and size classes of tracked companies."""
    filter_args = (run.options.symbols, run.options.period, run.options.interval)
    market_data.collect_market_data(run.feeds, run.warehouse, *filter_args)
    symbols_df = run.feeds.read("tracked_symbols")
    quotes_df = run.warehouse.read(tables.RAW_STOCK_DATA)
    summaries.store_competitors(run.warehouse, symbols_df, quotes_df)


@_register_command("shop-offers", *LOAD_OPTIONS)
def _load_shop_offers(run: CommandContext) -> None:
    """Insert scraped shop offers into the raw products table."""
    offers_df = shop_offers.to_product_schema(run.feeds.read("scraped_products"))
    ingestion.insert_checked(run.warehouse, tables.RAW_PRODUCTS, offers_df)


@_register_command("load-landed", *LOAD_OPTIONS, "--batches", "--threshold")
def _load_landed(run: CommandContext) -> None:
    """Load loosely typed records into the validated tables and quarantine invalid ones."""
    landed_df = run.feeds.read("landed_records")
    if run.options.batches:
        landed_df = landed_df.where(F.col("batch_id").isin(run.options.batches))
    landing.load_landed(
        run.warehouse, landed_df, run.setting("threshold", "quality_threshold")
    )


@_register_command("samples", "--warehouse")
def _load_sample_data(run: CommandContext) -> None:
    """Append synthetic sample products and quotes to the raw tables for development."""
    run.warehouse.append(
        tables.RAW_PRODUCTS, samples.sample_products(run.spark, run.now)
    )
    run.warehouse.append(
        tables.RAW_STOCK_DATA, samples.sample_quotes(run.spark, run.now)
    )


@_register_command("monitor", "--warehouse", "--threshold")
def _monitor(run: CommandContext) -> bool:
    """Check the latest quality reports; exit with status 1 if any triggers an alert."""
    reports_df = run.warehouse.read(tables.DATA_QUALITY_METRICS)
    result = check_quality(
        reports_df, run.now, run.setting("threshold", "alert_threshold")
    )
    print(result.outcome)
    return result.outcome == ISSUES_FOUND


@_register_command("retention", "--warehouse", "--days-to-keep")
def _enforce_retention(run: CommandContext) -> bool:
    """Drop expired partitions; exit with status 1 if cleanup fails for any table."""
    retention_days = int(run.setting("days_to_keep", "retention_days"))
    report_df = retention.drop_expired_partitions(
        run.warehouse, run.now.date(), retention_days
    )
    report_df.show(truncate=False)
    return not report_df.where("error IS NOT NULL").isEmpty()


@_register_command("trim-history", "--warehouse")
def _trim_history(run: CommandContext) -> None:
    """Keep only the latest quality reports for each source."""
    settings = Settings.for_environment(run.options.env)
    retention.trim_quality_history(run.warehouse, settings.reports_kept)


@_register_command("status", "--warehouse")
def _show_status(run: CommandContext) -> None:
    """Show the size and freshness of all warehouse tables, including externally written ones."""
    table_names = run.warehouse.table_names()
    print(health.get_warehouse_status(table_names))
    analysis.table_status(run.warehouse).show(len(table_names), truncate=False)


@_register_command("stream", "stream", *LOAD_OPTIONS, "--every")
def _run_stream(run: CommandContext) -> None:
    """Process the files that have arrived since the stream last ran."""
    start, feed_names = STREAMS[run.options.stream]
    inputs = map(run.feeds.stream, feed_names)
    start(run.warehouse, *inputs, every=run.options.every).awaitTermination()


@_register_command("sql", "statement", "values", "--warehouse", "--output")
def _run_sql(run: CommandContext) -> None:
    """Run SQL against the warehouse tables and analysis views."""
    run.deliver(
        analysis.run_sql(run.warehouse, run.options.statement, run.options.values)
    )


@_register_command("query", "name", "--feeds", "--set", "--output")
def _run_query(run: CommandContext) -> None:
    """Run a named query directly against the feeds."""
    query = discover_queries()[run.options.name]
    raw_params = dict(setting.partition("=")[::2] for setting in run.options.set)
    if run.options.now:
        raw_params["now"] = run.options.now.isoformat()
    run.deliver(
        query(run.spark, run.options.feeds, **parse_query_params(query, raw_params))
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--env", choices=list(ENVIRONMENTS), default="development"
    )
    common_parser.add_argument(
        "--now", type=datetime.fromisoformat, help="take this UTC time for now"
    )
    common_parser.add_argument(
        "--database", help="name of the warehouse in Spark's catalog"
    )
    parser = argparse.ArgumentParser(prog="shelftick", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (command, options) in COMMANDS.items():
        help_kwargs = {"help": command.__doc__, "description": command.__doc__}
        subparser = subparsers.add_parser(name, parents=[common_parser], **help_kwargs)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status, reusing the `spark` session if provided."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelftick").setLevel(
        Settings.for_environment(options.env).log_level
    )
    command, _ = COMMANDS[options.command]
    return int(bool(command(CommandContext(spark or build_session(), options))))
