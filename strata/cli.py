"""Command-line interface with one subcommand per job, callable from any scheduler.

Credentials are read from environment variables so that they do not appear in process listings.
"""

from __future__ import annotations

import importlib
import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from strata.auto import fraud as claim_fraud
from strata.auto import job as auto
from strata.auto.tables import SILVER_CLAIMS
from strata.crm import job as crm
from strata.health import fraud as provider_fraud
from strata.health import job as health
from strata.retail import job as retail
from strata.retail import products
from strata.retail.tables import PRODUCT_COLUMNS
from strata.session import build_session
from strata.sources.csv import CsvFeed
from strata.sources.database import DatabaseTable
from strata.sources.datasets import stream_parquet
from strata.sources.landing import list_files
from strata.sources.messages import KafkaTopic
from strata.storage.warehouse import Warehouse
from strata.telematics import repairs
from strata.telematics import streams as telematics
from strata.underwriting import job as underwriting

DOMAINS = ("health", "underwriting", "auto", "retail", "crm")

_OPTIONS = {
    "domain": {"choices": DOMAINS},
    "name": {"help": "such as retail.top_customers; the command 'queries' lists them"},
    "--warehouse": {
        "required": True,
        "help": "the folder that holds the tables, one subfolder per domain",
    },
    "--namespace": {
        "help": "the catalog database for the tables (default: the domain); one per warehouse"
    },
    "--outbox": {"required": True, "help": "the folder that receives the export"},
    "--snapshot": {
        "required": True,
        "help": "a folder of CSV files that together list all products",
    },
    "--versions": {
        "required": True,
        "help": "a Parquet folder in which record versions arrive",
    },
    "--landing": {"required": True, "help": "the folder in which files arrive"},
    "--splittable": {
        "nargs": "+",
        "default": (),
        "metavar": "FOLDER",
        "help": "feeds without line breaks in their fields, whose large files several tasks may then share",
    },
    "--repairs": {
        "help": "a Parquet table of repaired values for quarantined messages"
    },
    "--data": {
        "required": True,
        "help": "a folder of raw tables, each named <table>.parquet",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day of the run, for ages and snapshots (default: today)",
    },
    "--score-from": {
        "type": date.fromisoformat,
        "required": True,
        "help": "score from this day, learn before it",
    },
    "--messages": {"help": "a Kafka topic with --brokers, else a Parquet copy of one"},
    "--brokers": {
        "help": "Kafka bootstrap servers; logs in with STRATA_KAFKA_USER and STRATA_KAFKA_PASSWORD"
    },
    "--interval": {
        "default": "30 seconds",
        "help": "the time between batches (default: %(default)s)",
    },
    "--vehicles": {
        "required": True,
        "help": "a database table with --jdbc-url, else a Parquet path",
    },
    "--source": {
        "required": True,
        "help": "a database table with --jdbc-url, else a Parquet path",
    },
    "--jdbc-url": {
        "help": "logs in with STRATA_DATABASE_USER and STRATA_DATABASE_PASSWORD"
    },
    "--split-column": {
        "help": "a number or date by which the database table is read over several connections"
    },
    "--run-id": {"required": True, "help": "a name for this run's landing"},
    "--full-refresh": {
        "action": "store_true",
        "help": "extract everything, whatever the watermarks say",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of printing some of it"
    },
    "--rows": {
        "type": int,
        "default": 20,
        "help": "how many rows to print (default: %(default)s)",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. Exceptions propagate so that the process exits with a non-zero status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("strata").setLevel(logging.INFO)
    options.run(options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "strata", description="Layered analytics jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], None], *options: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    warehouse_args = ["--warehouse", "--namespace"]
    feed_args = ["--landing", "--splittable"]
    kafka_args = ["--messages", "--brokers"]
    jdbc_args = ["--jdbc-url", "--split-column"]
    add_command("health", _health, *warehouse_args, *feed_args, "--as-of")
    add_command("health-costs", _health_costs, *warehouse_args, *feed_args)
    add_command("health-scores", _health_scores, *warehouse_args)
    add_command("underwriting", _underwriting, *warehouse_args, "--landing")
    add_command(
        "auto",
        _auto,
        *warehouse_args,
        *feed_args,
        *kafka_args,
        "--vehicles",
        *jdbc_args,
    )
    add_command("auto-scores", _auto_scores, *warehouse_args, "--score-from")
    add_command("telematics", _telematics, *warehouse_args, *kafka_args)
    add_command(
        "telematics-feed", _telematics_feed, *warehouse_args, *kafka_args, "--interval"
    )
    add_command(
        "telematics-repair",
        _telematics_repair,
        *warehouse_args,
        *kafka_args,
        "--repairs",
    )
    add_command("retail", _retail, *warehouse_args, *feed_args, "--as-of")
    add_command("retail-sales", _retail_sales, *warehouse_args, *feed_args)
    add_command("retail-export", _retail_export, *warehouse_args, "--outbox")
    add_command("retail-merge", _retail_merge, *warehouse_args, "--snapshot", "--as-of")
    add_command("retail-restate", _retail_restate, *warehouse_args, "--landing")
    add_command("retail-backfill", _retail_backfill, *warehouse_args, "--landing")
    add_command(
        "crm",
        _crm,
        *warehouse_args,
        "--landing",
        "--source",
        *jdbc_args,
        "--run-id",
        "--full-refresh",
    )
    add_command("crm-current", _crm_current, *warehouse_args, "--versions")
    add_command("crm-fold", _crm_fold, *warehouse_args)
    add_command("crm-verify", _crm_verify, *warehouse_args, "--landing", "--rows")
    add_command("report", _report, "domain", *warehouse_args, "--rows")
    add_command("unused", _unused, "domain", *warehouse_args)
    add_command("files", _files, "--landing", "--rows")
    add_command("query", _query, "name", "--data", "--output", "--rows")
    add_command("queries", _queries)
    return parser


def _health(options: Namespace) -> None:
    """Load new health files and rebuild silver, the provider features and gold."""
    warehouse = _build_warehouse(options, "health")
    health.run_job(
        warehouse, options.landing, options.as_of or date.today(), options.splittable
    )
    health.reconcile(warehouse).show(truncate=False)


def _health_costs(options: Namespace) -> None:
    """Incrementally update the monthly cost totals with new claims."""
    health.run_cost_update(
        _build_warehouse(options, "health"), options.landing, options.splittable
    )


def _health_scores(options: Namespace) -> None:
    """Score every provider for fraud using the stored feature table."""
    provider_fraud.refresh_fraud_scores(_build_warehouse(options, "health")).show()


def _underwriting(options: Namespace) -> None:
    """Validate new policy-year files against the data quality rules and rebuild the loss tables."""
    warehouse = _build_warehouse(options, "underwriting")
    underwriting.run_job(warehouse, options.landing)
    underwriting.reconcile(warehouse).show(truncate=False)


def _auto(options: Namespace) -> None:
    """Load new claim files and messages and rebuild silver and gold. Omit --messages while the live feed runs."""
    warehouse = _build_warehouse(options, "auto")
    messages = (
        _read_message_stream(warehouse.spark, options) if options.messages else None
    )
    vehicles = _read_jdbc_table(warehouse.spark, options.vehicles, options)
    auto.run_job(warehouse, options.landing, messages, vehicles, options.splittable)
    auto.reconcile(warehouse).show(truncate=False)


def _auto_scores(options: Namespace) -> None:
    """Score recent auto claims for fraud using the silver claims table."""
    warehouse = _build_warehouse(options, "auto")
    claim_fraud.refresh_fraud_scores(
        warehouse, warehouse.read(SILVER_CLAIMS), options.score_from
    ).show()


def _telematics(options: Namespace) -> None:
    """Update the quarantine table, deduplicated events and hourly totals."""
    warehouse = _build_warehouse(options, "auto")
    for update in (
        telematics.quarantine_faulty,
        telematics.update_distinct_events,
        telematics.update_hourly_events,
    ):
        update(warehouse, _read_message_stream(warehouse.spark, options))


def _telematics_feed(options: Namespace) -> None:
    """Stream messages into the bronze event table until the process is stopped."""
    warehouse = _build_warehouse(options, "auto")
    telematics.start_live_feed(
        warehouse, _read_message_stream(warehouse.spark, options), options.interval
    ).awaitTermination()


def _telematics_repair(options: Namespace) -> None:
    """Route new --messages to valid events or quarantine, and replay quarantined messages fixed by --repairs."""
    warehouse = _build_warehouse(options, "auto")
    if options.messages:
        repairs.route_messages(
            warehouse, _read_message_stream(warehouse.spark, options)
        )
    if options.repairs:
        repairs.replay_in_order(
            warehouse, warehouse.spark.read.parquet(options.repairs)
        )


def _retail(options: Namespace) -> None:
    """Load new retail files, merge product history, price the sales and rebuild gold."""
    warehouse = _build_warehouse(options, "retail")
    retail.run_job(
        warehouse, options.landing, options.as_of or date.today(), options.splittable
    )
    retail.reconcile(warehouse).show(truncate=False)


def _retail_sales(options: Namespace) -> None:
    """Price new sales against the stored product history."""
    retail.run_sales_update(
        _build_warehouse(options, "retail"), options.landing, options.splittable
    )


def _retail_export(options: Namespace) -> None:
    """Export the current products as CSV."""
    warehouse = _build_warehouse(options, "retail")
    products.export_current_products(
        warehouse, products.product_history(warehouse).current(), options.outbox
    )


def _retail_merge(options: Namespace) -> None:
    """Merge an undated product snapshot into the product history."""
    warehouse = _build_warehouse(options, "retail")
    snapshot = CsvFeed(".", PRODUCT_COLUMNS).read(warehouse.spark, options.snapshot)
    products.merge_undated_snapshot(warehouse, snapshot, options.as_of or date.today())


def _retail_restate(options: Namespace) -> None:
    """Ingest corrected or late-arriving product snapshots for past dates, and restate history, sales and gold."""
    retail.run_restatement(
        _build_warehouse(options, "retail"), options.landing
    ).groupBy("change_type").count().show()


def _retail_backfill(options: Namespace) -> None:
    """Reset product history and rebuild it from the initial load. Never schedule this."""
    retail.backfill_history(_build_warehouse(options, "retail"), options.landing)


def _crm(options: Namespace) -> None:
    """Extract and verify CRM changes and rebuild silver and gold."""
    warehouse = _build_warehouse(options, "crm")
    source = _read_jdbc_table(warehouse.spark, options.source, options)
    crm.run_job(
        warehouse, source, options.landing, options.run_id, options.full_refresh
    )
    crm.reconcile(warehouse).show(truncate=False)


def _crm_current(options: Namespace) -> None:
    """Upsert incoming record versions into the current-state table."""
    warehouse = _build_warehouse(options, "crm")
    crm.update_current_records(
        warehouse, stream_parquet(warehouse.spark, options.versions)
    )


def _crm_fold(options: Namespace) -> None:
    """Compact changed records into the current-state table's base files to keep merges and reads cheap."""
    crm.current_records(_build_warehouse(options, "crm")).fold()


def _crm_verify(options: Namespace) -> None:
    """Verify every landed extract against its recorded size and print the manifest."""
    crm.build_extractor(
        _build_warehouse(options, "crm"), options.landing
    ).verified_manifest().show(options.rows, truncate=False)


def _report(options: Namespace) -> None:
    """Print a domain's dashboard data."""
    reports = importlib.import_module(f"strata.{options.domain}.reports")
    for title, chart_data in reports.dashboard(
        _build_warehouse(options, options.domain)
    ).items():
        print(title)
        chart_data.show(options.rows, truncate=False)


def _unused(options: Namespace) -> None:
    """Print directories not referenced by any table in a domain. Includes the staging directories of running jobs."""
    for path in _build_warehouse(options, options.domain).unused_folders():
        print(path)


def _files(options: Namespace) -> None:
    """Print the most recently modified files in a landing directory."""
    sorted_files = list_files(build_session(), options.landing).orderBy(
        "modified_at", ascending=False
    )
    sorted_files.show(options.rows, truncate=False)


def _query(options: Namespace) -> None:
    """Run an ad hoc query directly against the raw tables."""
    query = _discover_queries().get(options.name)
    if query is None:
        raise SystemExit(
            f"there is no query {options.name!r}; the command 'queries' lists them"
        )
    result = query(build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _queries(_: Namespace) -> None:
    """List the available ad hoc queries."""
    for name, query in _discover_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = {
        name: importlib.import_module(f"strata.{name}.queries")
        for name in (*DOMAINS, "telematics", "audit")
    }
    return {
        f"{package}.{name}": query
        for package, module in modules.items()
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_warehouse(options: Namespace, domain: str) -> Warehouse:
    namespace = options.namespace or domain
    return Warehouse(
        build_session(),
        f"{options.warehouse}/{domain}",
        namespace,
        f"The {domain} tables",
    )


def _read_message_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    if not options.messages:
        raise SystemExit("this command needs --messages")
    if not options.brokers:
        return stream_parquet(spark, options.messages)
    user = os.environ.get("STRATA_KAFKA_USER")
    password = os.environ.get("STRATA_KAFKA_PASSWORD", "")
    return KafkaTopic(options.brokers, options.messages, user, password).stream(spark)


def _read_jdbc_table(
    spark: SparkSession, table_or_path: str, options: Namespace
) -> DataFrame:
    if not options.jdbc_url:
        return spark.read.parquet(table_or_path)
    env_values = {
        "user": os.environ.get("STRATA_DATABASE_USER"),
        "password": os.environ.get("STRATA_DATABASE_PASSWORD"),
    }
    credentials = {key: value for key, value in env_values.items() if value}
    return DatabaseTable(
        options.jdbc_url, table_or_path, options.split_column, options=credentials
    ).read(spark)
