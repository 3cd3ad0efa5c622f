"""Run payment-risk jobs, monitoring reports and named queries."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from backflow import tables
from backflow.jobs import access, dashboard, history, layers, maintenance
from backflow.jobs.settings import Settings
from backflow.jobs.star import run_star_refresh
from backflow.jobs.withdrawal import roll_back_delivery
from backflow.operators import observability, quarantine
from backflow.plans import discover_queries
from backflow.session import build_session
from backflow.sources.manifest import LandingConfig, sources_from_json
from backflow.sources.warehouse import Warehouse

# Maps each report name to its report function and source table.
REPORTS = {
    "runs": (observability.summarize_runs, tables.EVENT_LOG),
    "status": (observability.build_status_feed, tables.EVENT_LOG),
    "volume": (observability.volume_by_layer, tables.EVENT_LOG),
    "trend": (observability.daily_ingestion_trend, tables.EVENT_LOG),
    "rejected": (observability.rejected_by_table, tables.EVENT_LOG),
    "rules": (observability.count_rule_failures, tables.EVENT_LOG),
    "health": (observability.compute_health_score, tables.EVENT_LOG),
    "failures": (observability.count_failure_causes, tables.EVENT_LOG),
    "freshness": (observability.freshness, tables.EVENT_LOG),
    "quarantine": (quarantine.summarize_quarantine, tables.QUARANTINE),
    **{
        spec.name: (report, tables.EVENT_LOG)
        for spec, report in dashboard.DATASETS.items()
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv`` and show or write its result, if any."""
    args = _build_parser().parse_args(argv)
    result_df = args.run(build_session(f"backflow {args.command}"), args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _build_landing(spark: SparkSession, args: argparse.Namespace) -> LandingConfig:
    arrivals_df = spark.read.parquet(args.arrivals) if args.arrivals else None
    return LandingConfig(
        args.landing, sources_from_json(spark, args.manifest), arrivals_df
    )


def _resolve_settings(spark: SparkSession, args: argparse.Namespace) -> Settings:
    """Return the warehouse settings with command-line overrides applied."""
    overrides = {field.name: getattr(args, field.name) for field in fields(Settings)}
    overrides = {name: value for name, value in overrides.items() if value is not None}
    return replace(Settings.of(Warehouse.current(spark, args.warehouse)), **overrides)


def _cmd_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new files, then update the layers and the star schema."""
    landing = _build_landing(spark, args)
    settings = _resolve_settings(spark, args)
    layers.run_daily(spark, landing, args.warehouse, args.database, settings)


def _cmd_full_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the layers from all landing files, and then the star schema."""
    landing = _build_landing(spark, args)
    settings = _resolve_settings(spark, args)
    layers.run_full_refresh(spark, landing, args.warehouse, args.database, settings)


def _cmd_star(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the star schema from the stored layers."""
    return run_star_refresh(Warehouse.current(spark, args.warehouse), args.database)


def _cmd_monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the anomaly alerts, the reversal pairs and the hourly flow health."""
    layers.run_monitors(Warehouse.current(spark, args.warehouse), args.database)


def _cmd_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the latest version of each transaction and the merchant history."""
    history.run_history(Warehouse.current(spark, args.warehouse), args.database)


def _cmd_extracts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge full user extracts into the current users table and write the change feed."""
    warehouse = Warehouse.current(spark, args.warehouse)
    history.run_user_extracts(warehouse, spark.read.parquet(args.path), args.database)


def _cmd_recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load previously invalid records that have since been corrected into silver."""
    maintenance.run_recovery(Warehouse.current(spark, args.warehouse))


def _cmd_withdraw(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Roll back one day's transaction delivery in every layer and show the restated KPIs."""
    return roll_back_delivery(spark, args.warehouse, args.day, args.database)


def _cmd_dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update the dashboard's datasets from the event log."""
    return dashboard.run_dashboard(
        Warehouse.current(spark, args.warehouse), args.database
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store role memberships, publish the secure views and audit each principal's access."""
    warehouse = Warehouse.current(spark, args.warehouse)
    access.publish_secure_views(
        warehouse, args.database, spark.read.parquet(args.members)
    )
    return access.audit_published_views(warehouse, args.database)


def _cmd_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement under the access policies of the given roles."""
    access.register_authorized_views(
        Warehouse.current(spark, args.warehouse), args.role
    )
    return spark.sql(args.statement)


def _cmd_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report on a warehouse's runs or its quarantine."""
    report_fn, spec = REPORTS[args.name]
    return report_fn(Warehouse.current(spark, args.warehouse).read(spec))


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over an archive of input tables."""
    return discover_queries()[args.name](spark, args.archive)


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(4))
    landing, warehouse, catalog, output = parent_parsers
    landing.add_argument(
        "--landing", required=True, help="folder that the sources' paths start at"
    )
    landing.add_argument(
        "--manifest", required=True, help="JSON file that lists the sources"
    )
    landing.add_argument(
        "--arrivals", help="Parquet log of the landed_at of each file_path"
    )
    settings = landing.add_argument_group(
        "settings, which hold until a full refresh states others"
    )
    bool_flag = {"action": argparse.BooleanOptionalAction}
    settings.add_argument(
        "--complete-quarantine", **bool_flag, help="keep every rejected row"
    )
    settings.add_argument(
        "--fact-by-currency", **bool_flag, help="one fact row per transaction"
    )
    settings.add_argument(
        "--min-transactions", type=int, help="least volume of an anomaly"
    )
    settings.add_argument(
        "--feeds",
        type=json.loads,
        help="JSON: further sources of transactions and their columns",
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of tables and checkpoints"
    )
    catalog.add_argument(
        "--database", help="catalog database in which to name the tables"
    )
    output.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    output.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )

    parser = argparse.ArgumentParser(prog="backflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("daily", _cmd_daily, landing, warehouse, catalog)
    add_command("full-refresh", _cmd_full_refresh, landing, warehouse, catalog)
    add_command("star", _cmd_star, warehouse, catalog, output)
    add_command("monitor", _cmd_monitor, warehouse, catalog)
    add_command("history", _cmd_history, warehouse, catalog)
    add_command("extracts", _cmd_extracts, warehouse, catalog).add_argument(
        "path", help="extracts in Parquet"
    )
    add_command("recover", _cmd_recover, warehouse)
    add_command("dashboard", _cmd_dashboard, warehouse, catalog, output)
    add_command("report", _cmd_report, warehouse, output).add_argument(
        "name", choices=REPORTS
    )

    withdraw = add_command("withdraw", _cmd_withdraw, warehouse, catalog, output)
    withdraw.add_argument(
        "day", type=date.fromisoformat, help="UTC day of arrival, as YYYY-MM-DD"
    )

    publish = add_command("publish", _publish, warehouse, output)
    publish.add_argument(
        "members", help="Parquet table of principal_name and role_name"
    )
    publish.add_argument(
        "--database", required=True, help="catalog database to publish in"
    )

    sql = add_command("sql", _cmd_sql, warehouse, output)
    sql.add_argument(
        "statement", help="a query on tables such as risk_kpis or dim_user"
    )
    sql.add_argument(
        "--role", action="append", required=True, help="a role of the reader"
    )

    queries = discover_queries()
    query = add_command("query", _cmd_query, output)
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query.add_argument("--archive", required=True, help="folder of the input tables")
    query.epilog = "\n".join(
        f"{name}\n    {queries[name].__doc__}" for name in sorted(queries)
    )
    return parser
