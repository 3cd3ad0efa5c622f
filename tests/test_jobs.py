"""End-to-end tests of the jobs through the CLI. All personal data is synthetic."""

from __future__ import annotations

import json
import os
import uuid
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from backflow import cli, tables
from backflow.entities import TRANSACTIONS
from backflow.jobs import access, dashboard, layers
from backflow.operators import star
from backflow.operators.governance import AUDIT, ENGINEERING, MASK, RISK
from backflow.session import create_literal_df
from backflow.sources.warehouse import Warehouse
from tests.support import (
    assert_same_records,
    at,
    inject_failure,
    records,
    run_duckdb_query,
    values,
)

SOURCES = {
    "transactions": {},
    "merchants": {"file_format": "json", "multiline": True},
    "users": {"file_format": "text"},
}


class Deployment:
    """A test deployment with a landing directory, a source manifest and a warehouse."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        self.location = str(folder / "warehouse")
        entries = [
            {"source_name": name, "source_path": name, "active": True, **options}
            for name, options in SOURCES.items()
        ]
        (folder / "manifest.json").write_text(json.dumps(entries))

    def land(
        self, source: str, *lines: str, name: str = "", hour: float | None = None
    ) -> None:
        header = [",".join(TRANSACTIONS.columns)] if source == TRANSACTIONS.name else []
        file = self.folder / source / (name or uuid.uuid4().hex)
        file.parent.mkdir(exist_ok=True)
        file.write_text("\n".join([*header, *lines]))
        if hour is not None:
            os.utime(file, (0, at(hour).timestamp()))

    def table(self, rows: list[tuple], schema: str) -> str:
        path = str(self.folder / uuid.uuid4().hex)
        create_literal_df(self.spark, rows, schema).write.parquet(path)
        return path

    def run(self, command: str, *options: str) -> None:
        if command in ("daily", "full-refresh"):
            options += (
                "--landing",
                str(self.folder),
                "--manifest",
                f"{self.folder}/manifest.json",
            )
        if command != "query":
            options += ("--warehouse", self.location)
        with patch.object(cli, "build_session", return_value=self.spark.newSession()):
            cli.main([command, *options])

    def result(self, command: str, *options: str):
        output_path = str(self.folder / uuid.uuid4().hex)
        self.run(command, *options, "--output", output_path)
        return self.spark.read.parquet(output_path)

    def read(self, spec):
        return Warehouse.current(self.spark, self.location).read(spec)


@pytest.fixture
def deployment(spark, tmp_path):
    return Deployment(spark, tmp_path)


@pytest.fixture(scope="module")
def after_two_days(spark, tmp_path_factory):
    """Return a deployment whose second daily run failed in the gold layer and was retried."""
    deployment = Deployment(spark, tmp_path_factory.mktemp("deployment"))
    deployment.land(
        "transactions",
        "T1,U1,M1,web,pago,100,PEN,2025-01-01,pendiente,",
        "T2,U1,M1,web,pago,50,PEN,2025-02-01,aprobado,",
        "T3,U1,M1,web,pago,0,PEN,2025-01-01,aprobado,",
    )
    deployment.land("merchants", '{"merchant_id": "M1", "merchant_name": "Shop"}')
    deployment.land(
        "users", "user_id|full_name|email", "U1|One|one@example.com", "U2|Two|"
    )
    deployment.land("users", "user_id|email", name="_uploading")
    deployment.run("daily")
    deployment.first_fact_files = deployment.read(tables.FACT_TRANSACTIONS).inputFiles()

    deployment.land(
        "transactions",
        "T1,U1,M1,web,pago,100,PEN,2025-01-01,aprobado,",
        "T4,U1,M1,WEB,Reversa,$100.00,pen,01/01/2025,aprobado,T1",
    )
    deployment.land("merchants", '[{"merchant_id": "M1", "merchant_name": "Renamed"}]')
    with inject_failure(layers, "update_anomalies"):
        deployment.run("daily")
    deployment.fact_files_after_failure = deployment.read(
        tables.FACT_TRANSACTIONS
    ).inputFiles()
    deployment.run("daily", "--database", "payments")
    return deployment


def test_late_reversal_updates_its_date_in_all_tables(spark, after_two_days):
    kpis_df = spark.table("payments.risk_kpis")
    assert values(kpis_df, "merchant_name", "tasa_reversa") == [
        ("Shop", 0.0),
        ("Shop", 0.5),
    ]
    assert values(spark.table("payments.anomalies"), "severidad") == ["CRITICA"]
    scores = values(
        spark.table("payments.fact_transactions"), "transaction_id", "score_riesgo"
    )
    assert scores == [("T1", 40.0), ("T2", 5.0), ("T4", 40.0)]
    assert (
        sum(not table.isTemporary for table in spark.catalog.listTables("payments"))
        == 15
    )


def test_fact_refresh_waits_for_upstream_and_keeps_unaffected_partitions(
    after_two_days,
):
    initial_files = set(after_two_days.first_fact_files)
    assert set(after_two_days.fact_files_after_failure) == initial_files
    (unchanged,) = initial_files & set(
        after_two_days.read(tables.FACT_TRANSACTIONS).inputFiles()
    )
    assert "transaction_date=2025-02-01" in unchanged


def test_reports_reflect_run_history(after_two_days):
    def run_report(name: str):
        return after_two_days.result("report", name)

    runs = values(run_report("runs"), "started_at", "final_state", "failed_flows")
    assert [run[1:] for run in runs[:3]] == [
        ("COMPLETED", 0),
        ("FAILED", 1),
        ("COMPLETED", 0),
    ]
    assert (
        dict(values(run_report("volume"), "capa", "registros_exitosos"))["1. Bronze"]
        == 9
    )
    rejected = dict(values(run_report("rejected"), "tabla_destino", "total_rechazados"))
    assert rejected == {"silver_transactions": 1, "silver_users": 1}
    rules = values(run_report("rules"), "rule_name", "failed")
    assert rules == [("email_valido", 1), ("monto_positivo", 1)]
    causes = dict(values(run_report("failures"), "flow_name", "cause"))
    assert causes["gold_anomalies"].endswith("Interrupted: stopped at update_anomalies")
    assert set(values(run_report("freshness"), "is_failing")) == {False}
    assert values(run_report("quarantine"), "fuente_origen") == [
        "transactions",
        "users",
    ]


def test_skipped_upload_is_logged(after_two_days):
    warnings_df = after_two_days.read(tables.EVENT_LOG).where("level = 'WARN'")
    assert set(values(warnings_df, "message")) == {
        "bronze_users: skipped users/_uploading"
    }


def test_dashboard_tables_match_reports(spark, after_two_days):
    for _ in range(2):
        totals_df = after_two_days.result("dashboard", "--database", "operations")
    row_counts = dict(values(totals_df, "dataset", "total_filas"))
    for spec in dashboard.DATASETS:
        report = records(after_two_days.result("report", spec.name))
        assert_same_records(
            records(spark.table(f"operations.{spec.name}").drop("month")), report
        )
        assert row_counts[spec.name] == len(report) > 0


def test_catalog_restricts_pii_by_principal_roles(spark, after_two_days):
    session = spark.newSession()

    def get_visible_names(principal: str) -> list[list]:
        with access.impersonate(session, principal):
            user_dfs = [
                session.table(f"payments.{name}")
                for name in ("bronze_users", "dim_user")
            ]
            quarantine_df = session.table("payments.quarantine").where(
                "fuente_origen = 'users'"
            )
            name = F.get_json_object("registro_original", "$.full_name").alias(
                "full_name"
            )
            return [
                values(df, "full_name")
                for df in (*user_dfs, quarantine_df.select(name))
            ]

    assert get_visible_names("builder") == [[], [], []]
    members = [("builder", ENGINEERING), ("analyst", RISK), ("auditor", AUDIT)]
    members_path = after_two_days.table(members, tables.ROLE_MEMBERS.schema)
    review_df = after_two_days.result("publish", members_path, "--database", "reviewed")
    assert values(review_df.where("tabla = 'dim_user'"), "clear_values") == [0, 0, 2]
    assert get_visible_names("builder") == [["One", "Two"], ["One"], ["Two"]]
    assert get_visible_names("analyst") == [[], [MASK], [MASK]]
    assert get_visible_names("auditor") == get_visible_names("stranger") == [[], [], []]


def test_published_views_include_later_loads(spark, warehouse):
    members_df = create_literal_df(
        spark, [("analyst", RISK)], tables.ROLE_MEMBERS.schema
    )
    access.publish_secure_views(warehouse, "early", members_df)
    users = warehouse.table(tables.SILVER_USERS)
    snapshots = []
    for batch in range(2):
        users.append(
            create_literal_df(spark, [[f"U{batch}", *[None] * 8]], users.spec.schema),
            batch,
        )
        with access.impersonate(spark, "analyst"):
            snapshots.append(
                values(spark.table("early.silver_users"), "user_id", "phone")
            )
    assert snapshots == [[("U0", MASK)], [("U0", MASK), ("U1", MASK)]]


def test_monitor_and_history_jobs_process_daily_output(after_two_days):
    after_two_days.run("monitor")
    after_two_days.run("history")
    read = after_two_days.read
    assert values(read(tables.ANOMALY_ALERTS), "severidad") == ["CRITICA"]
    assert values(read(tables.REVERSAL_PAIRS), "reversal_id", "payment_id") == [
        ("T4", "T1")
    ]
    assert sum(values(read(tables.FLOW_HEALTH), "failures")) == 1
    assert values(read(tables.LATEST_TRANSACTIONS), "status") == ["aprobado"] * 3
    versions = values(
        read(tables.MERCHANT_HISTORY), "version", "merchant_name", "is_current"
    )
    assert versions == [(1, "Shop", False), (2, "Renamed", True)]


@pytest.mark.parametrize(
    ("role", "names", "quarantined_name"),
    [(ENGINEERING, ["One"], "Two"), (RISK, [MASK], MASK), (AUDIT, [], MASK)],
)
def test_sql_command_restricts_pii_by_role(
    after_two_days, role, names, quarantined_name
):
    def select_values(column: str, clauses: str) -> list:
        df = after_two_days.result("sql", f"SELECT {column} {clauses}", "--role", role)
        return values(df, column)

    assert select_values("full_name", "FROM dim_user") == names
    (record,) = select_values(
        "registro_original", "FROM quarantine WHERE fuente_origen = 'users'"
    )
    assert json.loads(record)["full_name"] == quarantined_name


def test_roles_access_only_authorized_layers(spark, after_two_days):
    checked_views = {"bronze_users", "silver_users", "risk_kpis", "event_log"}

    def get_authorized_views(*roles: str) -> set[str]:
        warehouse = Warehouse.current(spark.newSession(), after_two_days.location)
        return checked_views.intersection(
            access.register_authorized_views(warehouse, roles)
        )

    assert get_authorized_views(ENGINEERING) == checked_views
    assert get_authorized_views(RISK) == {"silver_users", "risk_kpis"}
    assert get_authorized_views(AUDIT) == {"risk_kpis", "event_log"}
    assert get_authorized_views("visitor") == set()


def test_recovery_is_idempotent_and_propagates_to_gold(deployment):
    for amount in ("0", "25"):
        deployment.land(
            "transactions", f"T1,U1,M1,web,pago,{amount},PEN,2025-01-01,aprobado,"
        )
        deployment.run("daily")
    assert deployment.read(tables.RISK_KPIS).isEmpty()
    for command in ("recover", "recover", "daily"):
        deployment.run(command)
    assert values(deployment.read(tables.RISK_KPIS), "total_amount") == [25]


def test_full_refresh_replaces_tables_only_on_success(deployment):
    deployment.land("transactions", "T1,U1,M1,web,pago,9,PEN,2025-01-01,aprobado,")
    deployment.run("full-refresh")
    new_lines = (
        f"{txn_id},U1,M1,web,pago,2,PEN,2025-01-01,aprobado," for txn_id in ("T1", "T2")
    )
    deployment.land("transactions", *new_lines)
    with inject_failure(layers, "update_risk_kpis"):
        deployment.run("full-refresh")
    assert values(deployment.read(tables.SILVER_TRANSACTIONS), "transaction_id") == [
        "T1"
    ]
    assert "FAILED" in values(deployment.result("report", "runs"), "final_state")
    deployment.run("full-refresh")
    fact_df = deployment.read(tables.FACT_TRANSACTIONS)
    assert values(fact_df, "transaction_id", "amount") == [("T1", 9), ("T2", 2)]
    row_counts = dict(values(deployment.result("star"), "vista", "total_filas"))
    assert list(row_counts.values()) == [1, 2922, 0, 0, 2]


def test_daily_and_full_refresh_use_same_deduplication_and_settings(deployment):
    for hour, amount in ((1, 900), (5, 200)):
        line = f"T1,U1,M1,web,reversa,{amount},PEN,2025-01-01"
        deployment.land("transactions", line, name=f"{amount}.csv", hour=hour)
    other_lines = (
        "T2,U1,M1,web,pago,5,USD,2025-01-01",
        "T3,U1,M1,web,pago,5,PEN,someday",
    )
    deployment.land("transactions", *other_lines)

    def check_settings_and_get_amounts() -> list:
        assert values(deployment.read(tables.QUARANTINE), "motivo_rechazo") == [
            "fecha_valida"
        ]
        assert deployment.read(tables.ANOMALIES).isEmpty()
        return values(deployment.read(tables.FACT_TRANSACTIONS_BY_CURRENCY), "amount")

    deployment.run(
        "daily", "--complete-quarantine", "--fact-by-currency", "--min-transactions=2"
    )
    assert check_settings_and_get_amounts() == [5, 900]
    deployment.run("full-refresh")
    assert check_settings_and_get_amounts() == [5, 900]
    arrival_log = [("transactions/200.csv", at(0))]
    arrivals_path = deployment.table(
        arrival_log, "file_path string, landed_at timestamp"
    )
    deployment.run("full-refresh", "--arrivals", arrivals_path)
    assert check_settings_and_get_amounts() == [5, 200]
    with pytest.raises(ValueError, match="a full refresh changes that"):
        deployment.run("daily", "--no-complete-quarantine")


def test_daily_job_restores_fact_table_after_failed_rebuild_write(deployment):
    deployment.land("transactions", "T1,U1,M1,web,pago,9,PEN,2025-01-01")
    deployment.run("daily")
    build_fact = star.fact_transactions

    def build_fact_with_task_failure(*args, **kwargs):
        return build_fact(*args, **kwargs).withColumn(
            "status", F.raise_error("disk full")
        )

    with patch.object(star, "fact_transactions", build_fact_with_task_failure):
        with pytest.raises(Exception, match="disk full"):
            deployment.run("star")
    deployment.land("transactions", "T2,U1,M1,app,pago,9,PEN,2025-01-02")
    deployment.run("daily")
    assert values(deployment.read(tables.FACT_TRANSACTIONS), "transaction_id") == [
        "T1",
        "T2",
    ]
    assert values(deployment.read(tables.DIM_CHANNEL), "channel_id") == ["app", "web"]


def test_withdrawn_delivery_stays_excluded_and_can_be_resent(deployment):
    def land_transaction(hour: int, name: str, amount: int) -> None:
        deployment.land(
            "transactions", f"{name},U1,M1,web,pago,{amount},PEN,2025-01-01", hour=hour
        )

    def get_fact_amounts() -> list:
        return values(deployment.read(tables.FACT_TRANSACTIONS), "amount")

    land_transaction(1, "good", 1)
    land_transaction(25, "faulty", 900)
    deployment.run("daily")
    with inject_failure(layers, "update_silver"):
        deployment.run("withdraw", "2025-01-02")
    assert get_fact_amounts() == [1, 900]
    restated_df = deployment.result("withdraw", "2025-01-02")
    assert values(restated_df, "old_amount", "total_amount") == [(901, 1)]
    assert deployment.result("withdraw", "2025-01-02").isEmpty()
    land_transaction(49, "faulty", 9)
    for command in ("daily", "full-refresh"):
        deployment.run(command)
        bronze = Warehouse.current(deployment.spark, deployment.location).bronze(
            "transactions"
        )
        assert get_fact_amounts() == [1, 9] and bronze.table().read().count() == 2


def test_extracts_job_is_idempotent_and_ignores_stale_extracts(
    spark, deployment, awkward
):
    extracts_path = f"{awkward}/user_extracts.parquet"
    deployment.run("extracts", extracts_path)
    changes = records(deployment.read(tables.USER_CHANGES))
    assert_same_records(changes, run_duckdb_query(awkward, "users_change_feed"))

    combined_path = str(deployment.folder / "with_older")
    df = spark.read.parquet(extracts_path)
    df.union(df.withColumn("extract_date", df.extract_date - 1)).write.parquet(
        combined_path
    )
    deployment.run("extracts", combined_path)
    users = records(deployment.read(tables.CURRENT_USERS))
    assert_same_records(users, run_duckdb_query(awkward, "users_merge_extracts"))


def test_query_command_prints_results(deployment, typical, capsys):
    deployment.run("query", "dim_channel", "--archive", typical)
    assert "Portal Web" in capsys.readouterr().out
