"""Table specs downstream of bronze: name, layer, description, schema and partitioning.

Tables that grow with transaction volume are partitioned by day, so a run reads only the partitions
it needs. Small aggregates are partitioned by month, as daily partitioning would create thirty times
as many directories.
"""

from __future__ import annotations

from dataclasses import replace

from backflow.operators.risk import KPI_KEYS
from backflow.sources.table import TableSpec

_TRANSACTION_SCHEMA = """
    transaction_id string, user_id string, merchant_id string, channel string,
    transaction_type string, amount decimal(18,2), currency string, transaction_date date,
    status string, reference_id string"""
_MERCHANT_SCHEMA = """
    merchant_id string, merchant_name string, category string, country string,
    affiliation_date date, status string, risk_level string"""
_USER_SCHEMA = """
    user_id string, full_name string, document_id string, email string, phone string,
    country string, segment string, registration_date date"""
_KPI_KEY_SCHEMA = "merchant_id string, channel string, currency string, fecha date"
_KPI_MEASURE_SCHEMA = """
    total_transactions bigint, total_amount decimal(28,2), monto_aprobado decimal(28,2),
    avg_amount decimal(22,6), total_reversas bigint, tasa_reversa double, score_riesgo double"""

SILVER_TRANSACTIONS = TableSpec(
    "silver_transactions",
    "silver",
    "The first copy of each transaction, typed and normalized, if it passes the quality rules",
    f"{_TRANSACTION_SCHEMA}, _ingestion_date timestamp",
    by_day_of="transaction_date",
)
SILVER_MERCHANTS = TableSpec(
    "silver_merchants",
    "silver",
    "The first copy of each merchant, normalized, if it has an id and a name",
    f"{_MERCHANT_SCHEMA}, _ingestion_date timestamp",
)
SILVER_USERS = TableSpec(
    "silver_users",
    "silver",
    "The first copy of each user, normalized, if it has an id and an email; holds personal data",
    f"{_USER_SCHEMA}, _ingestion_date timestamp",
    personal=True,
)
SILVER = {
    "transactions": SILVER_TRANSACTIONS,
    "merchants": SILVER_MERCHANTS,
    "users": SILVER_USERS,
}

QUARANTINE = TableSpec(
    "quarantine",
    "silver",
    "Rejected raw records of all sources, with the reason; holds personal data",
    """fuente_origen string, motivo_rechazo string, fecha_procesamiento timestamp,
    registro_original string""",
    personal=True,
)
LATEST_TRANSACTIONS = TableSpec(
    "latest_transactions",
    "silver",
    "The newest valid version of each transaction",
    f"{_TRANSACTION_SCHEMA}, _ingestion_date timestamp, first_stored_at timestamp",
    by_day_of="first_stored_at",
)
MERCHANT_HISTORY = TableSpec(
    "merchant_history",
    "silver",
    "Every version of each merchant with its period of validity",
    f"{_MERCHANT_SCHEMA}, version int, valid_from timestamp, valid_to timestamp, is_current boolean",
)
CURRENT_USERS = TableSpec(
    "current_users",
    "silver",
    "The users of the latest full extract, with when each came and changed; holds personal data",
    f"{_USER_SCHEMA}, inserted_on date, changed_on date, updates bigint",
    personal=True,
    outlives_refresh=True,
)
USER_CHANGES = TableSpec(
    "user_changes",
    "silver",
    "Inserts, updates and deletes between successive user extracts; holds personal data",
    f"extract_date date, change_type string, {_USER_SCHEMA}",
    personal=True,
    outlives_refresh=True,
)
AWAITING_MATCH = TableSpec(
    "awaiting_match",
    "silver",
    "Payments and reversals whose counterpart could still arrive after their batch",
    """transaction_id string, transaction_type string, reference_id string, merchant_id string,
    amount decimal(18,2), _ingestion_date timestamp, batch bigint""",
    by_day_of="_ingestion_date",
)

RISK_KPIS = TableSpec(
    "risk_kpis",
    "gold",
    "Reversal rate and risk score per merchant, channel, currency and day",
    f"""merchant_id string, merchant_name string, category string, country string,
    channel string, currency string, fecha date, {_KPI_MEASURE_SCHEMA}, risk_level string,
    revision bigint""",
    by_day_of="fecha",
    revised_by=KPI_KEYS,
)
RISK_SCORES = TableSpec(
    "risk_scores",
    "gold",
    "The groups and measures of risk_kpis, without merchant attributes",
    f"{_KPI_KEY_SCHEMA}, {_KPI_MEASURE_SCHEMA}, revision bigint",
    by_day_of="fecha",
    revised_by=KPI_KEYS,
)
RISK_REVISIONS = TableSpec(
    "risk_revisions",
    "gold",
    "The figures that each merge into risk_scores added or restated",
    f"""{_KPI_KEY_SCHEMA}, change_type string, old_transactions bigint, old_tasa_reversa double,
    old_score_riesgo double, {_KPI_MEASURE_SCHEMA}""",
)
ANOMALIES = TableSpec(
    "anomalies",
    "gold",
    "Merchant days with an unusual reversal rate, graded by severity",
    """merchant_id string, merchant_name string, category string, country string, channel string,
    fecha date, total_transactions bigint, total_reversas bigint, tasa_reversa double,
    score_riesgo double, severidad string, detected_at timestamp""",
    by_day_of="fecha",
)
ANOMALY_ALERTS = TableSpec(
    "anomaly_alerts",
    "gold",
    "Each change of a merchant day's severity, with the load that caused it",
    f"""{_KPI_KEY_SCHEMA}, alerted_at timestamp, previous_severidad string, severidad string,
    total_transactions bigint, total_reversas bigint, tasa_reversa double""",
)
ALERT_TALLIES = TableSpec(
    "alert_tallies",
    "gold",
    "The counts that each batch added to the merchant days watched for alerts",
    f"{_KPI_KEY_SCHEMA}, total_transactions bigint, total_reversas bigint, batch bigint",
    by_day_of="fecha",
)
CHANNEL_SUMMARY = TableSpec(
    "channel_summary",
    "gold",
    "Daily volume, rates and estimated active merchants and users per channel",
    """channel string, fecha date, total_transactions bigint, total_amount decimal(28,2),
    avg_amount decimal(22,6), total_reversas bigint, total_aprobadas bigint,
    merchants_activos bigint, usuarios_activos bigint, tasa_reversa double,
    tasa_aprobacion double""",
    by_month_of="fecha",
)
REVERSAL_PAIRS = TableSpec(
    "reversal_pairs",
    "gold",
    "Reversals paired with the payments that they refer to",
    """reversal_id string, payment_id string, merchant_id string, reversal_amount decimal(18,2),
    payment_amount decimal(18,2), matched_at timestamp""",
)

FACT_TRANSACTIONS = TableSpec(
    "fact_transactions",
    "gold",
    "Transactions with the rate and score of every currency of their merchant, channel and day",
    f"{_TRANSACTION_SCHEMA}, tasa_reversa double, score_riesgo double",
    by_day="transaction_date",
)
FACT_TRANSACTIONS_BY_CURRENCY = replace(
    FACT_TRANSACTIONS,
    name="fact_transactions_by_currency",
    comment="One row per transaction, with the rate and score of its own currency",
)
DIM_MERCHANT = TableSpec(
    "dim_merchant", "gold", "The merchant dimension", _MERCHANT_SCHEMA
)
DIM_USER = TableSpec(
    "dim_user",
    "gold",
    "The user dimension; holds personal data",
    _USER_SCHEMA,
    personal=True,
)
DIM_CHANNEL = TableSpec(
    "dim_channel",
    "gold",
    "The channel dimension",
    "channel_id string, channel_name string",
)
DIM_DATE = TableSpec(
    "dim_date",
    "gold",
    "The calendar dimension, without gaps",
    """date_key int, full_date date, anio int, trimestre int, mes int, nombre_mes string,
    semana_anio int, dia_mes int, nombre_dia string, es_fin_semana boolean""",
)

EVENT_LOG = TableSpec(
    "event_log",
    "observability",
    "The status and row counts of every run and flow",
    """id string, sequence bigint,
    origin struct<flow_name: string, pipeline_name: string, update_id: string>,
    timestamp timestamp, message string, level string, maturity_level string, error string,
    details string, event_type string""",
    outlives_refresh=True,
)
INGESTED_FILES = TableSpec(
    "ingested_files",
    "observability",
    "Each ingested file that had any text, with the columns found in it",
    "_source_system string, source_file string, _ingestion_date timestamp, columns array<string>",
)
FLOW_HEALTH = TableSpec(
    "flow_health",
    "observability",
    "Written rows, dropped rows and failures per flow and hour",
    """flow_name string, hour_start timestamp, rows_written bigint, rows_dropped bigint,
    failures bigint, tasa_exito_pct double""",
    by_month_of="hour_start",
)
ROLE_MEMBERS = TableSpec(
    "role_members",
    "governance",
    "Who holds which role; the catalog's views of personal data look their reader up here",
    "principal_name string, role_name string",
    outlives_refresh=True,
)


def _dataset(
    name: str, comment: str, schema: str, by_month_of: str | None = None
) -> TableSpec:
    """Build a dashboard table spec. Like its source, the event log, it is preserved on refresh."""
    spec = TableSpec(name, "observability", comment, schema, by_month_of=by_month_of)
    return replace(spec, outlives_refresh=True)


EVENT_COUNTS = _dataset(
    "event_counts",
    "The number of events by type, level and maturity level",
    "event_type string, level string, maturity_level string, eventos bigint",
)
FLOW_STATUS_FEED = _dataset(
    "flow_status_feed",
    "Every event that carries a flow status",
    """timestamp timestamp, job_name string, nivel_log string, message string,
    filas_procesadas bigint, estado_flujo string""",
)
ROWS_BY_MINUTE = _dataset(
    "rows_by_minute",
    "Written rows against the minute of each status event",
    "minuto timestamp, filas_procesadas bigint",
)
STATUS_LEVELS = _dataset(
    "status_levels",
    "Which log levels occur with which flow statuses",
    "estado_flujo string, nivel_log string",
)
LOG_LEVELS_BY_STATUS = _dataset(
    "log_levels_by_status",
    "How many different log levels occur with each flow status",
    "estado_flujo string, niveles bigint",
)
ROW_REPORTS_BY_MESSAGE = _dataset(
    "row_reports_by_message",
    "Per message, how many status events report a row count",
    "message string, reportes bigint",
)
LATEST_ACTIVITY = _dataset(
    "latest_activity",
    "The seconds in which flows reported a status",
    "segundo timestamp",
    by_month_of="segundo",
)
MESSAGE_STATUS_PAIRS = _dataset(
    "message_status_pairs",
    "Which messages occur with which flow statuses",
    "message string, estado_flujo string",
)

ALL_TABLES = tuple(spec for spec in globals().values() if isinstance(spec, TableSpec))
