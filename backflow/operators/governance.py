"""Role-based PII masking and row-level filtering.

Roles are either passed by the caller or resolved in a view from Spark's current user. Neither
approach enforces access control: restrict the underlying tables and grant access only to the views.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backflow.functions.columns import quote_identifier, quote_literal
from backflow.operators.combine import lookup_join

# Role names, the placeholder for masked values, and the columns that contain PII.
ENGINEERING = "ingenieria"
RISK = "riesgo"
AUDIT = "auditoria"
MASK = "***MASKED***"
PII_COLUMNS = ("full_name", "document_id", "email", "phone")

# Roles allowed to view unmasked PII, and roles allowed to view user rows.
PII_ACCESS_ROLES = (ENGINEERING,)
USER_ROW_ACCESS_ROLES = (ENGINEERING, RISK)

# A single principal's roles, or an array column of roles evaluated per row.
Roles = Collection[str] | Column

_USER_SALT_BUCKETS = 256

_RECORD_COLUMN = "registro_original"
_RECORD_FIELDS_SQL = f"from_json({_RECORD_COLUMN}, 'map<string,string>')"
_PII_COLUMNS_SQL = f"array({', '.join(map(quote_literal, PII_COLUMNS))})"
_MASKED_RECORD_SQL = f"""
    IF(fuente_origen != 'users', {_RECORD_COLUMN}, to_json(map_concat(
        map_filter({_RECORD_FIELDS_SQL}, (name, value) -> NOT array_contains({_PII_COLUMNS_SQL}, name)),
        map_from_arrays({_PII_COLUMNS_SQL}, array_repeat('{MASK}', {len(PII_COLUMNS)}))
    )))"""


def _has_any_role(roles: Roles, allowed_roles: Sequence[str]) -> Column | bool:
    if isinstance(roles, str):
        raise TypeError("Pass a collection of role names, not a single string.")
    if isinstance(roles, Column):
        return F.arrays_overlap(roles, F.lit(list(allowed_roles)))
    return not set(roles).isdisjoint(allowed_roles)


def mask(value: Column, roles: Roles) -> Column:
    """Mask ``value``, including nulls, unless ``roles`` grants PII access."""
    return F.when(F.lit(_has_any_role(roles, PII_ACCESS_ROLES)), value).otherwise(MASK)


def can_view_users(roles: Roles) -> Column:
    """Return the row filter for user tables. A principal can view either all rows or none."""
    return F.lit(_has_any_role(roles, USER_ROW_ACCESS_ROLES))


def mask_columns(
    df: DataFrame, roles: Roles, columns: Sequence[str] = PII_COLUMNS
) -> DataFrame:
    """Apply :func:`mask` to the given columns of any DataFrame."""
    return df.withColumns({name: mask(F.col(name), roles) for name in columns})


def apply_user_policies(users: DataFrame, roles: Roles) -> DataFrame:
    """Apply the row filter and PII masking for ``roles`` to a user table."""
    return mask_columns(users.where(can_view_users(roles)), roles)


def create_secure_users_view(
    users: DataFrame, roles: Roles, view_name: str = "protected_users"
) -> DataFrame:
    """Register the result of :func:`apply_user_policies` as a temporary view and return it."""
    apply_user_policies(users, roles).createOrReplaceTempView(view_name)
    return users.sparkSession.table(view_name)


def create_users_by_principal_view(
    users: DataFrame, role_members: DataFrame, view_name: str = "governed_users"
) -> DataFrame:
    """Create a temporary view of the user data visible to each principal, for access reviews.

    The view has one row per authorized principal and user. The join key is a salt that distributes
    users evenly, so neither side has to be broadcast or fit in a single task.
    """
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(_USER_SALT_BUCKETS - 1)))
    principals = _get_principal_roles(role_members).withColumn("_slice", all_salts)
    salted_users = users.withColumn(
        "_slice", F.pmod(F.hash("user_id"), F.lit(_USER_SALT_BUCKETS))
    )
    visible_users = apply_user_policies(
        lookup_join(salted_users, principals, ["_slice"], "inner"), F.col("_roles")
    )
    visible_users.select("principal_name", *users.columns).createOrReplaceTempView(
        view_name
    )
    return users.sparkSession.table(view_name)


def review_user_access(users: DataFrame, role_members: DataFrame) -> DataFrame:
    """Report how many users each principal can view and whether it has PII access."""
    roles = F.col("_roles")
    user_count = users.agg(F.count("*")).scalar()
    return _get_principal_roles(role_members).select(
        "principal_name",
        F.when(can_view_users(roles), user_count).otherwise(0).alias("visible_users"),
        _has_any_role(roles, PII_ACCESS_ROLES).alias("sees_personal_data"),
    )


def _get_principal_roles(role_members: DataFrame) -> DataFrame:
    """Collect each principal's roles, keeping only roles referenced by a policy."""
    role = F.col("role_name")
    policy_role = F.when(role.isin(*USER_ROW_ACCESS_ROLES, *PII_ACCESS_ROLES), role)
    return role_members.groupBy("principal_name").agg(
        F.collect_set(policy_role).alias("_roles")
    )


def register_policy_functions(spark: SparkSession, roles: Collection[str]) -> None:
    """Register the mask and row filter as the SQL functions ``mask_pii`` and ``row_filter_users``.

    The row filter's ``country`` argument is currently unused. It allows country-based filtering
    to be added later without changing the views.
    """
    mask_sql = "value" if _has_any_role(roles, PII_ACCESS_ROLES) else f"'{MASK}'"
    has_row_access = _has_any_role(roles, USER_ROW_ACCESS_ROLES)
    create_sql = "CREATE OR REPLACE TEMPORARY FUNCTION"
    spark.sql(f"{create_sql} mask_pii(value STRING) RETURNS STRING RETURN {mask_sql}")
    spark.sql(
        f"{create_sql} row_filter_users(country STRING) RETURNS BOOLEAN RETURN {has_row_access}"
    )


def mask_quarantine(quarantine: DataFrame, roles: Roles) -> DataFrame:
    """Mask the PII fields inside the original records of quarantined users.

    A masked record always includes every PII field, so it does not reveal which were missing.
    """
    has_pii_access = F.lit(_has_any_role(roles, PII_ACCESS_ROLES))
    visible_record = F.when(has_pii_access, F.col(_RECORD_COLUMN)).otherwise(
        F.expr(_MASKED_RECORD_SQL)
    )
    return quarantine.withColumn(_RECORD_COLUMN, visible_record)


def build_secure_view_sql(
    source_sql: str, columns: Sequence[str], role_members_sql: str, *, raw: bool
) -> str:
    """Build a query that filters and masks user or quarantine data by the current user's roles.

    ``source_sql`` and ``role_members_sql`` are embedded as subqueries. The principal is Spark's
    ``current_user()``, which an authenticating server sets per client. Any column of ``raw``
    records may contain PII, so those rows are returned only to principals with PII access.
    """

    def build_role_check(roles: Sequence[str]) -> str:
        return (
            f"(SELECT count(*) > 0 FROM ({role_members_sql}) WHERE principal_name = current_user() "
            f"AND role_name IN ({', '.join(map(quote_literal, roles))}))"
        )

    def build_select_expr(name: str) -> str:
        if name not in (_RECORD_COLUMN, *PII_COLUMNS):
            return quote_identifier(name)
        mask_sql = _MASKED_RECORD_SQL if name == _RECORD_COLUMN else quote_literal(MASK)
        return f"IF({build_role_check(PII_ACCESS_ROLES)}, {quote_identifier(name)}, {mask_sql}) AS {quote_identifier(name)}"

    if raw:
        return (
            f"SELECT * FROM ({source_sql}) WHERE {build_role_check(PII_ACCESS_ROLES)}"
        )
    return f"SELECT {', '.join(map(build_select_expr, columns))} FROM ({source_sql}) WHERE {build_role_check(USER_ROW_ACCESS_ROLES)}"


def summarize_pii_exposure(df: DataFrame) -> DataFrame:
    """Count the visible rows and the masked and unmasked PII values in user or quarantine data."""
    pii_values = [F.col(name) for name in PII_COLUMNS]
    if _RECORD_COLUMN in df.columns:
        fields = F.when(F.col("fuente_origen") == "users", F.expr(_RECORD_FIELDS_SQL))
        pii_values = [fields[name] for name in PII_COLUMNS]
    return df.agg(
        F.count("*").alias("visible_rows"),
        sum(F.count_if(value == MASK) for value in pii_values).alias("masked_values"),
        sum(F.count_if(value != MASK) for value in pii_values).alias("clear_values"),
    )
