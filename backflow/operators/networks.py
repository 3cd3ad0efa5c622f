"""Graph-based risk analysis of transactions, users and merchants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backflow.functions.transactions import has_missing_reference, reversal_counts
from backflow.operators.combine import lookup_join, salted_join
from backflow.operators.graph import connected_components, find_roots
from backflow.session import materialize

IDENTIFIER_COLUMNS = ("document_id", "email", "phone")

# Number of risk propagation iterations between materializations.
_ITERATIONS_PER_QUERY = 2

# Merchants or users with more user-merchant pairs than this are salted to limit skew.
_PAIRS_PER_PART = 20_000


def find_chain_roots(transactions: DataFrame) -> DataFrame:
    """Trace each transaction that references another to the root of its dispute chain.

    ``in_cycle`` flags transactions whose references lead into a cycle; they have no root.
    """
    parent_id = F.when(~has_missing_reference(), F.col("reference_id"))
    nodes = materialize(
        transactions.select(
            F.col("transaction_id").alias("node"),
            parent_id.alias("parent"),
            "transaction_type",
        ),
        "references",
    )
    existing_ids = nodes.select(F.col("node").alias("parent"))
    edges = lookup_join(
        nodes.where(F.isnotnull("parent")), existing_ids, ["parent"], "left_semi"
    )
    root_types = nodes.select(
        F.col("node").alias("root"), F.col("transaction_type").alias("root_type")
    )
    return lookup_join(find_roots(edges), root_types, ["root"]).select(
        F.col("node").alias("transaction_id"),
        F.col("root").alias("root_id"),
        "root_type",
        F.col("depth").cast("int"),
        F.isnull("root").alias("in_cycle"),
    )


def find_identity_clusters(
    users: DataFrame, identifier_columns: Sequence[str] = IDENTIFIER_COLUMNS
) -> DataFrame:
    """Cluster users who share an identifier, directly or transitively.

    Values containing only spaces and zeros are ignored as placeholders. Users sharing a value are
    linked to the smallest user ID among them, which needs one edge per user rather than per pair.
    Values are hashed before being written to scratch storage.
    """
    join_keys = ["identifier", "value"]
    identifiers = users.unpivot("user_id", list(identifier_columns), *join_keys)
    identifiers = identifiers.where(F.col("value").rlike("[^ 0]"))
    hashed_identifiers = materialize(
        identifiers.withColumn("value", F.unhex(F.sha2("value", 256))), "identifiers"
    )
    shared_identifiers = (
        hashed_identifiers.groupBy(join_keys)
        .agg(F.min("user_id").alias("b"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    edges = salted_join(
        hashed_identifiers, shared_identifiers, join_keys, "holders", "inner"
    )
    members = connected_components(edges.withColumnRenamed("user_id", "a"))
    cluster_sizes = members.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return lookup_join(members, cluster_sizes, ["component"]).select(
        F.col("node").alias("user_id"),
        F.col("component").alias("cluster_id"),
        "cluster_size",
    )


def reversal_rings(
    transactions: DataFrame, *, min_reversals: int = 3, min_percent: int = 30
) -> DataFrame:
    """Find possible collusion rings of users and merchants connected by repeated reversals.

    A user and a merchant are linked by at least ``min_reversals`` reversals that make up at least
    ``min_percent`` of their transactions. The ring ID is the smallest merchant ID in the ring.
    """
    reversal_count = F.col("total_reversas")
    transaction_count = F.col("total_transactions")

    # "merchant:" sorts before "user:", so the smallest node of a ring is always a merchant.
    def build_node_id(member_type: str) -> Column:
        return F.concat(F.lit(f"{member_type}:"), f"{member_type}_id")

    def get_node_id_part(column_name: str, index: int) -> Column:
        return F.split(column_name, ":", 2)[index]

    edges = materialize(
        transactions.groupBy("user_id", "merchant_id")
        .agg(*reversal_counts())
        .where(
            (reversal_count >= min_reversals)
            & (reversal_count * 100 >= transaction_count * min_percent)
        )
        .select(
            build_node_id("user").alias("a"),
            build_node_id("merchant").alias("b"),
            reversal_count,
        ),
        "ring-links",
    )
    user_reversals = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum(reversal_count).alias("reversals")
    )
    members = connected_components(edges).withColumn(
        "member_type", get_node_id_part("node", 0)
    )
    ring_stats = (
        members.join(user_reversals, "node", "left")
        .groupBy("component")
        .agg(
            F.count_if(F.col("member_type") == "user").alias("ring_users"),
            F.count_if(F.col("member_type") == "merchant").alias("ring_merchants"),
            F.sum("reversals").alias("ring_reversas"),
        )
    )
    return lookup_join(members, ring_stats, ["component"]).select(
        "member_type",
        get_node_id_part("node", 1).alias("member_id"),
        get_node_id_part("component", 1).alias("ring_id"),
        "ring_users",
        "ring_merchants",
        "ring_reversas",
    )


def propagate_risk(
    transactions: DataFrame, *, passes: int = 10, own_weight: float = 0.5
) -> DataFrame:
    """Propagate reversal risk between merchants through their shared users.

    Each iteration scores a user as the mean of their merchants' scores, then blends each merchant's
    own reversal rate with the mean of its users' scores. Both means are weighted by transaction
    count. Transactions are aggregated to one row per user-merchant pair, then partitioned and
    cached once per join key, so each iteration shuffles only the scores.
    """
    pairs = materialize(
        transactions.groupBy("user_id", "merchant_id").agg(*reversal_counts()),
        "customer-pairs",
    )
    transaction_count = F.sum("total_transactions")
    own_rate = F.sum("total_reversas") / transaction_count
    mean_score = F.sum(F.col("score") * F.col("total_transactions")) / transaction_count
    blended_score = own_weight * own_rate + (1 - own_weight) * mean_score
    pairs_by_key = {
        key: _repartition_and_sort(pairs, key).persist()
        for key in ("merchant_id", "user_id")
    }

    def aggregate_scores(key: str, df: DataFrame, score: Column) -> DataFrame:
        measures = {
            "total_transactions": transaction_count,
            "own_rate": own_rate,
            "score": score,
        }
        return df.groupBy(key).agg(
            _parts(), *(m.alias(name) for name, m in measures.items())
        )

    def join_scores(key: str, scores: DataFrame) -> DataFrame:
        all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        return pairs_by_key[key].join(
            scores.select(key, all_salts, "score"), [key, "part"]
        )

    try:
        merchant_scores = aggregate_scores("merchant_id", pairs, own_rate)
        for iteration in range(1, passes + 1):
            user_scores = aggregate_scores(
                "user_id", join_scores("merchant_id", merchant_scores), mean_score
            )
            merchant_scores = aggregate_scores(
                "merchant_id", join_scores("user_id", user_scores), blended_score
            )
            if iteration % _ITERATIONS_PER_QUERY == 0 or iteration == passes:
                merchant_scores = materialize(merchant_scores, "merchant-scores")
    finally:
        for cached_pairs in pairs_by_key.values():
            cached_pairs.unpersist()
    return merchant_scores.drop("parts").withColumnRenamed("score", "propagated_risk")


def _parts() -> Column:
    """Return an aggregate expression for the number of salt buckets a user or merchant needs."""
    return F.ceil(F.count("*") / _PAIRS_PER_PART).alias("parts")


def _repartition_and_sort(pairs: DataFrame, key: str) -> DataFrame:
    """Salt, repartition and sort the pairs for a join on ``key`` and the salt column ``part``."""
    return (
        lookup_join(pairs, pairs.groupBy(key).agg(_parts()), [key])
        .withColumn("part", F.pmod(F.xxhash64("user_id", "merchant_id"), "parts"))
        .drop("parts")
        .repartition(key, "part")
        .sortWithinPartitions(key, "part")
    )
