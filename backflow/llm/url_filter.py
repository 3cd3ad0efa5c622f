"""URL allowlist and blocklist matching, implemented as an equi-join.

Each URL is expanded into lookup expressions, each a host suffix followed by a path prefix. These
are joined to the rules on a SHA-256 hash prefix. Candidate matches are verified against the full
digest, and the longest matching rule takes precedence.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from backflow.llm.documents import materialize_with_row_ids, text_or_empty
from backflow.operators.combine import salted_join
from backflow.session import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

# Hash table overhead per rule, excluding the rule's text.
_BYTES_PER_RULE = 150


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    max_broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matched ``rule`` and ``verdict``.

    The host runs from the first ``://`` in ``url`` to the next ``/``, ``?`` or ``#`` and is
    lowercased (A-Z only). The path runs from there to the next ``?`` or ``#``. Both are empty if
    the URL is null or has no ``://``. Duplicate rows are evaluated separately.

    A rule (see :data:`RULE_SCHEMA`) matches its host and all subdomains when its path is a prefix
    of the URL's path; a null path matches any path. The longest rule takes precedence, with ties
    broken by the longer host and then by block over allow. If no rule matches, ``rule`` is null and
    the verdict is ``default``. Rules with no host, an unknown verdict or a path that doesn't start
    with a slash are ignored.

    The rules are broadcast if they fit in ``max_broadcast_bytes``. Larger rule sets use a shuffle
    join, with frequent expressions salted to reduce skew.
    """
    rules = materialize(_prepare_rules(rules), "url-rules")
    rule_stats = _collect_rule_stats(rules)
    hashed_rules = rules.select(
        F.substring(_sha256_bytes("precedence.rule"), 1, prefix_bytes).alias("prefix"),
        _sha256_bytes("precedence.rule").alias("rule_digest"),
        "precedence",
    )
    url = text_or_empty("url")
    urls = pages.select(
        "page_id",
        _lower_ascii(F.regexp_extract(url, "://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    urls = materialize_with_row_ids(urls, "urls")
    expressions = urls.select(
        "row",
        F.explode(
            F.transform(_build_lookup_expressions(rule_stats), _sha256_bytes)
        ).alias("digest"),
    ).withColumn("prefix", F.substring("digest", 1, prefix_bytes))

    if (rule_stats.bytes or 0) <= max_broadcast_bytes:
        candidates = expressions.join(F.broadcast(hashed_rules), "prefix")
    else:
        candidate_rules = hashed_rules.join(
            expressions.groupBy("prefix").count(), "prefix"
        )
        candidates = salted_join(
            expressions, candidate_rules, ["prefix"], "count", "inner", deal_by=["row"]
        )
    match_precedence = F.when(
        F.col("digest") == F.col("rule_digest"), F.col("precedence")
    )
    best_matches = candidates.groupBy("row").agg(
        F.max(match_precedence).alias("winner")
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    urls_with_rules = urls.join(best_matches, "row", "left")
    return urls_with_rules.select("page_id", "host", "path", "winner.rule", verdict)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _sha256_bytes(expression: Column | str) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by ``host`` and ``path``, and add a ``precedence`` (highest wins)."""
    host = F.col("host")
    path = F.col("path")
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        rule.alias("rule"),
        F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK)
        .otherwise(ALLOW)
        .alias("verdict"),
    )
    return (
        rules.select(
            "verdict",
            _lower_ascii(host).alias("host"),
            text_or_empty("path").alias("path"),
        )
        .where(F.col("verdict").isin(ALLOW, BLOCK) & (host != "") & ~host.contains("/"))
        .where((path == "") | path.startswith("/"))
        .groupBy("host", "path")
        .agg(precedence.alias("precedence"))
    )


def _collect_rule_stats(rules: DataFrame) -> Row:
    """Collect the rules' estimated size in bytes and distinct host label counts and path lengths.

    The size of the collected sets is bounded by the length of the longest rule.
    """
    path_length = F.length("path")
    is_directory = F.col("path").endswith("/")
    return rules.agg(
        F.sum(F.octet_length("precedence.rule") + _BYTES_PER_RULE).alias("bytes"),
        F.collect_set(F.size(F.split("host", r"\."))).alias("labels"),
        F.collect_set(F.when(is_directory, path_length)).alias("folder_lengths"),
        F.collect_set(F.when(~is_directory, path_length)).alias("other_lengths"),
    ).first()


def _build_lookup_expressions(rule_stats: Row) -> Column:
    """Build a URL's lookup expressions for the label counts and path lengths used by the rules.

    This keeps the number of expressions bounded even for very long URLs.
    """

    def transform_distinct(lengths: list[int], func) -> Column:
        return F.array_distinct(
            F.transform(F.lit(sorted(lengths)).cast("array<int>"), func)
        )

    def host_suffix(num_labels: Column) -> Column:
        return F.call_function(
            "substring_index", F.col("host"), F.lit("."), -num_labels
        )

    def path_prefix(length: Column) -> Column:
        return F.left("path", length)

    directories = F.filter(
        transform_distinct(rule_stats.folder_lengths, path_prefix),
        lambda path: path.endswith("/"),
    )
    paths = F.array_union(
        directories, transform_distinct(rule_stats.other_lengths, path_prefix)
    )
    hosts = transform_distinct(rule_stats.labels, host_suffix)
    expressions_by_path = F.transform(
        paths, lambda path: F.transform(hosts, lambda host: F.concat(host, path))
    )
    return F.flatten(expressions_by_path)
