"""Tests comparing graph algorithms and risk propagation with pure Python implementations."""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise
from random import Random
from statistics import fmean

import pytest

from backflow.operators import networks
from backflow.operators.graph import connected_components, find_roots
from backflow.plans.investigations import merchant_risk_propagation
from backflow.session import create_literal_df
from tests.support import records, run_duckdb_query, values


def test_connected_components_handles_paths_stars_cycles_and_random_graphs(spark):
    rng = Random(1)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *((1500, leaf) for leaf in range(1000, 1500)),
        *((rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)),
        *[(3000, 3001), (3001, 3000), (3000, 3001), (3002, 3002), (3003, None)],
    ]
    components = {}
    for a, b in edges:
        if b not in (a, None):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    df = connected_components(create_literal_df(spark, edges, "a int, b int"))
    assert values(df, "node", "component") == sorted(
        (n, min(c)) for n, c in components.items()
    )


def test_find_roots_handles_long_chains_and_paths_into_cycles(spark):
    rng = Random(2)
    parents = {node: node - 1 for node in range(1, 600)}
    parents |= {node: rng.randrange(1000, 1210) for node in range(1000, 1200)}
    parents |= {2000: 2000, 2001: 2002, 2002: 2001} | {
        n: n - 1 for n in range(2003, 2100)
    }

    def walk_to_root(start: int) -> tuple:
        node, visited = start, set()
        while node in parents and node not in visited:
            visited.add(node)
            node = parents[node]
        return (start, None, None) if node in parents else (start, node, len(visited))

    df = find_roots(create_literal_df(spark, parents.items(), "node int, parent int"))
    assert values(df, "node", "root", "depth") == [
        walk_to_root(node) for node in sorted(parents)
    ]


def test_risk_propagation_matches_ten_reference_iterations(spark, archive, monkeypatch):
    monkeypatch.setattr(networks, "_PAIRS_PER_PART", 10)
    transactions = run_duckdb_query(archive, "curated_transactions")

    def average_by(key: str, get_value) -> dict:
        groups = defaultdict(list)
        for row in transactions:
            groups[row[key]].append(get_value(row))
        return {group_key: fmean(group) for group_key, group in groups.items()}

    def propagate_scores(scores: dict) -> dict:
        user_scores = average_by("user_id", lambda row: scores[row["merchant_id"]])
        neighbor_scores = average_by(
            "merchant_id", lambda row: user_scores[row["user_id"]]
        )
        return {key: (base_rates[key] + neighbor_scores[key]) / 2 for key in base_rates}

    scores = base_rates = average_by(
        "merchant_id", lambda row: row["transaction_type"] == "reversa"
    )
    for _ in range(10):
        scores = propagate_scores(scores)
    rows = records(merchant_risk_propagation(spark, archive))
    assert {row["merchant_id"]: row["own_rate"] for row in rows} == pytest.approx(
        base_rates
    )
    assert {
        row["merchant_id"]: row["propagated_risk"] for row in rows
    } == pytest.approx(scores, abs=1e-12)
    assert sum(row["total_transactions"] for row in rows) == len(transactions)
