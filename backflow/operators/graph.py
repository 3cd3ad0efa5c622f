"""Connected components and root finding, implemented as iterative joins.

Both algorithms run to convergence in a number of iterations logarithmic in the longest path length,
and materialize each iteration to shared storage. A node's neighbours are never collected in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from backflow.operators.combine import lookup_join, salted_join, union_all
from backflow.session import materialize


def _materialize_and_count(
    df: DataFrame, label: str, condition: Column
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, F.count_if(condition).alias("matches")), label
    )
    return materialized, observation.get["matches"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected edges (``a``, ``b``) with its ``component``.

    The label is the component's smallest node. Nodes with only self-loops are excluded.
    Uses the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which rewires edges without increasing their count until each component is a star.
    """
    oriented_edges = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    oriented_edges, changed_count = _materialize_and_count(
        oriented_edges.distinct(), "components", F.lit(True)
    )
    while changed_count:
        rewired_edges = _small_star(_large_star(oriented_edges))
        oriented_edges, changed_count = _materialize_and_count(
            rewired_edges, "components", F.col("moved")
        )
    members = oriented_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )
    roots = oriented_edges.select(
        F.col("low").alias("node"), F.col("low").alias("component")
    )
    return members.union(roots.distinct())


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high",
        F.coalesce("smallest", "low").alias("low"),
        F.isnotnull("smallest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_rewired = F.col("low") != F.col("smallest")
    return (
        lookup_join(edges, _find_min_neighbours(edges), ["high"])
        .select(
            F.when(is_rewired, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("smallest").alias("low"),
            (F.col("moved") | is_rewired).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node``, given one ``parent`` per node.

    Both are null for nodes that lead into a cycle. Most nodes are leaves, which are excluded from
    the iteration and resolved from their parent in a final join.
    """
    edges = materialize(edges.select("node", "parent"), "links")
    parents = edges.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children")
    )
    internal_nodes = _run_pointer_jumping(edges.join(parents, "node", "left_semi"))
    root_path = F.struct(
        F.col("node").alias("root"), F.lit(0).cast("long").alias("depth")
    )
    parent_paths = (
        parents.join(
            internal_nodes.select("node", F.struct("root", "depth").alias("path")),
            "node",
            "left",
        )
        .withColumn("path", F.coalesce("path", root_path))
        .withColumnRenamed("node", "parent")
    )
    return salted_join(edges, parent_paths, ["parent"], "children").select(
        "node", "path.root", (F.col("path.depth") + 1).alias("depth")
    )


def _run_pointer_jumping(edges: DataFrame) -> DataFrame:
    """Point each unresolved node to its ancestor's ancestor until no more nodes reach a root.

    If any unresolved node has a root, the one closest to it is resolved in the next iteration.
    An iteration that resolves nothing therefore leaves only nodes that lead into cycles.
    """
    initial_state = edges.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).cast("long").alias("depth"),
        F.lit(False).alias("arrived"),
    )
    unresolved = materialize(initial_state, "roots")
    resolved_batches = []
    while True:
        ancestors = union_all([unresolved, *resolved_batches]).select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "arrived").alias("next"),
        )
        updated = lookup_join(unresolved, ancestors, ["root"]).select(
            "node",
            F.coalesce("next.root", "root").alias("root"),
            (F.col("depth") + F.zeroifnull("next.depth")).alias("depth"),
            F.coalesce("next.arrived", F.lit(True)).alias("arrived"),
        )
        updated, resolved_count = _materialize_and_count(
            updated, "roots", F.col("arrived")
        )
        if not resolved_count:
            cyclic_nodes = updated.withColumns(
                {"root": F.lit(None), "depth": F.lit(None)}
            )
            return union_all([*resolved_batches, cyclic_nodes.to(updated.schema)]).drop(
                "arrived"
            )
        resolved_batches.append(updated.where("arrived"))
        unresolved = updated.where(~F.col("arrived"))
