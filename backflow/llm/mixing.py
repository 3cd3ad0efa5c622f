"""Sample documents from multiple sources to match target mixture weights.

Each document gets a pseudorandom sampling hash. A source's word budget is filled with as many full
epochs as fit, then a cumulative sum of word counts in hash order locates the cutoff document. This
single cutoff per source determines every document's allocation, so texts are never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backflow.llm.documents import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    text_or_empty,
)
from backflow.operators.combine import salted_join
from backflow.operators.running import RangePartitions
from backflow.session import materialize


@dataclass(frozen=True)
class MixResult:
    """The result of :func:`plan_source_mix`, as per-document allocations or the mixed corpus."""

    corpus: DataFrame
    sizes: DataFrame
    cuts: DataFrame
    seed: int

    def allocation(self) -> DataFrame:
        """Return each document's ``size`` and sampled word count (``taken``), including repeats.

        ``source_size`` and ``target`` are totals for the document's source.
        """
        size = F.col("size")
        sampled_words = F.col("passes") * size + F.least("extra_words", size)
        return self._with_shares(self.sizes).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "origin.source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each row repeated once per pass. Blank texts are dropped.

        The last copy of each source's cutoff document is truncated to fit the word budget.
        """
        non_blank_df = self.corpus.where(
            text_or_empty().rlike(NON_WHITESPACE_PATTERN)
        ).select(_origin(), _sampling_hash(self.seed), F.struct("*").alias("row"))
        num_copies = (F.col("passes") + F.least("extra_words", F.lit(1))).cast("int")
        prefix_pattern = F.format_string(
            f"^(?:{WHITESPACE_PATTERN}*+{NON_WHITESPACE_PATTERN}++){{%d}}+",
            "extra_words",
        )
        truncated_row = F.col("row").withField(
            "text", F.regexp_substr("row.text", prefix_pattern)
        )
        row = F.when(F.col("copy") < F.col("passes"), F.col("row")).otherwise(
            truncated_row
        )
        return (
            self._with_shares(non_blank_df)
            .where(num_copies > 0)
            .withColumn("copy", F.explode(F.sequence(F.lit(0), num_copies - 1)))
            .select(row.alias("row"))
            .select("row.*")
        )

    def _with_shares(self, df: DataFrame) -> DataFrame:
        sampling_hash = F.col("draw")
        cutoff_hash = F.col("cut_draw")
        joined_df = salted_join(
            df, self.cuts, ["origin"], "documents", deal_by=["draw"]
        )
        return joined_df.withColumns(
            {
                "passes": F.col("epochs")
                + F.when(sampling_hash < cutoff_hash, 1).otherwise(0),
                "extra_words": F.when(
                    sampling_hash == cutoff_hash, F.col("cut_words")
                ).otherwise(0),
            }
        )


def plan_source_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> MixResult:
    """Plan a mix of ``total_share`` times the corpus word count, split across sources by weight.

    ``weights`` has ``source`` and ``weight`` columns. Duplicate entries are summed, and sources
    without a positive weight are not sampled. Null is treated as a separate source. Each target is
    capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.

    Each source contributes exactly its target, rounded to whole words, regardless of partitioning.
    Rows with the same id and text count as separate documents but share a sampling hash; if the
    cutoff falls on that hash, the remaining words are split equally among them, rounded down.
    """
    if total_share < 0 or max_epochs < 0:
        raise ValueError("total_share and max_epochs cannot be negative.")
    size = (
        F.regexp_count(text_or_empty(), F.lit(f"{NON_WHITESPACE_PATTERN}+"))
        .cast("long")
        .alias("size")
    )
    sizes = materialize(
        documents.select("doc_id", _origin(), _sampling_hash(seed), size), "sizes"
    )
    budgets = _compute_source_budgets(sizes, weights, total_share, max_epochs)
    return MixResult(
        documents,
        sizes,
        budgets.join(_find_epoch_cutoffs(sizes, budgets), "origin", "left"),
        seed,
    )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = documents.select(_origin()).distinct()
    ranked = (
        RangePartitions.of(sources, [], "origin").with_sums({"rank": F.lit(1)}).rows()
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("rank") % len(cycle)).cast("int")
    ]
    return ranked.select("origin.source", weight.alias("weight"))


def _origin() -> Column:
    """Wrap ``source`` in a non-null join key that sorts null sources last."""
    return F.struct(F.isnull("source").alias("unnamed"), "source").alias("origin")


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", text_or_empty()).alias("draw")


def _compute_source_budgets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` and split it into full ``epochs`` and ``remaining`` words."""
    positive_weights = weights.where(F.col("weight") > 0).select(_origin(), "weight")
    sources = materialize(
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .join(
            positive_weights.groupBy("origin").agg(F.sum("weight").alias("weight")),
            "origin",
            "left",
        ),
        "sources",
    )
    size = F.col("source_size")
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    limit = size * float(max_epochs)
    target = F.least(
        limit, weight * _solve_words_per_weight(sources, weight, limit, total_share)
    )
    target_words = F.least(F.round(target).cast("long"), F.floor(limit))
    epoch_size = F.greatest(size, F.lit(1))
    return sources.withColumns(
        {
            "target": target,
            "epochs": F.call_function("div", target_words, epoch_size),
            "remaining": target_words % epoch_size,
        }
    )


def _solve_words_per_weight(
    sources: DataFrame, weight: Column, limit: Column, total_share: float
) -> float:
    """Solve for words per unit weight by water-filling, until no more sources reach ``limit``."""
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = limit <= weight * words_per_weight
        capped_words = F.sum(F.when(is_capped, limit).otherwise(0))
        totals = sources.agg(
            F.count_if(is_capped).alias("full"),
            (F.sum("source_size") * total_share - capped_words).alias("left"),
            F.sum(F.when(~is_capped, weight)).alias("weight"),
        ).first()
        if totals.full <= prev_num_capped or not totals.weight:
            return words_per_weight
        words_per_weight = totals.left / totals.weight
        prev_num_capped = totals.full


def _find_epoch_cutoffs(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return the cutoff document's hash and word allocation for each source's partial epoch."""
    sizes_by_hash = sizes.groupBy("origin", "draw").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    cumulative_df = (
        RangePartitions.of(sizes_by_hash, ["origin"], "draw")
        .with_sums({"before": "size"})
        .rows()
    )
    remaining_words = F.col("remaining") - F.col("before")
    return (
        salted_join(
            cumulative_df, budgets, ["origin"], "documents", "inner", deal_by=["draw"]
        )
        .where((remaining_words >= 0) & (remaining_words < F.col("size")))
        .select(
            "origin",
            F.col("draw").alias("cut_draw"),
            F.call_function("div", remaining_words, F.col("rows")).alias("cut_words"),
        )
    )
