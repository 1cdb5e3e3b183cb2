"""Hierarchical weighted sampling of a corpus under a token budget.

The levels, such as domain, language and source, form a tree. A node's budget is allocated to its
children by weight, and a child's shortfall is redistributed to its siblings. It is redistributed to
the parent's siblings only when all children are at capacity. Each leaf then samples its documents
in epochs, each with its own seeded order, until its budget is reached.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.lookup import Lookup, attach
from meterlake.workspace import materialize, materialize_as_table

UNNAMED_NODE = "(none)"


@dataclass(frozen=True)
class MixLevel:
    """One level of the tree: an expression for a document's node name, and the sibling weights.

    A key of ``weights`` is a name, like ``de``, or a path from the root, like ``books/de``, which
    takes precedence. Unlisted nodes use ``default``, and nodes with zero weight are never sampled.
    """

    name: Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("Weights must be finite and not negative")


def mix_corpus(
    docs: DataFrame,
    levels: Sequence[MixLevel],
    token_count: Column,
    *,
    budget: int | None = None,
    corpus_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each sampled ``row``, as a struct of all input columns, once per ``epoch`` that includes it.

    The token ``budget`` defaults to ``corpus_share`` of the tokens in leaves with positive weight. A leaf
    exceeds its allocation by less than its last document. Only counts are shuffled to find the cutoffs.

    Null names map to the node ``(none)``. Rows with a null or zero ``token_count``, such as empty
    texts, use no budget, and long rows are not truncated. Rows with equal ``doc_id`` and ``text`` are
    sampled together. Empty input gives empty output. Other columns are preserved regardless of name.
    """
    path = F.array(
        *(
            F.coalesce(level.name.cast("string"), F.lit(UNNAMED_NODE))
            for level in levels
        )
    )
    keys = [path.alias("leaf"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")]
    doc_sizes = materialize_as_table(
        docs.select(
            *keys, F.greatest(token_count.cast("long"), F.lit(0)).alias("tokens")
        ),
        "sizes",
    )
    leaves = doc_sizes.groupBy("leaf").agg(
        F.sum("tokens").alias("supply"), F.count("*").alias("documents")
    )
    budgets = allocate_leaf_budgets(
        leaves, levels, budget=budget, corpus_share=corpus_share, max_epochs=max_epochs
    )
    epoch_plans = materialize(
        budgets.where("budget > 0").selectExpr(
            "leaf",
            "documents",
            "budget DIV supply AS whole_epochs",
            "budget % supply AS rest",
        )
    )
    cutoffs = epoch_plans.select("leaf", "whole_epochs").join(
        _find_sampling_cutoffs(doc_sizes, epoch_plans), "leaf", "left"
    )
    rows = attach(docs.select(*keys, F.struct("*").alias("row")), cutoffs, ["leaf"])
    n_epochs = F.col("whole_epochs") + F.when(
        _sampling_position() <= F.col("last_turn"), 1
    ).otherwise(0)
    return rows.where(n_epochs > 0).select(
        "row", F.explode(F.sequence(F.lit(0), n_epochs - 1)).alias("epoch")
    )


def allocate_leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[MixLevel],
    *,
    budget: int | None,
    corpus_share: float,
    max_epochs: int,
) -> DataFrame:
    """Add a ``budget`` to each ``leaf`` (a path of names with a token ``supply``) that has positive weight.

    The budgets are integers. They sum to the total budget, capped at what ``max_epochs`` allows.
    """
    weights = F.array(*(_weight(level, depth) for depth, level in enumerate(levels)))
    weighted = materialize(
        leaves.withColumn("weights", weights).where(F.array_min("weights") > 0)
    )
    if budget is None:
        budget = round(corpus_share * (weighted.agg(F.sum("supply")).first()[0] or 0))

    def allocate_level(depth: int) -> DataFrame:
        nodes = weighted.groupBy(F.slice("leaf", 1, depth + 1).alias("node")).agg(
            (F.sum("supply") * max_epochs).alias("capacity"),
            F.max(F.col("weights")[depth]).alias("weight"),
        )
        children = nodes.withColumn("parent", F.slice("node", 1, depth))
        if depth == 0:
            return _allocate_sibling_budgets(
                children.withColumn("available", F.lit(budget).cast("long"))
            )
        return _allocate_sibling_budgets(
            children.join(
                allocate_level(depth - 1).toDF("parent", "available"), "parent"
            )
        )

    return weighted.drop("weights").join(
        allocate_level(len(levels) - 1).toDF("leaf", "budget"), "leaf"
    )


def _weight(level: MixLevel, depth: int) -> Column:
    weight_map = F.create_map(
        *(
            F.lit(item)
            for key, weight in level.weights.items()
            for item in (key, float(weight))
        )
    )
    path = F.array_join(F.slice("leaf", 1, depth + 1), "/")
    name = F.col("leaf")[depth]
    return F.coalesce(
        *(weight_map.cast("map<string,double>")[key] for key in (path, name)),
        F.lit(level.default),
    )


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Return each ``node`` and its budget: its capacity if capped, else a weighted share of the remainder.

    When sorted by capacity-to-weight ratio, the capped children form a prefix.
    """
    capacity = F.col("capacity")
    weight = F.col("weight")
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(capacity / weight, "node")
    remaining_budget = F.col("available") - (
        F.sum(capacity).over(ordered_window) - capacity
    )
    remaining_weight = F.sum(weight).over(
        sibling_window.orderBy(F.desc(capacity / weight), F.desc("node"))
    )
    flagged = children.withColumn(
        "short", capacity * remaining_weight <= remaining_budget * weight
    )
    with_totals = flagged.withColumns(
        {
            "free": F.col("available")
            - F.sum(F.when(F.col("short"), capacity).otherwise(0)).over(sibling_window),
            "claimed": F.sum(F.when(~F.col("short"), weight)).over(ordered_window),
        }
    )
    # Round the running total rather than each allocation so that no tokens are lost.
    running_total = F.round(
        F.col("free") * (F.col("claimed") / F.max("claimed").over(sibling_window))
    ).cast("long")
    allocation = F.col("so_far") - F.coalesce(
        F.lag("so_far").over(ordered_window), F.lit(0)
    )
    return with_totals.withColumn("so_far", running_total).select(
        "node", F.least(allocation, capacity).alias("budget")
    )


def _sampling_position() -> Column:
    """Return a document's position, from 0 to 1, in the sampling order of its leaf's partial epoch."""
    return F.shiftrightunsigned(F.xxhash64("draw", "whole_epochs"), 11) / 2.0**53


def _find_sampling_cutoffs(doc_sizes: DataFrame, epoch_plans: DataFrame) -> DataFrame:
    """Return the position, ``last_turn``, at which each leaf with a partial epoch reaches its budget.

    Token counts are aggregated by position range, and only the range containing the cutoff is sorted.
    In both steps, a task handles about sqrt(n) rows for a leaf with n documents.
    """
    positions = (
        Lookup.of(epoch_plans.where("rest > 0"), ["leaf"])
        .attach(doc_sizes)
        .withColumn("turn", _sampling_position())
    )
    bucketed = positions.withColumn(
        "range", F.floor(F.col("turn") * F.sqrt("documents"))
    )
    boundary_ranges = _find_budget_boundary(bucketed, "range")
    boundary_rows = attach(bucketed.drop("rest"), boundary_ranges, ["leaf", "range"])
    return _find_budget_boundary(boundary_rows, "turn").select(
        "leaf", F.col("turn").alias("last_turn")
    )


def _find_budget_boundary(df: DataFrame, order_col: str) -> DataFrame:
    """Per leaf, return the ``order_col`` value where cumulative tokens reach ``rest``, and the budget left before it."""
    totals = df.groupBy("leaf", "rest", order_col).agg(F.sum("tokens").alias("tokens"))
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - F.col("tokens")
    remaining = totals.withColumn("rest", F.col("rest") - preceding_tokens)
    return remaining.where(F.col("rest").between(1, F.col("tokens"))).select(
        "leaf", order_col, "rest"
    )
