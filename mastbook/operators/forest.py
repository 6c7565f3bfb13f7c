"""Traverse parent-child hierarchies of arbitrary depth using pointer doubling.

Each pass doubles the distance covered from every node, so a tree of depth d takes about log2(d)
passes. Only internal nodes are iterated; leaves, which are the vast majority, are handled in a
single step. The input has one row per ``gid`` with a nullable ``parent``. It may contain missing
parents and cycles.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from mastbook.operators.joins import lookup_join
from mastbook.storage.scratch import drop_staged_tables, staged


def trace_to_root(nodes: DataFrame) -> DataFrame:
    """Return each node's ``status``, topmost ancestor (``top``) and ``depth`` below that ancestor.

    The status is ``rooted`` if the top node has no parent and ``orphaned`` if its parent is
    missing. Nodes in or below a cycle have status ``cycle`` and a null top and depth.
    """
    walks = nodes.select(
        "gid",
        col("parent").alias("next"),
        col("gid").alias("top"),
        lit(0).cast("bigint").alias("depth"),
        lit(False).alias("orphaned"),
    )
    parents = nodes.select(col("parent").alias("gid")).distinct()
    internal_walks = _run_pointer_doubling(
        walks.join(parents, "gid", "left_semi"), lambda df: _extend_walks(df, df)
    )
    is_finished = isnull("next")
    status = (
        when(~is_finished, "cycle")
        .when(col("orphaned"), "orphaned")
        .otherwise("rooted")
    )
    return _extend_walks(walks, internal_walks).select(
        "gid",
        status.alias("status"),
        when(is_finished, col("top")).alias("top"),
        when(is_finished, col("depth")).cast("int").alias("depth"),
    )


def aggregate_subtrees(nodes: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Compute ``children``, ``height`` and descendant weight totals for each internal node.

    Nodes in or below a cycle are excluded. Partial sums are propagated upwards and combined before
    each shuffle, so no node is ever joined to all of its descendants.
    """
    sum_exprs = [F.sum(name).alias(name) for name in weight_cols]
    one_step = lit(1).cast("bigint")
    child_totals = nodes.groupBy(col("parent").alias("gid")).agg(
        count("*").alias("children"), one_step.alias("height"), *sum_exprs
    )
    parent_links = nodes.select(
        "gid", col("parent").alias("next"), one_step.alias("span")
    )

    def propagate_totals(totals: DataFrame) -> DataFrame:
        """Add each node's totals to ``next``, its ancestor ``span`` levels up, and double the span.

        On input, totals cover the children of nodes fewer than ``span`` levels down.
        """
        partial_totals = totals.groupBy(col("next").alias("gid")).agg(
            struct(
                F.max(col("height") + col("span")).alias("height"), *sum_exprs
            ).alias("more")
        )
        next_hops = totals.select(col("gid").alias("next"), col("next").alias("beyond"))
        return lookup_join(
            totals.join(partial_totals, "gid", "left"), next_hops, ["next"]
        ).select(
            "gid",
            col("beyond").alias("next"),
            (col("span") * 2).alias("span"),
            "children",
            greatest("height", "more.height").alias("height"),
            *[(col(c) + coalesce(f"more.{c}", lit(0))).alias(c) for c in weight_cols],
        )

    totals = _run_pointer_doubling(
        child_totals.join(parent_links, "gid"), propagate_totals
    )
    acyclic = totals.where(isnull("next")).drop("next", "span")
    return acyclic.withColumn("height", col("height").cast("int"))


def _extend_walks(walks: DataFrame, known_walks: DataFrame) -> DataFrame:
    """Extend each unfinished walk with the known walk starting at its ``next`` node."""
    next_hops = known_walks.select(col("gid").alias("next"), struct("*").alias("on"))
    is_unfinished = isnotnull("next")
    extended = lookup_join(walks.where(is_unfinished), next_hops, ["next"]).select(
        "gid",
        "on.next",
        coalesce("on.top", "top").alias("top"),
        (col("depth") + coalesce(col("on.depth") + 1, lit(0))).alias("depth"),
        coalesce("on.orphaned", lit(True)).alias("orphaned"),
    )
    return walks.where(~is_unfinished).unionByName(extended)


def _run_pointer_doubling(
    walks: DataFrame, step_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step_fn`` until every walk has a null ``next`` or leads into a cycle.

    Iteration stops when every unfinished walk points to another unfinished walk.
    """
    walks = staged(walks)
    while True:
        unfinished = walks.where(isnotnull("next"))
        next_ids = unfinished.select(col("next").alias("gid")).distinct()
        if next_ids.join(unfinished, "gid", "left_anti").isEmpty():
            return walks
        previous_walks = walks
        walks = staged(step_fn(walks))
        drop_staged_tables(previous_walks)
