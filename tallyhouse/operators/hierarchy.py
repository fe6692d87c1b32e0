"""Roll up totals over a parent-child hierarchy of any depth, tolerating cycles.

Uses pointer doubling (Wyllie, 1979): every node keeps one ancestor pointer, whose jump distance
doubles with each pass. A pass handles one row per node, and the transitive closure is never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tallyhouse.runtime.scratch import materialize

# Extra precision for sums on a cycle, which grow with every traversal until replaced at the end.
_AMOUNT_TYPE = "decimal(36,2)"


def roll_up_hierarchy(nodes: DataFrame) -> DataFrame:
    """Return root, depth, amount, subtree_size and subtree_amount for each node.

    `nodes` has the columns node, parent and amount. A node whose parent is null or unknown is a
    root. A node whose ancestor chain enters a cycle has a null root and depth, and the subtree of a
    node on a cycle includes every node that reaches the cycle.
    """
    valid_parents = nodes.selectExpr("node as parent", "true as has_parent")
    initial_state = nodes.join(valid_parents, "parent", "left").selectExpr(
        "node",
        "amount",
        "if(has_parent, parent, node) as top",
        "if(has_parent, 1, 0) as depth",
        "node as lowest",
        "1L as subtree_size",
        f"cast(amount as {_AMOUNT_TYPE}) as subtree_amount",
    )
    state = materialize(initial_state, "tree")
    max_hops = 1
    prev_active_count = None
    while active_count := state.where(col("depth") == max_hops).count():
        # If no node reached its root in the last pass, the rest are on or lead into cycles.
        if active_count == prev_active_count and max_hops >= active_count:
            state = _resolve_cycles(state, max_hops)
            break
        state = materialize(_pointer_doubling_step(state, max_hops), "tree")
        max_hops = max_hops * 2
        prev_active_count = active_count
    return state.selectExpr(
        "node",
        f"if(depth < {max_hops}, top, null) as root",
        f"if(depth < {max_hops}, depth, null) as depth",
        "amount",
        "subtree_size",
        "subtree_amount",
    )


def _pointer_doubling_step(state: DataFrame, max_hops: int) -> DataFrame:
    """Advance the state from a jump distance of `max_hops` to twice that distance.

    `top` is the ancestor `depth` links above a node: `max_hops` links, or fewer if it is the root.
    Each row also tracks the lowest id on that path and the subtree totals over nodes fewer than
    `max_hops` links below it.
    """
    active_nodes = state.where(col("depth") == max_hops)
    descendant_totals = _sum_subtrees(active_nodes, "top").withColumnRenamed(
        "top", "node"
    )
    ancestors = state.selectExpr("node as top", "struct(top, depth, lowest) as above")
    return (
        state.join(descendant_totals, "node", "left")
        .join(ancestors, "top")
        .selectExpr(
            "node",
            "amount",
            "above.top",
            "depth + above.depth as depth",
            "least(lowest, above.lowest) as lowest",
            "subtree_size + nvl(total_size, 0) as subtree_size",
            f"cast(subtree_amount + nvl(total_amount, 0) as {_AMOUNT_TYPE}) as subtree_amount",
        )
    )


def _resolve_cycles(state: DataFrame, max_hops: int) -> DataFrame:
    """Assign each node on a cycle the totals of all nodes that reach that cycle.

    A cycle is identified by its lowest node id.
    """
    unresolved = state.where(col("depth") == max_hops)
    contributions = unresolved.selectExpr(
        "top", "1L as subtree_size", "amount as subtree_amount"
    )
    totals_by_ancestor = _sum_subtrees(contributions, "top").toDF(
        "node", "subtree_size", "subtree_amount"
    )
    cycle_nodes = materialize(
        totals_by_ancestor.join(unresolved.select("node", "lowest"), "node"), "loops"
    )
    cycle_totals = materialize(_sum_subtrees(cycle_nodes, "lowest"), "loop-totals")
    resolved_totals = cycle_nodes.join(cycle_totals, "lowest").select(
        "node", "total_size", "total_amount"
    )
    return state.join(resolved_totals, "node", "left").withColumns(
        {
            "subtree_size": coalesce("total_size", "subtree_size"),
            "subtree_amount": coalesce("total_amount", "subtree_amount"),
        }
    )


def _sum_subtrees(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.sum("subtree_size").alias("total_size"),
        F.sum("subtree_amount").cast(_AMOUNT_TYPE).alias("total_amount"),
    )
