"""Connected components by randomised contraction (based on Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node points to its neighbour with the smallest hash, then merges into that neighbour or
the neighbour's own target, whichever has the lower hash. A star contracts in one iteration, and any graph shrinks
by a constant factor on average, so even a long path needs only O(log n) iterations. Iterations use only aggregations
and joins; adjacency lists are never collected, and graphs of all sizes use the same code path.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.operators.skew import adaptive_join
from funnelhouse.session import materialise, materialise_measured


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected edges between non-null IDs ``a`` and ``b``.

    Each component is labelled with the ID of an arbitrary member node.
    """
    merge_history: list[DataFrame] = []
    remaining_edges = None
    while remaining_edges != 0:
        merges = materialise(_choose_merges(edges, seed=len(merge_history)), "merges")
        edges, remaining_edges = materialise_measured(
            _contract_edges(edges, merges), "edges", F.count("*")
        )
        merge_history.append(merges)

    components = merge_history.pop()
    while merge_history:
        components = _relabel_nodes(merge_history.pop(), "component", components)
    return materialise(components, "components")


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node).alias("rank"), F.col(node).alias("id")
        )

    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    directed_edges = edges.select(F.inline(F.array(*directions)))
    pointers = directed_edges.groupBy("node").agg(
        F.min(sort_key("neighbour"))["id"].alias("next")
    )
    two_hops = adaptive_join(pointers, pointers.toDF("next", "after_next"), ["next"])
    return two_hops.select(
        "node",
        F.least(sort_key("next"), sort_key("after_next"))["id"].alias("component"),
    )


def _relabel_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each node ID in ``column`` with its merge target, if it has one."""
    joined = adaptive_join(df, merges.toDF(column, "_merged"), [column], "left")
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the distinct edges between merged nodes, excluding self-loops."""
    contracted = _relabel_nodes(_relabel_nodes(edges, "a", merges), "b", merges).filter(
        F.col("a") != F.col("b")
    )
    return contracted.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
