"""Expected visit counts in a sparse Markov chain of any size, using block elimination and selected inversion.

The fundamental matrix N = (I - P)^-1 is dense, but only entries in the sparsity pattern of P's transpose are needed,
and these can be computed from each other (Takahashi, Fagan and Chin, 1973). States are ordered by degree and
partitioned into blocks. Each level eliminates every state with no edge to an earlier block. Eliminated states in
different blocks are therefore not adjacent, so tasks invert the blocks in parallel. The remaining states form a
smaller chain, which is solved recursively.

Long-tail states are eliminated in a few levels because they link to higher-degree states. The solver is direct, so
cycles add no cost and no entry is dropped. Matrices are stored in coordinate format: ``origin``, ``target``, ``p``.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.operators.skew import adaptive_join
from funnelhouse.session import materialise, materialise_measured

# The size of the matrices that a task inverts.
STATES_PER_BLOCK = 1000

_CELL_KEY = ["origin", "target"]


def expected_visits(
    chain: DataFrame, final_state: str, block_size: int = STATES_PER_BLOCK
) -> DataFrame:
    """Return N[b, a] for each transition a -> b in ``chain``. A zero entry requests a value without changing the chain.

    Every state must have a self-loop entry. The walk must terminate with probability 1, and stops immediately at
    ``final_state``. Zero values may be omitted from the result.
    """
    blocks = materialise(_choose_blocks(chain, final_state, block_size), "chain-blocks")
    for endpoint in _CELL_KEY:
        chain = adaptive_join(
            chain, blocks.toDF(endpoint, f"{endpoint}_block"), [endpoint], "left"
        )
    from_block = F.isnotnull("origin_block")
    to_block = F.isnotnull("target_block")
    chain, n_outer = materialise_measured(
        chain, "chain", F.count_if(~from_block & ~to_block)
    )
    inner, incoming, outgoing, outer = (
        chain.where(origin & target).select(*_CELL_KEY, "p")
        for target in (to_block, ~to_block)
        for origin in (from_block, ~from_block)
    )

    block_visits = chain.where(from_block & to_block).groupBy("origin_block")
    block_visits = materialise(
        block_visits.applyInPandas(_make_block_inverter(), inner.schema), "block-visits"
    )
    exit_probs = materialise(_multiply(block_visits, outgoing), "block-exits")
    direct_visits = block_visits.join(_transpose(inner), _CELL_KEY, "left_semi")
    if n_outer == 1:
        return materialise(
            direct_visits.union(exit_probs).union(outer.withColumn("p", F.lit(1.0))),
            "visits",
        )
    reduced_chain = materialise(
        _sum_entries(outer.union(_multiply(incoming, exit_probs))), "reduced-chain"
    )
    outer_visits = expected_visits(reduced_chain, final_state, block_size)

    # Expected entry counts, then visit counts, per block state for a walk from an outer state (computed transposed).
    entry_counts = _multiply_masked(
        exit_probs, _transpose(incoming), _transpose(outer_visits)
    )
    inward = _transpose(
        materialise(
            _multiply_masked(exit_probs, _transpose(block_visits), entry_counts),
            "inward-visits",
        )
    )
    outward = _multiply_masked(_transpose(incoming), exit_probs, outer_visits)
    inner_visits = _sum_entries(
        direct_visits.union(_multiply_masked(_transpose(inner), exit_probs, inward))
    )
    return materialise(
        inner_visits.union(inward).union(outward).union(outer_visits), "visits"
    )


def _choose_blocks(chain: DataFrame, final_state: str, block_size: int) -> DataFrame:
    """Return each ``state`` to eliminate and its ``block``. The first block is always included in full."""
    edges = chain.where(
        (F.col("origin") != final_state) & (F.col("target") != final_state)
    )
    degrees = (
        edges.select(F.explode(F.array(*_CELL_KEY)).alias("state"))
        .groupBy("state")
        .agg(F.count("*").alias("degree"))
    )
    # A graph with n edges has at most sqrt(4n) distinct degrees, so this unpartitioned window is small.
    offset = F.sum("count").over(Window.orderBy("degree")) - F.col("count")
    ranks = degrees.groupBy("degree").count().withColumn("earlier", offset)
    block = F.floor(
        (F.col("earlier") + F.pmod(F.xxhash64("state"), F.col("count"))) / block_size
    ).alias("block")
    blocks = materialise(
        adaptive_join(degrees, ranks, ["degree"]).select("state", block), "chain-order"
    )
    for endpoint in _CELL_KEY:
        edges = adaptive_join(
            edges, blocks.toDF(endpoint, f"{endpoint}_block"), [endpoint]
        )
    later_state = F.when(
        F.col("origin_block") > F.col("target_block"), F.col("origin")
    ).otherwise(F.col("target"))
    deferred_states = (
        edges.where("origin_block != target_block")
        .select(later_state.alias("state"))
        .distinct()
    )
    return blocks.join(deferred_states, "state", "left_anti")


def _make_block_inverter():
    """Return the block inversion function. Nesting it pickles it by value, so executors do not need this module."""

    def invert(entries: pd.DataFrame) -> pd.DataFrame:
        codes, states = pd.factorize(pd.concat([entries["origin"], entries["target"]]))
        indices = tuple(codes.reshape(2, -1))
        transitions = np.zeros((len(states), len(states)))
        reachable = np.zeros_like(transitions, dtype=np.float32)
        transitions[indices], reachable[indices] = entries["p"], 1
        for _ in range(len(states).bit_length()):
            reachable = (reachable @ reachable).clip(max=1)
        # Keep only reachable pairs, so rounding error cannot give unreachable ones a small nonzero value.
        origins, targets = reachable.nonzero()
        visits = np.linalg.inv(np.eye(len(states)) - transitions)[origins, targets]
        return pd.DataFrame(
            {"origin": states[origins], "target": states[targets], "p": visits}
        )

    return invert


def _transpose(matrix: DataFrame) -> DataFrame:
    return matrix.select("target", "origin", "p").toDF(*_CELL_KEY, "p")


def _sum_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*_CELL_KEY).agg(F.sum("p").alias("p"))


def _multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    terms = adaptive_join(
        left.toDF("origin", "middle", "p"),
        right.toDF("middle", "target", "q"),
        ["middle"],
    )
    return _sum_entries(terms.withColumn("p", F.col("p") * F.col("q")))


def _multiply_masked(mask: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute the product only for cells in ``mask``. Each cell costs one term per entry in its row of ``left``."""
    terms = adaptive_join(
        mask.select(*_CELL_KEY), left.toDF("origin", "middle", "p"), ["origin"]
    )
    terms = adaptive_join(
        terms, right.toDF("middle", "target", "q"), ["middle", "target"]
    )
    return _sum_entries(terms.withColumn("p", F.col("p") * F.col("q")))
