"""Exact n-gram Jaccard similarity join and near-duplicate clustering, using the buckets from `parity_sketch`.

Exact duplicates are collapsed into one *node* up front. Buckets are never expanded into all their pairs. Instead,
each node is verified against one *leader*, the best pivot among its buckets, and the matching nodes form that
leader's pre-cluster (``family``), within which no comparisons are needed. This resolves a large group of
near-duplicates in linear time. The remaining comparisons, across pre-clusters and among unmatched nodes, run on
*packs* (size-bounded batches of nodes) that share a bucket: filtered by bit sketch, then verified on the shingles.
"""

from collections.abc import Iterator
from functools import cache, lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.batches import map_rows
from funnelhouse.llm.frames import (
    ROW_KEY,
    select_with_row_key,
    materialise_with_cleanup,
    text_of,
    row_struct,
)
from funnelhouse.llm.parity_sketch import Similarity, bit_sketch, screen_candidates
from funnelhouse.operators.components import connected_components
from funnelhouse.operators.skew import adaptive_join

NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=5, percent=80)

# Target average bytes of text per pack.
PACK_BYTES = 128 * 2**10

_BITS_PER_SHINGLE = 8
_NODE_BYTES = 16


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE_SIMILARITY,
    pack_bytes: int = PACK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

    Each connected component of the similarity graph is identified by its smallest ``doc_id``. Null texts and texts
    without words are singletons. Duplicate rows are linked like any other exact duplicates. ``component_id`` is
    null only if every id in the component is null.
    """
    members = _assign_components(docs, similarity, pack_bytes)
    return members.select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Keep one row per `near_duplicate_groups` component, the one with the smallest id, preserving all columns."""
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("text_hash") == F.col("first.text_hash")
    )
    clustered = _assign_components(docs, similarity, PACK_BYTES).filter(
        "component_size > 1"
    )
    duplicate_keys = (
        clustered.groupBy(*ROW_KEY, is_first.alias("is_first"))
        .count()
        .filter("NOT is_first OR count > 1")
    )
    duplicate_keys = materialise_with_cleanup(duplicate_keys, "surplus-rows")
    rows = select_with_row_key(docs, row_struct())
    deduplicated_first_rows = adaptive_join(
        rows, duplicate_keys.filter("is_first"), ROW_KEY, "left_semi"
    ).dropDuplicates(ROW_KEY)
    return (
        adaptive_join(rows, duplicate_keys, ROW_KEY, "left_anti")
        .unionByName(deduplicated_first_rows)
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE_SIMILARITY,
    pack_bytes: int = PACK_BYTES,
) -> DataFrame:
    """Return each pair of distinct, similar texts once: ``doc_id``, ``other_id`` and their ``jaccard`` similarity.

    Exact duplicates are represented by their smallest id. A group of near-duplicates produces a quadratic number of
    pairs, so prefer `near_duplicate_groups` unless the pairs themselves are needed.
    """
    rows, buckets, candidates = _find_candidates(docs, similarity)
    singletons = candidates.select(
        "node", F.col("node").alias("family"), F.lit(False).alias("settled")
    )
    edges = _compare_packs(
        buckets,
        candidates.join(singletons, "node"),
        similarity,
        pack_bytes,
        spanning=False,
    )
    canonical_ids = rows.groupBy("node").agg(F.min("doc_id"))
    pairs = adaptive_join(
        adaptive_join(edges, canonical_ids.toDF("a", "one"), ["a"]),
        canonical_ids.toDF("b", "other"),
        ["b"],
    )
    ids = F.array_sort(F.array("one", "other"))
    return pairs.select(ids[0].alias("doc_id"), ids[1].alias("other_id"), "jaccard")


def count_similar_rows(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE_SIMILARITY,
    pack_bytes: int = PACK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and ``n_links``, the number of other similar rows, for each input row.

    Exact duplicates are counted without being paired, and texts without words get zero. Edges are aggregated
    map-side and never shuffled, but near-duplicate groups need as many comparisons as in `find_similar_pairs`.
    """
    rows, buckets, candidates = _find_candidates(docs, similarity)
    row_counts = materialise_with_cleanup(
        rows.filter("n_shingles > 0").groupBy("node").agg(F.count("*").alias("n")),
        "copies",
    )
    # Each node is its own pre-cluster. Append its row count to the id so neighbours can read it from the edge.
    precluster_id = F.concat("node", F.col("n").cast("string").cast("binary"))
    nodes = candidates.join(row_counts, "node").withColumns(
        {"family": precluster_id, "settled": F.lit(False)}
    )
    edges = _compare_packs(buckets, nodes, similarity, pack_bytes, spanning=False)
    neighbour_counts = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("own", "other")
    ).select(
        F.substring("own", 1, _NODE_BYTES).alias("node"),
        F.substr("other", F.lit(_NODE_BYTES + 1))
        .cast("string")
        .cast("bigint")
        .alias("n"),
    )
    totals = (
        neighbour_counts.unionByName(row_counts.withColumn("n", F.col("n") - 1))
        .groupBy("node")
        .agg(F.sum("n").alias("n"))
    )
    return adaptive_join(rows, totals, ["node"], "left").select(
        "doc_id", F.zeroifnull("n").alias("n_links")
    )


def _find_candidates(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all rows, the shared buckets, and the ``text`` and ``leader`` of each node in a shared bucket."""
    texts = select_with_row_key(docs, text_of()).withColumn(
        "node", F.unhex(F.sha2("text", 256).substr(1, 2 * _NODE_BYTES))
    )
    rows, buckets = screen_candidates(texts, similarity)
    leaders = buckets.groupBy("node").agg(F.max("pivot")["node"].alias("leader"))
    node_texts = rows.select("node", "text").dropna().dropDuplicates(["node"])
    return (
        rows.drop("text"),
        buckets,
        materialise_with_cleanup(leaders.join(node_texts, "node"), "candidates"),
    )


def _assign_components(
    docs: DataFrame, similarity: Similarity, pack_bytes: int
) -> DataFrame:
    """Return each row's key and ``n_shingles``, with its component's size and ``first`` row key."""
    rows, buckets, candidates = _find_candidates(docs, similarity)
    preclusters = materialise_with_cleanup(
        _precluster_by_leader(candidates, similarity), "families"
    )
    edges = _compare_packs(
        buckets,
        candidates.join(preclusters, "node"),
        similarity,
        pack_bytes,
        spanning=True,
    )
    merged = connected_components(
        materialise_with_cleanup(edges.select("a", "b").distinct(), "bridges")
    ).toDF("family", "merged")

    rows = adaptive_join(
        rows, adaptive_join(preclusters, merged, ["family"], "left"), ["node"], "left"
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY)
    rows = materialise_with_cleanup(
        rows.select(
            *ROW_KEY,
            "n_shingles",
            F.coalesce("merged", "family", "node").alias("component"),
        ),
        "rows",
    )
    non_empty_docs = rows.filter("n_shingles > 0")
    components = non_empty_docs.groupBy("component").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("component_size")
    )
    empty_docs = rows.filter("n_shingles = 0").withColumns(
        {"first": sort_key, "component_size": F.lit(1)}
    )
    return adaptive_join(non_empty_docs, components, ["component"]).unionByName(
        empty_docs
    )


def _precluster_by_leader(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each node to a pre-cluster (``family``) and flag whether it is similar to its leader (``settled``)."""

    def verify_against_leader(rows: Iterator[tuple]) -> Iterator[tuple]:
        get_shingles = lru_cache(maxsize=2)(similarity.shingles)
        for node, leader, text, leader_text in rows:
            yield node, leader, node == leader or bool(
                similarity.jaccard(get_shingles(leader_text), get_shingles(text))
            )

    with_leader_text = adaptive_join(
        candidates,
        candidates.select("node", "text").toDF("leader", "leader_text"),
        ["leader"],
    )
    verified = materialise_with_cleanup(
        map_rows(
            with_leader_text,
            verify_against_leader,
            "node binary, leader binary, settled boolean",
        ),
        "leaders",
    )
    parents = verified.select(
        "node",
        "settled",
        F.when(F.col("settled"), F.col("leader")).otherwise(F.col("node")),
    )
    # One round of pointer jumping: if a leader matched another leader, reassign its children to that leader.
    grandparents = parents.drop("settled").toDF("parent", "family")
    return adaptive_join(
        parents.toDF("node", "settled", "parent"), grandparents, ["parent"]
    ).drop("parent")


def _compare_packs(
    buckets: DataFrame,
    nodes: DataFrame,
    similarity: Similarity,
    pack_bytes: int,
    spanning: bool,
) -> DataFrame:
    """Return all edges (``a``, ``b``) between pre-clusters or, if ``spanning``, enough to preserve connectivity."""
    group_leader = (
        F.when(F.col("settled"), F.col("family"))
        .otherwise(F.col("leader"))
        .alias("head")
    )
    grouped = nodes.select(
        "node", "family", "text", F.struct(group_leader, "settled").alias("crowd")
    )
    pack_counts = grouped.groupBy("crowd").agg(
        F.ceil(F.sum(F.octet_length("text")) / pack_bytes).alias("n_packs")
    )
    pack_key = F.struct(
        "crowd", F.pmod(F.xxhash64("node"), F.col("n_packs")).alias("number")
    ).alias("pack")
    packed = materialise_with_cleanup(
        adaptive_join(grouped, pack_counts, ["crowd"]).select(
            "node", "family", "text", pack_key
        ),
        "packs",
    )

    postings = materialise_with_cleanup(
        buckets.join(packed, "node").select("block", "pack").distinct(), "pack-postings"
    )
    pack_pairs = _meetings(postings).withColumn(
        "pack", F.explode(F.array_distinct(F.array("host", "guest")))
    )
    pair_members = adaptive_join(pack_pairs, packed, ["pack"]).select(
        F.struct("host", "guest").alias("meeting"),
        (F.col("pack") == F.col("host")).alias("hosts"),
        "family",
        "text",
    )
    sorted_members = pair_members.repartition("meeting").sortWithinPartitions("meeting")
    return map_rows(
        sorted_members,
        partial(_generate_edges, similarity, spanning),
        "a binary, b binary, jaccard double",
    )


def _meetings(postings: DataFrame) -> DataFrame:
    """Return the pack pairs (``host``, ``guest``) that share a bucket, excluding pairs within one pre-cluster.

    Pack groups (``crowd``) are paired first, to avoid generating and then discarding the pairs of a large pre-cluster.
    """
    packs = postings.select("block", "pack.crowd", "pack")
    groups = packs.select("block", "crowd").distinct()
    pairs = adaptive_join(
        groups.toDF("block", "hosts"), groups.toDF("block", "guests"), ["block"]
    )
    pairs = pairs.filter("hosts < guests OR hosts = guests AND NOT hosts.settled")
    pairs = adaptive_join(
        pairs, packs.toDF("block", "hosts", "host"), ["block", "hosts"]
    )
    pairs = adaptive_join(
        pairs, packs.toDF("block", "guests", "guest"), ["block", "guests"]
    )
    return pairs.filter("host <= guest").select("host", "guest").distinct()


def _generate_edges(
    similarity: Similarity, spanning: bool, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for _, pair_members in groupby(rows, key=lambda row: row[0]):
        _, is_left, precluster_ids, texts = zip(*pair_members)
        hashes = list(similarity.shingle_hashes(pa.array(texts, pa.large_string())))
        sizes = np.array([len(doc_hashes) for doc_hashes in hashes])
        sketches = np.stack(
            [
                bit_sketch(doc_hashes, _BITS_PER_SHINGLE * int(sizes.mean()))
                for doc_hashes in hashes
            ]
        )
        labels = pa.array(precluster_ids).dictionary_encode().indices.to_numpy().copy()
        get_shingles = cache(similarity.shingles)
        left_indices = np.flatnonzero(is_left)
        right_indices = np.flatnonzero(np.logical_not(is_left))
        for left in left_indices:
            candidates = (
                right_indices
                if len(right_indices)
                else left_indices[left_indices > left]
            )
            candidates = candidates[labels[candidates] != labels[left]]
            hamming_distances = np.bitwise_count(
                sketches[candidates] ^ sketches[left]
            ).sum(axis=1)
            for right in candidates[
                hamming_distances <= similarity.slack(sizes[left] + sizes[candidates])
            ]:
                if labels[right] == labels[left]:
                    continue
                if jaccard := similarity.jaccard(
                    get_shingles(texts[left]), get_shingles(texts[right])
                ):
                    yield precluster_ids[left], precluster_ids[right], jaccard
                    if spanning:
                        labels[labels == labels[right]] = labels[left]
