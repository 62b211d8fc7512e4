"""Link prediction by common neighbours: suggest the links that would close the most triangles."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom.errors import require_at_least
from linkloom.functions.numbers import null_to_zero
from linkloom.functions.rows import explode_endpoints
from linkloom.operators.graph import LinkGraph
from linkloom.plans.lots import HashBuckets
from linkloom.plans.ranking import top_k_per_group
from linkloom.plans.scratch import materialize
from linkloom.plans.small_tables import union_by_name

# Approximate number of ids in an array that use as much memory as one row during counting.
_IDS_PER_ROW = 4


def suggest_links(
    edges: DataFrame, count: int = 5, hub_degree: int = 100, links_per_slice: int = 500
) -> DataFrame:
    """Return each node's top `count` unlinked candidates, ranked by number of common non-hub neighbours.

    A common neighbour with more than `hub_degree` links is not evidence that two nodes are related, so it is not
    counted. Hubs still receive suggestions and appear as candidates. Ties go to the smaller id.
    A node's candidates are split into one slice per `links_per_slice` links, which does not affect the result.
    """
    require_at_least(
        1, count=count, hub_degree=hub_degree, links_per_slice=links_per_slice
    )
    graph = LinkGraph.from_edges(edges, ordered_ids=True)
    lists = _build_candidate_lists(graph, hub_degree, links_per_slice)
    if graph.lots:
        degree = F.col("degree")
        (id_count,) = graph.nodes.agg(
            null_to_zero(
                F.sum(degree * F.when(degree <= hub_degree, degree + 1).otherwise(1))
            )
        ).first()
        buckets = HashBuckets.sized(graph.spark, id_count // _IDS_PER_ROW)
        schema = StructType.fromDDL("id bigint, other bigint, common_neighbours bigint")
        candidates = buckets.apply(
            lists, ["id", "slice"], partial(_top_candidates_in_bucket, count), schema
        )
    else:
        candidates = _prune_candidates(_group_candidates(lists), count)
    top_k = top_k_per_group(
        candidates, ["id"], [F.desc("common_neighbours"), "other"], count
    )
    names = graph.nodes.select(
        F.col("id").alias("other"), F.col("node").alias("candidate")
    )
    top_k = graph.hub_ids.join(
        graph.with_names(top_k), names, ["other"], ["node"], lots=graph.lots
    )
    return top_k.select("node", "position", "candidate", "common_neighbours")


def _build_candidate_lists(
    graph: LinkGraph, hub_degree: int, links_per_slice: int
) -> DataFrame:
    """Build rows (id, slice, others, linked) listing a node's two-hop candidates or, if `linked`, its neighbours.

    A common neighbour's adjacency list is shuffled as one array rather than as pairs. Lists sent to higher-degree
    nodes are split by candidate, so a slice has at most about `hub_degree` * `links_per_slice` entries.
    """
    endpoints = explode_endpoints(
        id=("u_id", "v_id"),
        degree=("u_degree", "v_degree"),
        neighbour=("v_id", "u_id"),
        neighbour_degree=("v_degree", "u_degree"),
    )
    adjacency = materialize(graph.for_ends(graph.links, "id", "degree")).select(
        endpoints
    )
    neighbour = F.struct(
        F.col("neighbour").alias("id"), F.col("neighbour_degree").alias("degree")
    )
    non_hub_adjacency = adjacency.filter(F.col("degree").between(2, hub_degree))
    neighbour_lists = (
        graph.lots.together(non_hub_adjacency, ["id"])
        .groupBy("id")
        .agg(F.collect_list(neighbour).alias("members"))
    )
    lists = union_by_name(
        neighbour_lists.select(
            F.inline("members"),
            F.col("members.id").alias("others"),
            F.lit(False).alias("linked"),
        ),
        adjacency.select(
            "id",
            "degree",
            F.array("neighbour").alias("others"),
            F.lit(True).alias("linked"),
        ),
    )
    num_slices = F.ceil(F.col("degree") / links_per_slice)
    chunks = F.when(
        num_slices > 1, F.transform("others", lambda x: F.array(x))
    ).otherwise(F.array("others"))
    slice_id = F.pmod(F.xxhash64(F.col("others")[0]), num_slices).alias("slice")
    return lists.withColumn("others", F.explode(chunks)).select(
        "id", slice_id, "others", "linked"
    )


def _top_candidates_in_bucket(count: int, lists: pa.Table) -> pa.Table:
    """Return each node's top `count` candidates within one hash bucket of `_build_candidate_lists` output."""
    others = lists["others"].combine_chunks()
    lengths = others.value_lengths().to_numpy()
    (ids, node_idx), (candidates, candidate_idx) = np.unique_inverse(
        lists["id"]
    ), np.unique_inverse(others.flatten())
    # The lowest bit flags an existing link, so it sorts last among the keys for its pair.
    packed_keys = (
        np.repeat(node_idx << 32 | lists["linked"].to_numpy(), lengths)
        | candidate_idx << 1
    )
    packed_keys.sort()
    run_ends = np.flatnonzero(np.diff(packed_keys >> 1, append=-1))
    pairs = packed_keys[run_ends]
    counts = np.diff(run_ends, prepend=-1)
    node_idx = pairs >> 32
    others = candidates[(pairs & 0xFFFFFFFF) >> 1]
    order = np.flatnonzero((pairs & 1 == 0) & (ids[node_idx] != others))
    order = order[np.argsort((node_idx[order] << 32) - counts[order], kind="stable")]
    sorted_nodes = node_idx[order]
    top_idx = order[
        np.arange(len(order))
        - np.searchsorted(sorted_nodes, np.arange(len(ids)))[sorted_nodes]
        < count
    ]
    return pa.table(
        {
            "id": ids[node_idx[top_idx]],
            "other": others[top_idx],
            "common_neighbours": counts[top_idx],
        }
    )


def _group_candidates(lists: DataFrame) -> DataFrame:
    """Collect the candidate ids and excluded ids for each node and slice.

    `met` holds the sorted candidates, once per common neighbour. `known` holds the node and its existing neighbours.
    """
    others, linked = F.col("others"), F.col("linked")
    return lists.groupBy("id", "slice").agg(
        F.sort_array(F.flatten(F.collect_list(F.when(~linked, others)))).alias("met"),
        F.array_append(
            F.flatten(F.collect_list(F.when(linked, others))), F.col("id")
        ).alias("known"),
    )


def _prune_candidates(grouped: DataFrame, count: int) -> DataFrame:
    """Keep the possible top candidates: those with multiple common neighbours, plus the `count` smallest ids."""
    candidates = F.col("met")
    repeats = F.col("repeats")
    with_repeats = grouped.withColumn(
        "repeats", F.filter(candidates, lambda x, i: x == F.get(candidates, i + 1))
    )
    prefix = F.slice(candidates, 1, count + F.size("known") + F.size(repeats))
    smallest_ids = F.slice(F.array_except(prefix, "known"), 1, count)
    return (
        with_repeats.select(
            "*", F.posexplode(F.concat(repeats, smallest_ids)).alias("at", "other")
        )
        .filter(~F.array_contains("known", F.col("other")))
        .groupBy("id", "slice", "other")
        .agg((1 + F.count_if(F.col("at") < F.size(repeats))).alias("common_neighbours"))
    )
