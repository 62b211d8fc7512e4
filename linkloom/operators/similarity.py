"""Neighbourhood similarity: common-neighbour scores for node pairs and set similarity joins on sources' targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.errors import InputError
from linkloom.functions.ids import is_valid_edge, canonical_endpoints
from linkloom.functions.numbers import null_to_zero, safe_divide
from linkloom.functions.rows import explode_endpoints
from linkloom.operators.components import label_groups, with_component
from linkloom.operators.graph import Digraph, LinkGraph, buckets_for_row_count
from linkloom.operators.neighbours import common_neighbours
from linkloom.plans.hot_keys import HotKeys, with_group_totals
from linkloom.plans.scratch import materialize, materialize_with_metrics
from linkloom.plans.small_tables import union_by_name

# Relaxes the filter bounds so that floating-point rounding cannot drop a pair exactly at the threshold.
_TOLERANCE_FACTOR = 1.0 - 1e-9


def pair_overlaps(graph: LinkGraph, pairs: DataFrame) -> DataFrame:
    """Add both degrees, `linked`, `common_neighbours`, `jaccard` and `adamic_adar` to pairs of nodes.

    `pairs` must be materialized and hold distinct (u, v) with u < v. A node outside the graph has no neighbours.
    """
    buckets = graph.lots and buckets_for_row_count(
        graph.spark, 2 * graph.link_count + pairs.count()
    )
    common_df = common_neighbours(
        graph.adjacency(), pairs.select("u", "v"), graph.nodes, lots=buckets
    )
    degrees = graph.nodes.select(F.col("node").alias("neighbour"), "degree")
    totals_df = buckets.totals(
        graph.hubs.join(common_df, degrees, ["neighbour"], ["u", "v"], lots=buckets),
        ["u", "v"],
        common_neighbours=("sum", F.lit(1)),
        adamic_adar=("sum", 1.0 / F.log("degree")),
    )
    hot_nodes = HotKeys.of(pairs.select(explode_endpoints(node=("u", "v"))), ["node"])
    scored_df = hot_nodes.join_ends(pairs, degrees, ("u", "v"), "left", lots=buckets)
    scored_df = buckets.join(
        scored_df,
        graph.links.select("u", "v", F.lit(True).alias("linked")),
        ["u", "v"],
        "left",
    )
    scored_df = buckets.join(scored_df, totals_df, ["u", "v"], "left")
    scored_df = scored_df.fillna(
        0, ["u_degree", "v_degree", "common_neighbours", "adamic_adar"]
    ).fillna({"linked": False})
    union_size = F.col("u_degree") + F.col("v_degree") - F.col("common_neighbours")
    return scored_df.withColumn("jaccard", safe_divide("common_neighbours", union_size))


def extract_requested_pairs(
    requests: DataFrame,
) -> tuple[DataFrame, DataFrame, HotKeys]:
    """Return the valid requests (request_id, u, v), their distinct pairs, and the hot keys among those pairs."""
    valid_df = requests.filter(is_valid_edge("node_a", "node_b")).select(
        "request_id", *canonical_endpoints("node_a", "node_b")
    )
    pairs, metrics = materialize_with_metrics(
        valid_df.groupBy("u", "v").count(), largest=null_to_zero(F.max("count"))
    )
    return (
        valid_df,
        pairs.drop("count"),
        HotKeys.from_counts(pairs, ["u", "v"], "count", metrics["largest"]),
    )


def score_requests(graph: LinkGraph, requests: DataFrame) -> DataFrame:
    """Compute overlap scores for each request. Scores are null if an id is missing or both ids are the same."""
    valid_df, pairs, hot_pairs = extract_requested_pairs(requests)
    scored_df = hot_pairs.join(
        valid_df, pair_overlaps(graph, pairs), ["u", "v"], ["request_id"]
    )
    invalid_df = requests.filter(
        ~is_valid_edge("node_a", "node_b").eqNullSafe(True)
    ).select("request_id")
    return union_by_name(
        scored_df.select(
            "request_id", "linked", "common_neighbours", "jaccard", "adamic_adar"
        ),
        invalid_df,
    )


def find_similar_sources(
    edges: DataFrame, threshold: float = 0.5, least_targets: int = 5
) -> DataFrame:
    """Find all pairs of sources whose target sets have a Jaccard similarity of at least `threshold`.

    Sources with identical sets are first deduplicated to one representative, so each set is compared once.
    Prefix filtering generates candidates with no false negatives, and each candidate is then verified exactly.
    """
    return _expand_matches(*_match_representatives(edges, threshold, least_targets))


def find_sender_rings(
    edges: DataFrame,
    min_ring_size: int = 3,
    threshold: float = 0.5,
    least_targets: int = 5,
) -> DataFrame:
    """Find the connected components of the `find_similar_sources` pairs (node, ring, ring_size, similar_count).

    Rings are built from one representative per distinct target set, so pairs of duplicates are never generated.
    """
    graph, members, matches = _match_representatives(edges, threshold, least_targets)
    links = materialize(matches.filter(F.col("u") != F.col("v")).select("u", "v"))
    representatives_df = members.filter(F.col("node") == F.col("lead")).select(
        F.col("lead").alias("id"), "copies"
    )
    adjacency_df = links.select(explode_endpoints(lead=("u", "v"), id=("v", "u")))
    match_counts_df = (
        HotKeys.of(adjacency_df, ["id"])
        .join(adjacency_df, representatives_df, ["id"], ["lead"])
        .groupBy("lead")
        .sum("copies")
    )
    components_df = (
        with_component(representatives_df, links)
        .withColumnRenamed("id", "lead")
        .join(match_counts_df, "lead", "left")
    )
    isolated_id = F.when(F.col("group").isNull(), F.col("lead")).alias("alone")
    similar_count = (F.col("copies") - 1 + null_to_zero("sum(copies)")).alias(
        "similar_count"
    )
    components_df = components_df.select(
        "lead", F.struct("group", isolated_id).alias("group"), similar_count
    ).filter("similar_count > 0")
    hot_keys = HotKeys.from_counts(representatives_df, ["id"], "copies")
    senders = hot_keys.join(
        members.select(F.col("node").alias("id"), "lead"),
        components_df,
        ["lead"],
        ["id"],
    )
    rings = label_groups(materialize(graph.with_names(senders)), "ring")
    return rings.filter(F.col("ring_size") >= min_ring_size).select(
        "node", "ring", "ring_size", "similar_count"
    )


def _match_representatives(
    edges: DataFrame, threshold: float, least_targets: int
) -> tuple[Digraph, DataFrame, DataFrame]:
    """Return the graph, its `_group_identical_sets` result, and the similar pairs of representatives.

    A representative with duplicates is also paired with itself.
    """
    if not 0.0 < threshold <= 1.0:
        raise InputError(f"threshold must be above 0 and at most 1, not {threshold!r}")
    graph = Digraph(edges.select("src", "dst").distinct(), most_rows=edges.count())
    targets = materialize(
        graph.at_ends(graph.pairs, "id", "out_weight", "in_weight")
        .filter(F.col("src_out_weight") >= least_targets)
        .select("src_id", "src_out_weight", "dst_id", "dst_in_weight")
        .toDF("node", "degree", "neighbour", "popularity")
    )
    members = _group_identical_sets(targets)
    representatives_df = members.filter(F.col("node") == F.col("lead"))
    targets = materialize(
        graph.hub_ids.join(
            targets, representatives_df.select("node"), ["node"], ["neighbour"], "semi"
        )
    )

    candidates = materialize(_prefix_candidates(targets, graph.hub_ids, threshold))
    intersection_size = F.col("shared_targets")
    matches = (
        common_neighbours(targets, candidates, degrees=representatives_df)
        .groupBy("u", "v", "sizes")
        .agg(F.count("*").alias("shared_targets"))
        .select(
            "u",
            "v",
            intersection_size,
            (intersection_size / (F.col("sizes") - intersection_size)).alias("jaccard"),
        )
        .filter(F.col("jaccard") >= threshold)
    )
    self_matches_df = representatives_df.filter(F.col("copies") > 1).select(
        "node", "lead", "degree", F.lit(1.0)
    )
    return graph, members, matches.union(self_matches_df)


def _group_identical_sets(targets: DataFrame) -> DataFrame:
    """Group sources by a 128-bit digest of their target set (node, degree, lead, copies).

    `lead` is the group's representative and `copies` is the group's size.
    """
    digest_cols = [
        F.bit_xor(F.xxhash64(F.lit(seed), "neighbour")).alias(f"digest_{seed}")
        for seed in (1, 2)
    ]
    digests_df = materialize(targets.groupBy("node", "degree").agg(*digest_cols))
    group_cols = ["degree", "digest_1", "digest_2"]
    members = with_group_totals(
        digests_df, group_cols, ["node"], lead=F.min("node"), copies=F.count("*")
    )
    return materialize(members.select("node", "degree", "lead", "copies"))


def _prefix_candidates(
    targets: DataFrame, hubs: HotKeys, threshold: float
) -> DataFrame:
    """Return candidate pairs (u, v, sizes) that share a target early enough in rarest-first order to reach the threshold.

    Applies the prefix and positional filters of Xiao et al. (2008). Frequent targets sort last in every set,
    so they do not generate candidate pairs. A hub's targets are numbered within each salt, which underestimates
    their positions and therefore only makes the filter less selective.
    """
    frequency_window = Window.partitionBy("node", "salt").orderBy(
        "popularity", "neighbour"
    )
    remaining = F.col("remaining")
    set_size = F.col("degree")
    prefixes = materialize(
        hubs.spread(targets, ["node"], ["neighbour"])
        .withColumn("remaining", set_size + 1 - F.row_number().over(frequency_window))
        .filter(
            (F.col("popularity") > 1)
            & (remaining >= _TOLERANCE_FACTOR * threshold * set_size)
        )
        .select("neighbour", "node", "degree", "remaining")
    )
    min_overlap_ratio = _TOLERANCE_FACTOR * threshold / (1.0 + threshold)
    in_short_prefix = remaining >= 2 * min_overlap_ratio * set_size
    join_sizes_df = prefixes.groupBy("neighbour").agg(
        (F.count("*") * 1.0 * F.count_if(in_short_prefix)).alias("work")
    )
    larger_sets_df = prefixes.toDF("neighbour", "v", "v_size", "v_remaining")
    smaller_sets_df = prefixes.filter(in_short_prefix).toDF(
        "neighbour", "u", "u_size", "u_remaining"
    )
    combined_size = F.col("u_size") + F.col("v_size")
    return (
        HotKeys.from_counts(join_sizes_df, ["neighbour"], "work")
        .join(larger_sets_df, smaller_sets_df, ["neighbour"], ["v"])
        .filter(F.array("u_size", "u") < F.array("v_size", "v"))
        .filter(
            F.least("u_remaining", "v_remaining") >= min_overlap_ratio * combined_size
        )
        .select("u", "v", combined_size.alias("sizes"))
        .distinct()
    )


def _expand_matches(
    graph: Digraph, members: DataFrame, matches: DataFrame
) -> DataFrame:
    """Expand matches between representatives into matches between their group members, identified by node name."""
    representatives_df = members.filter(F.col("node") == F.col("lead")).withColumn(
        "work", F.pow("copies", F.lit(2))
    )
    hot_keys = HotKeys.from_counts(representatives_df, ["lead"], "work")
    names_df = graph.with_names(members.select(F.col("node").alias("id"), "lead"))
    left_expanded_df = hot_keys.join(
        names_df.toDF("first", "u"), matches, ["u"], ["first"]
    )
    expanded_df = hot_keys.join(
        left_expanded_df, names_df.toDF("second", "v"), ["v"], ["first"]
    )
    return expanded_df.filter(
        (F.col("u") != F.col("v")) | (F.col("first") < F.col("second"))
    ).select(
        F.least("first", "second").alias("src_a"),
        F.greatest("first", "second").alias("src_b"),
        "shared_targets",
        "jaccard",
    )
