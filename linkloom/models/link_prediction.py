"""Predict which unlinked node pairs will become linked, using the graph's history as training data."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.ids import canonical_endpoints, deterministic_uniform
from linkloom.functions.times import time_bucket
from linkloom.models.common import (
    evaluate_classifier,
    feature_vector,
    positive_probability,
    write_metrics,
    train_classifier,
)
from linkloom.operators.graph import LinkGraph, aggregate_links, buckets_for_row_count
from linkloom.operators.similarity import pair_overlaps, extract_requested_pairs
from linkloom.plans.scratch import materialize
from linkloom.plans.small_tables import union_by_name
from linkloom.sources.tables import write_table

# Fraction of links, newest first, held out as positive training examples.
RECENT_SHARE = 0.1


def build_history_graph(edges: DataFrame) -> LinkGraph:
    """Build a graph whose links carry the epoch minute of first contact (`since`), or null if unknown."""
    return LinkGraph(
        materialize(aggregate_links(edges, since=("min", time_bucket("timestamp", 60))))
    )


def train(graph: LinkGraph, model_path: str) -> bool:
    """Fit and save a logistic regression on `build_history_graph` output. Return False if the graph is too small.

    The newest links are held out as positive examples, and pairs that never linked are the negatives. Features are
    computed from the older graph only, mirroring inference, where they are computed from the current graph.
    """
    is_recent = _is_recent(graph)
    past_graph = LinkGraph(graph.links.filter(~is_recent))
    labelled_pairs = union_by_name(
        graph.links.filter(is_recent).select("u", "v", F.lit(1.0).alias("label")),
        graph.lots.join(
            _sample_negative_pairs(past_graph), graph.links, ["u", "v"], "anti"
        ).withColumn("label", F.lit(0.0)),
    )
    examples = (
        pair_overlaps(past_graph, materialize(labelled_pairs))
        .filter(_is_link_candidate())
        .select(feature_vector(_features()), "label")
    )
    return train_classifier(
        examples, len(_features()), penalty=0.01, model_path=model_path
    )


def score(graph: LinkGraph, pairs: DataFrame, model_path: str) -> DataFrame:
    """Compute a `link_score` in [0, 1] for materialized pairs (u, v) whose nodes are in the graph but not linked."""
    pair_features = (
        pair_overlaps(graph, pairs)
        .filter(_is_link_candidate())
        .select("u", "v", feature_vector(_features()))
    )
    predictions = LogisticRegressionModel.load(model_path).transform(pair_features)
    return predictions.select("u", "v", positive_probability().alias("link_score"))


def train_and_score(
    edges: DataFrame, requests: DataFrame, later_edges: DataFrame, output: str
) -> DataFrame:
    """Train a model and score the requests for unlinked pairs (request_id, link_score, became_linked).

    `later_edges` is used for evaluation only. Writes `<output>/model`, `<output>/scores` and `<output>/quality`.
    """
    graph = build_history_graph(edges)
    is_trained = train(graph, f"{output}/model")
    valid_requests, pairs, hot_keys = extract_requested_pairs(requests)
    outcomes = later_edges.select(
        *canonical_endpoints(), F.lit(True).alias("became_linked")
    ).distinct()
    labelled_scores = (
        score(graph, pairs, f"{output}/model")
        .join(outcomes, ["u", "v"], "left")
        .fillna({"became_linked": False})
    )
    scores = write_table(
        hot_keys.join(valid_requests, labelled_scores, ["u", "v"], ["request_id"]).drop(
            "u", "v"
        ),
        f"{output}/scores",
    )
    write_metrics(
        evaluate_classifier(scores, "link_score", "became_linked"),
        output,
        fallback=not is_trained,
    )
    return scores


def _is_recent(graph: LinkGraph) -> Column:
    """Return a predicate matching roughly the newest `RECENT_SHARE` of links. Null times sort as oldest.

    Links from the same minute stay in the same split to prevent leakage. If that would hold out more than twice the
    target fraction, e.g. when all times are equal or null, the cutoff minute is split by hash.
    """
    # Compute an exact cutoff so that training is reproducible. The unpartitioned window has only one row per minute.
    target_count = RECENT_SHARE * graph.link_count
    newest_first = F.desc_nulls_last("since")
    minute_counts = graph.links.groupBy("since").count()
    minute_counts = minute_counts.withColumn(
        "hides", F.sum("count").over(Window.orderBy(newest_first))
    )
    cutoff, cutoff_count, holdout_count = minute_counts.filter(
        F.col("hides") >= target_count
    ).orderBy(newest_first).first() or (None, 0, 0)
    hash_threshold = (
        (holdout_count - target_count) / cutoff_count
        if holdout_count > 2 * target_count
        else 0.0
    )
    sort_key = F.struct("since", deterministic_uniform(1, "u", "v").alias("draw"))
    return sort_key >= F.struct(
        F.lit(cutoff).cast("long").alias("since"), F.lit(hash_threshold).alias("draw")
    )


def _sample_negative_pairs(graph: LinkGraph) -> DataFrame:
    """Sample about one pair per node or per held-out link, drawing endpoints in proportion to their degree.

    This matches the endpoint distribution of real links, so the model cannot separate the classes by degree alone.
    All link endpoints are hashed into buckets, and two are sampled from each bucket.
    """
    bucket = F.pmod(
        F.xxhash64("node", "neighbour"),
        F.lit(max(graph.node_count, int(RECENT_SHARE * graph.link_count), 1)),
    )
    random_key = deterministic_uniform(0, "node", "neighbour")
    endpoints = buckets_for_row_count(graph.spark, 2 * graph.link_count).together(
        graph.adjacency(), [bucket]
    )
    sampled_pairs = endpoints.groupBy(bucket).agg(
        F.min_by("node", random_key).alias("src"),
        F.max_by("node", random_key).alias("dst"),
    )
    return (
        sampled_pairs.filter(F.col("src") != F.col("dst"))
        .select(*canonical_endpoints())
        .distinct()
    )


def _is_link_candidate() -> Column:
    return ~F.col("linked") & (F.least("u_degree", "v_degree") > 0)


def _features() -> list[Column]:
    """Return feature expressions over `pair_overlaps` that are symmetric in the two nodes."""
    log_degrees = [
        F.log1p(func("u_degree", "v_degree")) for func in (F.least, F.greatest)
    ]
    return [
        F.log1p("common_neighbours"),
        F.log1p("adamic_adar"),
        F.sqrt("jaccard"),
        *log_degrees,
    ]
