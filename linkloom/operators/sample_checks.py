"""Accuracy checks for results computed on samples. Samples are nested, so all fractions are evaluated in one run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.errors import require_fraction
from linkloom.functions.numbers import safe_divide
from linkloom.operators.graph import Digraph, LinkGraph
from linkloom.operators.pagerank import (
    DEFAULT_ITERATIONS,
    RankConfig,
    top_ranked_nodes,
    top_ranks,
    with_influences,
)
from linkloom.operators.sampling import link_draw, with_draws
from linkloom.operators.triangles import find_triangles
from linkloom.plans.scratch import materialize


def triangle_accuracy(edges: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """Return the sampled triangle count, estimated total and relative error for each link sampling fraction."""
    triangles_df = find_triangles(
        LinkGraph.from_edges(edges, draw=link_draw()), carry="draw"
    )
    sample_structs = [
        F.struct(
            F.lit(fraction).alias("fraction"),
            F.count_if(F.greatest("xy", "xz", "yz") < fraction).alias("kept"),
        )
        for fraction in _validate_fractions(fractions)
    ]
    counts_df = triangles_df.agg(
        F.count("*").alias("exact"), F.array(*sample_structs).alias("samples")
    )
    estimate = safe_divide("kept", F.col("fraction") ** 3)
    return counts_df.select("exact", F.inline("samples")).select(
        F.col("fraction").alias("sample_fraction"),
        F.col("kept").alias("sampled_triangle_count"),
        estimate.alias("triangle_estimate"),
        F.col("exact").alias("exact_triangle_count"),
        safe_divide(estimate - F.col("exact"), "exact").alias("relative_error"),
    )


def rank_fidelity(
    edges: DataFrame, fractions: Sequence[float], top_count: int
) -> DataFrame:
    """Rank each non-empty edge sample independently and compare it with the full graph's ranking.

    `log_rank_correlation` is computed over the sample's nodes. `leaders_kept` counts the nodes that are among
    the `top_count` highest-ranked in both the sample and the full graph.
    """
    samples = {
        f"sample_{index}": fraction
        for index, fraction in enumerate(_validate_fractions(fractions))
    }
    sample_flags = {
        name: (F.col("draw") < fraction).cast("int")
        for name, fraction in {**samples, "whole": 1.0}.items()
    }
    graph = Digraph(
        with_draws(edges).withColumns(sample_flags), weights=list(sample_flags)
    )
    rank_configs = {name: RankConfig(weight=name) for name in sample_flags}
    nodes = materialize(
        with_influences(graph.nodes, graph, rank_configs, DEFAULT_ITERATIONS)
    )

    # Ordering and correlation are scale-invariant, so influence can be used in place of rank.
    sample_structs = [
        F.struct(
            F.lit(fraction).alias("scale_fraction"),
            F.col(name).alias("rank"),
            F.col(f"out_{name}").alias("sent"),
            F.col(f"in_{name}").alias("received"),
        )
        for name, fraction in samples.items()
    ]
    ranks = nodes.select("node", "whole", F.inline(F.array(*sample_structs))).filter(
        F.col("sent") + F.col("received") > 0
    )
    log_ranks = F.log("rank"), F.log("whole")
    metrics_df = ranks.groupBy("scale_fraction").agg(
        F.count("*").alias("node_count"),
        F.sum("sent").alias("edge_count"),
        F.try_divide(
            F.covar_pop(*log_ranks),
            F.stddev_pop(log_ranks[0]) * F.stddev_pop(log_ranks[1]),
        ).alias("log_rank_correlation"),
    )
    baseline_top_df = top_ranks(nodes.withColumnRenamed("whole", "rank"), top_count)
    overlap_df = top_ranked_nodes(ranks, ["scale_fraction"], top_count).join(
        baseline_top_df, "node", "semi"
    )
    overlap_counts_df = overlap_df.groupBy("scale_fraction").agg(
        F.count("*").alias("leaders_kept")
    )
    return metrics_df.join(overlap_counts_df, "scale_fraction", "left").fillna(
        {"leaders_kept": 0}
    )


def _validate_fractions(fractions: Sequence[float]) -> list[float]:
    for fraction in fractions:
        require_fraction(fraction=fraction)
    return sorted({float(fraction) for fraction in fractions})
