"""Directed and undirected graph representations of an edge table, shared by the operators.

Both aggregate duplicate edges before any join, assign every node a numeric `id` so that iterations do not
shuffle long strings, and track hub nodes so that skewed joins can be salted. With `by` columns, one object
holds many independent graphs, such as one per day, which the operators then process in the same Spark jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.ids import canonical_endpoints
from linkloom.functions.numbers import null_to_zero
from linkloom.functions.rows import explode_endpoints, alias_columns
from linkloom.plans.arcs import STATE_ROW_BYTES, Arcs
from linkloom.plans.grid import Grid
from linkloom.plans.hot_keys import HotKeys, get_shuffle_partitions
from linkloom.plans.lots import HashBuckets, AggregateSpec
from linkloom.plans.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    write_with_metrics,
)
from linkloom.plans.small_tables import union_by_name

# Use a shuffle hash join when the node table is too large to broadcast but each partition is small, which avoids
# sorting the edges. Otherwise, let Spark choose the join strategy.
LEAST_HASH_JOIN_NODES = 1_000_000
MOST_HASH_JOIN_BYTES = 64 << 20

# Minimum arc count at which the speedup from packed arrays outweighs the overhead of running tasks in Python.
LEAST_PACKED_ARCS = 1_000_000


def should_use_arrays(arc_count: int) -> bool:
    """Return whether there are enough arcs to iterate on packed arrays instead of rows."""
    return arc_count >= LEAST_PACKED_ARCS


def buckets_for_row_count(spark: SparkSession, row_count: int) -> HashBuckets:
    """Return hash buckets sized to shuffle `row_count` rows, or no buckets if the input is too small to benefit."""
    return (
        HashBuckets.sized(spark, row_count)
        if should_use_arrays(row_count)
        else HashBuckets()
    )


def buckets_for_table(df: DataFrame) -> HashBuckets:
    """Return hash buckets sized for `df`. Triggers a count, so `df` should be cheap to compute from stored tables."""
    return buckets_for_row_count(df.sparkSession, df.count())


def aggregate_links(
    edges: DataFrame, by: Sequence[str] = (), **aggregations: AggregateSpec
) -> DataFrame:
    """Aggregate the edges in both directions into one row per link (*by, u, v, *aggregations)."""
    return buckets_for_table(edges).totals(
        edges.select("*", *canonical_endpoints()), [*by, "u", "v"], **aggregations
    )


class _Graph:
    """Base class providing a materialized node table (*by, node, id, ...) and skew-aware joins against it."""

    ends: tuple[str, str]
    lots: HashBuckets
    per: tuple[str, ...] = ()

    def __init__(
        self,
        nodes: DataFrame,
        by: Sequence[str],
        load: str,
        counts_as_node: Column,
        on_demand: bool = False,
    ) -> None:
        """Initialize the node table. `load` names the column counting the graph rows incident to each node."""
        self.spark = nodes.sparkSession
        self.by = tuple(by)
        self._load = load
        self._counts_as_node = counts_as_node
        # Reserve the path now, so that it belongs to the graph's scratch scope even if it is written lazily.
        self._unnumbered, self._path, self._stored = (
            nodes,
            new_scratch_path(self.spark),
            None,
        )
        if not on_demand:
            self._numbered()

    def _numbered(self) -> tuple[DataFrame, dict[str, Any]]:
        # Materialize the ids before anything reads them, so a task retry cannot assign different ones.
        self._stored = self._stored or write_with_metrics(
            self._unnumbered.withColumn("id", F.monotonically_increasing_id()),
            self._path,
            count=F.count_if(self._counts_as_node),
            largest=null_to_zero(F.max(self._load)),
            total=null_to_zero(F.sum(self._load)),
            name_bytes=null_to_zero(F.sum(F.octet_length("node"))),
        )
        return self._stored

    @cached_property
    def nodes(self) -> DataFrame:
        return self._all_nodes.filter(self._counts_as_node)

    @property
    def node_count(self) -> int:
        return self._measured["count"]

    @property
    def _all_nodes(self) -> DataFrame:
        return self._numbered()[0]

    @property
    def _measured(self) -> dict[str, Any]:
        return self._numbered()[1]

    @cached_property
    def hubs(self) -> HotKeys:
        """Hot keys for joins on (*by, node)."""
        return HotKeys.from_counts(
            self._all_nodes, [*self.by, "node"], self._load, self._measured["largest"]
        )

    @cached_property
    def hub_ids(self) -> HotKeys:
        """Hot keys for joins on node id."""
        return HotKeys.from_counts(
            self._all_nodes, ["id"], self._load, self._measured["largest"]
        )

    def at_ends(
        self, df: DataFrame, *columns: str, table: DataFrame | None = None
    ) -> DataFrame:
        """Join node columns onto both endpoints of each row, as `<endpoint>_<column>`.

        By default, this is an inner join to the graph's nodes, which drops rows with an unmatched endpoint. If a
        lookup `table` with one row per node is given, it is left joined instead, so unmatched endpoints get nulls.
        """
        source_df, how = (self.nodes, "inner") if table is None else (table, "left")
        lookup_df = source_df.select(*self.by, "node", *columns)
        if table is None and self._suits_hash_join(len(lookup_df.columns)):
            lookup_df = lookup_df.hint("shuffle_hash")
        return self.hubs.join_ends(df, lookup_df, self.ends, how, self.by, self.per)

    def for_ends(
        self, df: DataFrame, *columns: str, table: DataFrame | None = None
    ) -> DataFrame:
        """Join node columns like `at_ends`, but drop the endpoint names to avoid shuffling them on large graphs."""
        if not self.lots:
            return self.at_ends(df, *columns, table=table).drop(*self.ends)
        source_df, how = (self.nodes, "inner") if table is None else (table, "left")
        lookup_df = self.hubs.replicate(
            source_df.select(*self.by, "node", *columns), [*self.by, "node"]
        )
        for endpoint, other_endpoint in (self.ends, self.ends[::-1]):
            df = self.hubs.spread(
                df,
                [*self.by, endpoint],
                [other_endpoint, *self.per],
                f"{endpoint}_salt",
            )
        for endpoint in self.ends[::-1]:
            renamed_df = lookup_df.toDF(
                *self.by,
                endpoint,
                *[f"{endpoint}_{name}" for name in (*columns, "salt")],
            )
            df = self.lots.join(
                df, renamed_df, [endpoint, *self.by, f"{endpoint}_salt"], how
            ).drop(endpoint, f"{endpoint}_salt")
        return df

    def with_names(self, df: DataFrame) -> DataFrame:
        """Replace `id` with (*by, node). Intended for tables with only a few rows per node."""
        return self.nodes.select(*self.by, "node", "id").join(df, "id").drop("id")

    def state_size(self, states: int = 1, state_bytes: int = 32) -> int:
        """Estimate the loop state size in bytes for up to `states` rows per node, each with `state_bytes` of values."""
        return self.node_count * states * (state_bytes + STATE_ROW_BYTES)

    def _suits_hash_join(self, column_count: int) -> bool:
        # Besides its string data, a row takes one 8-byte word per column and about five more of hash table overhead.
        estimated_bytes = (
            self._measured["name_bytes"] + 8 * (column_count + 5) * self.node_count
        )
        fits_in_memory = (
            estimated_bytes / get_shuffle_partitions(self.spark) <= MOST_HASH_JOIN_BYTES
        )
        return fits_in_memory and self.node_count >= LEAST_HASH_JOIN_NODES


class Digraph(_Graph):
    """A directed multigraph, stored as distinct weighted pairs.

    Args:
        edges: (*by, src, dst, ...).
        weights: edge columns to sum per pair. If empty, `weight` is the edge count.
        node_list: explicit nodes (*by, node). Defaults to the edge endpoints.
        per: additional grouping columns, such as a timestamp, used when aggregating the edges of a pair.
        most_rows: an upper bound on the row count of `edges`, which avoids a count.

    Attributes:
        pairs: (*by, src, dst, *per, *weights).
        nodes: (*by, node, id), with `out_<weight>` and `in_<weight>` for each weight. These sums include the
            edges to and from nodes missing from the node list.
        total_weight: the sum of the first weight, by default the edge count.
    """

    ends = ("src", "dst")

    def __init__(
        self,
        edges: DataFrame,
        by: Sequence[str] = (),
        weights: Sequence[str] = (),
        node_list: DataFrame | None = None,
        per: Sequence[str] = (),
        most_rows: int | None = None,
    ) -> None:
        weight_aggs = {name: ("sum", name) for name in weights} or {
            "weight": ("sum", F.lit(1))
        }
        self.per = tuple(per)
        self.weights = tuple(weight_aggs)
        buckets = (
            buckets_for_table(edges)
            if most_rows is None
            else buckets_for_row_count(edges.sparkSession, most_rows)
        )
        self.pairs, pair_metrics = materialize_with_metrics(
            buckets.totals(edges, ["src", "dst", *by, *per], **weight_aggs).select(
                *by, "src", "dst", *per, *weight_aggs
            ),
            total=null_to_zero(F.sum(self.weights[0])),
            count=F.count("*"),
        )
        self.total_weight = pair_metrics["total"]
        self.pair_count = pair_metrics["count"]
        self.has_node_list = node_list is not None
        self.lots = buckets_for_row_count(edges.sparkSession, self.pair_count)

        zero, one = F.lit(0), F.lit(1)
        contributions = {"pair_count": (one, one)}
        for name in self.weights:
            contributions |= {f"out_{name}": (name, zero), f"in_{name}": (zero, name)}
        endpoints = self.pairs.select(
            *by,
            explode_endpoints(node=self.ends, **contributions),
            F.lit(node_list is None).alias("listed"),
        )
        if node_list is not None:
            if self.lots:
                node_list, node_list_metrics = materialize_with_metrics(
                    node_list, count=F.count("*")
                )
                self.lots = buckets_for_row_count(
                    edges.sparkSession, self.pair_count + node_list_metrics["count"]
                )
            endpoints = union_by_name(
                endpoints, node_list.select(*by, "node", F.lit(True).alias("listed"))
            )
        node_aggs = {name: ("sum", name) for name in contributions}
        nodes = self.lots.totals(
            endpoints, [*by, "node"], **node_aggs, listed=("max", "listed")
        )
        nodes = nodes.withColumns({name: null_to_zero(name) for name in contributions})
        super().__init__(
            nodes,
            by,
            "pair_count",
            F.col("listed"),
            on_demand=bool(by) and node_list is None,
        )

    @cached_property
    def fingerprint(self) -> str:
        """A content fingerprint of the graph, independent of row order and partitioning."""
        row_hashes = union_by_name(
            self.pairs.select(F.xxhash64(*self.pairs.columns).alias("hash")),
            self.nodes.select(F.xxhash64(*self.by, "node").alias("hash")),
        )
        return f"{self.node_count}:{self.pair_count}:{row_hashes.agg(F.bit_xor('hash')).first()[0]}"

    def numbered_pairs(
        self, *columns: str | Column, reverse: bool = False
    ) -> DataFrame:
        """Return the pairs between graph nodes with numeric ids as endpoints (src, dst, *columns).

        `columns` may reference the pair's own columns, `src_out_<weight>` and `dst_out_<weight>`.
        """
        src, dst = ("dst_id", "src_id") if reverse else ("src_id", "dst_id")
        joined_df = self.for_ends(
            self.pairs, "id", *[f"out_{name}" for name in self.weights]
        )
        return joined_df.select(
            F.col(src).alias("src"), F.col(dst).alias("dst"), *columns
        )

    def arcs(
        self,
        *columns: str | Column,
        reverse: bool = False,
        states: int = 1,
        state_bytes: int = 32,
    ) -> Arcs:
        """Build `Arcs` from `numbered_pairs`, for iterating on a state of the given `state_size`."""
        arcs_df = self.numbered_pairs(*columns, reverse=reverse)
        return Arcs(
            arcs_df,
            self.hub_ids,
            states * self.pair_count,
            self.state_size(states, state_bytes),
        )

    def grid(self) -> Grid:
        """Build a `Grid` of the pairs between graph nodes, normalizing `weight` by the source's outgoing total."""
        nodes = self._all_nodes.withColumn(
            "divisor", F.col("out_weight").cast("double")
        )
        return Grid(nodes, self.pairs, self.node_count, self.pair_count, self.by)


class LinkGraph(_Graph):
    """A simple undirected graph.

    Attributes:
        links: (*by, u, v, ...), a materialized table with u < v and no duplicate links.
        nodes: (*by, node, degree, id), plus a column for each entry in `sums`, which defines a link's contribution
            to its endpoints u and v. With `ordered_ids`, ids are assigned in node name order.
    """

    ends = ("u", "v")

    def __init__(
        self,
        links: DataFrame,
        by: Sequence[str] = (),
        ordered_ids: bool = False,
        sums: dict[str, tuple[Column, Column]] | None = None,
    ) -> None:
        self.links, self.ordered_ids = links, ordered_ids
        sums = sums or {}
        self.lots = buckets_for_table(links)
        endpoints = links.select(*by, explode_endpoints(node=("u", "v"), **sums))
        node_aggs = {name: ("sum", name) for name in sums}
        nodes = self.lots.totals(
            endpoints, [*by, "node"], degree=("sum", F.lit(1)), **node_aggs
        )
        nodes = nodes.orderBy(*by, "node") if ordered_ids else nodes
        super().__init__(nodes, by, load="degree", counts_as_node=F.lit(True))
        self.link_count = self._measured["total"] // 2

    @classmethod
    def from_edges(
        cls,
        edges: DataFrame,
        by: Sequence[str] = (),
        ordered_ids: bool = False,
        **attributes: Column,
    ) -> LinkGraph:
        """Build a graph by deduplicating edges, ignoring direction. `attributes` aggregate each link's edges."""
        if attributes:
            links = (
                edges.select("*", *canonical_endpoints())
                .groupBy(*by, "u", "v")
                .agg(*alias_columns(attributes))
            )
        else:
            links = aggregate_links(edges, by)
        return cls(materialize(links), by, ordered_ids)

    def adjacency(self, *columns: str) -> DataFrame:
        """Return every link in both directions (*by, node, neighbour), with the selected link columns."""
        return self.links.select(
            *self.by, explode_endpoints(node=("u", "v"), neighbour=("v", "u")), *columns
        )

    def arcs(
        self, with_loops: bool = False, states: int = 1, state_bytes: int = 32
    ) -> Arcs:
        """Build `Arcs` between node ids in both directions, for iterating on a state of the given `state_size`."""
        arcs_df = self.at_ends(self.links, "id").select(
            explode_endpoints(src=("u_id", "v_id"), dst=("v_id", "u_id"))
        )
        if with_loops:
            arcs_df = arcs_df.union(self.nodes.select("id", "id"))
        return Arcs(
            arcs_df,
            self.hub_ids,
            2 * states * self.link_count,
            self.state_size(states, state_bytes),
        )

    def grid(self, with_loops: bool = False, lanes: int = 1) -> Grid:
        """Build a `Grid` of every link in both directions, for iterations that send `lanes` values per node at once."""
        arcs_df = self.links.select(
            *self.by, explode_endpoints(src=("u", "v"), dst=("v", "u"))
        )
        if with_loops:
            arcs_df = arcs_df.union(self.nodes.select(*self.by, "node", "node"))
        return Grid(
            self.nodes, arcs_df, self.node_count, 2 * self.link_count, self.by, lanes
        )
