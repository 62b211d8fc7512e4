"""Simple in-memory reference implementations of the graph algorithms, used to verify the Spark results."""

from __future__ import annotations

import heapq
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import xxhash

Neighbours = Mapping[str, set[str]]


def parse_time(text: str | None) -> datetime | None:
    """Parse an ISO timestamp into a naive UTC datetime, or return None if it is invalid."""
    text = (text or "").strip(" ")
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?",
        text,
        re.ASCII,
    ):
        return None
    try:
        time = datetime.fromisoformat(text)
    except ValueError:
        return None
    return time.astimezone(timezone.utc).replace(tzinfo=None) if time.tzinfo else time


def is_edge(src: str | None, dst: str | None) -> bool:
    return bool(src and dst and src != dst)


def spark_hash(*parts: bytes) -> int:
    """Compute Spark's xxhash64 of several values as an unsigned integer."""
    state = 42
    for part in parts:
        state = xxhash.xxh64_intdigest(part, seed=state)
    return state


def sampling_value(seed: int, src: str, dst: str, *copy_numbers: int) -> float:
    """Return the hash-based value in [0, 1) used to sample a link or a numbered copy of an edge."""
    encoded_numbers = [number.to_bytes(8, "little") for number in copy_numbers]
    return (
        spark_hash(
            seed.to_bytes(4, "little"), src.encode(), dst.encode(), *encoded_numbers
        )
        >> 11
    ) / 2**53


class LocalGraph:
    """In-memory graph built from a graph folder or a list of (src, dst) pairs."""

    def __init__(self, rows: Iterable[tuple], folder: str | None = None) -> None:
        self.folder = folder
        self._rows = [row for row in rows if is_edge(*row[:2])]
        self.edges = [(row[0], row[1]) for row in self._rows]
        self.receivers = defaultdict(set)
        self.senders = defaultdict(set)
        self.neighbours = defaultdict(set)
        for src, dst in self.edges:
            self.receivers[src].add(dst)
            self.senders[dst].add(src)
            self.neighbours[src].add(dst)
            self.neighbours[dst].add(src)
        self.nodes = sorted(self.neighbours)
        self.links = {(min(edge), max(edge)) for edge in self.edges}

    @classmethod
    def read(cls, folder: str) -> LocalGraph:
        return cls(read_rows(folder, "graph_edges"), folder)

    def table(self, name: str) -> list[tuple]:
        return read_rows(self.folder, name)

    @cached_property
    def timed(self) -> list[tuple[str, str, datetime]]:
        return [
            (src, dst, time)
            for src, dst, text in self._rows
            if (time := parse_time(text))
        ]

    @cached_property
    def listed(self) -> set[str]:
        return {row[0] for row in self.table("graph_nodes") if row[0]}

    def members(self, nodes: Iterable[str]) -> dict[str, set[str]]:
        watchlists, nodes = defaultdict(set), set(nodes)
        for name, node, _ in self.table("watchlists"):
            if name is not None and node in nodes:
                watchlists[name].add(node)
        return watchlists

    def degree(self, node: str) -> int:
        return len(self.neighbours[node])

    def support(self, u: str, v: str) -> int:
        return len(self.neighbours[u] & self.neighbours[v])

    def triangles_at(self, node: str) -> int:
        return (
            sum(self.support(node, neighbour) for neighbour in self.neighbours[node])
            // 2
        )

    def clustering(self, node: str, triangle_count: float | None = None) -> float:
        degree = self.degree(node)
        triangle_count = (
            self.triangles_at(node) if triangle_count is None else triangle_count
        )
        return triangle_count / (degree * (degree - 1) / 2) if degree > 1 else 0.0

    def best_connected(self, count: int) -> list[str]:
        return sorted(self.nodes, key=lambda node: (-self.degree(node), node))[:count]


def read_rows(folder: str, name: str) -> list[tuple]:
    return list(
        zip(
            *[
                column.to_pylist()
                for column in pq.read_table(f"{folder}/{name}.parquet").columns
            ]
        )
    )


def pagerank_steps(
    edges: list, nodes: Iterable[str], iterations: int, damping: float = 0.85
) -> list[dict]:
    """Return the initial ranks and the ranks after each iteration."""
    nodes, out_degree = set(nodes), Counter(src for src, _ in edges)
    steps = [dict.fromkeys(nodes, 1 / len(nodes))]
    for _ in range(iterations):
        inflow = defaultdict(float)
        for src, dst in edges:
            inflow[dst] += steps[-1].get(src, 0.0) / out_degree[src]
        steps.append(
            {
                node: (1 - damping) / len(nodes) + damping * inflow[node]
                for node in nodes
            }
        )
    return steps


def l1_deltas(steps: list[dict]) -> list[float]:
    return [
        sum(abs(new[node] - old[node]) for node in new)
        for old, new in zip(steps, steps[1:])
    ]


def stationary_ranks(graph: LocalGraph, damping: float = 0.85) -> dict[str, float]:
    index = {node: i for i, node in enumerate(graph.nodes)}
    src, dst = np.array([[index[a], index[b]] for a, b in graph.edges]).T
    size = len(index)
    out_degree = np.bincount(src, minlength=len(index))
    ranks = np.full(size, 1 / size)
    for _ in range(300):
        inflow = (
            np.bincount(dst, ranks[src] / out_degree[src], size)
            + ranks[out_degree == 0].sum() / size
        )
        ranks = (1 - damping) / size + damping * inflow
    return dict(zip(graph.nodes, ranks.tolist()))


def bfs_layers(
    neighbours: Neighbours, sources: Iterable[str], max_hops: float = float("inf")
) -> list[set[str]]:
    """Return the sets of nodes at distance 0, 1, ... from the source nodes."""
    layers, seen = [set(sources)], set(sources)
    while len(layers) <= max_hops and (
        layer := set().union(*[neighbours[node] for node in layers[-1]]) - seen
    ):
        layers.append(layer)
        seen |= layer
    return layers


def reachable(
    neighbours: Neighbours, source: str, max_hops: float = float("inf")
) -> set[str]:
    return set().union(*bfs_layers(neighbours, [source], max_hops))


def components(
    nodes: Iterable[str], successors: Neighbours, predecessors: Neighbours
) -> list[set[str]]:
    """Return the strongly connected components, using forward-backward search."""
    unassigned, sccs = set(nodes), []

    def find_reachable(neighbours: Neighbours, source: str) -> set[str]:
        seen, stack = {source}, [source]
        while stack:
            unseen = (neighbours[stack.pop()] & unassigned) - seen
            seen |= unseen
            stack.extend(unseen)
        return seen

    for node in sorted(
        unassigned,
        key=lambda node: -min(len(successors[node]), len(predecessors[node])),
    ):
        if node in unassigned:
            sccs.append(
                find_reachable(successors, node) & find_reachable(predecessors, node)
            )
            unassigned -= sccs[-1]
    return sccs


def core_numbers(graph: LocalGraph) -> dict[str, int]:
    """Compute k-core numbers by repeatedly removing the node with the lowest degree."""
    degrees = {node: graph.degree(node) for node in graph.nodes}
    heap = sorted((degree, node) for node, degree in degrees.items())
    cores = {}
    k = 0
    while heap:
        degree, node = heapq.heappop(heap)
        if node not in cores:
            cores[node] = k = max(k, degree)
            for neighbour in graph.neighbours[node]:
                degrees[neighbour] -= 1
                heapq.heappush(heap, (degrees[neighbour], neighbour))
    return cores


def truss(graph: LocalGraph, min_support: int) -> list[tuple[str, str, int]]:
    while len(
        supported := [
            link for link in graph.links if graph.support(*link) >= min_support
        ]
    ) < len(graph.links):
        graph = LocalGraph(supported)
    return [(*link, graph.support(*link)) for link in supported]


def earliest_arrivals(
    timed_edges: list[tuple[str, str, datetime]], sources: set[str]
) -> dict[str, datetime]:
    arrivals = {}
    for src, dst, time in sorted(timed_edges, key=lambda edge: edge[2]):
        if dst not in sources and (src in sources or arrivals.get(src, time) < time):
            arrivals.setdefault(dst, time)
    return arrivals


def betweenness(graph: LocalGraph) -> dict[str, float]:
    """Compute betweenness centrality with Brandes' algorithm from every source, vectorized per BFS layer."""
    index = {node: i for i, node in enumerate(graph.nodes)}
    size = len(graph.nodes)
    arcs = np.array(
        [[index[a], index[b]] for a in graph.nodes for b in graph.neighbours[a]]
    ).T.copy()
    centrality = np.zeros(size)
    for source in range(size):
        path_counts, dependency, layers, (src, dst) = (
            (np.arange(size) == source) * 1.0,
            np.zeros(size),
            [],
            arcs,
        )
        while (from_frontier := path_counts[src] > 0).any():
            layers.append((src[from_frontier], dst[from_frontier]))
            path_counts += np.bincount(
                dst[from_frontier], path_counts[src[from_frontier]], size
            )
            unseen = path_counts[dst] == 0
            src, dst = src[unseen], dst[unseen]
        for pred, succ in layers[:0:-1]:
            dependency += np.bincount(
                pred,
                path_counts[pred] / path_counts[succ] * (1 + dependency[succ]),
                size,
            )
        centrality += dependency / 2
    return dict(zip(graph.nodes, centrality.tolist()))


def sequential_louvain(graph: LocalGraph) -> dict[str, str]:
    """Return each node's Louvain community, moving one node at a time and merging communities until convergence."""
    community, total_volume = {node: node for node in graph.nodes}, 2 * len(graph.links)
    while True:
        weights = defaultdict(Counter)
        for node in graph.nodes:
            weights[community[node]].update(
                community[neighbour] for neighbour in graph.neighbours[node]
            )
        labels, volume = {node: node for node in weights}, {
            node: arcs.total() for node, arcs in weights.items()
        }
        previous_labels = None
        while previous_labels != (previous_labels := dict(labels)):
            for node, arcs in weights.items():
                current, degree, weight_to = (
                    labels[node],
                    arcs.total(),
                    Counter({labels[node]: 0}),
                )
                for neighbour in arcs.keys() - {node}:
                    weight_to[labels[neighbour]] += arcs[neighbour]
                volume[current] -= degree
                labels[node] = max(
                    weight_to,
                    key=lambda c: (
                        weight_to[c] * total_volume - degree * volume[c],
                        c == current,
                        c,
                    ),
                )
                volume[labels[node]] += degree
        if len(set(labels.values())) == len(labels):
            return community
        community = {node: labels[old_label] for node, old_label in community.items()}


def modularity(graph: LocalGraph, community: Mapping[str, str]) -> float:
    internal_links = sum(community[u] == community[v] for u, v in graph.links)
    volumes = Counter(community[node] for link in graph.links for node in link)
    return internal_links / len(graph.links) - sum(
        (vol / (2 * len(graph.links))) ** 2 for vol in volumes.values()
    )


def area_under_roc(positives: list[float], negatives: list[float]) -> float:
    """Return the ROC AUC: the probability that a positive scores above a negative, with ties counting as half."""
    ranks = pd.Series([*positives, *negatives]).rank()[: len(positives)]
    return (ranks.mean() - (len(positives) + 1) / 2) / len(negatives)
