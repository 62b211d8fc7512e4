"""Shared SQL fragments for the reference queries, written for readability rather than performance."""

from __future__ import annotations


def parse_time(column: str) -> str:
    """Return SQL that parses a string column as a UTC timestamp, yielding null for invalid input."""
    time_pattern = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?"
    value = f"trim({column}, ' ')"
    return rf"""
    CASE WHEN regexp_full_match({value}, '\d{{4}}-\d\d-\d\d({time_pattern})?') AND {value} >= '0001' THEN
        try_cast(left({value}, 19) AS TIMESTAMP)
        + to_microseconds(rpad(regexp_extract({value}, '\.(\d{{1,6}})', 1), 6, '0')::BIGINT)
        - to_minutes(CASE WHEN regexp_matches({value}, '[+-]\d\d:\d\d$') THEN
            ({value}[-6] || '1')::INT * ({value}[-5:-4]::INT * 60 + {value}[-2:]::INT) ELSE 0 END)
    END"""


def to_utc(column: str) -> str:
    """Return SQL that converts a timezone-aware timestamp column to naive UTC timestamps."""
    return f"make_timestamp(epoch_us({column}))"


def round_significant(value: str) -> str:
    """Return SQL that rounds a value to nine significant digits."""
    return f"printf('%.8e', {value})::DOUBLE"


def zero_if_negligible(value: str) -> str:
    """Return SQL that replaces nulls and values below 1e-15 with 0."""
    return f"CASE WHEN {value} >= 1e-15 THEN {value} ELSE 0 END"


_IS_EDGE = "src <> '' AND dst <> '' AND src <> dst"

EDGES = f"""edges AS (
    SELECT src, dst, {parse_time('"timestamp"')} AS time, '' AS graph FROM graph_edges WHERE {_IS_EDGE})"""

DATED = f"""{EDGES}, dated AS MATERIALIZED (
    SELECT src, dst, time, strftime(time, '%Y-%m-%d') AS day, day AS graph FROM edges WHERE time IS NOT NULL)"""

LISTED = "listed AS (SELECT DISTINCT '' AS graph, node_id AS node FROM graph_nodes WHERE node_id <> '')"

REGIONS = "regions AS (SELECT node_id AS node, min(nullif(region, '')) AS region FROM graph_nodes GROUP BY 1)"

FEED = f"""feed AS MATERIALIZED (
    SELECT DISTINCT event_id, src, dst, {to_utc('"timestamp"')} AS time, {to_utc("received_at")} AS received,
        strftime(time, '%Y-%m-%d') AS day
    FROM edge_feed WHERE {_IS_EDGE}),
timely AS (SELECT * FROM feed WHERE received BETWEEN time AND time + INTERVAL 24 HOUR)"""

DEGREES = """degrees AS (
    SELECT node, count(*) FILTER (sends) AS out_degree, count(*) FILTER (NOT sends) AS in_degree,
        count(DISTINCT other) FILTER (sends) AS out_neighbours,
        count(DISTINCT other) FILTER (NOT sends) AS in_neighbours, count(DISTINCT other) AS degree
    FROM (SELECT src AS node, dst AS other, true AS sends FROM edges UNION ALL SELECT dst, src, false FROM edges)
    GROUP BY node)"""

SOURCES = """sources AS (
    SELECT src, count(*) AS out_degree, row_number() OVER (ORDER BY count(*) DESC, src)::INT AS position
    FROM edges GROUP BY src)"""


def undirected(edges: str = "edges", prefix: str = "") -> str:
    """Build the `links`, `adjacency`, `triangles` and `clustering` CTEs, computed per graph in `edges`."""
    return f"""
{prefix}links AS MATERIALIZED (SELECT DISTINCT graph, least(src, dst) AS u, greatest(src, dst) AS v FROM {edges}),
{prefix}adjacency AS (
    SELECT graph, u AS node, v AS neighbour FROM {prefix}links UNION ALL SELECT graph, v, u FROM {prefix}links),
{prefix}triangles AS MATERIALIZED (
    SELECT ab.graph, ab.u AS a, ab.v AS b, bc.v AS c
    FROM {prefix}links ab JOIN {prefix}links bc ON bc.graph = ab.graph AND bc.u = ab.v
    SEMI JOIN {prefix}links ac ON ac.graph = ab.graph AND ac.u = ab.u AND ac.v = bc.v),
{prefix}clustering AS (
    SELECT graph, node, degree, coalesce(closed, 0) AS triangle_count, degree * (degree - 1) / 2 AS wedges,
        coalesce(closed / wedges, 0) AS local_clustering_coeff
    FROM (SELECT graph, node, count(*) AS degree FROM {prefix}adjacency GROUP BY ALL)
    LEFT JOIN (
        SELECT graph, node, count(*) AS closed
        FROM (SELECT graph, unnest([a, b, c]) AS node FROM {prefix}triangles) GROUP BY ALL) USING (graph, node))"""


def link_support() -> str:
    """Build the `supported` CTE: each link from `undirected` with its endpoint degrees and triangle count."""
    return """supported AS (
    SELECT u, v, first.degree AS u_degree, second.degree AS v_degree, coalesce(found, 0) AS support
    FROM links JOIN clustering first ON first.node = u JOIN clustering second ON second.node = v
    LEFT JOIN (
        SELECT u, v, count(*) AS found
        FROM (SELECT unnest([a, a, b]) AS u, unnest([b, c, c]) AS v FROM triangles) GROUP BY ALL) USING (u, v))"""


def ranking(
    name: str = "ranks",
    edges: str = "edges",
    iterations: int = 10,
    nodes: str | None = None,
    damping: float = 0.85,
    weight: str = "1",
    start: str = "1 / size",
) -> str:
    """Build PageRank CTEs, computed per graph in `edges`: `name` for final ranks, `<name>_steps` for all iterations."""
    nodes = (
        nodes
        or f"(SELECT graph, src AS node FROM {edges} UNION SELECT graph, dst FROM {edges})"
    )
    return f"""
{name}_shares AS MATERIALIZED (
    SELECT graph, src, dst, {weight} / sum({weight}) OVER (PARTITION BY graph, src) AS share FROM {edges}),
{name}_steps(iteration, graph, node, size, rank, previous) AS (
    SELECT 0, graph, node, size, ({start})::DOUBLE, NULL::DOUBLE
    FROM (SELECT *, count(*) OVER (PARTITION BY graph) AS size FROM {nodes}) sized
    UNION ALL
    SELECT iteration + 1, graph, node, size,
        (1 - {damping}::DOUBLE) / size + {damping}::DOUBLE * coalesce(inflow, 0), rank
    FROM {name}_steps LEFT JOIN (
        SELECT s.graph, s.dst AS node, sum(r.rank * s.share) AS inflow
        FROM {name}_shares s JOIN {name}_steps r ON r.graph = s.graph AND r.node = s.src GROUP BY ALL
    ) USING (graph, node)
    WHERE iteration < {iterations}),
{name} AS MATERIALIZED (
    SELECT graph, node, size, rank,
        row_number() OVER (PARTITION BY graph ORDER BY {round_significant("rank")} DESC, node)::INT AS position
    FROM {name}_steps WHERE iteration = {iterations})"""


VOLATILITY = f"""volatility AS (
    SELECT node, {zero_if_negligible("stddev_samp(rank)")} AS rank_volatility, max(rank) AS max_rank,
        min(rank) AS min_rank, {zero_if_negligible("max(rank) - min(rank)")} AS rank_range, count(*) AS window_count
    FROM ranks GROUP BY node)"""
