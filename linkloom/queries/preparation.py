"""Ingestion, cleaning and data quality checks for the edge and node lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import cleaning, degrees
from linkloom.operators.sampling import sample_edges
from linkloom.plans.scratch import new_scratch_path
from linkloom.queries import sql
from linkloom.sources import edge_lines
from linkloom.sources.day_folders import read_days, write_days
from linkloom.sources.tables import GraphTables

_FIELD = """("(?:[^"]|"")*"|[^",]*)"""

_CLASSIFIED_LINES = f"""
split AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{_FIELD}(,{_FIELD})*') THEN
        [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
         FOR f IN regexp_extract_all(line || ',', '{_FIELD},', 1)] END AS fields
    FROM edge_lines),
parsed AS (
    SELECT l.*, h.line AS header, l.fields[list_position(h.fields, 'src')] AS src,
        l.fields[list_position(h.fields, 'dst')] AS dst, l.fields[list_position(h.fields, 'timestamp')] AS text
    FROM split l LEFT JOIN split h
        ON h.file_name = l.file_name AND h.line_no = 1 AND list_has_all(h.fields, ['src', 'dst'])),
classified AS (
    SELECT *, {sql.parse_time("text")} AS time,
        CASE WHEN header IS NULL THEN 'bad_header' WHEN line = header THEN 'header'
            WHEN coalesce(line, '') = '' THEN 'blank' WHEN fields IS NULL THEN 'bad_quoting'
            WHEN coalesce(src, '') = '' OR coalesce(dst, '') = '' THEN 'missing_endpoint'
            WHEN src = dst THEN 'self_loop' WHEN time IS NULL THEN 'undated' ELSE 'dated' END AS outcome
    FROM parsed)"""


def edge_csv_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load raw CSV lines with varying schemas into a typed edge table, and quarantine the rejected lines."""
    return edge_lines.ingest_lines(
        GraphTables(spark, folder).read("edge_lines"), output or new_scratch_path(spark)
    )


EDGE_CSV_INGEST_SQL = f"""
WITH {_CLASSIFIED_LINES}
SELECT file_name, line_no, src, dst, time AS "timestamp" FROM classified WHERE outcome IN ('dated', 'undated')"""


def edge_csv_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines of each input file by ingestion outcome."""
    return edge_lines.count_line_outcomes(GraphTables(spark, folder).read("edge_lines"))


EDGE_CSV_AUDIT_SQL = f"""
WITH {_CLASSIFIED_LINES}
SELECT file_name, outcome, count(*) AS line_count FROM classified GROUP BY ALL"""


def edges_clean(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the typed multigraph partitioned by UTC day, overwriting any previous output, and return it."""
    path = f"{output or new_scratch_path(spark)}/edges"
    edges = cleaning.with_day(GraphTables(spark, folder).edges())
    write_days(edges, path)
    return read_days(spark, path, edges.schema).drop("day")


EDGES_CLEAN_SQL = (
    f"""WITH {sql.EDGES} SELECT src, dst, time AS "timestamp" FROM edges"""
)


def edge_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the edge list before a run: count dropped, undated and duplicate rows, and rows with unlisted nodes."""
    tables = GraphTables(spark, folder)
    return cleaning.build_quality_report(
        tables.read("graph_edges"), tables.read("graph_nodes")
    )


EDGE_QUALITY_REPORT_SQL = f"""
WITH {sql.LISTED}, judged AS (
    SELECT src, dst, "timestamp" AS text, coalesce(src, '') = '' OR coalesce(dst, '') = '' AS missing,
        NOT missing AND src <> dst AS proper
    FROM graph_edges)
SELECT count(*) AS total_rows, count(*) FILTER (missing) AS missing_endpoint,
    count(*) FILTER (NOT missing AND src = dst) AS self_loops, count(*) FILTER (proper) AS edge_count,
    count(*) FILTER (proper AND text IS NULL) AS null_time,
    count(text) FILTER (proper AND {sql.parse_time("text")} IS NULL) AS unreadable_time,
    edge_count - count(DISTINCT (src, dst, text)) FILTER (proper) AS repeated_rows,
    count(*) FILTER (proper AND src NOT IN (SELECT node FROM listed)) AS unlisted_src,
    count(*) FILTER (proper AND dst NOT IN (SELECT node FROM listed)) AS unlisted_dst
FROM judged"""


def nodes_listed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes to rank when a node list is provided."""
    return GraphTables(spark, folder).listed_nodes()


NODES_LISTED_SQL = f"WITH {sql.LISTED} SELECT node FROM listed"


def nodes_derived(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct edge endpoints, which are the nodes to rank when no node list is provided."""
    return cleaning.derive_nodes(GraphTables(spark, folder).edges())


NODES_DERIVED_SQL = (
    f"WITH {sql.EDGES} SELECT src AS node FROM edges UNION SELECT dst FROM edges"
)


def node_list_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the node list with the edge endpoints."""
    tables = GraphTables(spark, folder)
    return cleaning.node_coverage(tables.edges(), tables.read("graph_nodes"))


NODE_LIST_COVERAGE_SQL = f"""
WITH {sql.EDGES}, {sql.DEGREES}
SELECT node, CASE WHEN entries IS NULL THEN 'unlisted' WHEN degree IS NULL THEN 'isolated' ELSE 'connected' END
    AS status, coalesce(entries, 0) AS listed_rows, coalesce(out_degree + in_degree, 0) AS edge_count
FROM degrees FULL JOIN (
    SELECT node_id AS node, count(*) AS entries FROM graph_nodes WHERE node_id <> '' GROUP BY 1) USING (node)"""


def node_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the directed and undirected degrees of every node."""
    return degrees.node_degrees(GraphTables(spark, folder).edges())


NODE_DEGREES_SQL = f"WITH {sql.EDGES}, {sql.DEGREES} SELECT * FROM degrees"


def undirected_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Build the simple undirected graph, with edge counts for each direction of every link."""
    return degrees.undirected_edges(GraphTables(spark, folder).edges())


UNDIRECTED_EDGES_SQL = f"""
WITH {sql.EDGES}
SELECT least(src, dst) AS u, greatest(src, dst) AS v,
    count(*) FILTER (src < dst) AS forward_count, count(*) FILTER (src > dst) AS backward_count
FROM edges GROUP BY 1, 2"""


def edge_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic 30% sample of the edges for a scaled-down run."""
    return sample_edges(GraphTables(spark, folder).edges(), 0.3)
