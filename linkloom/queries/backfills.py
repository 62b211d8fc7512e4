"""Backfill each streaming job by replaying the archived feed in batches, then return its result."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.times import format_date
from linkloom.plans.scratch import new_scratch_path
from linkloom.queries import sql
from linkloom.sources.tables import GraphTables
from linkloom.streaming.base import FeedJob
from linkloom.streaming.bursts import SourceBursts
from linkloom.streaming.ingest import EdgeIngest
from linkloom.streaming.links import NewLinks, TriangleClosures
from linkloom.streaming.ranks import LiveOneHopScores, LiveRankVolatility
from linkloom.streaming.replay import replay
from linkloom.streaming.replies import ReciprocatedEdges
from linkloom.streaming.traffic import HourlyTraffic, LiveHeavyKeys

# Replays are sorted by arrival time, so they satisfy any out-of-orderness bound and jobs can evict old state.
REPLAY_DISORDER = timedelta(minutes=1)


def stream_edge_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append each valid feed edge exactly once to the day-partitioned edge table and return the table."""
    stored = _run_backfill(
        EdgeIngest(spark, output or new_scratch_path(spark), REPLAY_DISORDER), folder
    )
    return stored.select("event_id", "src", "dst", "timestamp", format_date())


STREAM_EDGE_INGEST_SQL = (
    f"""WITH {sql.FEED} SELECT event_id, src, dst, time AS "timestamp", day FROM feed"""
)


def stream_hourly_traffic(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count edges per event-time hour, including how many arrive too late for live jobs."""
    return _run_backfill(
        HourlyTraffic(spark, output or new_scratch_path(spark), REPLAY_DISORDER), folder
    )


STREAM_HOURLY_TRAFFIC_SQL = f"""
WITH {sql.FEED}
SELECT date_trunc('hour', time) AS window_start, count(*) AS edge_count,
    count(*) FILTER (received BETWEEN time AND time + INTERVAL 24 HOUR) AS timely_count,
    count(*) FILTER (received > time + INTERVAL 24 HOUR) AS late_count,
    count(*) FILTER (received < time) AS early_count
FROM feed WHERE time IS NOT NULL GROUP BY 1"""


def stream_heavy_keys(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the top 10 sources by edge count in each six-hour window, sliding hourly."""
    return _run_backfill(
        LiveHeavyKeys(spark, output or new_scratch_path(spark), REPLAY_DISORDER), folder
    )


STREAM_HEAVY_KEYS_SQL = f"""
WITH {sql.FEED},
windowed AS (SELECT src, date_trunc('hour', time) - to_hours(unnest(range(6))) AS window_start FROM timely)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, src)::INT AS position,
    src, count(*) AS edge_count, count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS edge_share
FROM windowed GROUP BY window_start, src QUALIFY position <= 10"""


def stream_source_bursts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Find sessions of five or more edges from one source with no gap longer than ten minutes."""
    return _run_backfill(
        SourceBursts(spark, output or new_scratch_path(spark), REPLAY_DISORDER), folder
    )


STREAM_SOURCE_BURSTS_SQL = f"""
WITH {sql.FEED},
gaps AS (SELECT *, time > lag(time) OVER (PARTITION BY src ORDER BY time) + INTERVAL 10 MINUTE AS paused FROM timely),
runs AS (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY src ORDER BY time) AS run FROM gaps)
SELECT src, min(time) AS burst_start, max(time) AS burst_end, count(*) AS edge_count,
    count(DISTINCT dst) AS dst_count
FROM runs GROUP BY src, run HAVING count(*) >= 5"""


def stream_reciprocated_edges(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each edge reciprocated within an hour, with its earliest reply."""
    return _run_backfill(
        ReciprocatedEdges(spark, output or new_scratch_path(spark), REPLAY_DISORDER),
        folder,
    )


STREAM_RECIPROCATED_EDGES_SQL = f"""
WITH {sql.FEED}
SELECT asked.event_id, asked.src, asked.dst, reply.event_id AS reply_event_id,
    (epoch_us(reply.time) - epoch_us(asked.time)) / 1e6 AS delay_seconds
FROM timely asked JOIN timely reply ON reply.src = asked.dst AND reply.dst = asked.src
    AND reply.time > asked.time AND reply.time <= asked.time + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY asked.event_id ORDER BY reply.time, reply.event_id) = 1"""

_CREATED_LINKS = f"""{sql.EDGES}, {sql.FEED}, created AS (
    SELECT u, v, src AS initiator, event_id, received AS received_at
    FROM (SELECT *, least(src, dst) AS u, greatest(src, dst) AS v FROM feed)
    ANTI JOIN (SELECT least(src, dst) AS u, greatest(src, dst) AS v FROM edges) USING (u, v)
    QUALIFY row_number() OVER (PARTITION BY u, v ORDER BY received, event_id) = 1)"""


def stream_new_links(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each node pair linked for the first time, with the event that created the link."""
    job = NewLinks(spark, output or new_scratch_path(spark))
    job.begin_with(GraphTables(spark, folder).edges())
    return _run_backfill(job, folder)


STREAM_NEW_LINKS_SQL = f"WITH {_CREATED_LINKS} SELECT * FROM created"


def stream_triangle_closures(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each triangle closed by the feed, with the event that closed it."""
    job = TriangleClosures(spark, output or new_scratch_path(spark))
    job.begin_with(GraphTables(spark, folder).edges())
    return _run_backfill(job, folder)


STREAM_TRIANGLE_CLOSURES_SQL = f"""
WITH {_CREATED_LINKS},
combined AS (SELECT graph, src, dst FROM edges UNION ALL SELECT '', u, v FROM created), {sql.undirected("combined")}
SELECT a, b, c, event_id, received_at AS closed_at
FROM (SELECT a, b, c, unnest([a, a, b]) AS u, unnest([b, c, c]) AS v FROM triangles) JOIN created USING (u, v)
QUALIFY row_number() OVER (PARTITION BY a, b, c ORDER BY received_at DESC, event_id DESC) = 1"""


def stream_one_hop_score(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score each destination per day by summing the stored PageRank of its sources."""
    job = LiveOneHopScores(spark, output or new_scratch_path(spark), REPLAY_DISORDER)
    job.begin_with(GraphTables(spark, folder).edges())
    return _run_backfill(job, folder).withColumn("day", format_date())


STREAM_ONE_HOP_SCORE_SQL = f"""
WITH RECURSIVE {sql.EDGES}, {sql.FEED}, {sql.ranking()}
SELECT day, dst, count(*) AS edge_count, coalesce(sum(rank), 0) AS score
FROM feed LEFT JOIN ranks ON node = src WHERE day IS NOT NULL GROUP BY day, dst"""


def stream_rank_volatility(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute the volatility of the feed's daily ranks, updating the ranks as late edges arrive."""
    job = LiveRankVolatility(spark, output or new_scratch_path(spark), REPLAY_DISORDER)
    return _run_backfill(job, folder).drop("rank_range")


STREAM_RANK_VOLATILITY_SQL = f"""
WITH RECURSIVE {sql.FEED}, days AS (SELECT day AS graph, src, dst FROM feed WHERE day IS NOT NULL),
{sql.ranking(edges="days", iterations=5)}, {sql.VOLATILITY}
SELECT * EXCLUDE (rank_range) FROM volatility"""


def _run_backfill(job: FeedJob, folder: str) -> DataFrame:
    for feed in replay(
        GraphTables(job.spark, folder).read("edge_feed"), f"{job.output}/landing"
    ):
        job.run(feed)
    return job.result()
