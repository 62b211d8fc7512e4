"""Parse edge files delivered as raw lines (file_name, line_no, line), each file with its own CSV layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.csv_text import raw_fields, unquote
from linkloom.functions.ids import invalid_edge_reason, is_missing
from linkloom.functions.times import parse_timestamp
from linkloom.plans.hot_keys import HotKeys
from linkloom.plans.scratch import materialize

ACCEPTED_OUTCOMES = ("dated", "undated")
_COLUMNS = ("src", "dst", "timestamp")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add `src`, `dst`, `timestamp` and the first `outcome` that applies to each line.

    The outcomes are: bad_header (line 1 of the file lacks a src or dst column), header, blank, bad_quoting,
    missing_endpoint, self_loop, undated and dated.
    """

    def get_field(name: str) -> Column:
        return unquote(F.get("fields", F.col(f"{name}_index")))

    hot_keys = HotKeys.of(lines, ["file_name"])
    parsed = (
        hot_keys.join(lines, _parse_headers(lines), ["file_name"], ["line_no"], "left")
        .withColumn("fields", raw_fields(F.col("line")))
        .withColumns({name: get_field(name) for name in _COLUMNS})
        .withColumn("timestamp", parse_timestamp(F.col("timestamp")))
    )
    outcome = F.coalesce(
        F.when(F.col("header").isNull(), "bad_header")
        .when(F.col("line") == F.col("header"), "header")
        .when(is_missing("line"), "blank")
        .when(F.col("fields").isNull(), "bad_quoting"),
        invalid_edge_reason(),
        F.when(F.col("timestamp").isNull(), "undated").otherwise("dated"),
    )
    return parsed.select(
        "file_name", "line_no", "line", *_COLUMNS, outcome.alias("outcome")
    )


def count_line_outcomes(lines: DataFrame) -> DataFrame:
    """Count lines by file and outcome."""
    return (
        classify_lines(lines)
        .groupBy("file_name", "outcome")
        .agg(F.count("*").alias("line_count"))
    )


def ingest_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write accepted lines to `<output>/edges` and rejected ones to `<output>/quarantine`; return the edges."""
    classified = materialize(classify_lines(lines))
    is_accepted = F.col("outcome").isin(*ACCEPTED_OUTCOMES)
    edges = classified.filter(is_accepted).select("file_name", "line_no", *_COLUMNS)
    is_file_header = (F.col("outcome") == "header") & (F.col("line_no") == 1)
    rejected = (
        classified.filter(~is_accepted & ~is_file_header)
        .drop(*_COLUMNS)
        .withColumnRenamed("outcome", "reason")
    )
    rejected.write.parquet(f"{output}/quarantine", mode="overwrite")
    edges.write.parquet(f"{output}/edges", mode="overwrite")
    return lines.sparkSession.read.schema(edges.schema).parquet(f"{output}/edges")


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return the header text and column indexes (-1 if absent) for each file with a valid header."""
    names = F.transform(raw_fields(F.col("line")), unquote)
    indexes = [
        (F.array_position(names, name) - 1).cast("int").alias(f"{name}_index")
        for name in _COLUMNS
    ]
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", F.col("line").alias("header"), *indexes
    )
    return headers.filter((F.col("src_index") >= 0) & (F.col("dst_index") >= 0))
