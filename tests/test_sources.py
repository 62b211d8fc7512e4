"""Tests for edge cleaning, file ingestion and the versioned store."""

from __future__ import annotations
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from linkloom.errors import InputError
from linkloom.operators.cleaning import clean_edges
from linkloom.queries.preparation import edge_csv_ingest, edges_clean
from linkloom.sources import versioned
from linkloom.sources.versioned import VersionedStore
from tests.brute_force import read_rows
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, collect_rows, table


def test_clean_edges_reports_missing_column(spark):
    with pytest.raises(InputError, match=r"\['dst'\]"):
        clean_edges(table(spark, [("a", "b")], "src string, to string"))


@pytest.mark.parametrize("time_type", ["timestamp", "timestamp_ntz"])
def test_clean_edges_accepts_non_string_columns(strained_spark, time_type):
    timestamp = datetime(2025, 3, 4, 1, 2, 3, 4)
    edges = table(
        strained_spark,
        [(1, 2, timestamp), (3, 3, timestamp)],
        f"src int, dst bigint, timestamp {time_type}",
    )
    assert collect_rows(clean_edges(edges)) == [("1", "2", timestamp)]


def test_cleaned_edges_are_partitioned_by_day_and_overwritten(
    spark, odd_folder, tmp_path
):
    output_dir = tmp_path / "store"
    edges_clean(spark, odd_folder, str(output_dir))
    new_data_dir = write_tables(
        tmp_path,
        graph_edges=[("a", "b", "2030-01-01T23:00:00-02:00"), ("a", "b", None)],
    )
    assert edges_clean(spark, new_data_dir, str(output_dir)).count() == 2
    partitions = sorted(
        partition_dir.name for partition_dir in output_dir.glob("edges/day=*")
    )
    assert partitions == ["day=2030-01-02", "day=__HIVE_DEFAULT_PARTITION__"]


def test_missing_timestamp_column_is_stored_as_null(spark, tmp_path):
    table(spark, [("a", "b")], "src string, dst string").write.parquet(
        str(tmp_path / "graph_edges.parquet")
    )
    assert collect_rows(edges_clean(spark, str(tmp_path))) == [("a", "b", None)]


def test_every_raw_line_is_a_header_or_accepted_or_quarantined(
    spark, odd_folder, tmp_path
):
    for _ in range(2):
        accepted = edge_csv_ingest(spark, odd_folder, str(tmp_path))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantined.columns == ["file_name", "line_no", "line", "reason"]
    headers = [(f"file{index}.csv", 1) for index in range(5)] + [("only_header.csv", 1)]
    line_keys = [
        row[:2] for row in headers + collect_rows(accepted) + collect_rows(quarantined)
    ]
    assert_same_rows(
        line_keys, [row[:2] for row in read_rows(odd_folder, "edge_lines")]
    )


def test_failed_commit_preserves_previous_version(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    store.commit(
        replace={"a": spark.range(1)}, append={"b": spark.range(2)}, notes={"step": 1}
    )
    failing_df = spark.range(1).select(
        F.raise_error("stopped").cast("long").alias("id")
    )
    with pytest.raises(Exception, match="stopped"):
        store.commit(
            replace={"a": spark.range(5)}, append={"b": failing_df}, notes={"step": 2}
        )
    store = VersionedStore(spark, str(tmp_path))
    assert (store.read("a").count(), store.read("b").count(), store.notes) == (
        1,
        2,
        {"step": 1},
    )
    store.commit(append={"b": spark.range(3)})
    assert (store.version, store.read("a").count(), store.read("b").count()) == (
        2,
        1,
        5,
    )


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    first_writer = VersionedStore(spark, str(tmp_path))
    stale_writer = VersionedStore(spark, str(tmp_path))
    first_writer.commit(notes={"writer": 1})
    with pytest.raises(FileExistsError):
        stale_writer.commit(notes={"writer": 2})
    assert VersionedStore(spark, str(tmp_path)).notes == {"writer": 1}


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MOST_FOLDERS", 3)
    for index in range(11):
        VersionedStore(spark, str(tmp_path)).commit(
            append={"log": spark.range(index, index + 1, 1, 1)}
        )
    log_df = VersionedStore(spark, str(tmp_path)).read("log")
    assert sorted(collect_rows(log_df)) == [(index,) for index in range(11)]
    assert len({uri.rpartition("/")[0] for uri in log_df.inputFiles()}) <= 3


def test_long_running_writer_expires_only_its_own_versions(spark, tmp_path):
    VersionedStore(spark, str(tmp_path)).commit(replace={"latest": spark.range(1)})
    previous_run_paths = set(tmp_path.glob("*/[0-9]*"))
    store = VersionedStore(spark, str(tmp_path), kept_versions=2)
    for index in range(8):
        store.commit(
            replace={"latest": spark.range(index)},
            append={"log": spark.range(index, index + 1)},
        )
    assert previous_run_paths < set(tmp_path.glob("*/[0-9]*"))
    assert [
        len(list(tmp_path.glob(f"{name}/[0-9]*"))) for name in ("latest", "versions")
    ] == [4, 4]
    reopened_store = VersionedStore(spark, str(tmp_path))
    assert (
        reopened_store.read("latest").count(),
        reopened_store.read("log").distinct().count(),
    ) == (7, 8)
