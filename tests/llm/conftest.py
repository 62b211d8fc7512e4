"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from linkloom.llm.tables import BROADCAST_BYTES_SETTING
from linkloom.plans.hot_keys import HOT_KEY_ROWS_SETTING

pytest.register_assert_rewrite("tests.llm.corpus")


@pytest.fixture(scope="session")
def cramped_spark(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-corpus code paths: no broadcast joins, salted keys and many Arrow batches."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "-1")
    session.conf.set(HOT_KEY_ROWS_SETTING, "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session
