"""Synthetic text generators and helpers for building and checking document DataFrames."""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.tables import REQUIRED_COLUMNS
from tests.support import assert_same_rows, get_physical_plan, collect_rows, table

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "document",
    "row",
    "high",
    "size",
    "score",
    "count",
    "n_lines",
    "label",
    "id",
    "block",
    "copies",
    "a.b c",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ["ta", "ne", "ro", "mi", "sul", "ka", "ver", "do", "lé", "pin", "ost", "u"]


def generate_text(seed: object, n_words: int) -> str:
    """Generate a text of `n_words` synthetic words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate IDs, and an exact duplicate."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, generate_text("long", 30_000)),
        (-5, "x" * 50_000),
        (-6, "İ É ß 😀\x00     K"),
        (None, generate_text("nameless", 30)),
        (None, None),
        (-7, generate_text("repeated", 30)),
        (-7, generate_text("repeated", 30)),
        (-7, generate_text("namesake", 30)),
    ]


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a three-partition DataFrame from the rows and append all `CONFLICTING_COLUMNS`."""
    return (
        table(spark, rows, schema)
        .repartition(3)
        .select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def is_held_out(doc_id: int | None, folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == 0


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(df))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns and rows as `sql` run in DuckDB over the corpus tables in `data_dir`."""
    connection = duckdb.connect()
    for name in REQUIRED_COLUMNS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    expected = connection.sql(sql)
    assert df.columns == list(expected.columns)
    assert_same_rows(collect_rows(df), expected.fetchall())
