"""Column expressions for texts and documents."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"


def null_to_empty(text: str | Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged. Pure ASCII text takes a much faster path."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text: str | Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def fingerprint(text: str | Column) -> list[Column]:
    """Return a 128-bit hash as the columns `high` and `low`. A 64-bit hash would collide at a few billion texts."""
    return [
        F.xxhash64(F.lit(seed), text).alias(name)
        for seed, name in enumerate(("high", "low"))
    ]


def document_key() -> Column:
    """Build the non-null `document` join key, which distinguishes different texts with the same id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def is_held_out(n_folds: int) -> Column:
    """Flag one in `n_folds` documents as held out, by the CRC-32 of the id. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(False)
    )
