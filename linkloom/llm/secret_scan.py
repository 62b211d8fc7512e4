"""Detect credentials in text: a broad regex extracts candidates, and a random forest filters out false positives.

A key and a checksum can look identical, so in addition to the candidate's length, character class transitions and
dictionary word coverage, the features include the document path and the surrounding words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.errors import require_at_least, require_columns, require_fraction
from linkloom.llm.forest import Forest
from linkloom.llm.tables import LookupTable, pack_rows, unpack_rows
from linkloom.llm.text import document_key, null_to_empty
from linkloom.plans.scratch import materialize, materialize_with_metrics, scratch_scope

FINDING_COLUMNS = ("value", "path", "before", "after")

# Matches a maximal run of 12+ base64 or base64url characters containing a digit or a lower-to-uppercase transition.
_BASE64 = "[A-Za-z0-9+/_-]"
CANDIDATE_PATTERN = (
    rf"(?<!{_BASE64})(?={_BASE64}{{12}}){_BASE64}*?(?:[0-9]|[a-z][A-Z]){_BASE64}*+=?=?"
)

# Keywords that typically precede a credential, and those that precede a benign random-looking string.
SECRET_KEYWORDS = (
    "key",
    "secret",
    "token",
    "password",
    "passwd",
    "pwd",
    "credential",
    "auth",
    "bearer",
)
BENIGN_KEYWORDS = (
    "commit",
    "revision",
    "checksum",
    "digest",
    "hash",
    "sha1",
    "sha256",
    "md5",
    "etag",
    "uuid",
    "_id",
)

# Path patterns for files that tend to contain real credentials, and for those that tend to contain dummy ones.
SENSITIVE_PATHS = (
    "config",
    "settings",
    "deploy",
    "prod",
    "credentials",
    "secrets",
    r"\.env",
)
SAMPLE_PATHS = (
    "test",
    "example",
    "sample",
    "fixture",
    "mock",
    "docs",
    "readme",
    r"\.lock",
)

# Words commonly found in identifiers and placeholders.
DICTIONARY = """
    access account api build change client config data default dummy error example file handler here image index key
    manager message model name number password placeholder release replace report request response sample secret server
    service session string table test token update user value version xxxx your
""".split()

_CONTEXT_CHARS = 40


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Return (document, start, value, path, before, after) for each candidate in each distinct document.

    `start` is a zero-based code point offset. `before` and `after` hold the context, up to the adjacent candidate.
    `path` names the source path column; rows with the same id and text use their minimum path.
    """
    require_columns(docs, "documents", "doc_id", "text")
    texts = docs.select(
        document_key(),
        "text",
        null_to_empty(F.col(path) if path else F.lit(None)).alias("path"),
    )
    texts = texts.filter(F.col("text").rlike(CANDIDATE_PATTERN)).withColumn(
        "gaps", F.split("text", CANDIDATE_PATTERN)
    )
    matches = F.arrays_zip(
        F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0).alias("value"),
        F.slice("gaps", 1, F.size("gaps") - 1).alias("gap"),
        F.slice("gaps", 2, F.size("gaps") - 1).alias("next_gap"),
    )
    candidates = texts.select(
        "document", "path", F.posexplode(matches).alias("number", "found")
    ).select(
        "document",
        "path",
        "number",
        "found.value",
        F.length("found.gap").alias("skipped"),
        F.right("found.gap", F.lit(_CONTEXT_CHARS)).alias("before"),
        F.left("found.next_gap", F.lit(_CONTEXT_CHARS)).alias("after"),
    )
    candidates = candidates.groupBy(candidates.drop("path").columns).agg(
        F.min("path").alias("path")
    )
    end = F.sum(F.col("skipped") + F.length("value")).over(
        Window.partitionBy("document").orderBy("number")
    )
    return candidates.select(
        "document",
        (end - F.length("value")).cast("int").alias("start"),
        *FINDING_COLUMNS,
    )


def features() -> dict[str, Column]:
    """Return the feature expressions derived from `FINDING_COLUMNS`, treating nulls as empty strings."""
    value, path, before, after = (null_to_empty(name) for name in FINDING_COLUMNS)

    def normalize_by_length(count: Column) -> Column:
        return count / F.greatest(F.length(value), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return normalize_by_length(F.regexp_count(value, F.lit(pattern)))

    def contains_any(text: Column, patterns: Sequence[str]) -> Column:
        return text.rlike(f"(?i){'|'.join(patterns)}")

    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    non_dictionary_chars = F.regexp_replace(value, f"(?i){dictionary_pattern}", "")
    preceding_words = F.regexp_extract(before, r"(\w+\W+)?\w*\W*\z", 0)
    columns = {
        "length": F.length(value),
        "digits": match_rate("[0-9]"),
        "capitals": match_rate("[A-Z]"),
        "separators": match_rate("[_/-]"),
        "digit_transitions": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "repeat_transitions": match_rate(r"(.)(?=\1)"),
        "syllable_transitions": match_rate(
            "(?i)[b-df-hj-np-tv-z](?=[aeiou])|[aeiou](?=[b-df-hj-np-tv-z])"
        ),
        "is_hex": value.rlike("^[0-9a-fA-F-]+$"),
        "dictionary_coverage": normalize_by_length(
            F.length(value) - F.length(non_dictionary_chars)
        ),
        "sensitive_path": contains_any(path, SENSITIVE_PATHS),
        "sample_path": contains_any(path, SAMPLE_PATHS),
        "secret_cue": contains_any(preceding_words, SECRET_KEYWORDS),
        "harmless_cue": contains_any(preceding_words, BENIGN_KEYWORDS),
        "is_assigned": before.rlike(r"""[=:]\s*["']?\z"""),
        "is_part_of_name": before.rlike(r"[.@]\z") | after.rlike(r"^(\.\w|[(@])"),
    }
    return {name: column.cast("double") for name, column in columns.items()}


def fit_secret_filter(
    findings: DataFrame, trees: int = 24, depth: int = 7, seed: int = 0
) -> Forest:
    """Train a random forest on all labelled findings (`FINDING_COLUMNS` plus a boolean `is_secret`).

    Unlabelled findings are ignored. If none are labelled, the forest scores every candidate 1 and filters nothing out.
    """
    require_columns(findings, "findings", *FINDING_COLUMNS, "is_secret")
    require_at_least(1, trees=trees, depth=depth)
    labelled = findings.filter(F.col("is_secret").isNotNull())
    examples = labelled.select(
        *FINDING_COLUMNS, F.col("is_secret").cast("double").alias("label")
    )
    with scratch_scope(findings.sparkSession):
        # Bootstrap weights depend on row order, so partition and sort deterministically to make training reproducible.
        materialized, metrics = materialize_with_metrics(
            examples.withColumns(features()), count=F.count("*")
        )
        ordered = materialized.repartition(
            metrics["count"] // 100_000 + 1, *FINDING_COLUMNS
        )
        ordered = ordered.sortWithinPartitions(*FINDING_COLUMNS, "label")
        return (
            Forest.fit(ordered, list(features()), trees, depth, seed)
            if metrics["count"]
            else Forest(("1D",))
        )


def score_findings(findings: DataFrame, forest: Forest) -> DataFrame:
    """Add a `score` column with the probability that each finding is a real secret."""
    featurized = findings.select(
        F.struct("*").alias("row"), *FINDING_COLUMNS
    ).withColumns(features())
    # Materialize so that each feature is computed once rather than in every tree node that references it.
    return unpack_rows(
        materialize(featurized.drop(*FINDING_COLUMNS)), score=forest.probability()
    )


def redact_secrets(
    docs: DataFrame,
    forest: Forest,
    path: str | None = None,
    threshold: float = 0.5,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Mask the secrets in `text`, and add `n_candidates` and a `secrets` array of (start, size, score).

    Offsets are zero-based code points in the original text. A null text stays null and has no candidates.
    """
    require_fraction(threshold=threshold)

    def detect_secrets() -> DataFrame:
        secret = F.when(
            F.col("score") >= threshold,
            F.struct("start", F.length("value").alias("size"), "score"),
        )
        scored = score_findings(find_candidates(docs, path), forest).select(
            "document", secret.alias("secret")
        )
        secrets = F.sort_array(F.collect_list("secret")).alias("secrets")
        return scored.groupBy("document").agg(
            F.count("*").alias("n_candidates"), secrets
        )

    detections = LookupTable.computed(
        docs.sparkSession, detect_secrets, 40 * F.size("secrets")
    )
    secrets = F.coalesce("secrets", F.array())
    starts = F.array_prepend(
        F.transform(secrets, lambda secret: secret.start + secret.size), 0
    )
    ends = F.array_append(secrets.start, F.length("row.text"))
    clean_segments = F.zip_with(
        starts, ends, lambda start, end: F.substr("row.text", start + 1, end - start)
    )
    return unpack_rows(
        detections.join(pack_rows(docs), ["document"], "left"),
        text=F.when(F.size(secrets) > 0, F.array_join(clean_segments, mask)).otherwise(
            F.col("row.text")
        ),
        n_candidates=F.coalesce("n_candidates", F.lit(0)),
        secrets=secrets,
    )
