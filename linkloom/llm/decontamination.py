"""Detect benchmark contamination in documents using a prefix-filtered set join.

Each window of a benchmark item is represented as a set of shingles with offsets. A document span that contains `needed`
of a window's `n` shingles must contain at least one of any `n - needed + 1` of them. Only that many, the rarest in the
corpus, are therefore joined with the documents: just one when matching whole windows. Candidates that pass the length
and position filters are then verified word by word, so hash collisions never affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.errors import require_at_least, require_columns, require_fraction
from linkloom.llm.tables import LookupTable, pack_rows, unpack_rows
from linkloom.llm.text import document_key, lower_ascii, null_to_empty
from linkloom.plans.scratch import materialize

# A sequence of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 4,
    containment: float = 1.0,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans`, `item_ids` and `contaminated` columns to the documents.

    Each benchmark item (item_id, text) is split into sliding windows of `window_words` words; a shorter item is a single
    window. ASCII case and punctuation are ignored. A window matches a span of the same length that has at least the
    fraction `containment` of its shingles at the same offsets, and all words in that span count as hits. `hit_spans` are
    the zero-based, half-open ranges (start, end) of consecutive hits. `item_ids` are distinct, sorted strings.

    Null texts have no words, and items without words match nothing. An item with a null id still produces hits, but is
    omitted from `item_ids`.
    """
    require_columns(docs, "documents", "doc_id", "text")
    require_columns(benchmark, "benchmark", "item_id", "text")
    require_at_least(1, window_words=window_words, shingle_words=shingle_words)
    require_fraction(containment=containment)

    def compute_hits() -> DataFrame:
        texts = docs.select(document_key(), "text")
        windows = _build_benchmark_windows(benchmark, window_words)
        shingles = _build_window_shingles(windows.rows, shingle_words, containment)
        postings = materialize(_build_postings(texts, shingles))
        matches = _verify_candidates(
            texts,
            _generate_candidates(postings, _select_prefix_shingles(shingles, postings)),
        )
        return _aggregate_hits_by_document(
            windows.join(matches, ["phrase"], spread_by=["document"])
        )

    hits = LookupTable.computed(
        docs.sparkSession, compute_hits, 32 * (F.size("hit_spans") + F.size("item_ids"))
    )
    return unpack_rows(
        hits.join(pack_rows(docs), ["document"], "left"),
        n_words=F.regexp_count(null_to_empty("row.text"), F.lit(WORD_PATTERN)).cast(
            "long"
        ),
        n_hit=F.coalesce("n_hit", F.lit(0)).cast("long"),
        hit_spans=F.coalesce("hit_spans", F.array()),
        item_ids=F.coalesce("item_ids", F.array()),
        contaminated=F.col("n_hit").isNotNull(),
    )


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(
        lower_ascii(null_to_empty(text_col)), F.lit(WORD_PATTERN), 0
    ).alias("words")


def _hash_shingle(start_col: str, width: Column | int, max_width: int) -> Column:
    """Hash `width` consecutive elements of `words`, starting at the index in `start_col`."""
    return F.xxhash64(
        *[
            F.when(F.lit(i) < width, F.get("words", F.col(start_col) + i))
            for i in range(max_width)
        ]
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> LookupTable:
    """Return the distinct windows (phrase, item_ids), where `phrase` is the window's words joined by spaces."""
    items = benchmark.select(F.col("item_id").cast("string"), _tokenize("text"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    phrase = F.array_join(F.slice("words", F.col("start"), window_words), " ")
    phrases = items.withColumn("start", F.explode(starts)).select(
        "item_id", phrase.alias("phrase")
    )
    windows = (
        phrases.filter(F.col("phrase") != "")
        .groupBy("phrase")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    return LookupTable.of(windows, F.octet_length("phrase") + 32 * F.size("item_ids"))


def _build_window_shingles(
    windows: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Return (phrase, length, width, needed, offset, shingle). A window under `shingle_words` words is one shingle."""
    length = F.size("words")
    width = F.least(length, F.lit(shingle_words))
    min_matches = F.greatest(
        F.ceil(F.round((length - width + 1) * containment, 9)), F.lit(1)
    )
    offsets = windows.select(
        "phrase", F.split("phrase", " ").alias("words")
    ).withColumns(
        {
            "length": length,
            "width": width,
            "needed": min_matches,
            "offset": F.explode(F.sequence(F.lit(0), length - width)),
        }
    )
    return offsets.withColumn(
        "shingle", _hash_shingle("offset", F.col("width"), shingle_words)
    ).drop("words")


def _build_postings(texts: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return (shingle, document, n_words, position) for each occurrence of a benchmark shingle in a document."""
    widths = [row.width for row in shingles.select("width").distinct().collect()] or [1]
    tokenized = texts.select("document", _tokenize("text"))
    positions = tokenized.select(
        "*", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias("position")
    )
    shingle_hashes = F.array(
        *[_hash_shingle("position", width, width) for width in widths]
    )
    hashed = positions.select(
        "document",
        F.size("words").alias("n_words"),
        "position",
        F.explode(shingle_hashes).alias("shingle"),
    )
    return LookupTable.of(shingles.select("shingle").distinct()).join(
        hashed, ["shingle"], "semi", ["document", "position"]
    )


def _select_prefix_shingles(shingles: DataFrame, postings: DataFrame) -> DataFrame:
    """Select each window's rarest shingles. Those absent from the corpus rank first and are excluded from the join."""
    frequencies = LookupTable.of(postings.groupBy("shingle").count())
    frequency_rank = F.row_number().over(
        Window.partitionBy("phrase").orderBy(F.asc_nulls_first("count"), "offset")
    )
    ranked = frequencies.join(shingles, ["shingle"], "left", ["phrase"]).withColumn(
        "rarity", frequency_rank
    )
    max_mismatches = F.col("length") - F.col("width") + 1 - F.col("needed")
    return ranked.filter(
        (F.col("rarity") <= max_mismatches + 1) & F.col("count").isNotNull()
    ).drop("rarity", "count")


def _generate_candidates(postings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return (document, candidates): windows that share a prefix shingle with the document and fit at the implied start."""
    joined = LookupTable.of(prefixes, F.octet_length("phrase")).join(
        postings, ["shingle"], spread_by=["document", "position"]
    )
    start = F.col("position") - F.col("offset")
    is_long_enough = F.col("n_words") >= F.col("length")
    in_bounds = joined.filter(
        is_long_enough & start.between(0, F.col("n_words") - F.col("length"))
    )
    candidate = F.struct(start.alias("start"), "phrase", "length", "width", "needed")
    return materialize(
        in_bounds.groupBy("document").agg(F.collect_set(candidate).alias("candidates"))
    )


def _verify_candidates(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return verified matches (document, start, phrase, length, ...). Only documents with candidates are re-tokenized."""

    def is_contained(candidate: Column) -> Column:
        def matches_at_offset(offset: Column) -> Column:
            doc_shingle = F.slice("words", candidate.start + offset, candidate.width)
            return doc_shingle == F.slice(
                F.split(candidate.phrase, " "), offset, candidate.width
            )

        offsets = F.sequence(F.lit(1), candidate.length - candidate.width + 1)
        return F.size(F.filter(offsets, matches_at_offset)) >= candidate.needed

    candidate_docs = LookupTable.of(candidates.select("document")).join(
        texts, ["document"], "semi"
    )
    joined = candidate_docs.select("document", _tokenize("text")).join(
        candidates, "document"
    )
    return joined.select("document", F.inline(F.filter("candidates", is_contained)))


def _aggregate_hits_by_document(matches: DataFrame) -> DataFrame:
    def collect_sorted_union(arrays: Column | str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    def find_boundaries(step: int) -> Column:
        return F.filter(
            "hit",
            lambda position, index: ~F.get("hit", index + step).eqNullSafe(
                position + step
            ),
        )

    covered = F.sequence("start", F.col("start") + F.col("length") - 1)
    hits = matches.groupBy("document").agg(
        collect_sorted_union(covered).alias("hit"),
        collect_sorted_union("item_ids").alias("item_ids"),
    )
    spans = F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end")),
    )
    return hits.select(
        "document", F.size("hit").alias("n_hit"), spans.alias("hit_spans"), "item_ids"
    )
