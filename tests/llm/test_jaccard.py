"""Tests that the Jaccard join finds every similar pair and scales linearly on heavily duplicated data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import queries
from linkloom.llm.jaccard import JaccardJoin, drop_near_duplicates
from linkloom.llm.shingle_sets import ShingleSets
from tests.brute_force import components, read_rows
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import collect_as_dict, assert_same_rows, collect_rows


def get_shingles(text, width):
    words = tuple(split_words(text))
    return {
        words[start : start + width]
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def find_similar_pairs(shingle_sets, threshold):
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and (overlap := len(set_a & set_b)) >= threshold * (
            len(set_a) + len(set_b) - overlap
        ):
            yield a, b, overlap / (len(set_a) + len(set_b) - overlap)


def brute_force_groups(rows, width=5, threshold=Fraction(4, 5)):
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    neighbours = defaultdict(set)
    for a, b, _ in find_similar_pairs(shingle_sets, threshold):
        neighbours[a].add(b)
        neighbours[b].add(a)
    for group in components(range(len(rows)), neighbours, neighbours):
        min_doc_id = min({rows[i][0] for i in group} - {None}, default=None)
        yield from ((rows[i][0], len(shingle_sets[i]), min_doc_id) for i in group)


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.integers(1, 700),
    st.sampled_from([30, 50, 80, 100]),
    st.sampled_from([3, 9, 40]),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_a_signature(
    union_size, threshold_percent, count_limit, seed
):
    rng = np.random.default_rng(seed)
    threshold = Fraction(threshold_percent, 100)
    shingles = rng.integers(0, 2**64, union_size, np.uint64)
    # Worst case: the shingles outside the intersection are the least frequent.
    counts = np.sort(rng.integers(2, count_limit, union_size))
    n_unshared = union_size - math.ceil(threshold * union_size)
    side = np.append(
        rng.random(n_unshared) < rng.choice([0, 0.5]),
        np.full(union_size - n_unshared, 2),
    )
    shingle_sets = ShingleSets(5, threshold, class_limits=(3, 6))
    left, right = (
        shingle_sets.signatures(shingles[side != other], counts[side != other])
        for other in (0, 1)
    )
    assert set(left) & set(right)


def test_single_shared_frequent_shingle_yields_no_candidate_pair():
    shingles = np.random.default_rng(0).integers(1, 2**64, 199, np.uint64)
    shingles[99] = 0
    shingle_sets = ShingleSets(5, Fraction(4, 5), class_limits=(32, 1024))
    for count, expected_shared in [(2, 1), (50, 0), (5000, 0)]:
        left, right = (
            shingle_sets.signatures(subset, np.full(100, count))
            for subset in (shingles[:100], shingles[99:])
        )
        assert len(set(left) & set(right)) == expected_shared


@pytest.fixture(scope="module")
def tangled(cramped_spark):
    """Return rows forming clusters with similarities near the threshold, and a join over them with very small tiles."""
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(i % 3, 50), rng, rng.choice([1, 2, 2, 3, 4]))
        for i in range(120)
    ]
    texts += [texts[0]] * 20 + ["Two words", "two\tWORDS ", "two words more", "É", "é"]
    rows = list(enumerate(texts)) + edge_case_rows() + [(None, texts[0]), (5, texts[5])]
    return rows, JaccardJoin(
        create_documents_df(cramped_spark, rows),
        3,
        0.7,
        class_limits=(3, 30),
        slice_shingles=3_000,
    )


def test_groups_match_brute_force(tangled):
    rows, join = tangled
    actual = collect_rows(join.groups().select("doc_id", "n_shingles", "component_id"))
    assert_same_rows(actual, brute_force_groups(rows, 3, Fraction(7, 10)))


def test_pairs_and_representatives_match_brute_force(tangled):
    rows, join = tangled
    min_id_by_text = {
        text: min({d for d, t in rows if t == text} - {None}, default=None)
        for _, text in rows
        if split_words(text)
    }
    ids = list(min_id_by_text.values())
    pairs = find_similar_pairs(
        [get_shingles(text, 3) for text in min_id_by_text], Fraction(7, 10)
    )
    assert_same_rows(
        collect_rows(join.pairs()),
        [(*sorted([ids[a], ids[b]]), similarity) for a, b, similarity in pairs],
    )
    assert_same_rows(
        collect_rows(join.representatives()),
        [
            (doc_id, min_id_by_text[text])
            for doc_id, text in rows
            if text in min_id_by_text
        ],
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Patch `JaccardJoin` to record the number of shingle sets in each tile it builds."""
    original_join_tiles = JaccardJoin._join_tiles
    sizes = Counter()

    def join_and_count(join, tiled_df, spanning):
        sizes.update(map(repr, collect_rows(tiled_df.select("leader", "tile"))))
        return original_join_tiles(join, tiled_df, spanning)

    monkeypatch.setattr(JaccardJoin, "_join_tiles", join_and_count)
    return sizes


def test_tiling_avoids_all_pairs_join_on_near_duplicates_and_near_misses(
    spark, tile_sizes
):
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text("flood", 150), rng, 1) for _ in range(3_000)
    ]
    # Two pages sharing this 100-shingle template match only if they have at most 25 page-specific words combined.
    unique_word_counts = [2] + [14 + page % 10 for page in range(1_000)] + [24] * 2_000
    for page, count in enumerate(unique_word_counts):
        texts.append(
            " ".join(
                [
                    generate_text("template", 104),
                    *[f"page{page}word{word}" for word in range(count)],
                ]
            )
        )
    groups_df = JaccardJoin(
        create_documents_df(spark, enumerate(texts)), slice_shingles=80_000
    ).groups()
    assert collect_as_dict(
        groups_df.groupBy("component_id").count().filter("count > 1")
    ) == {0: 3_000, 3_000: 1_001}
    assert max(tile_sizes.values()) < 300 and tile_sizes.total() < 3 * len(texts)


def test_keeps_exactly_one_document_per_group(spark):
    # Document 2 matches 3 (Jaccard 8/10) and 4 (10/12). Document 1 is below the threshold (6/8 at best).
    prefixes = {size: " ".join("abcdefghijklmnop"[:size]) for size in (10, 12, 14, 16)}
    expected = [
        (1, prefixes[10]),
        (2, prefixes[14]),
        (5, "alone"),
        (None, "nameless"),
        (6, None),
        (7, ""),
        (7, ""),
    ]
    duplicates = [
        (3, prefixes[12]),
        (4, prefixes[16]),
        (5, "alone"),
        (None, "ALONE"),
        (None, "nameless"),
    ]
    docs_df = create_documents_df(spark, expected + duplicates)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(collect_rows(deduplicated_df.select("doc_id", "text")), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_table_and_empty_texts(spark, rows):
    actual = collect_rows(
        JaccardJoin(create_documents_df(spark, rows))
        .groups()
        .select("doc_id", "n_shingles", "component_id")
    )
    assert_same_rows(actual, brute_force_groups(rows))


def test_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = brute_force_groups([row[:2] for row in read_rows(data_dir, "documents")])
    assert_same_rows(
        collect_rows(queries.near_duplicate_groups(spark, data_dir)), expected
    )
