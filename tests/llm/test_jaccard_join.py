import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from membermix.llm.divide_skip import InvertedLists
from membermix.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_by_jaccard_similarity,
)
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    sorted_rows,
    generate_words,
    generate_text,
    shingles,
    find_similar_pairs,
    connected_components,
)


def generate_test_texts() -> dict[int, str | None]:
    """Generate duplicate groups, a chain of overlapping texts, boilerplate and edge cases."""
    original = generate_text("hot", 90)
    chain_words = generate_words("chain", 200)
    boilerplate = generate_text("notice", 12)
    numbered_words = [f"w{n}" for n in range(23)]
    texts = [original] * 30 + [
        replace_random_words(original, n, 1 + n % 3) for n in range(40)
    ]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 120, 5)]
    texts += [f"{boilerplate}\n{generate_text(n, n % 9)}" for n in range(30)]
    texts += [" ".join(numbered_words[:length]) for length in (23, 20, 19, 16)]
    texts += [
        None,
        "",
        " \t\n",
        "",
        "one",
        "ONE ",
        "one two",
        "é",
        "É",
        "a a a a a",
        "a a a a",
    ]
    texts += [
        generate_text("long", 30_000),
        replace_random_words(generate_text("long", 30_000), 0, 200),
    ]
    random.Random(0).shuffle(texts)
    return dict(zip(range(-5, 10**4, 3), texts))


def expected_classes(
    texts: dict, shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    pairs = find_similar_pairs(shingle_sets, threshold_percent)
    component_ids = connected_components(list(shingle_sets), pairs)
    link_counts = Counter(sum(pairs, ()))
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id], link_counts[doc_id])
        for doc_id in shingle_sets
    ]


@given(
    st.lists(st.sets(st.integers(-6, 6), min_size=1), min_size=1, max_size=12),
    st.sets(st.integers(-8, 8), min_size=1),
    st.integers(1, 8),
)
def test_divide_skip_returns_exactly_the_rows_meeting_overlap_threshold(
    sets, query, threshold
):
    keys, rows = np.array(
        [(key, row) for row, row_keys in enumerate(sets) for key in row_keys]
    ).T
    eligible = np.arange(len(sets)) != 1
    matches = InvertedLists(keys, rows).search(
        np.array(sorted(query)), threshold, eligible
    )
    overlaps = {
        row: len(row_keys & query) for row, row_keys in enumerate(sets) if eligible[row]
    }
    assert dict(zip(*matches)) == {
        row: n for row, n in overlaps.items() if n >= threshold
    }


@pytest.mark.parametrize("size, percent", [(4, 85), (2, 50)])
def test_clusters_and_link_counts_match_brute_force(spark, small_blocks, size, percent):
    texts = generate_test_texts()
    result = cluster_by_jaccard_similarity(
        make_documents_df(spark, list(texts.items())), size, percent / 100
    )
    assert sorted_rows(result) == sorted_rows(expected_classes(texts, size, percent))


def test_clusters_are_unchanged_when_link_counting_is_disabled(spark, small_blocks):
    texts = generate_test_texts()
    result = cluster_by_jaccard_similarity(
        make_documents_df(spark, list(texts.items())), count_links=False
    )
    assert sorted_rows(result) == sorted_rows(
        [row[:3] for row in expected_classes(texts, 5, 80)]
    )


def test_deduplication_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    text = generate_text("kept", 40)
    expected_rows = [
        (1, text),
        (1, text),
        (1, None),
        (None, text),
        (3, ""),
        (4, ""),
        (5, None),
    ]
    docs = make_documents_df(spark, [*expected_rows, (2, text), (2, text)])
    result = drop_near_duplicates(
        docs.withColumns({"node": lit("n"), "component_id": lit("c")})
    )
    assert sorted_rows(result) == sorted_rows(
        [(*row, "n", "c") for row in expected_rows]
    )


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError):
        cluster_by_jaccard_similarity(make_documents_df(spark, []), threshold=0)
