import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from membermix.llm.minhash import Banding
from membermix.llm.substring_dedup import PassageDedupConfig, drop_repeated_passages
from tests.llm.support import (
    ascii_lower,
    make_documents_df,
    replace_random_words,
    sorted_rows,
    generate_words,
    generate_text,
    shingles,
    find_similar_pairs,
    connected_components,
    windows,
    split_words,
)


def expected_words(texts: dict[int, str], min_words: int = 50) -> dict[int, list[str]]:
    """Return the words left after brute-force deduplication of paragraphs and word n-grams."""
    removed = set()
    paragraphs = {}
    first_doc_by_ngram = {}
    for doc_id, text in sorted(texts.items()):
        for start, ngram in enumerate(
            windows(split_words(ascii_lower(text)), min_words)
        ):
            if first_doc_by_ngram.setdefault(ngram, doc_id) < doc_id:
                removed.update((doc_id, start + n) for n in range(min_words))
        start = 0
        for line in text.split("\n"):
            if (length := len(split_words(line))) >= min_words:
                paragraphs[doc_id, start, length] = shingles(line, 5)
            start += length
    representatives = connected_components(
        list(paragraphs), find_similar_pairs(paragraphs, 80)
    )
    for (doc_id, start, length), representative in representatives.items():
        if representative[0] < doc_id:
            removed.update((doc_id, start + n) for n in range(length))
    return {
        doc_id: [
            word
            for n, word in enumerate(split_words(text))
            if (doc_id, n) not in removed
        ]
        for doc_id, text in texts.items()
    }


def test_tuned_banding_meets_target_recall_at_threshold():
    banding = Banding.tuned(0.8, recall=0.999)
    rng = np.random.default_rng(1)
    hashes = rng.integers(2**63, size=(5000, 50))
    sizes = np.full(5000, 45)
    left, right = (
        banding.keys(subset.ravel(), sizes)
        for subset in (hashes[:, :45], hashes[:, 5:])
    )
    assert (left == right).any(axis=1).mean() >= 0.997
    assert (left == right).mean() == pytest.approx(0.8**banding.rows, abs=0.01)
    assert not (left[1:] == right[:-1]).any()
    with pytest.raises(ValueError):
        Banding.tuned(0.01, recall=0.999)


def test_passage_dedup_matches_brute_force(spark, small_blocks):
    paragraph = generate_text("p", 70)
    passage = generate_text("q", 50)
    words = generate_words("chain", 120)
    repeated = [paragraph] * 20 + [
        replace_random_words(paragraph, n, 1 + n % 3) for n in range(40)
    ]
    repeated += [
        f"{generate_text(n, n)} {passage} {generate_text(-n, 30)}" for n in range(1, 30)
    ]
    repeated += [" ".join(words[start : start + 52]) for start in range(0, 60, 4)]
    repeated += [
        passage.replace(" ", "\n", 30),
        paragraph.upper(),
        *[generate_text("short", 49)] * 2,
    ]
    texts = [
        f"{generate_text(f'a{n}', n % 70)}\n{part}\nend{n}"
        for n, part in enumerate(repeated)
    ]
    texts += [
        generate_text("long", 20_000),
        f"{generate_text('other', 5000)} {generate_text('long', 300)}",
        "a " * 200,
    ]
    random.Random(0).shuffle(texts)
    texts_by_id = dict(enumerate(texts))
    deduped_rows = drop_repeated_passages(
        make_documents_df(spark, list(texts_by_id.items()))
    ).collect()
    assert {
        row.doc_id: split_words(row.text) for row in deduped_rows
    } == expected_words(texts_by_id)
    for row in deduped_rows:
        removed_count = len(split_words(texts_by_id[row.doc_id])) - len(
            split_words(row.text)
        )
        assert sum(span.n_words for span in row.removed_spans) == removed_count
        assert removed_count or row.text == texts_by_id[row.doc_id]


def test_passage_dedup_preserves_line_breaks_and_edge_case_rows(spark):
    shared_passage = "één two three four five six"
    unique_passage = "a b c d e f"
    cases = [
        (
            1,
            f"{shared_passage}\n{shared_passage}",
            f"{shared_passage}\n{shared_passage}",
        ),
        (2, f"before\n{shared_passage}\nafter", "before\nafter"),
        (3, f"left {shared_passage} right", "left right"),
        (4, f"ends with {shared_passage}\nnext", "ends with\nnext"),
        (5, f"{shared_passage} opens", "opens"),
        (6, f"last\n{shared_passage}", "last"),
        (7, shared_passage, ""),
        (7, shared_passage, ""),
        (7, "another text", "another text"),
        (
            8,
            f"{unique_passage}\n{unique_passage}",
            f"{unique_passage}\n{unique_passage}",
        ),
        (None, shared_passage, shared_passage),
        (9, None, None),
        (10, "", ""),
    ]
    extra_columns = {"spans": lit(1), "text_hash": lit(2), "removed_spans": lit(3)}
    docs_df = make_documents_df(spark, [case[:2] for case in cases]).withColumns(
        extra_columns
    )
    deduped_df = drop_repeated_passages(docs_df, PassageDedupConfig(min_words=6)).drop(
        "removed_spans"
    )
    assert sorted_rows(deduped_df) == sorted_rows(
        [(doc_id, 1, 2, expected) for doc_id, _, expected in cases]
    )
