import numpy as np
import pytest

from membermix.llm.postings import (
    POSTINGS_PER_BUCKET,
    Postings,
    find_duplicate_postings,
)
from tests.llm.support import make_documents_df


@pytest.mark.parametrize("include_first", [True, False])
def test_finds_duplicates_within_and_across_batches(spark, small_blocks, include_first):
    def extract_postings(batch) -> Postings:
        rows = zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
        entries = [
            (int(key), n, position)
            for n, text in rows
            for position, key in enumerate(text.split())
        ]
        return Postings.joined([Postings(*np.array(entries, int).reshape(-1, 3).T)])

    rng = np.random.default_rng(0)
    keys_by_doc = {
        n: [*rng.integers(-900, 900, n % 7).tolist(), *[5] * (n % 3)]
        for n in range(-9, 99)
    }
    docs = make_documents_df(
        spark, [(n, " ".join(map(str, keys))) for n, keys in keys_by_doc.items()]
    )
    result = find_duplicate_postings(
        docs.repartition(3), extract_postings, 11 * POSTINGS_PER_BUCKET, include_first
    )

    def is_duplicate(doc_id: int, key: int) -> bool:
        other_ids = (
            n for n in keys_by_doc if n < doc_id or (include_first and n > doc_id)
        )
        return any(key in keys_by_doc[n] for n in other_ids)

    expected = {
        n: [p for p in enumerate(keys) if is_duplicate(n, p[1])]
        for n, keys in keys_by_doc.items()
    }
    actual = {
        row.doc_id: list(zip(row.positions, row["keys"])) for row in result.collect()
    }
    assert actual == {n: postings for n, postings in expected.items() if postings}
