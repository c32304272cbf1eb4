from pyspark.sql.functions import lit

from membermix.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from tests.llm.support import make_documents_df, sorted_rows

BOILERPLATE_LINE = "All rights reserved"


def test_duplicate_lines_meeting_min_length_are_kept_only_in_first_document(spark):
    cases = [
        (
            1,
            f"{BOILERPLATE_LINE}\nnine char\n{BOILERPLATE_LINE}\nÉCOLE du soir\nten chars🦜",
            None,
            5,
            0,
        ),
        (
            2,
            f"top\n \t{BOILERPLATE_LINE.upper()}\r\nnine char\n\nten chars🦜\n",
            "top\nnine char\n\n",
            6,
            2,
        ),
        (3, f"école du soir\n\N{NO-BREAK SPACE}{BOILERPLATE_LINE}", None, 2, 0),
        (4, f"{BOILERPLATE_LINE}\nÉcole DU soir", "", 2, 2),
        (5, "", None, 1, 0),
        (6, None, None, 1, 0),
    ]
    cleaned = drop_repeated_lines(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    assert sorted_rows(cleaned) == [
        (doc_id, text if expected_text is None else expected_text, *counts)
        for doc_id, text, expected_text, *counts in cases
    ]


def test_bitmaps_store_only_64_bit_words_with_dropped_lines(spark):
    lines = [
        BOILERPLATE_LINE if n in (0, 63, 64, 99_999) else f"own line {n}"
        for n in range(100_000)
    ]
    docs = make_documents_df(spark, [(1, BOILERPLATE_LINE), (2, "\n".join(lines))])
    ((doc_id, _, bitmap),) = build_keep_bitmaps(docs).collect()
    assert (doc_id, bitmap) == (2, {0: 2**63 - 2, 1: ~1, 1562: ~(1 << 31)})
    cleaned_row = drop_repeated_lines(docs).filter("doc_id = 2").first()
    assert cleaned_row.text.split("\n") == [
        line for line in lines if line != BOILERPLATE_LINE
    ]


def test_line_shared_by_all_documents_is_kept_once(spark):
    docs = make_documents_df(
        spark, [(n, f"{BOILERPLATE_LINE}\n{n}") for n in range(500, -500, -1)]
    )
    assert sorted_rows(
        drop_repeated_lines(docs).select("doc_id", "text")
    ) == sorted_rows(
        [(-499, f"{BOILERPLATE_LINE}\n-499"), *((n, str(n)) for n in range(-498, 501))]
    )


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    cases = [
        (None, BOILERPLATE_LINE, BOILERPLATE_LINE),
        *[(1, BOILERPLATE_LINE, BOILERPLATE_LINE)] * 2,
        *[(2, f"{BOILERPLATE_LINE}\na", "a")] * 2,
        (2, f"b\n{BOILERPLATE_LINE}", "b"),
    ]
    colliding_columns = {
        "text_hash": lit("own"),
        "keep_bitmap": lit("own"),
        "N_LINES": lit("replaced"),
    }
    docs = make_documents_df(spark, [case[:2] for case in cases]).withColumns(
        colliding_columns
    )
    cleaned = drop_repeated_lines(docs)
    assert cleaned.columns == [
        "doc_id",
        "text_hash",
        "keep_bitmap",
        "text",
        "n_lines",
        "n_dropped",
    ]
    assert sorted_rows(cleaned.drop("n_lines", "n_dropped")) == sorted_rows(
        [(doc_id, "own", "own", expected_text) for doc_id, _, expected_text in cases]
    )
