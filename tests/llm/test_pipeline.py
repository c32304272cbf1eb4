"""End-to-end tests for the corpus pipeline on synthetic documents with a placeholder insult."""

from pyspark.sql.functions import lit

import corpus_pipeline
from membermix.llm.corpus import read_table, checkpoint_to_storage
from tests.llm.support import replace_random_words, generate_text, write_corpus

BOILERPLATE_LINE = "All rights reserved"


def make_document_rows(texts: dict) -> list[tuple]:
    lengths = {n: len(text) for n, text in texts.items() if text is not None}
    return [(n, text, "en", None, lengths.get(n)) for n, text in sorted(texts.items())]


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    clean = {n: generate_text(n, 150) for n in range(200)} | {
        200: None,
        201: "",
        202: f"{BOILERPLATE_LINE}\nfirst",
    }
    toxic = {n: f"{generate_text(n, 80)} wumpus" for n in range(300, 330)}
    near_duplicate = replace_random_words(clean[0], 0, 1)
    unique_prefix = generate_text("lead", 200)
    duplicates = [
        f"second\n{BOILERPLATE_LINE}",
        clean[1],
        near_duplicate,
        f"{unique_prefix} {generate_text(2, 51)}",
    ]
    texts = clean | toxic | dict(enumerate(duplicates, 400))
    labels = [(n, 1, int(n in toxic)) for n in texts if n % 2]
    data_dir = write_corpus(
        tmp_path, documents=make_document_rows(texts), labels=labels
    )

    expected_changes = {
        "toxicity": dict.fromkeys(toxic),
        "line_dedup": {400: "second", 401: None},
        "jaccard_join": {402: None},
        "substring_dedup": {403: unique_prefix},
    }
    colliding_columns = {
        name: lit("own") for name in ("score", "n_lines", "original", "removed_spans")
    }
    docs = read_table(spark, data_dir, "documents").withColumns(colliding_columns)
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_to_storage(stage(spark, docs, data_dir))
        dropped_ids = {n for n, text in expected_changes[name].items() if text is None}
        texts = {
            n: text
            for n, text in (texts | expected_changes[name]).items()
            if n not in dropped_ids
        }
        assert docs.dtypes == expected_dtypes
        assert sorted(map(tuple, docs.collect())) == [
            r + ("own",) * 4 for r in make_document_rows(texts)
        ]
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    } == set(texts)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_rows_with_null_or_duplicate_ids_pass_through_all_stages(spark, tmp_path):
    rows = [
        (None, None),
        (None, "no id"),
        *[(1, generate_text(1, 20_000))] * 2,
        (2, generate_text(1, 20_000)),
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=[(None, None, None), (1, 1, 0)]
    )
    pieces = corpus_pipeline.run(spark, data_dir).filter("start = 0")
    assert sorted((row.doc_id for row in pieces.collect()), key=str) == [
        1,
        1,
        None,
        None,
    ]
