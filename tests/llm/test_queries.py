"""Tests for the LLM queries on sample, synthetic edge-case and empty tables."""

import zlib

import numpy as np
import pandas as pd
import pytest

from membermix.llm import queries, queries_sql
from membermix.llm.__main__ import main
from tests.llm.support import replace_random_words, generate_text, run_sql, write_corpus
from tests.support import rows_of, get_sample_data_dir

REFERENCE_SQL = {
    queries.line_dedup: queries_sql.KEPT_LINES_SQL,
    queries.quality_rules: queries_sql.BASE_QUALITY_COUNTS_SQL,
    queries.jaccard_join: queries_sql.JACCARD_CLUSTERS_SQL,
}
ALL_QUERIES = [
    *REFERENCE_SQL,
    queries.substring_dedup,
    queries.sentence_pieces,
    queries.url_filter,
    queries.embedding_dedup,
    queries.packing,
    queries.compression_quality,
    queries.toxicity,
]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return get_sample_data_dir("sf0.01")
    text = f"{generate_text(1, 60)}\n{generate_text(2, 60)}"
    texts = [
        None,
        "",
        "\n",
        " \t",
        "A b",
        "a  B",
        text,
        text.upper(),
        replace_random_words(text, 0, 1),
    ]
    texts += [
        f"{text}\r\n{text}\r\n",
        "é É " * 9,
        "<#> \x0b ten chars🦜\x0c\nten chars🦜",
    ]
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://example.com/en",
        "a://b://c",
    ]
    urls += [
        "HTTP://WWW.Example.COM/en/A?b#c",
        "x://a.example.com/en/",
        "x://notexample.com/en/",
    ]
    urls += [
        "x://É.net/es/\n",
        "x://net/fr/",
        "x://a.net:80/fr/",
        "x://a.net#/fr/",
        "x://a.org/",
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        corpus_dir, documents=list(enumerate(texts)), pages=list(enumerate(urls))
    )


def join_labels(result_df, data_dir: str) -> pd.DataFrame:
    return result_df.toPandas().merge(pd.read_parquet(f"{data_dir}/labels.parquet"))


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql(spark, data_dir, query):
    expected = run_sql(REFERENCE_SQL[query], data_dir)
    actual = query(spark, data_dir).toArrow().select(range(expected.num_columns))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert rows_of(actual) == rows_of(expected)


def test_url_rules_match_sql(spark, data_dir):
    verdict_expr = "IF(rule IS NULL, NULL, verdict) AS verdict"
    actual = queries.url_filter(spark, data_dir).selectExpr(
        "page_id", "host", "path", "rule", verdict_expr
    )
    assert rows_of(actual) == rows_of(
        run_sql(queries_sql.URL_RULE_VERDICTS_SQL, data_dir)
    )


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query", [queries.sentence_pieces, queries.packing, queries.toxicity]
)
def test_handles_invalid_utf8(spark, tmp_path, query):
    # The text is intentionally invalid UTF-8.
    df = spark.sql("SELECT 4L AS doc_id, string(X'61FF20C3') AS text, 1 AS toxic")
    for name in ("documents", "labels"):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert [row.doc_id for row in query(spark, str(tmp_path)).collect()] == [4]


def test_quality_rules_keep_good_documents_and_reject_bad_ones(spark):
    data_dir = get_sample_data_dir("sf0.1")
    actual = join_labels(queries.quality_rules(spark, data_dir), data_dir)
    assert not (actual.kept & actual.base_failed).any()
    assert actual[(actual.quality == 1) & ~actual.base_failed].kept.mean() >= 0.99
    assert actual[actual.quality == 0].kept.mean() <= 0.02


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [(queries.compression_quality, "quality", 5, 0), (queries.toxicity, "toxic", 4, 2)],
)
def test_classifiers_are_accurate_on_holdout_without_label_leakage(
    spark, tmp_path, query, label, folds, fold
):
    data_dir = get_sample_data_dir("sf0.1")
    scored = join_labels(query(spark, data_dir), data_dir).sort_values("doc_id")
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % folds == fold for n in scored.doc_id
    ]
    holdout = scored[scored.held_out]
    assert (holdout.predicted == holdout[label]).groupby(
        holdout[label]
    ).mean().min() >= 0.88
    assert (holdout.predicted == holdout[label]).mean() >= 0.98

    flipped = scored.assign(**{label: np.int32(scored[label] ^ scored.held_out)})
    flipped[["doc_id", "quality", "toxic"]].to_parquet(
        tmp_path / "labels.parquet", index=False
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    rescored = join_labels(query(spark, str(tmp_path)), data_dir).sort_values("doc_id")
    assert list(rescored.score) == list(scored.score)


def test_cli_encoding_round_trips_all_sample_documents(spark, tmp_path):
    main(["sentence_pieces", get_sample_data_dir("sf0.01"), f"{tmp_path}/ids"])
    encoded_df = spark.read.parquet(f"{tmp_path}/ids")
    assert rows_of(encoded_df.groupBy("round_trip").count()) == [(True, 1000)]
