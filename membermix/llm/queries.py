"""Queries that run each operator on a full table with production parameters.

The data directory contains `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `pages`
(page_id, url) and `embeddings` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_overlap,
    col,
    count,
    count_if,
    crc32,
    expr,
    lit,
    regexp_extract,
    sha2,
    size,
)

from membermix.llm.compression_quality import fit_compression_model
from membermix.llm.corpus import read_table, resolve_tokenizer_path
from membermix.llm.embedding_dedup import cluster_by_cosine_similarity
from membermix.llm.expressions import text_or_empty
from membermix.llm.jaccard_join import cluster_by_jaccard_similarity
from membermix.llm.line_dedup import drop_repeated_lines
from membermix.llm.packing import pack_documents
from membermix.llm.quality_rules import BASE_RULES, evaluate_quality
from membermix.llm.sentence_pieces import decode_pieces, encode_pieces
from membermix.llm.substring_dedup import drop_repeated_passages
from membermix.llm.toxicity import ToxicityModel, fit_toxicity_model
from membermix.llm.url_filter import UrlRule, filter_urls, url_path
from membermix.runtime import repartition_if_needed

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# Classifier scores at or above this threshold are predicted positive.
SCORE_THRESHOLD = 0.3

PIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages found in earlier documents and return the text with removal counts."""
    spans = col("removed_spans")
    n_words = aggregate(spans["n_words"], lit(0).cast("long"), lambda acc, x: acc + x)
    return drop_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (size(spans) > 0).alias("has_repeats"),
        size(spans).cast("long").alias("n_removed_spans"),
        n_words.alias("n_removed_words"),
        "text",
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    digest = sha2(text_or_empty(), 256)
    encoded = encode_pieces(
        _read_texts(spark, data_dir).withColumn("original", digest), model_path
    )
    n_tokens = size("ids").cast("long").alias("n_tokens")
    round_trip = (digest == col("original")).alias("round_trip")
    return decode_pieces(encoded, model_path).select(
        "doc_id", n_tokens, "ids", round_trip
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in earlier documents and return line counts and the remaining text's hash."""
    deduplicated = drop_repeated_lines(_read_texts(spark, data_dir))
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to host reputation.

    A page whose path ends in the id of a labelled document inherits that document's labels: it is
    marked bad if the document is toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels")
    path_doc_id = regexp_extract(url_path(col("url")), r"/([0-9]+)(/|\.html)?\z", 1)
    doc_outcomes = labels.groupBy("doc_id").agg(
        expr("bool_or(quality = 0 OR toxic = 1) AS bad")
    )
    url_doc_ids = (
        pages.select("url")
        .distinct()
        .withColumn("doc_id", path_doc_id.try_cast("long"))
    )
    classified = filter_urls(pages, url_doc_ids.join(doc_outcomes, "doc_id"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_bound"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it fails a base rule and whether it passes all rules."""
    count_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_rule_names = lit([rule.name for rule in BASE_RULES])
    return evaluate_quality(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(f"quality.counts.{name}" for name in count_names),
        arrays_overlap("quality.failed_rules", base_rule_names).alias("base_failed"),
        "quality.kept",
        array_join("quality.failed_rules", ",").alias("failed_rules"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors at cosine similarity >= 0.9 and return each one's links, cluster and keep flag."""
    return cluster_by_cosine_similarity(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links at Jaccard similarity >= 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_by_jaccard_similarity(docs, shingle_words=4, threshold=0.85)


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a fifth from training."""
    docs = _read_texts(spark, data_dir)
    is_held_out = _is_in_fold(0, of=5)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    model = fit_compression_model(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )
    return _select_predictions(model.score(docs), is_held_out)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the documents from training."""
    docs = _read_texts(spark, data_dir)
    is_held_out = _is_in_fold(2, of=4)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    return _select_predictions(
        fit_toxicity_from_labels(docs.filter(~is_held_out), labels).score(docs),
        is_held_out,
    )


def fit_toxicity_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model with documents labelled `toxic` as positives. Other labels only set the class prior."""
    n_toxic, n_labelled = labels.agg(
        count_if(col("toxic") == 1), count("toxic")
    ).first()
    return fit_toxicity_model(
        docs, labels.filter("toxic = 1"), n_toxic / (n_labelled + 1)
    )


def packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER_FILE, tokenizer_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(scored: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
