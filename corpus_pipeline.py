"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. All but
the last preserve the input columns, whatever their names, and keep `n_chars` in sync with the
text. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from membermix.llm import queries
from membermix.llm.corpus import (
    read_table,
    checkpoint_to_storage,
    resolve_tokenizer_path,
)
from membermix.llm.jaccard_join import drop_near_duplicates
from membermix.llm.line_dedup import drop_repeated_lines
from membermix.llm.packing import pack_documents
from membermix.llm.substring_dedup import drop_repeated_passages


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the `labels` table.

    The score depends only on the text, so duplicate rows get the same result. Null text is treated
    as empty. If no document is labelled toxic, all documents are kept.
    """
    model = queries.fit_toxicity_from_labels(docs, read_table(spark, sf_dir, "labels"))
    return _unpack_columns(
        model.score(_pack_columns(docs)).filter(col("score") < queries.SCORE_THRESHOLD)
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the first document that contains it.

    Documents that become blank are dropped, but those already null or blank are kept. Rows without
    an id are unchanged, and duplicate rows get the same result.
    """
    return _drop_emptied_documents(drop_repeated_lines(_pack_columns(docs)))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Rows with null or blank text or without an id are never grouped. Rows that share an id are
    treated as one document.
    """
    return drop_near_duplicates(docs)


def drop_copied_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages across documents, keeping each in the first that contains it.

    Documents that become blank are dropped, but those already null or blank are kept. Rows without
    an id are unchanged, and duplicate rows get the same result.
    """
    return _drop_emptied_documents(drop_repeated_passages(_pack_columns(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks, packed into sequences of 2,048 tokens.

    Every row is packed regardless of its id. Null or empty text yields only the end-of-document
    token.
    """
    return pack_documents(
        docs,
        resolve_tokenizer_path(queries.PACKING_TOKENIZER_FILE),
        queries.END_OF_DOCUMENT_ID,
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", drop_copied_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing after each one."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so an operator's output columns cannot overwrite them."""
    original_struct = struct("*").withField("text", lit("")).alias("original")
    had_words = col("text").rlike(r"\S").alias("had_words")
    return docs.select("doc_id", "text", original_struct, had_words)


def _unpack_columns(docs: DataFrame) -> DataFrame:
    restored_struct = col("original").withField("text", col("text"))
    return docs.select(restored_struct.alias("whole")).select("whole.*")


def _drop_emptied_documents(docs: DataFrame) -> DataFrame:
    """Drop documents that a stage left blank, restore the input columns and update `n_chars`."""
    filtered_df = _unpack_columns(
        docs.filter(col("text").rlike(r"\S").eqNullSafe(col("had_words")))
    )
    if "n_chars" not in filtered_df.columns:
        return filtered_df
    return filtered_df.withColumn("n_chars", length("text").cast("long"))
