"""Exact self-join of documents on the Jaccard similarity of their word shingles.

A document with n shingles can only match documents that occur in at least T = ceil(threshold * n)
of its inverted lists. The join prunes candidates in stages, with no false negatives:

1. Drop inverted lists that contain a single document, then documents with fewer than T lists left.
2. Deduplicate documents with identical shingle sets, keeping one representative.
3. Apply prefix filtering: matching documents must still share a list after each excludes its T - 1
   longest. Only these short lists generate candidate pairs, so boilerplate produces none.
4. Verify candidate pairs with DivideSkip, which counts their overlap across all their lists.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    struct,
)
from xxhash import xxh3_128_digest

from membermix.llm.arrays import flatten_lists, split_text_batches, to_utf8_bytes
from membermix.llm.corpus import deduplicate_by_id, checkpoint_to_storage
from membermix.llm.divide_skip import InvertedLists
from membermix.llm.linking import (
    all_links,
    group_by_signature,
    spanning_links,
    with_class,
)
from membermix.llm.postings import Postings, find_duplicate_postings
from membermix.llm.shingles import build_shingle_set, word_hashes
from membermix.runtime import repartition_if_needed


def cluster_by_jaccard_similarity(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
) -> DataFrame:
    """Return one row per `doc_id`, with `n_shingles`, `component_id` and `n_links`.

    Two documents are linked if their Jaccard similarity is at least `threshold`, using exact
    arithmetic. `component_id` is the smallest id in the connected component, and `n_links` is the
    number of other directly linked documents. Counting requires comparing every pair of distinct
    near-duplicates. If `count_links` is false, `n_links` is omitted and the clusters are the same.

    A text with fewer than `shingle_words` words has one shingle. A null or blank text has none and
    is never linked. Rows with the same id are deduplicated, keeping the maximum text, and rows with
    a null id are dropped. Other columns are ignored. Empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    similarity = Fraction(threshold).limit_denominator()
    texts = repartition_if_needed(deduplicate_by_id(docs, "doc_id", "text"))
    summarize = partial(_summarize_shingle_sets, shingle_words=shingle_words)
    summaries = checkpoint_to_storage(
        texts.mapInArrow(summarize, "doc_id long, n_shingles long, digest binary")
    )
    dedup_aggs = F.min("doc_id").alias("node"), count("*").alias("copies")
    distinct_sets = checkpoint_to_storage(
        summaries.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(*dedup_aggs)
    )

    n_postings = summaries.agg(F.sum("n_shingles")).first()[0] or 0
    shared_postings = find_duplicate_postings(
        texts, partial(_extract_postings, shingle_words=shingle_words), n_postings
    )
    candidates = checkpoint_to_storage(
        shared_postings.selectExpr("doc_id AS node", "keys AS payload")
    ).join(distinct_sets, "node")
    candidates = candidates.withColumn("weight", size("payload")).drop("digest")
    candidates = checkpoint_to_storage(
        candidates.filter(col("weight") >= _min_overlap(similarity))
    )

    groups = group_by_signature(
        checkpoint_to_storage(_apply_prefix_filter(candidates, similarity))
    )
    find_links = all_links if count_links else spanning_links
    links = find_links(
        checkpoint_to_storage(candidates.join(groups, "node")),
        partial(_find_similar_pairs, similarity=similarity),
    )
    clusters = checkpoint_to_storage(
        with_class(distinct_sets.drop("n_shingles"), links)
    )
    return summaries.join(clusters, "digest", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component", "doc_id").alias("component_id"),
        *([coalesce("n_links", lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping the rows with the smallest `doc_id` in each cluster unchanged.

    Rows with a null id are kept. Rows that share an id are kept or dropped together.
    """
    clusters = cluster_by_jaccard_similarity(
        docs, shingle_words, threshold, count_links=False
    )
    duplicates = checkpoint_to_storage(
        clusters.filter("doc_id <> component_id").select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _build_shingle_sets(batch: pa.RecordBatch, shingle_words: int) -> list[np.ndarray]:
    return [
        build_shingle_set(word_hashes(text), shingle_words)
        for text in to_utf8_bytes(batch["text"])
    ]


def _summarize_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        shingle_sets = _build_shingle_sets(batch, shingle_words)
        sizes = list(map(len, shingle_sets))
        digests = list(map(xxh3_128_digest, shingle_sets))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests}
        )


def _extract_postings(batch: pa.RecordBatch, shingle_words: int) -> Postings:
    shingle_sets = _build_shingle_sets(batch, shingle_words)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, shingle_sets)))
    return Postings(
        np.concatenate(shingle_sets), doc_ids, np.zeros(len(doc_ids), np.int32)
    )


def _min_overlap(similarity: Fraction) -> Column:
    numerator, denominator = similarity.as_integer_ratio()
    return expr(f"(n_shingles * {numerator} + {denominator - 1}) DIV {denominator}")


def _apply_prefix_filter(candidates: DataFrame, similarity: Fraction) -> DataFrame:
    """Return each document's signatures except its T - 1 most frequent, using a global ordering."""
    postings = candidates.select(
        "node", "n_shingles", explode("payload").alias("signature")
    )
    frequencies = checkpoint_to_storage(
        postings.groupBy("signature").count().filter("count > 1")
    )
    sorted_lists = sort_array(collect_list(struct("count", "signature"))).alias("lists")
    centrality = (F.sum("count") / col("n_shingles")).alias("centrality")
    by_node = postings.join(frequencies, "signature").groupBy("node", "n_shingles")
    prefix_length = greatest(size("lists") - _min_overlap(similarity) + 1, lit(0)).cast(
        "int"
    )
    prefix = explode(F.slice("lists.signature", 1, prefix_length)).alias("signature")
    return by_node.agg(sorted_lists, centrality).select("node", "centrality", prefix)


def _find_similar_pairs(
    queries: pa.Table, indexed: pa.Table, wanted: np.ndarray, similarity: Fraction
) -> np.ndarray:
    numerator, denominator = similarity.as_integer_ratio()
    query_sizes = queries["n_shingles"].to_numpy()
    indexed_sizes = indexed["n_shingles"].to_numpy()
    min_sizes = np.minimum.outer(query_sizes, indexed_sizes)
    max_sizes = np.maximum.outer(query_sizes, indexed_sizes)
    wanted = wanted & (min_sizes * denominator >= max_sizes * numerator)
    if not wanted.any():
        return wanted
    inverted_index = InvertedLists(*flatten_lists(indexed["payload"]))
    is_similar = np.zeros_like(wanted)
    for query_idx in np.flatnonzero(wanted.any(axis=1)):
        keys = queries["payload"][query_idx].values.to_numpy()
        query_size = int(query_sizes[query_idx])
        matches, overlap = inverted_index.search(
            keys, ceil(similarity * query_size), wanted[query_idx]
        )
        is_similar[query_idx, matches] = (
            overlap * denominator
            >= (query_size + indexed_sizes[matches] - overlap) * numerator
        )
    return is_similar
