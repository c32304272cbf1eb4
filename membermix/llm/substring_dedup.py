"""Remove long passages that are exact or near duplicates of text in an earlier document.

Paragraphs (lines) are bucketed with MinHash LSH. Candidate pairs are verified by the exact Jaccard
similarity of their shingles, and each connected component keeps only the paragraphs of its earliest
document.

Paragraph matching misses passages that are embedded in a longer paragraph or span several short
ones. The same scan therefore also selects *anchors* by winnowing (Schleimer et al., 2003). Two
identical passages always share an anchor, and the words around shared anchors are compared exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    first,
    octet_length,
    struct,
    substring,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from xxhash import xxh3_128_digest

from membermix.llm.arrays import (
    concat_ranges,
    find_run_boundaries,
    split_text_batches,
    to_utf8_bytes,
)
from membermix.llm.corpus import (
    deduplicate_by_id,
    checkpoint_to_storage,
    count_text_bytes,
)
from membermix.llm.linking import (
    group_by_signature,
    compute_intersection_sizes,
    spanning_links,
    with_class,
)
from membermix.llm.minhash import Banding
from membermix.llm.postings import Postings, find_duplicate_postings
from membermix.llm.shingles import (
    build_shingle_set,
    sliding_reduce,
    hash_windows,
    word_hashes,
)
from membermix.runtime import repartition_if_needed

# Estimated bytes of text per posting, used to size buckets: for band and anchor postings, and for
# per-word postings.
_BYTES_PER_SIGNATURE = 20
_BYTES_PER_WORD = 5

_PARAGRAPHS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "first_word": pa.int32(),
        "n_words": pa.int32(),
        "digest": pa.binary(),
        "bands": pa.list_(pa.int64()),
        "payload": pa.list_(pa.int64()),
    }
)
_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "n_words": pa.int32()})
)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for detecting passages of at least `min_words` words that occur in an earlier document.

    A duplicate is either an exact match of a word sequence, or a paragraph in a cluster linked by a
    Jaccard similarity of at least `threshold` on `shingle_words`-word shingles. LSH bands are tuned
    to find a pair exactly at the threshold with probability `recall`. Differences in ASCII case and
    whitespace are ignored.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words or not 0 < self.threshold <= 1:
            raise ValueError(f"sizes or threshold out of range: {self}")

    @cached_property
    def banding(self) -> Banding:
        return Banding.tuned(self.threshold, self.recall)

    @property
    def anchor_words(self) -> int:
        return (self.min_words + 1) // 2

    @property
    def anchor_reach(self) -> int:
        """Maximum offset, in words, of an anchor within a passage of `min_words` words."""
        return self.min_words - self.anchor_words


def drop_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans`. See `remove_spans` for the output columns."""
    return remove_spans(docs, checkpoint_to_storage(find_repeated_spans(docs, config)))


def find_repeated_spans(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return `doc_id`, `text_hash` and `spans` for documents that repeat text from one with a smaller id.

    Each span has the `start` and `end` UTF-8 byte offsets to remove and the word count `n_words`.
    Repetition within a single document is not reported, and null, empty and short texts have no
    spans. For duplicate ids only the lexicographically greatest text is searched, and rows with a
    null id are skipped. Other columns are ignored.
    """
    texts = repartition_if_needed(deduplicate_by_id(docs, "doc_id", "text"))
    expected_postings = count_text_bytes(docs) // _BYTES_PER_SIGNATURE
    collisions = find_duplicate_postings(
        texts, lambda batch: _extract_signatures(batch, config), expected_postings
    )
    candidates = checkpoint_to_storage(
        texts.join(checkpoint_to_storage(collisions), "doc_id")
    )
    passages = find_duplicate_postings(
        candidates.drop("keys"),
        lambda batch: _hash_anchored_passages(batch, config),
        count_text_bytes(candidates) // _BYTES_PER_WORD,
        include_first=False,
    )
    word_ranges = collect_list(array("first_word", "n_words")).alias("paragraphs")
    paragraphs = (
        _find_repeated_paragraphs(candidates, config).groupBy("doc_id").agg(word_ranges)
    )
    duplicates = checkpoint_to_storage(
        paragraphs.join(passages.drop("keys"), "doc_id", "full")
    )

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def compute_byte_spans(
        text: pa.Array, paragraphs: pa.Array, passages: pa.Array
    ) -> pa.Array:
        rows = zip(to_utf8_bytes(text), paragraphs.to_pylist(), passages.fill_null([]))
        spans = [
            _compute_removal_spans(
                text,
                paragraph_ranges or [],
                passage_starts.values.to_numpy(),
                config.min_words,
            )
            for text, paragraph_ranges, passage_starts in rows
        ]
        return pa.array(spans, _SPANS_TYPE)

    return duplicates.join(candidates.select("doc_id", "text"), "doc_id").select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        compute_byte_spans("text", "paragraphs", "positions").alias("spans"),
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove each row's spans from `text` and list them in a `removed_spans` column.

    Null text stays null, duplicate rows get the same result, and empty input produces empty output.
    Other columns pass through; an existing `removed_spans` column is replaced.
    """
    text = col("doc.text")
    doc_spans = col("cut.spans")
    join_condition = [
        col("doc.doc_id") == col("cut.doc_id"),
        xxhash64(text) == col("cut.text_hash"),
    ]

    def slice_bytes(start: Column, end: Column) -> Column:
        return substring(text.cast("binary"), start + 1, end - start).cast("string")

    keep_starts = array_prepend(doc_spans["end"], 0)
    keep_ends = array_append(doc_spans["start"], octet_length(text))
    remaining_text = array_join(zip_with(keep_starts, keep_ends, slice_bytes), "")
    output_columns = {
        "text": coalesce(remaining_text, text),
        "removed_spans": coalesce(doc_spans, array()),
    }
    passthrough = docs.drop(*output_columns)
    joined = docs.alias("doc").join(spans.alias("cut"), join_condition, "left")
    return joined.select(
        passthrough["*"], *(value.alias(name) for name, value in output_columns.items())
    )


def _extract_signatures(batch: pa.RecordBatch, config: PassageDedupConfig) -> Postings:
    """Return postings for LSH band keys and winnowing anchors.

    A band key's position is its paragraph index. An anchor's position is the bitwise complement of
    its word index, so the sign distinguishes the two.
    """
    hashed_docs = [
        list(map(word_hashes, text.split(b"\n")))
        for text in to_utf8_bytes(batch["text"])
    ]
    lines = [line for doc in hashed_docs for line in doc]
    words = np.concatenate(lines)
    line_lengths = np.array(list(map(len, lines)))
    n_lines = np.array(list(map(len, hashed_docs)))
    doc_ids = batch["doc_id"].to_numpy()

    is_long = line_lengths >= config.min_words
    n_shingles = line_lengths[is_long] - config.shingle_words + 1
    shingle_indices = concat_ranges(
        (np.cumsum(line_lengths) - line_lengths)[is_long], n_shingles
    )
    band_keys = config.banding.keys(
        hash_windows(words, config.shingle_words)[shingle_indices], n_shingles
    )
    line_locations = np.repeat(doc_ids, n_lines), concat_ranges(
        np.zeros_like(n_lines), n_lines
    )
    bands = Postings(
        band_keys.ravel(),
        *(np.repeat(column[is_long], band_keys.shape[1]) for column in line_locations),
    )

    n_words = np.add.reduceat(line_lengths, np.cumsum(n_lines) - n_lines)
    hashes = hash_windows(words, config.anchor_words)
    doc_ends = np.cumsum(n_words)
    minimizers = _find_minimizer_positions(hashes, config.anchor_reach + 1)
    doc_indices = np.searchsorted(doc_ends, minimizers, "right")
    anchors = Postings(
        hashes[minimizers],
        doc_ids[doc_indices],
        ~(minimizers - (doc_ends - n_words)[doc_indices]),
    )
    return Postings.joined(
        [bands, anchors.take(minimizers + config.anchor_words <= doc_ends[doc_indices])]
    )


def _find_minimizer_positions(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the indices of values that are the minimum of at least one sliding window."""
    if len(values) < window_size:
        return np.empty(0, int)
    minima = np.pad(
        sliding_reduce(values, window_size, np.minimum), window_size - 1, "edge"
    )
    return np.flatnonzero(values == sliding_reduce(minima, window_size, np.maximum))


def _hash_anchored_passages(
    batch: pa.RecordBatch, config: PassageDedupConfig
) -> Postings:
    """Hash every window of `min_words` words that contains an anchor shared with another document."""

    def build_doc_postings(doc_id: int, text: bytes, positions: np.ndarray) -> Postings:
        hashes = hash_windows(word_hashes(text), config.min_words)
        anchors = ~positions[positions < 0]
        starts = np.flatnonzero(
            _build_coverage_mask(
                len(hashes), anchors - config.anchor_reach, anchors + 1
            )
        )
        return Postings(hashes[starts], np.full(len(starts), doc_id), starts)

    doc_ids = batch["doc_id"].to_pylist()
    texts = to_utf8_bytes(batch["text"])
    positions = batch["positions"].to_numpy(zero_copy_only=False)
    return Postings.joined(map(build_doc_postings, doc_ids, texts, positions))


def _find_repeated_paragraphs(
    candidates: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Return the paragraphs whose cluster includes a paragraph from a document with a smaller id."""
    numerator, denominator = (
        Fraction(config.threshold).limit_denominator().as_integer_ratio()
    )

    def extract_paragraphs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            if rows := list(_iter_candidate_paragraphs(batch, config.shingle_words)):
                yield pa.record_batch(list(map(list, zip(*rows))), _PARAGRAPHS_SCHEMA)

    def is_similar(left: pa.Table, right: pa.Table, _: np.ndarray) -> np.ndarray:
        set_sizes = (
            pc.list_value_length(side["payload"]).to_numpy() for side in (left, right)
        )
        intersection_sizes = compute_intersection_sizes(
            left["payload"], right["payload"]
        )
        return (
            intersection_sizes * denominator
            >= (np.add.outer(*set_sizes) - intersection_sizes) * numerator
        )

    paragraphs = checkpoint_to_storage(
        candidates.mapInArrow(extract_paragraphs, from_arrow_schema(_PARAGRAPHS_SCHEMA))
    )
    distinct_paragraphs = paragraphs.groupBy("digest").agg(
        F.min(struct("doc_id", "first_word")).alias("node"),
        count("*").alias("copies"),
        first("bands").alias("bands"),
        first("payload").alias("payload"),
    )
    distinct_paragraphs = checkpoint_to_storage(
        distinct_paragraphs.withColumn("weight", F.size("payload"))
    )
    centrality_expr = "struct(size(bands) AS n_bands, copies) AS centrality"
    signatures = distinct_paragraphs.selectExpr(
        "node", centrality_expr, "explode(bands) AS signature"
    )
    grouped_nodes = distinct_paragraphs.drop("digest", "bands").join(
        group_by_signature(signatures), "node"
    )
    clusters = with_class(
        distinct_paragraphs.select("node", "digest"),
        spanning_links(checkpoint_to_storage(grouped_nodes), is_similar),
    )
    canonical_docs = checkpoint_to_storage(
        clusters.select("digest", col("component.doc_id").alias("keeper"))
    )
    return paragraphs.join(canonical_docs, "digest").where("doc_id > keeper")


def _iter_candidate_paragraphs(
    batch: pa.RecordBatch, shingle_words: int
) -> Iterator[tuple]:
    list_columns = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("keys", "positions")
    )
    rows = zip(batch["doc_id"].to_pylist(), to_utf8_bytes(batch["text"]), *list_columns)
    for doc_id, text, keys, positions in rows:
        keys, line_indices, lines = (
            keys[positions >= 0],
            positions[positions >= 0],
            text.split(b"\n"),
        )
        word_offsets = np.cumsum([0, *(len(line.split()) for line in lines)])
        run_boundaries = find_run_boundaries(line_indices)
        for line_index, bands in zip(
            line_indices[run_boundaries[:-1]], np.split(keys, run_boundaries[1:-1])
        ):
            words = word_hashes(lines[line_index])
            shingles = build_shingle_set(words, shingle_words)
            yield doc_id, word_offsets[line_index], len(words), xxh3_128_digest(
                shingles
            ), bands, shingles


def _build_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` that is true inside any of the half-open intervals."""
    start_counts, end_counts = (
        np.bincount(indices.clip(0, size), minlength=size + 1)
        for indices in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


def _compute_removal_spans(
    text: bytes, paragraph_ranges: list, passage_starts: np.ndarray, min_words: int
) -> list[tuple]:
    """Return the byte span and word count of each run of duplicate words.

    Each span includes the whitespace on one side, chosen to preserve line breaks.
    """
    byte_values = np.frombuffer(text, np.uint8)
    word_starts, word_ends = _find_true_runs(
        (byte_values != 32) & ((byte_values < 9) | (byte_values > 13))
    )
    paragraph_starts, paragraph_lengths = (
        np.array(paragraph_ranges, int).reshape(-1, 2).T
    )
    starts = np.append(paragraph_starts, passage_starts)
    ends = np.append(paragraph_starts + paragraph_lengths, passage_starts + min_words)
    gap_starts = np.append(0, word_ends)
    gap_ends = np.append(word_starts, len(text))
    spans = []
    for run_start, run_end in zip(
        *_find_true_runs(_build_coverage_mask(len(word_starts), starts, ends))
    ):
        at_line_start = (
            run_start == 0 or b"\n" in text[gap_starts[run_start] : gap_ends[run_start]]
        )
        byte_offsets = (
            gap_ends if at_line_start and run_end < len(word_starts) else gap_starts
        )
        spans.append(
            (byte_offsets[run_start], byte_offsets[run_end], run_end - run_start)
        )
    return spans


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start indices and exclusive end indices of the runs of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
