"""SentencePiece encoding and decoding, with large documents parallelized by a max-plus scan.

A large document is split into fixed-size chunks, regardless of token boundaries. Each chunk yields
a small transfer matrix, only the matrices are combined per document, and each chunk then backtraces
its own part of the best path. See `piece_lattice` for the algorithm. The ids match those of the
SentencePiece library, except for ties between equally likely unigram segmentations.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    first,
    flatten,
    length,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from membermix.llm.arrays import to_list_array
from membermix.llm.corpus import (
    get_shuffle_partitions,
    checkpoint_to_storage,
    configure_arrow_batch_size,
)
from membermix.llm.expressions import text_or_empty, sanitize_utf8
from membermix.llm.piece_lattice import (
    SPACE_MARKER,
    Chunk,
    compute_boundary_states,
    loaded_model,
)

_CHUNKS_SCHEMA = pa.schema(
    {
        "digest": pa.string(),
        "number": pa.int32(),
        "text": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


def encode_pieces(
    docs: DataFrame, model_path: str, chunk_chars: int = 32_768
) -> DataFrame:
    """Tokenize the full `text` of each row with the model at `model_path` and add an `ids` column.

    A text of up to `chunk_chars` characters fits in a single chunk, so it is encoded without a
    shuffle. The ids do not depend on `chunk_chars`.

    Null or empty text produces an empty list. Rows need no id and may be duplicated; identical
    large texts are encoded once. Empty input produces empty output. Other columns pass through; an
    existing `ids` column is replaced.
    """
    if chunk_chars < 1:
        raise ValueError("a chunk needs a character")
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_model = _broadcast_model(docs, model_path)

    @arrow_udf("array<int>")
    def encode_single_chunk(texts: pa.Array) -> pa.Array:
        model = loaded_model(broadcast_model.value)
        return _to_int_list_array(
            [model.word_ids(model.normalize(text)) for text in texts.to_pylist()]
        )

    is_large = length(text_or_empty()) > chunk_chars
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each use of its result.
    encode_udf = encode_single_chunk.asNondeterministic()
    encoded_small = (
        docs.drop("ids").where(~is_large).withColumn("ids", encode_udf(sanitize_utf8()))
    )
    large_docs = docs.drop("ids").where(is_large).alias("doc")
    encoded_large = checkpoint_to_storage(
        _encode_chunks(
            _split_into_chunks(large_docs, broadcast_model, chunk_chars),
            broadcast_model,
        )
    )
    join_condition = sha2("doc.text", 256) == col("scan.digest")
    return encoded_small.union(
        large_docs.join(encoded_large.alias("scan"), join_condition).select(
            "doc.*", "scan.ids"
        )
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the `ids` of each row into a `text` column, replacing any existing one.

    Decoding inverts encoding up to the model's normalization, which treats U+2581 as a space. A
    null list decodes to an empty string. Null, control and out-of-vocabulary ids are skipped, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_model = _broadcast_model(df, model_path)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        model = loaded_model(broadcast_model.value)
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        is_invalid = (flat_ids < 0) | (flat_ids >= len(model.surfaces))
        surfaces = model.surfaces.take(pa.array(flat_ids, mask=is_invalid)).fill_null(
            b""
        )
        offsets = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_numpy()])
        raw_texts = pc.binary_join(to_list_array(surfaces, offsets), b"").to_pylist()
        dummy_prefix = b" " if model.normalize("a").startswith(SPACE_MARKER) else b""
        decoded_texts = [
            text.removeprefix(dummy_prefix).decode(errors="replace")
            for text in raw_texts
        ]
        return pa.array(decoded_texts, pa.string())

    return df.withColumn("text", decode_ids("ids"))


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())


def _split_into_chunks(
    large_docs: DataFrame, broadcast_model: Broadcast, chunk_chars: int
) -> DataFrame:
    """Split each distinct text into chunks and repartition them across all tasks.

    Each chunk includes context on both sides, up to the length of the longest piece.
    """

    def generate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = loaded_model(broadcast_model.value)
        for row in (row for batch in batches for row in batch.to_pylist()):
            text = model.normalize(row["text"])
            for chunk_index, start in enumerate(
                range(0, max(1, len(text)), chunk_chars)
            ):
                end = min(start + chunk_chars, len(text))
                context_start = max(0, start - model.longest)
                text_with_context = text[context_start : end + model.longest]
                values = (
                    row["digest"],
                    chunk_index,
                    text_with_context,
                    start - context_start,
                    end - context_start,
                )
                yield pa.record_batch([[value] for value in values], _CHUNKS_SCHEMA)

    digest = sha2("text", 256).alias("digest")
    distinct_texts = large_docs.groupBy(digest).agg(
        first(sanitize_utf8()).alias("text")
    )
    chunks = distinct_texts.mapInArrow(
        generate_chunks, from_arrow_schema(_CHUNKS_SCHEMA)
    )
    return checkpoint_to_storage(
        chunks.repartition(get_shuffle_partitions(large_docs), "digest", "number")
    )


def _encode_chunks(chunks: DataFrame, broadcast_model: Broadcast) -> DataFrame:
    def build_lattices(rows: pa.StructArray) -> Iterator[Chunk]:
        return (
            Chunk(loaded_model(broadcast_model.value), **row)
            for row in rows.to_pylist()
        )

    @arrow_udf("array<array<double>>")
    def compute_transfer_matrix(chunk: pa.Array) -> pa.Array:
        return pa.array(
            [lattice.transfer_matrix() for lattice in build_lattices(chunk)]
        )

    @arrow_udf("array<int>")
    def find_best_states(matrices: pa.Array) -> pa.Array:
        boundary_states = [
            compute_boundary_states(list(map(np.array, doc_matrices)))
            for doc_matrices in matrices.to_pylist()
        ]
        return _to_int_list_array(boundary_states)

    @arrow_udf("array<int>")
    def backtrace(chunk: pa.Array, endpoints: pa.Array) -> pa.Array:
        lattices_with_states = zip(build_lattices(chunk), endpoints.to_pylist())
        return _to_int_list_array(
            [lattice.ids(*states) for lattice, states in lattices_with_states]
        )

    def collect_in_chunk_order(df: DataFrame, col_name: str) -> DataFrame:
        ordered_values = sort_array(collect_list(struct("number", col_name)))[col_name]
        return df.groupBy("digest").agg(ordered_values.alias(col_name))

    chunk = struct("text", "start", "end")
    matrices = collect_in_chunk_order(
        chunks.withColumn("matrix", compute_transfer_matrix(chunk)), "matrix"
    )
    states = matrices.select("digest", find_best_states("matrix").alias("states"))
    state_pairs = transform("states", lambda _, index: F.slice("states", index + 1, 2))
    endpoints = checkpoint_to_storage(
        states.select("digest", posexplode(state_pairs).alias("number", "ends"))
    )
    encoded_chunks = chunks.join(endpoints, ["digest", "number"]).withColumn(
        "ids", backtrace(chunk, "ends")
    )
    return collect_in_chunk_order(encoded_chunks, "ids").withColumn(
        "ids", flatten("ids")
    )


def _to_int_list_array(lists: list[list[int]]) -> pa.ListArray:
    return pa.array(lists, pa.list_(pa.int32()))
