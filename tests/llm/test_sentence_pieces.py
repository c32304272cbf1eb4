import random
import struct
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from membermix.llm.corpus import resolve_tokenizer_path
from membermix.llm.piece_lattice import (
    SPACE_MARKER,
    Chunk,
    PieceModel,
    compute_boundary_states,
)
from membermix.llm.queries import PIECE_MODEL_FILE
from membermix.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.llm.support import make_documents_df, sorted_rows, generate_text


def build_unigram_model() -> bytes:
    """Build a serialized unigram model with random scores for short strings over "abc"."""

    def serialize_piece(text: str, score: float, kind: int = 1) -> bytes:
        encoded = text.encode()
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(encoded),
            encoded,
            struct.pack("<f", score),
            kind,
        )
        return b"\x0a%c%s" % (len(fields), fields)

    rng = random.Random(0)
    ngrams = [
        "".join(chars) for size in (1, 2, 3) for chars in product("abc", repeat=size)
    ]
    pieces = [SPACE_MARKER, *ngrams, *(SPACE_MARKER + ngram for ngram in ngrams)]
    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(text, -rng.uniform(2, 9)) for text in pieces
    )


@cache
def models(kind: str) -> tuple[PieceModel, SentencePieceProcessor]:
    data = (
        build_unigram_model()
        if kind == "unigram"
        else Path(resolve_tokenizer_path(PIECE_MODEL_FILE)).read_bytes()
    )
    return PieceModel(data), SentencePieceProcessor(model_proto=data)


def encode_in_chunks(model: PieceModel, text: str, chunk_size: int) -> list[int]:
    normalized = model.normalize(text)
    starts = range(0, max(1, len(normalized)), chunk_size)
    chunks = [
        Chunk(model, normalized, start, min(start + chunk_size, len(normalized)))
        for start in starts
    ]
    states = compute_boundary_states(
        [np.array(chunk.transfer_matrix()) for chunk in chunks]
    )
    return sum(map(Chunk.ids, chunks, states, states[1:]), [])


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            [*"aaeth=-   \n\ré梦🦜", SPACE_MARKER, "tion", "the", "====", "     "]
        )
    ),
    st.integers(1, 24),
)
def test_bpe_encoding_matches_sentencepiece_for_any_chunk_size(parts, chunk_size):
    model, reference = models("bpe")
    assert encode_in_chunks(model, "".join(parts), chunk_size) == reference.encode(
        "".join(parts)
    )


@settings(deadline=None, max_examples=400)
@given(st.text("abc  z", max_size=60), st.integers(1, 12))
def test_unigram_encoding_finds_most_likely_path_for_any_chunk_size(text, chunk_size):
    model, reference = models("unigram")
    actual = encode_in_chunks(model, text, chunk_size)
    expected = reference.encode(text)
    assert sorted(actual) == sorted(expected)
    assert reference.decode(actual) == reference.decode(expected)


def test_boundary_states_match_brute_force_optimum():
    rng = np.random.default_rng(0)
    widths = [1, 3, 2, 4, 1, 3, 2, 3]
    matrices = [rng.normal(size=shape) for shape in zip(widths, widths[1:])]

    def score(states: tuple) -> float:
        return sum(matrix[a, b] for matrix, a, b in zip(matrices, states, states[1:]))

    assert tuple(compute_boundary_states(matrices)) == max(
        product(*map(range, widths)), key=score
    )


@pytest.mark.parametrize("chunk_chars", [37, 32_768])
def test_document_encoding_matches_sentencepiece_and_round_trips(spark, chunk_chars):
    path, (_, reference) = resolve_tokenizer_path(PIECE_MODEL_FILE), models("bpe")
    texts = [
        None,
        "",
        " ",
        "  two  spaces\n\tand\r\n🦜 </s>",
        "=" * 500,
        " " * 100,
        "梦想" * 90,
    ]
    texts += [
        generate_text("giant", 8000),
        generate_text("no spaces", 300).replace(" ", ""),
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, texts[8])]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"digest": lit("own"), "ids": lit(0)}
    )
    decoded_df = decode_pieces(encode_pieces(docs_df, path, chunk_chars), path)
    assert sorted_rows(decoded_df) == sorted_rows(
        [
            (doc_id, text or "", "own", reference.encode(text or ""))
            for doc_id, text in rows
        ]
    )


def test_decoding_skips_null_control_and_out_of_range_ids(spark):
    _, reference = models("bpe")
    id_lists = [
        None,
        [],
        [1, *reference.encode("hi"), None, -4, 10**6, 2],
        [reference["<0xFF>"]],
    ]
    df = spark.createDataFrame(list(enumerate(id_lists)), "n int, ids array<int>")
    decoded_df = decode_pieces(df, resolve_tokenizer_path(PIECE_MODEL_FILE)).sort("n")
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "",
        "hi",
        "\N{REPLACEMENT CHARACTER}",
    ]
