from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from membermix.llm import token_ids
from membermix.llm.corpus import resolve_tokenizer_path
from membermix.llm.packing import (
    BestFitPacker,
    Piece,
    assemble_sequences,
    pack_documents,
)
from membermix.llm.queries import PACKING_TOKENIZER_FILE
from tests.llm.support import make_documents_df, sorted_rows, generate_text

EDGE_CASE_PARTS = [
    *"ab~'s.7 \n\t\x1c\x85\xa0İΣé梦🦜",
    "\N{COMBINING ACUTE ACCENT}",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_PARTS)).map("".join)


@cache
def tokenizers_of(name: str) -> tuple[token_ids.TokenEncoder, Tokenizer]:
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text("utf-8")
    return token_ids.TokenEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(
    text: str | None, name: str = PACKING_TOKENIZER_FILE
) -> list[int]:
    return tokenizers_of(name)[1].encode(text or "", add_special_tokens=False).ids


def numbers(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def packed_lengths(packer: BestFitPacker, lengths: list[int]) -> list[list[int]]:
    pieces = (Piece(0, length, 0, memoryview(bytes(4 * length))) for length in lengths)
    return [
        [piece.length for piece in window.pieces] for window in packer.windows(pieces)
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.none() | st.text() | EDGE_CASE_TEXTS))
def test_token_ids_match_reference_tokenizer(name, texts):
    encoded = tokenizers_of(name)[0].encode(pa.array(texts, pa.string()))
    assert list(map(numbers, encoded)) == [
        reference_token_ids(text, name) for text in texts
    ]


def test_token_ids_stay_correct_when_full_word_cache_resets(monkeypatch):
    monkeypatch.setattr(token_ids, "CACHE_BYTES", 1000)
    for seed in range(3):
        (encoded,) = tokenizers_of(PACKING_TOKENIZER_FILE)[0].encode(
            pa.array([generate_text(seed, 900)])
        )
        assert numbers(encoded) == reference_token_ids(generate_text(seed, 900))


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = BestFitPacker(capacity=10, open_windows=2, max_padding=10)
    assert packed_lengths(packer, [5, 7, 2, 6, 4, 3]) == [[7, 2], [6, 4], [5, 3]]


@given(st.lists(st.integers(1, 70)), st.integers(1, 5), st.integers(0, 4))
def test_at_most_one_window_exceeds_max_padding(lengths, open_windows, max_padding):
    sizes = sorted(
        map(sum, packed_lengths(BestFitPacker(32, open_windows, max_padding), lengths))
    )
    assert sum(sizes) == sum(lengths)
    assert all(32 - max_padding <= size <= 32 for size in sizes[1:])


def test_every_token_is_packed_exactly_once_without_gaps(spark):
    texts = {-1: None, -2: generate_text("long", 5000)} | {
        n: generate_text(n, n % 50) for n in range(300)
    }
    docs = (
        make_documents_df(spark, list(texts.items()))
        .withColumn("ids", lit(0))
        .repartition(11)
    )
    packer = BestFitPacker(capacity=64, open_windows=4, max_padding=1, fan_in=3)
    pieces = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER_FILE), 1, packer
    )

    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for row in pieces.sort("start").collect():
        assert row.start == len(by_document[row.doc_id])
        assert row.doc_tokens == len(reference_token_ids(texts[row.doc_id])) + 1
        by_document[row.doc_id] += numbers(row.ids)
    assert by_document == {
        doc_id: [*reference_token_ids(text), 1] for doc_id, text in texts.items()
    }
    for row in pieces.sort("offset").collect():
        assert (row.offset, row.length) == (
            len(by_sequence[row.sequence_id]),
            len(row.ids) // 4,
        )
        by_sequence[row.sequence_id] += numbers(row.ids)
    assert set(sorted(map(len, by_sequence.values()))[1:]) == {63, 64}

    for row in assemble_sequences(pieces, pad_id=70_000, capacity=64).collect():
        ids = by_sequence.pop(row.sequence_id)
        padding = 0 if len(ids).bit_count() == 1 else 64 - len(ids)
        assert numbers(row.ids) == ids + [70_000] * padding
    assert not by_sequence


def test_packs_all_rows_with_null_or_duplicate_ids(spark):
    docs = make_documents_df(spark, [(None, "a"), (1, "a"), (1, "a"), (1, "b")])
    pieces = pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER_FILE), 1)
    assert sorted_rows(pieces.select("doc_id", "length")) == [(1, 2)] * 3 + [(None, 2)]
    (sequence,) = assemble_sequences(pieces, pad_id=0).collect()
    assert (sequence.offsets, len(numbers(sequence.ids))) == ([0, 2, 4, 6], 8)
