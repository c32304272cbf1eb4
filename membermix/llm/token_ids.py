"""Encode text with a `tokenizers` file into little-endian unsigned 32-bit token ids."""

from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4

# The word cache is reset once it reaches this size.
CACHE_BYTES = 96 << 20

_WORDS_PER_CALL = 200
_SEPARATOR = " ~ "
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})


class TokenEncoder:
    """Encodes text into token ids without adding special tokens.

    A tokenizer with an end-of-word suffix discards whitespace, so a word's ids do not depend on its
    context. For such tokenizers the ids are cached per word, since a small set of words makes up
    most of a corpus.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = bool(getattr(self._tokenizer.model, "end_of_word_suffix", None))
        self._separator_ids = self._ids(_SEPARATOR)
        self._known = _WORD_CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. Null text is treated as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self._by_word:
            return [self._ids(text).tobytes() for text in texts.to_pylist()]
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._looked_up(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _looked_up(self, words: pa.Array) -> pa.Array:
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        batches = batched(cache_misses.to_pylist(), _WORDS_PER_CALL)
        new_entries = pa.table(
            [cache_misses, [ids for batch in batches for ids in self._word_ids(batch)]],
            _WORD_CACHE_SCHEMA,
        )
        retained_entries = (
            self._known if self._known.nbytes < CACHE_BYTES else cache_hits
        )
        self._known = pa.concat_tables([retained_entries, new_entries])
        lookup_table = pa.concat_tables([cache_hits, new_entries])
        return (
            lookup_table["ids"]
            .take(pc.index_in(words, lookup_table["word"]))
            .combine_chunks()
        )

    def _word_ids(self, words: tuple[str, ...]) -> list[bytes]:
        """Encode the words in one tokenizer call and split the ids on a separator token.

        Falls back to one call per word if the separator is not a single token or occurs in the words.
        """
        ids = self._ids(_SEPARATOR.join(words))
        separator_indices = (
            np.flatnonzero(ids == self._separator_ids)
            if len(self._separator_ids) == 1
            else None
        )
        if separator_indices is None or len(separator_indices) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        packed_ids = ids.tobytes()
        end_offsets = [*(separator_indices * ID_BYTES).tolist(), ids.nbytes]
        return [
            packed_ids[prev_end + ID_BYTES : end]
            for prev_end, end in zip([-ID_BYTES, *end_offsets], end_offsets)
        ]

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")


@lru_cache(maxsize=1)
def loaded_encoder(vocabulary: str) -> TokenEncoder:
    """Return a cached encoder so that all tasks on a worker reuse it and its word cache."""
    return TokenEncoder(vocabulary)
