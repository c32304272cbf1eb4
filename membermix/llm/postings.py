"""Detection of hashes that occur in more than one document of a corpus.

There is roughly one hash per word, so postings are shuffled as packed arrays rather than as rows.
They are partitioned by key, filtered to duplicates, and then repartitioned by document. Postings
already confirmed as duplicates within their batch (`proven`) are not routed by key and just pass
through another bucket. This limits skew: even for a hot key, the key's bucket receives postings
from only one document per batch.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from membermix.llm.arrays import to_list_array, find_run_boundaries, split_text_batches
from membermix.llm.corpus import get_shuffle_partitions

# Target bucket size. Each task holds one bucket in memory.
POSTINGS_PER_BUCKET = 1_000_000

_PACKED_SCHEMA = (
    "bucket int, proven boolean, key binary, doc_id binary, position binary"
)
_PER_DOCUMENT_SCHEMA = "doc_id long, keys array<long>, positions array<int>"
_POSTING_DTYPES = {"key": np.int64, "doc_id": np.int64, "position": np.int32}


class Postings(NamedTuple):
    """Parallel arrays recording that hash `key` occurs in `doc_id` at `position`."""

    key: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray

    def take(self, indexer: np.ndarray) -> "Postings":
        return Postings(*(values[indexer] for values in self))

    @classmethod
    def joined(cls, parts: Iterable["Postings"]) -> "Postings":
        empty = cls(*(np.empty(0, dtype) for dtype in _POSTING_DTYPES.values()))
        columns = zip(zip(empty, *parts), _POSTING_DTYPES.values())
        return cls(*(np.concatenate(arrays, dtype=dtype) for arrays, dtype in columns))


def find_duplicate_postings(
    docs: DataFrame,
    extract_postings: Callable[[pa.RecordBatch], Postings],
    estimated_postings: int,
    include_first: bool = True,
) -> DataFrame:
    """For each `doc_id`, return the `keys` that also occur in another document and their `positions`.

    `docs` must have unique, non-null ids and a `text` column. `extract_postings` returns the
    postings for a batch of rows, and `estimated_postings` is their approximate total count. If
    `include_first` is false, a key is reported only if it also occurs in a document with a smaller
    id. Documents with no such keys are omitted.
    """
    n_buckets = max(
        get_shuffle_partitions(docs), -(-estimated_postings // POSTINGS_PER_BUCKET)
    )

    def extract_and_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            postings = extract_postings(batch)
            is_repeat, is_shared = _flag_duplicate_keys(postings)
            unconfirmed = postings.take(~is_repeat)
            confirmed = postings.take(is_shared if include_first else is_repeat)
            yield _pack_postings(unconfirmed, unconfirmed.key, n_buckets, False)
            yield _pack_postings(confirmed, confirmed.doc_id, n_buckets, True)

    def filter_to_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        unconfirmed_parts = []
        for batch in batches:
            is_confirmed = batch["proven"].to_numpy(zero_copy_only=False)
            unconfirmed_parts.append(_unpack_postings(batch.filter(~is_confirmed)))
            yield batch.filter(is_confirmed)
        postings = Postings.joined(unconfirmed_parts)
        unconfirmed_parts.clear()
        is_repeat, is_shared = _flag_duplicate_keys(postings)
        postings = postings.take(is_shared if include_first else is_repeat)
        yield _pack_postings(postings, postings.doc_id, n_buckets, True)

    # Sort so that a retried task sees the same batches and routes its postings to the same buckets.
    by_key = docs.sortWithinPartitions("doc_id").mapInArrow(
        extract_and_bucket, _PACKED_SCHEMA
    )
    by_document = by_key.repartitionById(n_buckets, "bucket").mapInArrow(
        filter_to_duplicates, _PACKED_SCHEMA
    )
    return by_document.repartitionById(n_buckets, "bucket").mapInArrow(
        _group_by_document, _PER_DOCUMENT_SCHEMA
    )


def _flag_duplicate_keys(postings: Postings) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each key occurs under a smaller `doc_id`, and under any other."""
    order = np.argsort(postings.key)
    bounds = find_run_boundaries(postings.key[order])
    doc_ids = postings.doc_id[order]
    min_doc_ids, max_doc_ids = (
        ufunc.reduceat(doc_ids, bounds[:-1]) for ufunc in (np.minimum, np.maximum)
    )
    is_repeat, is_shared = np.empty((2, len(order)), bool)
    is_repeat[order] = doc_ids > np.repeat(min_doc_ids, np.diff(bounds))
    is_shared[order] = np.repeat(min_doc_ids < max_doc_ids, np.diff(bounds))
    return is_repeat, is_shared


def _group_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    postings = Postings.joined(map(_unpack_postings, batches))
    postings = postings.take(np.argsort(postings.key))
    postings = postings.take(np.lexsort((postings.position, postings.doc_id)))
    postings = postings.take(find_run_boundaries(*postings)[:-1])
    bounds = find_run_boundaries(postings.doc_id)
    keys = to_list_array(postings.key, bounds)
    positions = to_list_array(postings.position, bounds)
    yield pa.record_batch(
        dict(doc_id=postings.doc_id[bounds[:-1]], keys=keys, positions=positions)
    )


def _pack_postings(
    postings: Postings, partition_keys: np.ndarray, n_buckets: int, is_confirmed: bool
) -> pa.RecordBatch:
    """Pack postings into one row per bucket, assigned by a multiplicative hash of `partition_keys`."""
    hashes = partition_keys.view(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    ) >> np.uint64(32)
    bucket_ids = (hashes * np.uint64(n_buckets) >> np.uint64(32)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bounds = find_run_boundaries(bucket_ids[order])
    columns = {
        "bucket": bucket_ids[order[bounds[:-1]]].astype(np.int32),
        "proven": np.full(len(bounds) - 1, is_confirmed),
    }
    for name, values in zip(_POSTING_DTYPES, postings.take(order)):
        offsets = (bounds * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
    return pa.record_batch(columns)


def _unpack_postings(batch: pa.RecordBatch) -> Postings:
    buffers = (b"".join(batch[name].to_pylist()) for name in _POSTING_DTYPES)
    return Postings(*map(np.frombuffer, buffers, _POSTING_DTYPES.values()))
