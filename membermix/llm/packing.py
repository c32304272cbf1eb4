"""Online best-fit bin packing of tokenized documents into training sequences, in bounded memory.

Each partition keeps a fixed number of windows (bins) open. A document is added to the window with
the tightest fit; if none has room, the fullest window is emitted and a new one is opened. At the end
of the partition, underfilled windows are merged until at most one remains. These leftovers are then
repacked with a bounded fan-in per task, so padding does not grow with the number of partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched, count
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from membermix.llm.corpus import checkpoint_to_storage, configure_arrow_batch_size
from membermix.llm.expressions import sanitize_utf8
from membermix.llm.token_ids import ID_BYTES, loaded_encoder
from membermix.runtime import repartition_if_needed

# A sequence id encodes the merge level, the task id within that level, and a per-task counter.
_LEVEL_SHIFT, _TASK_SHIFT = 58, 30

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "ids": pa.binary(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "merge_group": pa.int64(),
    }
)
_FREE_SPACE_KEY = attrgetter("free")


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        head = self.ids[: length * ID_BYTES]
        tail = self.ids[length * ID_BYTES :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=tail
        )


@dataclass
class Window:
    free: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> "Window":
        self.pieces.append(piece)
        self.free -= piece.length
        return self


@dataclass(frozen=True)
class BestFitPacker:
    """Best-fit packer for sequences of `capacity` tokens, with up to `open_windows` open at a time.

    A window with more than `max_padding` free slots is underfilled (see `is_loose`). Before it is
    evicted, it is filled with a prefix of the current document. If `max_padding` equals `capacity`,
    only documents longer than `capacity` are split. Each merge task repacks the leftovers of up to
    `fan_in` upstream tasks.
    """

    capacity: int = 2048
    open_windows: int = 64
    max_padding: int = 16
    fan_in: int = 1024

    def __post_init__(self):
        if (
            self.capacity < 1
            or self.open_windows < 1
            or self.max_padding < 0
            or self.fan_in < 2
        ):
            raise ValueError(f"sizes out of range: {self}")

    def windows(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack `pieces` and yield each completed window. Only the last can be underfilled."""
        leftovers = []
        for window in self._best_fit(pieces, self.open_windows):
            if self.is_loose(window):
                leftovers += window.pieces
            else:
                yield window
        yield from self._best_fit(leftovers, 1)

    def is_loose(self, window: Window) -> bool:
        return window.free > self.max_padding

    def _best_fit(
        self, pieces: Iterable[Piece], max_open_windows: int
    ) -> Iterator[Window]:
        open_windows: list[Window] = []
        for piece in pieces:
            while piece.length >= self.capacity:
                head, piece = piece.cut(self.capacity)
                yield Window(self.capacity).add(head)
            if not piece.length:
                continue
            if (
                len(open_windows) == max_open_windows
                and open_windows[-1].free < piece.length
            ):
                fullest = open_windows.pop(0)
                if self.is_loose(fullest):
                    head, piece = piece.cut(fullest.free)
                    fullest.add(head)
                yield fullest
            best_fit_idx = bisect_left(open_windows, piece.length, key=_FREE_SPACE_KEY)
            window = (
                open_windows.pop(best_fit_idx)
                if best_fit_idx < len(open_windows)
                else Window(self.capacity)
            )
            insort(open_windows, window.add(piece), key=_FREE_SPACE_KEY)
        yield from open_windows


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    packer: BestFitPacker = BestFitPacker(),
) -> DataFrame:
    """Tokenize and pack `docs`; return one row per piece, with its `sequence_id` and `offset`.

    Each `text` is encoded with the given `tokenizers` file and terminated with `end_id`, for a
    total of `doc_tokens` tokens. A piece's `ids` contains `length` of these, beginning at `start`,
    as little-endian unsigned 32-bit integers. At most one sequence exceeds the packer's
    `max_padding`. Sequence ids are unique but not consecutive.

    A null or empty text is encoded as just `end_id`. Every row is packed, even if its `doc_id` is
    null or duplicated. Other columns are ignored. Empty input produces empty output. Each merge
    level is checkpointed before the next reads it, so task retries cannot duplicate a piece.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = repartition_if_needed(
        docs.select(col("doc_id").cast("long"), sanitize_utf8().alias("text"))
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    end_id_bytes = end_id.to_bytes(ID_BYTES, "little")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encode = loaded_encoder(tokenizer_broadcast.value).encode
        for batch in batches:
            for doc_id, encoded in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"])
            ):
                ids = memoryview(encoded + end_id_bytes)
                yield Piece(doc_id, len(ids) // ID_BYTES, 0, ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _assign_to_windows(
            tokenize(batches), packer, 0, TaskContext.get().partitionId()
        )

    levels = [
        checkpoint_to_storage(
            texts.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))
        )
    ]
    while (
        max_merge_group := levels[-1].agg(F.max("merge_group")).first()[0]
    ) is not None:
        levels.append(
            checkpoint_to_storage(
                _repack_underfilled_windows(
                    levels[-1], packer, len(levels), max_merge_group == 0
                )
            )
        )
    return (
        reduce(DataFrame.union, levels).where("merge_group IS NULL").drop("merge_group")
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence, with `n_tokens`, `ids`, and its pieces' `doc_ids` and `offsets`.

    `ids` is padded to `capacity` unless `n_tokens` is already a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    n_tokens = col("n_tokens")
    n_pad_tokens = (
        when(bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    padding = unhex(
        repeat(lit(pad_id.to_bytes(ID_BYTES, "little").hex()), n_pad_tokens)
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        concat(concatenated_ids, padding).alias("ids"),
    )


def _repack_underfilled_windows(
    pieces: DataFrame, packer: BestFitPacker, level: int, is_last_level: bool
) -> DataFrame:
    def repack_group(group: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
        rows = group.sort_by(sort_keys).select(Piece._fields).to_pylist()
        sorted_pieces = (Piece(**row | {"ids": memoryview(row["ids"])}) for row in rows)
        task_id = group["merge_group"][0].as_py()
        return pa.Table.from_batches(
            _assign_to_windows(sorted_pieces, packer, level, task_id, is_last_level)
        )

    leftovers = pieces.where("merge_group IS NOT NULL")
    return leftovers.groupBy("merge_group").applyInArrow(repack_group, pieces.schema)


def _assign_to_windows(
    pieces: Iterable[Piece],
    packer: BestFitPacker,
    level: int,
    task_id: int,
    is_last_level: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Pack pieces into windows. Underfilled windows get a `merge_group`, except at the last level."""

    def generate_rows() -> Iterator[tuple]:
        sequence_ids = count(level << _LEVEL_SHIFT | task_id << _TASK_SHIFT)
        for sequence_id, window in zip(sequence_ids, packer.windows(pieces)):
            needs_repack = packer.is_loose(window) and not is_last_level
            offset = 0
            merge_group = task_id // packer.fan_in if needs_repack else None
            for piece in window.pieces:
                yield *piece[:-1], bytes(
                    piece.ids
                ), piece.length, sequence_id, offset, merge_group
                offset += piece.length

    for rows in batched(generate_rows(), 1000):
        yield pa.record_batch(list(map(list, zip(*rows))), _PIECES_SCHEMA)
