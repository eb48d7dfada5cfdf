"""Harmonic bin packing of tokenized documents into training sequences.

See Lee and Lee, "A simple on-line bin-packing algorithm", 1985. A piece's size class is the largest configured ``k``
for which ``k`` such pieces fit in a sequence. Each sequence holds exactly ``k`` pieces of one class, so workers fill
sequences independently, without shuffling token ids. Only the few pieces left over at the end of a partition are
pooled with those of adjacent partitions.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.llm.arrays import (
    counts_to_offsets,
    run_start_mask,
    counts_to_segment_ids,
    concat_ranges,
)
from tallystar.llm.frames import stored, restore_input_columns
from tallystar.llm.texts import iter_blocks
from tallystar.llm.tokens import Encoder

WORKERS_PER_POOL = 16

_RESULT_COLUMNS = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
_PIECE_SCHEMA = "start long, length long, ids binary, doc_tokens long, per_sequence long, sequence_id long, offset long"
_NUMBER_BITS = 32


@dataclass(frozen=True)
class HarmonicClasses:
    """Size classes for sequences of ``capacity`` tokens. ``per_sequence`` lists each class's pieces per sequence.

    A piece that would need more than ``max_padding`` tokens of padding is split to fill the next smaller slot.
    With ``max_padding=capacity``, only documents longer than a sequence are split.
    """

    capacity: int = 1024
    per_sequence: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 8, 12, 16, 32, 64)
    max_padding: int = 16

    def __post_init__(self) -> None:
        if self.capacity < 1 or min(self.per_sequence) != 1 or self.max_padding < 0:
            raise ValueError(
                "Packing needs a positive capacity, a class of one piece and no negative padding."
            )

    def cut(
        self, token_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split documents into pieces and return each piece's document index, length and size class, in token order."""
        size_classes = np.array(
            sorted(
                (count for count in self.per_sequence if count <= self.capacity),
                reverse=True,
            )
        )
        slot_sizes = self.capacity // size_classes
        full_counts, remainders = np.divmod(token_counts, self.capacity)
        doc_indices = [counts_to_segment_ids(full_counts)]
        lengths = [np.full(full_counts.sum(), self.capacity)]
        while len(pending_docs := np.flatnonzero(remainders)):
            remaining = remainders[pending_docs]
            slot = np.searchsorted(slot_sizes, remaining)
            piece_lengths = np.where(
                (slot_sizes[slot] - remaining <= self.max_padding) | (slot == 0),
                remaining,
                slot_sizes[slot - 1],
            )
            doc_indices.append(pending_docs)
            lengths.append(piece_lengths)
            remainders[pending_docs] -= piece_lengths
        doc_indices = np.concatenate(doc_indices)
        lengths = np.concatenate(lengths)
        order = np.argsort(doc_indices, kind="stable")
        return (
            doc_indices[order],
            lengths[order],
            size_classes[np.searchsorted(slot_sizes, lengths[order])],
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    size_classes: HarmonicClasses = HarmonicClasses(),
    eos_token_id: int = 0,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and assign every token to exactly one sequence.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. The result has one row per piece, with the
    pass-through columns in ``carry`` and:

    - ``start``, ``length`` and ``doc_tokens``: its token range within the document, and the document's token count;
    - ``ids``: its token ids as little-endian unsigned 32-bit integers;
    - ``sequence_id`` and ``offset``: its position in a sequence, which is filled contiguously from 0.

    Sequence ids increase in input order but are not consecutive. A null or empty text yields only ``eos_token_id``.
    Long texts span as many sequences as needed. Duplicate rows are each packed. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        # Each worker loads a broadcast once, so an encoder cached in it is reused across the worker's tasks.
        tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
            {"definition": file.read()}
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << _NUMBER_BITS
        pending: list[pa.RecordBatch] = []
        for block in iter_blocks(batches):
            if "encoder" not in tokenizer_broadcast.value:
                os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
                tokenizer_broadcast.value["encoder"] = Encoder(
                    tokenizer_broadcast.value["definition"]
                )
            token_ids, token_counts = tokenizer_broadcast.value["encoder"].encode(
                block["text"]
            )
            pieces = _split_into_pieces(
                block["row"],
                np.insert(token_ids, np.cumsum(token_counts), eos_token_id),
                token_counts + 1,
                size_classes,
                next_id,
            )
            next_id += len(pieces)
            packed, leftovers = _fill_sequences(pa.concat_batches([*pending, pieces]))
            pending = [leftovers]
            yield packed
        yield from pending

    texts = docs.select(
        F.struct(*[F.col(name).alias(f"given_{name}") for name in carry]).alias("row"),
        "text",
    )
    pieces = stored(
        texts.mapInArrow(
            pack_partition,
            StructType([texts.schema["row"], *StructType.fromDDL(_PIECE_SCHEMA)]),
        )
    )
    is_packed = F.col("offset").isNotNull()
    packed = pieces.filter(is_packed).unionByName(
        _pack_leftovers(pieces.filter(~is_packed))
    )
    return restore_input_columns(
        packed.select("row.*", *_RESULT_COLUMNS), *_RESULT_COLUMNS
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded token ``ids`` and its piece ``lengths`` for masking."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _split_into_pieces(
    rows: pa.Array,
    token_ids: np.ndarray,
    token_counts: np.ndarray,
    size_classes: HarmonicClasses,
    first_id: int,
) -> pa.RecordBatch:
    """Split documents into unassigned pieces with unique ids. A sequence later inherits the id of its first piece."""
    doc_indices, lengths, per_sequence = size_classes.cut(token_counts)
    offsets = counts_to_offsets(lengths)
    buffers = [
        None,
        pa.array(4 * offsets, pa.int32()).buffers()[1],
        pa.py_buffer(token_ids.astype("<u4")),
    ]
    return pa.record_batch(
        {
            "row": rows.take(doc_indices),
            "start": offsets[:-1] - counts_to_offsets(token_counts)[doc_indices],
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            "doc_tokens": token_counts[doc_indices],
            "per_sequence": per_sequence,
            "sequence_id": first_id + np.arange(len(lengths)),
            "offset": pa.nulls(len(lengths), pa.int64()),
        }
    )


def _fill_sequences(pieces: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Pack pieces into full sequences by size class and return the packed pieces and the leftovers."""
    order = np.argsort(pieces["per_sequence"].to_numpy(), kind="stable")
    per_sequence = pieces["per_sequence"].to_numpy()[order]
    class_counts = np.diff(
        np.flatnonzero(run_start_mask(per_sequence)), append=len(order)
    )
    ranks = concat_ranges(0, class_counts)
    in_full_sequence = (
        ranks < np.repeat(class_counts, class_counts) // per_sequence * per_sequence
    )
    packed = pieces.take(order[in_full_sequence])
    first_indices = np.arange(len(packed)) - (ranks % per_sequence)[in_full_sequence]
    starts = counts_to_offsets(packed["length"].to_numpy())[:-1]
    position_columns = {
        "sequence_id": packed["sequence_id"].take(first_indices),
        "offset": starts - starts[first_indices],
    }
    return pa.record_batch(
        dict(zip(packed.column_names, packed.columns)) | position_columns
    ), pieces.take(order[~in_full_sequence])


def _pack_leftovers(leftovers: DataFrame) -> DataFrame:
    """Pack leftover pieces from adjacent partitions, using the same fixed number of pieces per sequence."""
    pool_keys = ["per_sequence", "pool"]
    leftovers = (
        leftovers.withColumn(
            "pool", F.expr(f"sequence_id div {WORKERS_PER_POOL << _NUMBER_BITS}")
        )
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(*pool_keys).orderBy("sequence_id"))
            - 1,
        )
        .withColumn("number", F.expr("rank div per_sequence"))
    )
    cumulative_window = Window.partitionBy(*pool_keys, "number").orderBy("rank")
    offset = F.sum("length").over(cumulative_window) - F.col("length")
    position_columns = {
        "sequence_id": F.min("sequence_id").over(cumulative_window),
        "offset": offset,
    }
    return leftovers.withColumns(position_columns).drop("pool", "rank", "number")
