"""Scatter-gather exchange that routes per-position corpus requests with the same key to the same task.

One Spark row per word or byte would be several times the size of the corpus, so each block of documents serializes
its requests into one binary message per bucket. The first ``groupBy`` processes each bucket, and the second returns
the responses to their source block. Responses preserve request order, so they need no positions: each block sends
itself a context message describing its requests.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tallystar.llm.arrays import counts_to_offsets
from tallystar.llm.texts import BLOCK_BYTES, iter_blocks
from tallystar.session import get_shuffle_partitions

BlockContext = Mapping[str, np.ndarray]

_MESSAGE_SCHEMA = "bucket long, block long, is_note boolean, body binary"


class BlockRequest(NamedTuple):
    """A block's requests. Records with equal ``routes`` share a bucket; the ``note`` context is returned unchanged."""

    records: np.ndarray
    routes: np.ndarray
    note: BlockContext


def bucket_count(spark: SparkSession, num_items: float, items_per_bucket: int) -> int:
    """Return a bucket count that bounds bucket size and gives each task a bucket, unless they would be tiny."""
    min_buckets = num_items / items_per_bucket
    return max(
        1,
        math.ceil(min_buckets),
        min(get_shuffle_partitions(spark), math.ceil(64 * min_buckets)),
    )


def scatter_gather(
    df: DataFrame,
    build_request: Callable[[pa.RecordBatch], BlockRequest],
    process_bucket: Callable[[np.ndarray], np.ndarray],
    finalize_block: Callable[[BlockContext, np.ndarray], pa.Table],
    *,
    record_type: np.dtype,
    answer_type: np.dtype,
    result_schema: str,
    buckets: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Run ``build_request`` per block of ``df``, ``process_bucket`` per bucket, then ``finalize_block`` per block.

    ``process_bucket`` returns one value per record. ``df`` must have a ``text`` column that is uniquely determined by
    its other columns.
    """
    bucket_type = np.min_scalar_type(buckets)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for block_index, block in enumerate(iter_blocks(batches, block_bytes)):
            block_id = partition_id << 32 | block_index
            records, routing_keys, context = build_request(block)
            targets = (routing_keys % np.uint64(buckets)).astype(bucket_type)
            order = np.argsort(targets, kind="stable")
            bucket_ids, counts = np.unique(targets[order], return_counts=True)
            yield _build_message_batch(
                bucket_ids, block_id, False, _serialize_records(records[order], counts)
            )
            context_body = pa.array(
                [_serialize_context({**context, "targets": targets})], pa.binary()
            )
            yield _build_message_batch(
                hash((partition_id, block_index)) % buckets,
                block_id,
                True,
                context_body,
            )

    def respond(bucket: pa.Table) -> pa.Table:
        contexts, requests = _split_context_messages(bucket)
        counts = pc.binary_length(requests["body"]).to_numpy() // record_type.itemsize
        results = (
            process_bucket(_records(requests, record_type)).astype(answer_type)
            if len(requests)
            else np.empty(0, answer_type)
        )
        responses = _build_message_batch(
            requests["bucket"].to_numpy(),
            requests["block"].to_numpy(),
            False,
            _serialize_records(results, counts),
        )
        return pa.concat_tables([pa.table(responses), contexts.cast(responses.schema)])

    def gather(block: pa.Table) -> pa.Table:
        contexts, responses = _split_context_messages(block)
        context = _deserialize_context(contexts["body"][0].as_py())
        results = np.empty(len(context["targets"]), answer_type)
        results[np.argsort(context["targets"], kind="stable")] = _records(
            responses.sort_by("bucket"), answer_type
        )
        return finalize_block(context, results)

    # Sort so that a task retried after executor loss produces identical blocks.
    sorted_df = df.sortWithinPartitions(
        *[name for name in df.columns if name != "text"]
    )
    responses_df = (
        sorted_df.mapInArrow(scatter, _MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(respond, _MESSAGE_SCHEMA)
    )
    return responses_df.groupBy("block").applyInArrow(gather, result_schema)


def _build_message_batch(
    bucket: np.ndarray | int,
    block: np.ndarray | int,
    is_context: bool,
    bodies: pa.Array,
) -> pa.RecordBatch:
    count = len(bodies)
    return pa.record_batch(
        {
            "bucket": np.full(count, bucket, np.int64),
            "block": np.full(count, block, np.int64),
            "is_note": np.full(count, is_context),
            "body": bodies,
        }
    )


def _split_context_messages(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    return messages.filter(messages["is_note"]), messages.filter(
        pc.invert(messages["is_note"])
    )


def _serialize_records(records: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = pa.array(counts_to_offsets(counts) * records.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def _records(messages: pa.Table, record_type: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(messages["body"].to_pylist()), record_type)


def _serialize_context(context: BlockContext) -> bytes:
    uncompressed = io.BytesIO()
    compressed = pa.BufferOutputStream()
    np.savez(uncompressed, **context)
    with pa.CompressedOutputStream(compressed, "zstd") as stream:
        stream.write(uncompressed.getbuffer())
    return compressed.getvalue().to_pybytes()


def _deserialize_context(compressed: bytes) -> BlockContext:
    with pa.CompressedInputStream(pa.BufferReader(compressed), "zstd") as stream:
        return dict(np.load(io.BytesIO(stream.read())))
