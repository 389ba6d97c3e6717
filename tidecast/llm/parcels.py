"""Shuffle many small NumPy records in few rows by packing records for the same bucket into one compressed block."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]

_PACKED_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "size": pa.int64(), "content": pa.binary()}
)
_BUCKETS_PER_TASK = 2
_MIN_COMPRESSION_BYTES = 512


def rebatch_records(
    chunks: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Concatenate ``chunks`` into non-empty arrays of roughly ``batch_size`` records."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk)
        if count >= batch_size:
            batch = np.concatenate(buffer)
            buffer = []
            count = 0
            yield batch
    if count:
        yield np.concatenate(buffer)


def _numeric_prefix_bytes(record_dtype: np.dtype) -> int:
    """Return the byte length of a record's leading scalar fields, which compress best when split into byte planes."""
    return min(
        (offset for dtype, offset in record_dtype.fields.values() if dtype.shape),
        default=record_dtype.itemsize,
    )


def _pack(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    codec = pa.Codec("zstd", 1)
    prefix_bytes = _numeric_prefix_bytes(records.dtype)
    order = np.argsort(buckets, kind="stable")
    rows = records.view(np.uint8).reshape(len(records), -1).take(order, axis=0)
    bucket_ids, counts = np.unique(buckets, return_counts=True)

    def encode_block(block: np.ndarray) -> bytes:
        if block.size < _MIN_COMPRESSION_BYTES:
            return block.tobytes()
        return codec.compress(
            block[:, :prefix_bytes].T.tobytes() + block[:, prefix_bytes:].tobytes(),
            asbytes=True,
        )

    payloads = [
        encode_block(rows[start:end])
        for start, end in pairwise([0, *counts.cumsum().tolist()])
    ]
    return pa.record_batch(
        [bucket_ids.astype(np.int32), counts * records.itemsize, payloads],
        _PACKED_SCHEMA,
    )


def _unpack(
    batches: Batches, record_dtype: np.dtype
) -> Iterator[tuple[int, np.ndarray]]:
    codec = pa.Codec("zstd")
    prefix_bytes = _numeric_prefix_bytes(record_dtype)

    def decode_block(size: int, payload: bytes) -> bytes:
        if size < _MIN_COMPRESSION_BYTES:
            return payload
        count = size // record_dtype.itemsize
        decompressed = np.frombuffer(codec.decompress(payload, size), np.uint8)
        byte_planes, rest = np.split(decompressed, [count * prefix_bytes])
        return np.hstack(
            [byte_planes.reshape(prefix_bytes, count).T, rest.reshape(count, -1)]
        ).tobytes()

    for batch in batches:
        for start in range(0, len(batch), 64):
            blocks = zip(*batch.slice(start, 64).to_pydict().values())
            for bucket, group in groupby(blocks, itemgetter(0)):
                yield bucket, np.frombuffer(
                    b"".join(decode_block(size, payload) for _, size, payload in group),
                    record_dtype,
                )


def shuffle_by_bucket(
    df: DataFrame,
    record_dtype: np.dtype,
    n_buckets: int,
    map_fn: Callable[[Batches], Iterator[tuple[np.ndarray, np.ndarray]]],
    reduce_fn: Callable[[Iterator[np.ndarray]], Batches],
    schema: str,
) -> DataFrame:
    """Map rows to records, hash-partition the records into buckets, and reduce each bucket.

    ``map_fn`` yields records and the hashes that determine their buckets. ``reduce_fn`` streams over one bucket's
    records. At least ``n_buckets`` buckets are used, and more if needed to keep all cores busy.
    """
    n_partitions = max(
        -(-n_buckets // _BUCKETS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )

    def map_partition(batches: Batches) -> Batches:
        for records, hashes in map_fn(batches):
            yield _pack(records, hashes % np.uint64(n_partitions * _BUCKETS_PER_TASK))

    def reduce_partition(batches: Batches) -> Batches:
        for _, chunks in groupby(_unpack(batches, record_dtype), itemgetter(0)):
            yield from reduce_fn(map(itemgetter(1), chunks))
        pa.default_memory_pool().release_unused()

    packed_df = df.mapInArrow(map_partition, "bucket int, size bigint, content binary")
    return (
        packed_df.repartitionById(n_partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(reduce_partition, schema)
    )
