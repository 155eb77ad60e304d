"""Shuffle many small records as a few compressed binary payloads.

The overhead of a Spark row exceeds the size of a suffix or shingle hash. Each map task therefore
packs a batch's records into one payload per bucket (the ``parcel`` column), and each reduce task
receives its bucket's payloads from all batches.
"""

import struct
from collections.abc import Iterable
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tripmart.llm.frames import get_shuffle_partitions

PARCEL_SCHEMA = "bucket long, parcel binary"
# Approximate maximum of input text per bucket, which bounds task memory.
MOST_BUCKET_BYTES = 8 << 20
MIN_BUCKET_BYTES = 256 << 10


def bucket_count(texts: DataFrame, text_bytes: int) -> int:
    """Return a bucket count that limits bucket size and, given enough text, uses every task."""
    target_parallelism = min(
        2 * get_shuffle_partitions(texts), text_bytes // MIN_BUCKET_BYTES
    )
    return max(1, target_parallelism, ceil(text_bytes / MOST_BUCKET_BYTES))


def to_record_batch(payloads: Iterable[tuple[int, bytes]]) -> pa.RecordBatch:
    """Convert ``(bucket, payload)`` pairs to a record batch matching ``PARCEL_SCHEMA``."""
    schema = pa.schema({"bucket": pa.int64(), "parcel": pa.binary()})
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row)) for row in payloads], schema
    )


class PayloadLayout:
    """Binary layout of a payload, defined by its array dtypes. The arrays may differ in length."""

    def __init__(self, *dtypes: type):
        self._types = [np.dtype(dtype) for dtype in dtypes]
        self._header = f"<{len(dtypes)}I"

    def pack(self, bucket_arrays: Iterable[tuple]) -> pa.RecordBatch:
        """Serialize and compress each ``(bucket, *arrays)`` tuple into one row."""
        compressor = zstandard.ZstdCompressor(level=3)
        return to_record_batch(
            (bucket, compressor.compress(self._encode(arrays)))
            for bucket, *arrays in bucket_arrays
        )

    def unpack(self, payloads: pa.Table) -> list[np.ndarray]:
        """Decode all payloads and concatenate their corresponding arrays."""
        decompressor = zstandard.ZstdDecompressor()
        decoded = [
            self._decode(decompressor.decompress(x.as_py())) for x in payloads["parcel"]
        ]
        return [
            np.concatenate([np.empty(0, dtype), *(arrays[i] for arrays in decoded)])
            for i, dtype in enumerate(self._types)
        ]

    def _encode(self, arrays: list[np.ndarray]) -> bytes:
        # Byte shuffle: group bytes by significance so the high bytes form compressible runs.
        byte_planes = (
            np.ascontiguousarray(array, dtype)
            .view(np.uint8)
            .reshape(-1, dtype.itemsize)
            .T.tobytes()
            for array, dtype in zip(arrays, self._types, strict=True)
        )
        return b"".join([struct.pack(self._header, *map(len, arrays)), *byte_planes])

    def _decode(self, encoded: bytes) -> list[np.ndarray]:
        arrays, offset = [], struct.calcsize(self._header)
        for length, dtype in zip(
            struct.unpack_from(self._header, encoded), self._types
        ):
            byte_planes = np.frombuffer(
                encoded, np.uint8, length * dtype.itemsize, offset
            )
            arrays.append(
                byte_planes.reshape(dtype.itemsize, length).T.ravel().view(dtype)
            )
            offset += len(byte_planes)
        return arrays
