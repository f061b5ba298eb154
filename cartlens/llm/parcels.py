"""Batch fingerprints into messages for efficient shuffling.

A fingerprint is a few bytes, far less than the overhead of a Spark row. Fingerprints are therefore batched into
*messages*: one row per sender and receiver, whose body is a compressed NumPy record array or matrix.
"""

from __future__ import annotations

import math
import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cartlens.llm.arrays import changes

PARCELS = "receiver long, sender long, size long, body binary"

_MOST_RECEIVERS = 8192
_LARGE = 255
# Byte planes below this size aren't worth a codec call and are left to Spark's own compression.
_LONG_PLANES = 1 << 16
# Matrix header: rows, columns, compressed size of small values (0 if uncompressed), count and width of large values.
_HEADER = "<IIIIB"


def records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Combine equal-length columns into a record array."""
    return np.rec.fromarrays([fields[name] for name in dtype.names], dtype=dtype).view(
        np.ndarray
    )


def encode_messages(
    payload: np.ndarray, receivers: np.ndarray, sender: int
) -> pa.Table:
    """Encode records as one message per receiver, split into byte planes for better compression."""
    order = np.argsort(
        receivers.astype(np.min_scalar_type(receivers.max(initial=0))), kind="stable"
    )
    planes = payload.view(np.uint8).reshape(-1, payload.itemsize).take(order, axis=0).T
    starts = np.flatnonzero(changes(receivers[order]))
    sizes = np.diff(starts, append=len(order))
    codec = pa.Codec("zstd")
    bodies = [
        codec.compress(planes[:, pos : pos + size].tobytes(), asbytes=True)
        for pos, size in zip(starts, sizes)
    ]
    return _build_message_table(receivers[order[starts]], sender, sizes, bodies)


def decode_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode messages into their records and the sender of each record."""
    sizes = messages["size"].to_numpy()
    codec = pa.Codec("zstd")
    planes = [np.empty((dtype.itemsize, 0), np.uint8)]
    for size, body in zip(sizes.tolist(), messages["body"].to_pylist()):
        planes.append(
            np.frombuffer(
                codec.decompress(body, size * dtype.itemsize), np.uint8
            ).reshape(-1, size)
        )
    return np.hstack(planes).T.ravel().view(dtype), np.repeat(
        messages["sender"].to_numpy(), sizes
    )


def encode_matrix(matrix: np.ndarray, compress: bool = True) -> bytes:
    """Encode a matrix of 64-bit values as one byte per value, followed by the byte planes of those that need more.

    If ``compress`` is false, the single bytes are left to Spark's compression, which is faster but compresses less.
    """
    matrix = np.atleast_2d(matrix).view(np.uint64)
    small = np.minimum(matrix, _LARGE).astype(np.uint8)
    large = matrix[small == _LARGE]
    large = large.astype(np.min_scalar_type(large.max(initial=0)), copy=False)
    head = (
        pa.compress(small.tobytes(), "zstd", asbytes=True)
        if compress
        else small.tobytes()
    )
    planes = large.view(np.uint8).reshape(-1, large.itemsize).T.ravel().tobytes()
    tail = (
        pa.compress(planes, "zstd", asbytes=True)
        if len(planes) >= _LONG_PLANES
        else planes
    )
    return (
        struct.pack(
            _HEADER, *matrix.shape, len(head) * compress, len(large), large.itemsize
        )
        + head
        + tail
    )


def decode_matrix(body: bytes) -> np.ndarray:
    """Decode the output of ``encode_matrix`` into a matrix of signed integers."""
    rows, columns, compressed_size, n_large, width = struct.unpack_from(_HEADER, body)
    body = memoryview(body)[struct.calcsize(_HEADER) :]
    size = rows * columns
    head = body[: compressed_size or size]
    tail = body[compressed_size or size :]
    small = np.frombuffer(
        pa.decompress(head, size, "zstd", asbytes=True) if compressed_size else head,
        np.uint8,
    )
    values = small.astype(np.int64)
    if n_large:
        large = np.empty((n_large, width), np.uint8)
        planes = (
            pa.decompress(tail, large.size, "zstd", asbytes=True)
            if large.size >= _LONG_PLANES
            else tail
        )
        for byte_index, plane in enumerate(
            np.frombuffer(planes, np.uint8).reshape(width, n_large)
        ):
            large[:, byte_index] = plane
        values.view(np.uint64)[np.flatnonzero(small == _LARGE)] = large.view(
            f"u{width}"
        )[:, 0]
    return values.reshape(rows, columns)


def encode_column_messages(
    matrix: np.ndarray, receivers: np.ndarray, sender: int, compress: bool
) -> pa.Table:
    """Like ``encode_messages``, but for the columns of a matrix of mostly small values.

    The columns must already be sorted by ``receivers``.
    """
    starts = np.flatnonzero(changes(receivers))
    sizes = np.diff(starts, append=len(receivers))
    bodies = [
        encode_matrix(matrix[:, pos : pos + size], compress)
        for pos, size in zip(starts, sizes)
    ]
    return _build_message_table(receivers[starts], sender, sizes, bodies)


def decode_column_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode one or more messages from ``encode_column_messages``.

    Returns the columns, sorted by sender, and the sender of each column.
    """
    messages = messages.sort_by("sender")
    matrix = np.hstack([decode_matrix(body) for body in messages["body"].to_pylist()])
    return matrix, np.repeat(messages["sender"].to_numpy(), messages["size"].to_numpy())


def _build_message_table(
    receivers: np.ndarray, sender: int, sizes: np.ndarray, bodies: list[bytes]
) -> pa.Table:
    return pa.table(
        {
            "receiver": receivers.astype(np.int64),
            "sender": np.full(len(receivers), sender),
            "size": sizes,
            "body": pa.array(bodies, pa.binary()),
        }
    )


class ShuffleRouter(NamedTuple):
    """Routes records to their key's bucket in ``hops`` shuffles, each resolving one digit of the bucket id.

    One hop is enough for thousands of buckets. With more buckets, messages would shrink to single records and a hot key
    shared by all senders would overload its bucket. Intermediate nodes with bounded fan-in therefore merge records
    before forwarding them.
    """

    fan_out: int
    hops: int

    @classmethod
    def to(cls, min_buckets: int) -> ShuffleRouter:
        """Create a router with at least ``min_buckets`` buckets."""
        hops = max(1, math.ceil(math.log(min_buckets, _MOST_RECEIVERS)))
        return cls(math.ceil(min_buckets ** (1 / hops)), hops)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Reduce hashes to routing keys made of a bucket id and 32 additional bits."""
        return (hashes % np.uint64(self.fan_out**self.hops << 32)).view(np.int64)

    def forward(
        self, payload: np.ndarray, keys: np.ndarray, sender: int, hop: int
    ) -> pa.Table:
        """Build the messages that move records one hop closer to their buckets."""
        node_id = sender % self.fan_out**self.hops
        place_value = self.fan_out**hop
        digits = (keys >> 32) // place_value % self.fan_out
        return encode_messages(
            payload,
            node_id + (digits - node_id // place_value % self.fan_out) * place_value,
            sender,
        )
