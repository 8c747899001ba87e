"""Pack many small NumPy records into one binary value, which shuffles far fewer bytes than one row per record."""

import zlib

import numpy as np
from numpy.typing import ArrayLike


def build_records(dtype: np.dtype, *fields: ArrayLike) -> np.ndarray:
    """Build a structured array from one array of values per field."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def pack_records(records: np.ndarray) -> bytes:
    """Compress records losslessly. Bytes are transposed first so that small or sorted numbers compress well."""
    return zlib.compress(
        records.view(np.uint8).reshape(-1, records.itemsize).T.tobytes(), 1
    )


def unpack_records(packed: bytes, dtype: np.dtype) -> np.ndarray:
    """Decompress the output of `pack_records` into the original records."""
    return (
        np.frombuffer(zlib.decompress(packed), np.uint8)
        .reshape(dtype.itemsize, -1)
        .T.flatten()
        .view(dtype)
    )


def partition_records(
    records: np.ndarray, partition_ids: np.ndarray
) -> list[tuple[int, bytes]]:
    """Return a (partition id, packed records) pair for each non-empty partition, preserving record order within it."""
    order = np.argsort(partition_ids, kind="stable")
    unique_ids, starts = np.unique(partition_ids[order], return_index=True)
    return list(
        zip(
            unique_ids.tolist(), map(pack_records, np.split(records[order], starts[1:]))
        )
    )
