"""Pack long lists of counts and keys into a few bytes each."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on: equal ones lie together and compress well."""
    planes = np.ascontiguousarray(np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data[8:], 8 * int.from_bytes(data[:8], "little"), "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8").ravel()
