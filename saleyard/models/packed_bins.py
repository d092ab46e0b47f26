"""Compact binary encoding of bin indices, to reduce the data read on each training pass."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


class BinPacking:
    """Codec using one bit per two-bin feature and the smallest common dtype for the rest."""

    def __init__(self, n_bins: Sequence[int]):
        self._is_flag = np.array(n_bins) == 2
        self._dtype = np.min_scalar_type(max(n_bins) - 1)

    def pack(self, bins: Column | str) -> Column:
        """Pack an array of bin indices into a binary column. Distinct arrays get distinct bytes."""

        @arrow_udf("binary")
        def to_bytes(batch: pa.Array) -> pa.Array:
            rows = batch.flatten().to_numpy().reshape(len(batch), len(self._is_flag))
            bin_bytes = np.ascontiguousarray(rows[:, ~self._is_flag], self._dtype).view(
                np.uint8
            )
            packed = np.hstack(
                [bin_bytes, np.packbits((rows > 0)[:, self._is_flag], axis=1)]
            )
            arrow_type = pa.binary(packed.shape[1])
            buffers = [None, pa.py_buffer(packed.tobytes())]
            return pa.Array.from_buffers(arrow_type, len(batch), buffers).cast(
                pa.binary()
            )

        return to_bytes(bins)

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        """Unpack an ``(n_rows, n_bytes)`` array into ``(n_features, n_rows)`` bin indices."""
        flag_offset = np.count_nonzero(~self._is_flag) * self._dtype.itemsize
        bin_bytes, flags = map(np.ascontiguousarray, np.hsplit(packed, [flag_offset]))
        x = np.empty((len(self._is_flag), len(packed)), self._dtype)
        x[~self._is_flag] = bin_bytes.view(self._dtype).T
        x[self._is_flag] = np.unpackbits(
            flags, axis=1, count=np.count_nonzero(self._is_flag)
        ).T
        return x
