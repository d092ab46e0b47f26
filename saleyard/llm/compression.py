"""Compute the Zstandard-compressed sizes of many short byte ranges."""

import numpy as np
import zstandard


def build_headerless_compressor(
    level: int, dictionary: bytes | None = None, **overrides: int
) -> zstandard.ZstdCompressor:
    """Build a compressor that omits the magic number, size and checksum, which dominate short inputs."""
    params = zstandard.ZstdCompressionParameters.from_level(
        level,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        **overrides
    )
    if dictionary is None:
        return zstandard.ZstdCompressor(compression_params=params)
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


def compressed_sizes(
    compressor: zstandard.ZstdCompressor,
    data: bytes,
    starts: np.ndarray,
    sizes: np.ndarray | int,
) -> np.ndarray:
    """Compress each byte range of ``data`` independently and return the compressed sizes."""
    if not len(starts):
        return np.zeros(0, np.int64)
    ranges = np.column_stack(np.broadcast_arrays(starts, sizes)).astype(np.uint64)
    segments = zstandard.BufferWithSegments(data, ranges.tobytes())
    frames = compressor.multi_compress_to_buffer(segments)
    return np.fromiter(map(len, frames), np.int64, len(starts))
