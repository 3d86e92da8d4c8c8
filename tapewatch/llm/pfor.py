"""Patched frame-of-reference (PFOR) encoding of 32-bit ids (Zukowski et al., 2006).

Ids are encoded in blocks of `BLOCK_IDS`. The last block is padded by repeating its final id.
Block layout (little-endian):

    u32  base: the minimum id in the block, subtracted from each id to give its delta
    u8   width: the number of bits needed for the delta at the chosen percentile
    u8   number of exceptions (deltas that do not fit in `width` bits)
    u8   bytes per patch
    the low `width` bits of every delta, packed least significant bit first
    for each exception: its u8 index in the block, followed by its patch (the bits above `width`)

Blocks are independent, so an index of block offsets allows random access to any range of ids.
"""

import math

import numpy as np

from tapewatch.llm.ragged import concat_ranges, start_offsets

BLOCK_IDS = 128

_HEADER = np.dtype(
    [("least", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)
_BYTES_PER_BIT = BLOCK_IDS // 8


def pack(ids: np.ndarray, percentile: float = 90) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array of ids. Return the encoded blocks and the byte offset of each block."""
    blocks = np.pad(ids.astype("<u4"), (0, -len(ids) % BLOCK_IDS), mode="edge").reshape(
        -1, BLOCK_IDS
    )
    sorted_blocks = np.sort(blocks, axis=1)
    bases = sorted_blocks[:, 0]
    widths = _bit_lengths(
        sorted_blocks[:, math.ceil(percentile / 100 * BLOCK_IDS) - 1] - bases
    )
    patch_bytes = (_bit_lengths(sorted_blocks[:, -1] - bases) - widths + 7) // 8
    deltas = blocks - bases[:, None]
    max_packable = ((1 << widths) - 1).astype(np.uint32)
    block_indices, positions = np.divmod(
        np.flatnonzero(deltas > max_packable[:, None]), BLOCK_IDS
    )

    headers = np.empty(len(blocks), _HEADER)
    headers["least"], headers["width"], headers["patch_bytes"] = (
        bases,
        widths,
        patch_bytes,
    )
    headers["exceptions"] = np.bincount(block_indices, minlength=len(blocks))
    sizes = (
        _HEADER.itemsize
        + widths * _BYTES_PER_BIT
        + headers["exceptions"] * (1 + patch_bytes)
    )
    starts = start_offsets(sizes)
    data = np.empty(sizes.sum(), np.uint8)
    _sliding_byte_windows(data, _HEADER.itemsize)[starts] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)

    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        lanes = deltas[has_width].astype(_lane_dtype(width))
        bits = np.unpackbits(lanes.view(np.uint8), bitorder="little").reshape(
            lanes.size, -1
        )[:, :width]
        packed = np.packbits(bits, bitorder="little").reshape(len(lanes), -1)
        _sliding_byte_windows(data, width * _BYTES_PER_BIT)[
            starts[has_width] + _HEADER.itemsize
        ] = packed

    exception_offsets = _exception_offsets(headers, starts)
    patches = deltas[block_indices, positions] >> widths[block_indices]
    data[exception_offsets] = positions
    for byte in range(patch_bytes.max()):
        has_byte = patch_bytes[block_indices] > byte
        data[exception_offsets[has_byte] + 1 + byte] = (
            patches[has_byte] >> 8 * byte
        ) & 0xFF
    return data.tobytes(), starts


def unpack(
    blocks: bytes, block_starts: np.ndarray, start_index: int, count: int
) -> np.ndarray:
    """Decode `count` ids starting at `start_index`, reading only the blocks that contain them."""
    data = np.frombuffer(blocks, np.uint8)
    starts = block_starts[
        start_index // BLOCK_IDS : -(-(start_index + count) // BLOCK_IDS)
    ].astype(np.int64)
    headers = (
        _sliding_byte_windows(data, _HEADER.itemsize)[starts].ravel().view(_HEADER)
    )
    widths = headers["width"].astype(np.int64)
    deltas = np.zeros((len(starts), BLOCK_IDS), "<u4")

    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        packed = _sliding_byte_windows(data, width * _BYTES_PER_BIT)[
            starts[has_width] + _HEADER.itemsize
        ]
        bits = np.zeros(
            (len(packed) * BLOCK_IDS, _lane_dtype(width).itemsize * 8), np.uint8
        )
        bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(-1, width)
        deltas[has_width] = (
            np.packbits(bits, bitorder="little")
            .view(_lane_dtype(width))
            .reshape(len(packed), -1)
        )

    exception_offsets = _exception_offsets(headers, starts)
    block_indices = np.repeat(np.arange(len(starts)), headers["exceptions"])
    patches = np.zeros(len(exception_offsets), np.int64)
    for byte in range(headers["patch_bytes"].max(initial=0)):
        has_byte = headers["patch_bytes"][block_indices] > byte
        patches[has_byte] |= (
            data[exception_offsets[has_byte] + 1 + byte].astype(np.int64) << 8 * byte
        )
    deltas[block_indices, data[exception_offsets]] |= (
        patches << widths[block_indices]
    ).astype(np.uint32)
    return (deltas + headers["least"][:, None]).ravel()[start_index % BLOCK_IDS :][
        :count
    ]


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _lane_dtype(width: int) -> np.dtype:
    return np.dtype("<u2" if width <= 16 else "<u4")


def _sliding_byte_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Return a view whose row `i` contains the `length` bytes starting at offset `i`."""
    return np.lib.stride_tricks.sliding_window_view(
        data, length, writeable=data.flags.writeable
    )


def _exception_offsets(headers: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the byte offset of every exception in the given blocks."""
    counts = headers["exceptions"].astype(np.int64)
    section_starts = (
        starts + _HEADER.itemsize + headers["width"].astype(np.int64) * _BYTES_PER_BIT
    )
    exception_indices = concat_ranges(np.zeros_like(counts), counts)
    return np.repeat(section_starts, counts) + exception_indices * np.repeat(
        1 + headers["patch_bytes"], counts
    )
