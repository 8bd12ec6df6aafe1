"""Bitsets with one bit per row of a series, so splitting a node takes a few word operations instead of a row scan."""

import numpy as np

WORD_DTYPE = np.dtype("<u8")
WORD_BITS = 64


def pack_bitsets(masks: np.ndarray, n_rows: int) -> np.ndarray:
    """Pack each row of `masks` into a bitset with capacity for `n_rows` bits."""
    packed = np.packbits(masks, axis=1, bitorder="little")
    bitsets = np.zeros((len(masks), 1 + n_rows // WORD_BITS), WORD_DTYPE)
    bitsets.view(np.uint8)[:, : packed.shape[1]] = packed
    return bitsets


def unpack_bitsets(bitsets: np.ndarray) -> np.ndarray:
    """Unpack each bitset into a 0/1 row mask, including the padding bits."""
    return np.unpackbits(bitsets.view(np.uint8), axis=1, bitorder="little")
