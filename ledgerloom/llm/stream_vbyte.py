"""Stream VByte (Lemire, Kurz and Rupp, 2018): 1-4 byte integers with lengths stored separately.

Each control byte stores ``length - 1`` for four integers, two bits each, lowest bits first. The
data bytes store the integers in little-endian order. The last group of four is zero-padded.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
# For each control byte, a mask of which of its four integers' sixteen bytes are stored.
_STORED_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned 32-bit integers as control bytes and data bytes."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    codes = (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = padded.view(np.uint8).compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    )
    return control.tobytes(), data.tobytes()


def decode(control: bytes, data: bytes) -> np.ndarray:
    """Decode four integers per control byte, including any padding."""
    byte_mask = _STORED_BYTE_MASKS.take(
        np.frombuffer(control, np.uint8), axis=0
    ).ravel()
    decoded = np.zeros(len(byte_mask), np.uint8)
    decoded[np.flatnonzero(byte_mask)] = np.frombuffer(data, np.uint8)
    return decoded.view("<u4")
