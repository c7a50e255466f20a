"""Stream VByte codec for unsigned 32-bit integers, using one to four data bytes each (Lemire, Kurz and Rupp, 2018).

Each control byte describes four integers, low bits first, with two bits per integer holding its byte length minus one.
Data bytes are little-endian. Lengths are stored separately from the data, so whole arrays can be encoded and decoded
with table lookups.
"""

import numpy as np

GROUP_SIZE = 4

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1

# Lookup tables indexed by control byte: the group's data length, and which of its 16 uncompressed bytes are stored.
DATA_BYTES = _LENGTHS.sum(axis=1)
_STORED_BYTE_MASK = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as (control bytes, data bytes). The input length must be a multiple of `GROUP_SIZE`."""
    values = values.astype("<u4")
    extra_bytes = (
        (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    )
    control = sum(
        extra_bytes[i::GROUP_SIZE] << shift for i, shift in enumerate(_SHIFTS)
    )
    return (
        control,
        values.view(np.uint8)[_STORED_BYTE_MASK.take(control, axis=0).ravel()],
    )


def unpack(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the control and data bytes produced by `pack` back into integers."""
    decoded = np.zeros(len(control) * 16, np.uint8)
    decoded[_STORED_BYTE_MASK.take(control, axis=0).ravel()] = data
    return decoded.view("<u4")
