"""Vectorised integer hashing that is deterministic across tasks."""

import hashlib

import numpy as np


def odd_multipliers(count: int, dtype: type[np.unsignedinteger]) -> np.ndarray:
    """Return fixed pseudorandom odd integers; multiplying by any of them permutes ``dtype`` values."""
    little_endian_dtype = np.dtype(dtype).newbyteorder("<")
    random_bytes = hashlib.shake_128(little_endian_dtype.name.encode()).digest(
        count * little_endian_dtype.itemsize
    )
    return np.frombuffer(random_bytes, little_endian_dtype) | 1


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 32-bit values using the MurmurHash3 finaliser."""
    values = (values ^ (values >> 16)) * np.uint32(0x85EBCA6B)
    values = (values ^ (values >> 13)) * np.uint32(0xC2B2AE35)
    return values ^ (values >> 16)
