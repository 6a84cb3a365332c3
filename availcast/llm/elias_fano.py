"""Elias-Fano encoding: stores n sorted integers up to u in about 2 + log2(u / n) bits each."""

import struct
from dataclasses import dataclass

import numpy as np

# Header fields: value count, low-part width in bits, and high bit vector size in bytes.
_HEADER_FORMAT = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_SAMPLE_DTYPE = np.dtype("<u4")
_SAMPLE_INTERVAL = 128


@dataclass(frozen=True)
class EliasFano:
    """A compressed, non-decreasing sequence of unsigned 64-bit integers.

    The low bits of each value are stored verbatim. The high bits of value ``i``, plus ``i``, give
    the position of the ``i``-th set bit in a bit vector. The position of every 128th set bit is
    also stored, so a select query only scans the range between two samples.
    """

    count: int
    low_width: int
    samples: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("Elias-Fano coding needs numbers that never fall")
        count = len(values)
        max_value = int(values.max(initial=0))
        width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        low_bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & 1
        set_positions = (values >> width).astype(np.int64) + np.arange(count)
        high_bits = np.zeros((max_value >> width) + count, bool)
        high_bits[set_positions] = True
        samples = set_positions[::_SAMPLE_INTERVAL].astype(_SAMPLE_DTYPE)
        return cls(
            count,
            width,
            samples,
            _pack_bits(low_bits.astype(bool)),
            _pack_bits(high_bits),
        )

    @classmethod
    def from_buffer(cls, buffer: bytes, offset: int = 0) -> "EliasFano":
        """Return a zero-copy view of data serialised by ``to_bytes``, starting at ``offset``."""
        count, width, high_bytes = struct.unpack_from(_HEADER_FORMAT, buffer, offset)
        offset += _HEADER_BYTES
        samples = np.frombuffer(
            buffer, _SAMPLE_DTYPE, -(-count // _SAMPLE_INTERVAL), offset
        )
        offset += samples.nbytes
        low = np.frombuffer(buffer, np.uint8, -(-count * width // 8), offset)
        high = np.frombuffer(buffer, np.uint8, high_bytes, offset + low.nbytes)
        return cls(count, width, samples, low, high)

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_width, len(self.high))
        return b"".join([header, self.samples, self.low, self.high])

    @property
    def nbytes(self) -> int:
        return _HEADER_BYTES + self.samples.nbytes + self.low.nbytes + self.high.nbytes

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self.count:
            raise IndexError(index)
        byte, bit = divmod(index * self.low_width, 8)
        low = int.from_bytes(self.low[byte : byte + 9], "little") >> bit
        return (self._select(index) - index) << self.low_width | low % (
            1 << self.low_width
        )

    def _select(self, index: int) -> int:
        """Return the position of the ``index``-th set bit in the high bit vector."""
        sample, local_rank = divmod(index, _SAMPLE_INTERVAL)
        start = int(self.samples[sample])
        end = (
            int(self.samples[sample + 1]) // 8 + 1
            if sample + 1 < len(self.samples)
            else None
        )
        bits = np.unpackbits(self.high[start // 8 : end], bitorder="little")[
            start % 8 :
        ]
        return start + int(bits.nonzero()[0][local_rank])


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")
