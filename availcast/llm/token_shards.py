"""Binary file format for a token shard. All numbers are little-endian.

======================  ==========================================================================
header, 56 bytes        magic bytes ``EFTOKEN1``, then the six int64 fields of ``ShardHeader``
ids                     concatenated token ids of all documents: 16-bit if all fit, else 32-bit
boundaries, Elias-Fano  each document's starting token offset, followed by the total token count
keys, Elias-Fano        each non-null key minus ``first_key``; documents with null keys come first
======================  ==========================================================================

Readers ignore any trailing bytes.
"""

import struct
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from availcast.llm.chunk_cache import TOKEN_ID_DTYPE
from availcast.llm.elias_fano import EliasFano

_MAGIC_BYTES = b"EFTOKEN1"
_HEADER_FORMAT = "<8s6q"
HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


class ShardHeader(NamedTuple):
    shard: int  # monotonically increasing across files, but not consecutive
    n_docs: int
    n_tokens: int
    id_bytes: int
    first_key: int
    last_key: int


def read_header(buffer: bytes) -> ShardHeader:
    magic, *fields = struct.unpack_from(_HEADER_FORMAT, buffer)
    if magic != _MAGIC_BYTES:
        raise ValueError("Not a file of token ids")
    return ShardHeader(*fields)


def build_shard(
    shard_id: int, keys: Sequence[int | None], token_ids: Sequence[bytes]
) -> bytes:
    """Serialize documents into a shard. They must be sorted by ascending key, nulls first."""
    ids = np.frombuffer(b"".join(token_ids), TOKEN_ID_DTYPE)
    ids = ids.astype("<u2") if ids.max(initial=0) < 1 << 16 else ids
    boundaries = np.cumsum([0, *map(len, token_ids)]) // TOKEN_ID_DTYPE.itemsize
    non_null_keys = [key for key in keys if key is not None]
    first_key, last_key = (
        (non_null_keys[0], non_null_keys[-1]) if non_null_keys else (0, -1)
    )
    header = ShardHeader(
        shard_id, len(keys), len(ids), ids.itemsize, first_key, last_key
    )
    sections = (boundaries, [key - first_key for key in non_null_keys])
    encoded_sections = (EliasFano.encode(values).to_bytes() for values in sections)
    return b"".join(
        [struct.pack(_HEADER_FORMAT, _MAGIC_BYTES, *header), ids, *encoded_sections]
    )


class TokenShard:
    """Random-access reader over a shard's bytes or memory map. Document indices are zero-based."""

    def __init__(self, buffer: bytes) -> None:
        self.header = read_header(buffer)
        id_dtype = f"<u{self.header.id_bytes}"
        self.ids = np.frombuffer(buffer, id_dtype, self.header.n_tokens, HEADER_BYTES)
        boundaries_offset = HEADER_BYTES + self.ids.nbytes
        self.boundaries = EliasFano.from_buffer(buffer, boundaries_offset)
        self._keys = EliasFano.from_buffer(
            buffer, boundaries_offset + self.boundaries.nbytes
        )
        self._without_key = self.header.n_docs - len(self._keys)

    def __len__(self) -> int:
        return self.header.n_docs

    def __getitem__(self, index: int) -> np.ndarray:
        return self.ids[self.boundaries[index] : self.boundaries[index + 1]]

    def key(self, index: int) -> int | None:
        if index < self._without_key:
            return None
        return self.header.first_key + self._keys[index - self._without_key]

    def find(self, key: int) -> range:
        """Return the indices of the documents with the given key."""
        relative_key = key - self.header.first_key
        start = bisect_left(self._keys, relative_key)
        end = bisect_right(self._keys, relative_key)
        return range(self._without_key + start, self._without_key + end)
