"""Token id cache that avoids re-tokenising repeated words.

In Spark, each text's token ids are stored as one binary value of little-endian unsigned 32-bit
integers. Decode them with ``numpy.frombuffer(value, TOKEN_ID_DTYPE)``.
"""

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from availcast.llm.words import as_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_BYTES = 48
_MAX_PARTS = 256
_ENTRY_SCHEMA = pa.schema({"chunk": pa.binary(), "ids": pa.binary()})


def _build_byte_mask(characters: Iterable[str]) -> np.ndarray:
    return np.isin(np.arange(256), [ord(character) for character in characters])


_IS_LETTER = _build_byte_mask(string.ascii_letters)
_ENDS_WORD = _build_byte_mask(set(string.punctuation + "\n") - set("'_"))

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MAY_BE_WIDE_SPACE = _build_byte_mask(
    chr(chr(code).encode()[-2]) for code in range(0x80, 0x3001) if chr(code).isspace()
)


class ChunkCache:
    """Splits texts at boundaries that no token can span and caches each chunk's token ids.

    Boundaries fall before a space that follows non-whitespace, and between an ASCII letter and
    punctuation or a newline. Common BPE pre-tokenizer patterns also split at these positions.

    Each Python worker has its own cache, outside Spark-managed memory. It holds up to ``capacity``
    chunks in Arrow arrays, with only 8 bytes of overhead per entry beyond the text and token ids.
    """

    def __init__(
        self, encode_chunks: Callable[[list[str]], Iterable[bytes]], capacity: int
    ) -> None:
        self._encode_chunks = encode_chunks
        self._capacity = capacity
        self._known = _ENTRY_SCHEMA.empty_table()

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Return the token ids of each text."""
        data, text_offsets = _get_data_and_offsets(texts)
        is_boundary = _find_chunk_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = _binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = _get_data_and_offsets(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return _binary_array(ids, id_offsets[np.searchsorted(boundaries, text_offsets)])

    def _look_up(self, chunks: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of distinct chunks, encoding any cache misses."""
        # Use the batch as the value set to avoid building a hash table of the whole cache.
        batch_indices = pc.index_in(self._known["chunk"], value_set=chunks)
        hits = batch_indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(batch_indices.is_valid())
        misses = np.delete(np.arange(len(chunks)), hits)
        ids = pa.concat_arrays([*cached_ids.chunks, self._learn(chunks.take(misses))])
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _learn(self, chunks: pa.BinaryArray) -> pa.BinaryArray:
        """Encode new chunks and cache those no longer than ``_MAX_CACHED_BYTES``."""
        encoded = self._encode_chunks([chunk.decode() for chunk in as_bytes(chunks)])
        ids = pa.array(encoded, pa.binary())
        is_cacheable = pc.less_equal(pc.binary_length(chunks), _MAX_CACHED_BYTES)
        entries = pa.table([chunks, ids], schema=_ENTRY_SCHEMA).filter(is_cacheable)
        cache = pa.concat_tables([self._known, entries])
        if len(cache) > self._capacity:
            # Evict the newest entries, since frequent words tend to be cached first.
            cache = cache.slice(0, int(self._capacity * 0.8))
        self._known = (
            cache.combine_chunks() if cache["ids"].num_chunks > _MAX_PARTS else cache
        )
        return ids


def _find_chunk_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points before each UTF-8 byte, plus one entry for the end."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _IS_LETTER[data[:-1]] & _ENDS_WORD[data[1:]]
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev_bytes = data[spaces - 1]
    after_wide_space = (prev_bytes >= 0x80) & _MAY_BE_WIDE_SPACE[data[spaces - 2]]
    is_boundary[spaces] = (prev_bytes > ord(" ")) & ~after_wide_space
    return is_boundary


def _get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values' concatenated bytes and their offsets, including the final end offset."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
