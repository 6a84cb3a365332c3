"""Divide-and-conquer byte-level BPE: encode each half, then combine them with a monoid join.

A join can terminate early. Two adjacent tokens are *stable* if running BPE on their bytes alone
returns the same two tokens. A token sequence is the encoding of its bytes if and only if every
adjacent pair is stable: the first merge to cross a token boundary would also cross it when encoding
that pair alone. Each half is internally stable, and so is a re-encoded window around the split
point. The result is therefore final once the window's two outer boundaries are stable.
"""

import base64
import heapq
import sys
from collections.abc import Iterator
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from availcast.llm.chunk_cache import TOKEN_ID_DTYPE
from availcast.llm.tasks import (
    WorkerLocal,
    make_batch_udf,
    to_struct_array,
    with_struct_fields,
    with_text_results,
)
from availcast.llm.tokenization import make_batch_encoder, pack_ids
from availcast.llm.words import as_bytes

# Pre-tokenization regex used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Tokens = tuple[bytes, ...]

_MAX_CACHED_BYTES = 12
_CACHE_SIZE = 1 << 17
_CACHED_CHUNKS = 600_000
_ROUND_BYTES = 48
_LEAF_IDS = 1 << 10

_ENCODED_SCHEMA = pa.struct({"token_ids": pa.binary()})
_DECODED_SCHEMA = pa.struct({"decoded": pa.binary()})


class BytePairCodec:
    """BPE encoder and decoder built from a rank file with one base64 token and its ID per line."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        entries = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        # The extra last entry is the fallback for out-of-range IDs.
        self._spellings = np.full(max(self._ranks.values()) + 2, "�".encode(), object)
        for token, rank in self._ranks.items():
            self._spellings[rank] = token
        self._pattern = regex.compile(pattern)
        self._short_tree = lru_cache(_CACHE_SIZE)(self._tree)
        self._short_merge = lru_cache(_CACHE_SIZE)(self._merge)
        self.encode = make_batch_encoder(self._encode_each, _CACHED_CHUNKS)

    def tokens(self, data: bytes) -> Tokens:
        """Return the BPE tokens for ``data``."""
        return (self._short_tree if len(data) <= _MAX_CACHED_BYTES else self._tree)(
            data
        )

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Encode the concatenation of two token sequences. Associative, with identity ``()``."""
        if not left or not right:
            return left + right
        lookbehind = lookahead = 1
        while True:
            window = self._reencode(left[-lookbehind:] + right[:lookahead])
            left_stable = lookbehind >= len(left) or self._is_stable(
                left[-lookbehind - 1], window[0]
            )
            right_stable = lookahead >= len(right) or self._is_stable(
                window[-1], right[lookahead]
            )
            if left_stable and right_stable:
                return left[:-lookbehind] + window + right[lookahead:]
            lookbehind *= 1 if left_stable else 2
            lookahead *= 1 if right_stable else 2

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token IDs to bytes, recursively splitting long inputs in half."""
        if len(ids) <= _LEAF_IDS:
            return b"".join(self._spellings.take(ids, mode="clip").tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def decode_each(self, values: pa.BinaryArray) -> list[bytes]:
        return [
            self.decode(np.frombuffer(ids or b"", TOKEN_ID_DTYPE))
            for ids in as_bytes(values)
        ]

    def _encode_each(self, texts: list[str]) -> Iterator[bytes]:
        ranks = self._ranks
        for text in texts:
            # A match found in the vocabulary is a single token even if no merges produce it.
            matches = map(str.encode, self._split(text))
            token_groups = (
                (match,) if match in ranks else self._tree(match) for match in matches
            )
            yield pack_ids([ranks[token] for group in token_groups for token in group])

    def _split(self, text: str) -> list[str]:
        masked_text = (
            text if text.isascii() else text.translate(_build_unicode_placeholders())
        )
        if masked_text == text:
            return self._pattern.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]

    def _tree(self, data: bytes) -> Tokens:
        if len(data) < 2:
            return (data,) if data else ()
        # Align the split so the halves of a long repeated-byte run line up and join immediately.
        middle = len(data) // 2 // _ROUND_BYTES * _ROUND_BYTES or len(data) // 2
        return self.join(self.tokens(data[:middle]), self.tokens(data[middle:]))

    def _is_stable(self, left: bytes, right: bytes) -> bool:
        return self._reencode((left, right)) == (left, right)

    def _reencode(self, window: Tokens) -> Tokens:
        data = b"".join(window)
        return (self._short_merge if len(data) <= _MAX_CACHED_BYTES else self._merge)(
            data
        )

    def _merge(self, data: bytes) -> Tokens:
        """Run standard BPE: repeatedly merge the lowest-rank pair, leftmost first on ties."""
        size, ranks = len(data), self._ranks
        next_boundary = list(range(1, size + 2))
        prev_boundary = list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(boundary: int) -> None:
            start = prev_boundary[boundary]
            end = next_boundary[boundary]
            if 0 < boundary < size and (rank := ranks.get(data[start:end])) is not None:
                heapq.heappush(heap, (rank, start, boundary, end))

        for boundary in range(1, size):
            push_candidate(boundary)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if prev_boundary[boundary] == start and next_boundary[boundary] == end:
                next_boundary[start], prev_boundary[end], next_boundary[boundary] = (
                    end,
                    start,
                    None,
                )
                push_candidate(start)
                push_candidate(end)
        return tuple(
            data[start:end] for start, end in enumerate(next_boundary[:size]) if end
        )


@cache
def _build_unicode_placeholders() -> dict[int, str]:
    """Map letters and digits newer than the tokenizer libraries' Unicode version to U+FFFD.

    ``regex`` recognizes these characters, but the tokenizer libraries split them off as symbols.
    """
    code_points = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alnum_pattern = r"[\p{L}\p{N}]{1,1000}"
    known_char_filter = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(alnum_pattern), "removed"
    )
    parts = map(
        known_char_filter.pre_tokenize_str, regex.findall(alnum_pattern, code_points)
    )
    return dict.fromkeys(
        map(ord, "".join(run for part in parts for run, _ in part)), "�"
    )


def encode_documents(
    docs_df: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Add ``token_ids``: the full text's token IDs as little-endian unsigned 32-bit integers.

    Each match of ``pattern`` is encoded separately, in worst-case O(n log² n) time at any length.
    There are no special tokens. If ``decode`` is set, the same pass also decodes the IDs back to
    bytes in ``decoded``. No shuffle is required.

    Null or empty text produces no IDs. Rows are encoded independently, including duplicates, and
    empty input gives empty output. Existing columns with the output names are overwritten; all
    others pass through unchanged, including nulls.
    """
    codec = WorkerLocal(
        docs_df.sparkSession, BytePairCodec, Path(ranks_path).read_bytes(), pattern
    )

    def encode_batch(texts: pa.StringArray) -> list:
        ids = codec.get().encode(texts)
        return [ids, codec.get().decode_each(ids)] if decode else [ids]

    output_schema = (
        pa.struct([*_ENCODED_SCHEMA, *_DECODED_SCHEMA]) if decode else _ENCODED_SCHEMA
    )
    return with_text_results(docs_df, text_col, encode_batch, output_schema)


def decode_documents(
    df: DataFrame, ranks_path: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded``: the token IDs decoded to bytes, which may not be valid UTF-8.

    Null input decodes to empty bytes, and an out-of-vocabulary ID decodes to U+FFFD.
    """
    codec = WorkerLocal(df.sparkSession, BytePairCodec, Path(ranks_path).read_bytes())

    def decode_batch(values: pa.BinaryArray) -> Iterator[pa.StructArray]:
        yield to_struct_array([codec.get().decode_each(values)], _DECODED_SCHEMA)

    return with_struct_fields(
        df,
        make_batch_udf(decode_batch, _DECODED_SCHEMA)(F.col(token_ids_col)),
        _DECODED_SCHEMA.names,
    )
