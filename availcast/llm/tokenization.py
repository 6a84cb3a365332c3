"""Executor-side tokenisation using a ``tokenizers`` vocabulary file."""

import hashlib
import os
import struct
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from availcast.llm.chunk_cache import ChunkCache
from availcast.llm.tasks import WorkerLocal

_CHUNKS_PER_CALL = 2_000
_CACHED_CHUNKS = 1_200_000

# Covers every type of boundary that the chunk cache splits on.
_PROBE = "One, two;  it's 3.5% of\tthe café.\n\n  New line\nand e-mail (x) a.b   end "


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path to ``file_name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {file_name}")
    return os.path.join(directory, file_name)


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Tokenizer:
    """Tokenizer whose vocabulary file is read on the driver and broadcast to the executors.

    The only special token added is ``end_id``, if given. Special token strings in the input are
    encoded as plain text, so a document cannot inject special tokens.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int | None = None
    ) -> None:
        definition = Path(path).read_bytes()
        self.version = (
            f"{Path(path).stem}@{hashlib.sha256(definition).hexdigest()[:12]}"
        )
        self._ending = pack_ids([] if end_id is None else [end_id])
        self._encoder = WorkerLocal(spark, _load_encoder, definition)

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Encode each text as packed token ids. Intended for use inside a Spark task."""
        return pc.binary_join_element_wise(
            self._encoder.get()(texts), self._ending, b""
        )


def _load_encoder(definition: bytes) -> Callable[[pa.StringArray], pa.BinaryArray]:
    # Avoid oversubscribing the CPU: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), _CHUNKS_PER_CALL):
            batch = texts[start : start + _CHUNKS_PER_CALL]
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield pack_ids(encoding.ids)

    return make_batch_encoder(encode_texts, _CACHED_CHUNKS)


def make_batch_encoder(
    encode_texts: Callable[[list[str]], Iterator[bytes]], capacity: int
) -> Callable[[pa.StringArray], pa.BinaryArray]:
    """Build a cached encoder, bypassing the cache if probe tokens span chunk boundaries."""
    cache = ChunkCache(encode_texts, capacity)
    if cache.encode(pa.array([_PROBE])).to_pylist() == list(encode_texts([_PROBE])):
        return cache.encode
    return lambda texts: pa.array(list(encode_texts(texts.to_pylist())), pa.binary())
