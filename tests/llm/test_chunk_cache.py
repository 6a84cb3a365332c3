"""Tests for chunk cache eviction and memory usage."""

import tracemalloc

import pyarrow as pa

from availcast.llm.chunk_cache import ChunkCache
from availcast.llm.tokenization import pack_ids


class NumberEncoder:
    """Stub encoder that uses each number as its own token ID and counts the chunks it encodes."""

    n_asked = 0

    def __call__(self, chunks):
        self.n_asked += len(chunks)
        return (pack_ids([int(chunk)]) for chunk in chunks)


def assert_encodes(cache, numbers):
    text = "".join(f" {number}" for number in numbers)
    assert cache.encode(pa.array([text])).to_pylist() == [pack_ids(numbers)]


def test_full_cache_has_low_memory_overhead():
    def get_allocated_bytes():
        return tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()

    encoder, capacity = NumberEncoder(), 50_000
    cache = ChunkCache(encoder, capacity)
    assert_encodes(cache, [0])
    tracemalloc.start()
    try:
        baseline_bytes = get_allocated_bytes()
        for start in range(0, capacity, 5000):
            assert_encodes(cache, range(start, start + 5000))
        used_bytes = get_allocated_bytes() - baseline_bytes
    finally:
        tracemalloc.stop()
    assert used_bytes < 30 * capacity
    assert_encodes(cache, range(capacity)[::-1])
    assert encoder.n_asked == capacity


def test_evicts_newest_chunks_after_many_small_batches():
    encoder = NumberEncoder()
    cache = ChunkCache(encoder, 500)
    assert_encodes(cache, [])
    for number in range(501):
        assert_encodes(cache, [number, number // 2, number])
    assert_encodes(cache, range(400))
    assert encoder.n_asked == 501
    assert_encodes(cache, range(501))
    assert encoder.n_asked == 501 + 101
