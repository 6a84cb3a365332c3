"""Tests that chunk-cached tokenization matches the tokenizers library on full texts."""

import random

import pyarrow as pa
import pytest

from availcast.llm import tokenization
from availcast.llm.tokenization import (
    Tokenizer,
    make_batch_encoder,
    pack_ids,
    vocabulary_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_token_ids, generate_text


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunking_and_cache_eviction_preserve_token_ids(spark, monkeypatch, file_name):
    monkeypatch.setattr(tokenization, "_CACHED_CHUNKS", 500)
    rng = random.Random(0)
    fragments = [*"aSt1 .,'_-\n\r\té́Σİ  　᠎\x85\x1c<≠🙂", "  ", "'ll", " "]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [generate_text(300, 1)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)]
    tokenizer = Tokenizer(spark, vocabulary_path(file_name), end_id=2)
    batches = (
        pa.array(texts)[start : start + 100] for start in range(0, len(texts), 100)
    )
    actual = [ids for batch in batches for ids in tokenizer.encode(batch).to_pylist()]
    assert actual == list(
        map(pack_ids, reference_token_ids(file_name, texts, end_id=2))
    )


def test_text_is_not_chunked_when_tokens_can_span_words():
    encode = make_batch_encoder(
        lambda texts: (pack_ids([len(text)]) for text in texts), 10
    )
    assert encode(pa.array(["one two, three"])).to_pylist() == [pack_ids([14])]


def test_vocabulary_path_requires_directory(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    assert vocabulary_path("a.json", "folder") == "folder/a.json"
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        vocabulary_path("a.json")
