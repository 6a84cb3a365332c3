"""Tests for secret scanning, with a plain regex reference. All credentials are synthetic."""

import base64
import hashlib
import random
import re
import string
import zlib

import pytest

from availcast.llm import checksums

ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 8),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}


def encode_base_n(number, alphabet, width):
    base = len(alphabet)
    return "".join(
        alphabet[number // base**power % base] for power in reversed(range(width))
    )


def make_repository_token():
    body = "MadeUpForTheTest" + "0" * 14
    base62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return f"ghp_{body}{encode_base_n(zlib.crc32(body.encode()), base62, 6)}"


def make_wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(74)
    payload += hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    base58 = sorted(set(string.digits + string.ascii_letters) - set("0OIl"))
    return encode_base_n(int.from_bytes(payload), base58, 111)


def find_reference_spans(text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return ",".join(span for *_, span in spans)


# Test vectors from BIP 173.
@pytest.mark.parametrize(
    "text", ["A12UEL5L", "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"]
)
def test_bech32_detects_single_character_error(text):
    assert checksums.is_bech32(text) and not checksums.is_bech32(text[:-1] + "0")
