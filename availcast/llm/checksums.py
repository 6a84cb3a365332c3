"""Checksum and format validation for credentials, used to rule out false positives."""

import base64
import hashlib
import string
import zlib

# The alphabet of each encoding, ordered by digit value.
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

# Generator coefficients for the Bech32 checksum (BIP 173).
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Return whether a ``prefix_`` token ends with its body's CRC-32 as six Base62 digits."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], _BASE62)


def is_base58_check(key: str) -> bool:
    """Return whether the last four bytes match the start of the payload's double SHA-256."""
    number = _decode_base_n(key, _BASE58)
    data = number.to_bytes((number.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def is_bech32(key: str) -> bool:
    prefix, _, data = key.lower().rpartition("1")
    codes = prefix.encode()
    checksum = 1
    for value in (
        *(c >> 5 for c in codes),
        0,
        *(c & 31 for c in codes),
        *map(_BECH32.index, data),
    ):
        overflow = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            if overflow >> bit & 1:
                checksum ^= term
    return checksum == 1


def passes_luhn(number: str) -> bool:
    digits = [int(character) for character in reversed(number) if character.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return (sum(digits[::2]) + sum(doubled)) % 10 == 0


def has_jwt_alg_header(token: str) -> bool:
    """Return whether the first segment of a JWT decodes to a header containing ``"alg"``."""
    header = token.partition(".")[0]
    return len(header) % 4 != 1 and b'"alg"' in base64.urlsafe_b64decode(header + "==")


def _decode_base_n(digits: str, alphabet: str) -> int:
    number = 0
    for digit in digits:
        number = number * len(alphabet) + alphabet.index(digit)
    return number
