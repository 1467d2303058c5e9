"""Secret detection rules: trigger keywords, regex patterns and checksum validators."""

import re
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

# Bech32 alphabet and checksum generator (BIP 173).
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    A secret must start with one of the `keywords`, which are case-insensitive and use 0 for any hexadecimal digit.
    A `pattern` match rejected by `accepts` is dropped, but no later match of the same kind can start inside it.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    accepts: Callable[[re.Match], bool] = bool


def has_crc32_suffix(match: re.Match) -> bool:
    """Return whether the `check` group is the base62-encoded CRC-32 of the `body` group."""
    checksum = sum(
        _BASE62.index(digit) * 62**power
        for power, digit in enumerate(reversed(match["check"]))
    )
    return checksum == zlib.crc32(match["body"].encode())


def has_luhn_digit(match: re.Match) -> bool:
    """Return whether the matched digits end in a valid Luhn check digit."""
    digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def has_bech32_checksum(match: re.Match) -> bool:
    """Return whether the match has a valid Bech32 checksum."""
    prefix, _, payload = match[0].lower().rpartition("1")
    symbols = [
        *(ord(char) >> 5 for char in prefix),
        0,
        *(ord(char) & 31 for char in prefix),
    ]
    remainder = 1
    for symbol in [*symbols, *map(_BECH32.index, payload)]:
        overflow, remainder = divmod(remainder << 5 | symbol, 2**30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        lambda match: len(match[2]) >= 12,
    ),
    SecretRule(
        "access",
        ("AKIA",),
        re.compile(r"AKIA[A-Z0-9]+"),
        lambda match: len(match[0]) >= 18,
    ),
    SecretRule(
        "hex", ("0" * 16,), re.compile(r"[0-9a-f]+"), lambda match: len(match[0]) >= 16
    ),
    SecretRule(
        "registry_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        re.compile(
            r"(?:gh[pousr]|npm)_(?P<body>[A-Za-z0-9]{30})(?P<check>[A-Za-z0-9]{6})(?![A-Za-z0-9])"
        ),
        has_crc32_suffix,
    ),
    SecretRule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        re.compile(rf"AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}"),
        has_bech32_checksum,
    ),
    SecretRule(
        "card",
        ("0" * 15, "0000 0000 0000", "0000-0000-0000"),
        re.compile(
            r"\b(?:3[47]\d{13}|[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4})\b", re.ASCII
        ),
        has_luhn_digit,
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        re.compile(
            r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----[A-Za-z0-9+/=\s]{64,}-----END \1-----"
        ),
    ),
)
