"""PII identifier types: patterns, validation and format-preserving pseudonymization.

Patterns only distinguish digits, lowercase and uppercase letters, and a pseudonym preserves the
character class at each position. The inverse cipher therefore matches the same spans in the
pseudonymized text and restores the original exactly.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable
from datetime import date, datetime

from hopwright.llm.feistel import FeistelCipher

_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
)
_ALPHABET_BY_CHAR = {char: alphabet for alphabet in _ALPHABETS for char in alphabet}

# Valid IPv4 octet values, keyed by number of digits.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# Valid area, group and serial numbers of a US Social Security number.
_SSN_PART_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_DATE_FORMATS = ("%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y")

_NATIONAL_DIGITS = 10


def _pseudonymize_email(value: str, cipher: FeistelCipher) -> str | None:
    local_part, domain = value.split("@")
    return f"{_permute_text(local_part, cipher, f'email {domain.lower()}')}@{domain}"


def _pseudonymize_iban(value: str, cipher: FeistelCipher) -> str | None:
    compact = value.replace(" ", "")
    country, account = compact[:2], compact[4:]
    if not 15 <= len(compact) <= 34 or compact[2:4] != _iban_check_digits(
        country, account
    ):
        return None
    account = _permute_text(account, cipher, f"iban {country}")
    return _apply_format(
        value, country + _iban_check_digits(country, account) + account
    )


def _pseudonymize_card(value: str, cipher: FeistelCipher) -> str | None:
    digits = _extract_digits(value)
    if digits[-1] != _luhn_check_digit(digits[:-1]):
        return None
    payload = digits[0] + _permute_text(digits[1:-1], cipher, f"card {digits[0]}")
    return _apply_format(value, payload + _luhn_check_digit(payload))


def _pseudonymize_phone(value: str, cipher: FeistelCipher) -> str | None:
    digits = _extract_digits(value)
    prefix_len = max(len(digits) - _NATIONAL_DIGITS, int(value.startswith("+")))
    return _apply_format(
        value, digits[:prefix_len] + _permute_text(digits[prefix_len:], cipher, "phone")
    )


def _pseudonymize_ssn(value: str, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if any(part not in allowed for part, allowed in zip(parts, _SSN_PART_RANGES)):
        return None
    return "{:03}-{:02}-{:04}".format(
        *cipher.permute_symbols(parts, _SSN_PART_RANGES, "ssn")
    )


def _pseudonymize_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    parts = value.split(".")
    octets = [int(part) for part in parts]
    alphabets = [_OCTET_RANGES[len(part)] for part in parts]
    if any(octet not in allowed for octet, allowed in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.permute_symbols(octets, alphabets, "ipv4")))


def _pseudonymize_date(value: str, cipher: FeistelCipher) -> str | None:
    for date_format in _DATE_FORMATS:
        try:
            ordinal = datetime.strptime(value, date_format).toordinal()
        except ValueError:
            continue
        if ordinal in _DATE_ORDINALS:
            (permuted,) = cipher.permute_symbols([ordinal], [_DATE_ORDINALS], "date")
            return date.fromordinal(permuted).strftime(date_format)
    return None


def _with_token_boundaries(pattern: str) -> str:
    """Stop `pattern` from matching inside a longer word or dotted number. An ISO time may follow."""
    return rf"(?<![0-9A-Za-z])(?<!\d\.)(?:{pattern})(?:(?=T\d\d:)|(?![0-9A-Za-z]|\.\d))"


# Maps each identifier type to its regex and its pseudonymizer, which returns None for invalid values.
IDENTIFIER_TYPES: dict[str, tuple[str, Callable[[str, FeistelCipher], str | None]]] = {
    "email": (
        r"(?u:(?<![\w.+-])[\w.+-]{1,254}@(?:[\w-]+\.)+[^\W\d_]{2,})",
        _pseudonymize_email,
    ),
    "iban": (
        _with_token_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"
        ),
        _pseudonymize_iban,
    ),
    "card": (
        _with_token_boundaries(
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _pseudonymize_card,
    ),
    "phone": (
        _with_token_boundaries(
            r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
            r"|\+\d(?:[ ()-]{0,2}\d){7,14}"
        ),
        _pseudonymize_phone,
    ),
    "ssn": (_with_token_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    "ipv4": (_with_token_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ipv4),
    "date": (
        _with_token_boundaries(r"\d{4}[-/]\d\d[-/]\d\d|\d\d[./]\d\d[./]\d{4}"),
        _pseudonymize_date,
    ),
}

# `match.lastgroup` gives the identifier type.
IDENTIFIER_PATTERN = re.compile(
    "|".join(
        f"(?P<{type_name}>{pattern})"
        for type_name, (pattern, _) in IDENTIFIER_TYPES.items()
    ),
    re.ASCII,
)


def _permute_text(text: str, cipher: FeistelCipher, tweak: str) -> str:
    alphabets = [_ALPHABET_BY_CHAR.get(char, char) for char in text]
    return "".join(cipher.permute_symbols(text, alphabets, tweak))


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _apply_format(template: str, chars: Iterable[str]) -> str:
    """Replace the letters and digits of `template` with `chars` in order, preserving separators."""
    replacements = iter(chars)
    return "".join(next(replacements) if char.isalnum() else char for char in template)


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"
