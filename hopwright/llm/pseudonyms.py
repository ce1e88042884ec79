"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value is mapped through a keyed permutation of all valid values of its format. The mapping is
one-to-one and consistent across documents, and needs neither a lookup table nor a shuffle. Anyone
with the key can reverse it.
"""

from __future__ import annotations

import re
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, size, struct

from hopwright.llm.batches import apply_text_udf
from hopwright.llm.feistel import FeistelCipher
from hopwright.llm.frames import with_struct_fields
from hopwright.llm.identifiers import IDENTIFIER_PATTERN, IDENTIFIER_TYPES
from hopwright.llm.words import make_byte_table

# Every identifier contains one of these bytes, so texts without any can skip the regex search.
_PII_TRIGGER_BYTES = make_byte_table(b"0123456789@")

_RESULT_SCHEMA = (
    "text BINARY, pseudonyms ARRAY<STRUCT<kind: STRING, start: BIGINT, value: STRING>>"
)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in `text` with pseudonyms, and add `n_pseudonyms` and `pseudonyms` columns.

    | Kind | Valid if | Preserved |
    | --- | --- | --- |
    | `card` | it passes the Luhn check | the first digit |
    | `iban` | its check digits are correct | the country code |
    | `ssn` | area, group and serial can be issued | |
    | `phone` | it has ten digits, or `+` and 8 to 15 | the leading digits of a long number |
    | `ipv4` | its octets are 0 to 255 without leading zeros | the width of each octet |
    | `date` | it is a date from 1900 to 2099 (`12/31/1999`, `31.12.1999`, or year first) | |
    | `email` | it has a dotted domain | the domain, and letters outside Latin-1 |

    Pseudonyms are also valid and preserve the original length and separators. Invalid values are
    left unchanged. `pseudonyms` lists `kind`, `start` (zero-based, in code points) and the new `value`.

    Null and empty texts are unchanged. Each row is processed independently, and existing columns
    with the same names as the added ones are overwritten.
    """
    return _substitute(docs, FeistelCipher(key))


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymize` with the same key. `pseudonyms` then lists the original values."""
    return _substitute(docs, FeistelCipher(key, inverse=True))


def _substitute(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    if not cipher.key:
        raise ValueError("The key must not be empty")
    substituted = apply_text_udf(
        partial(_substitute_texts, cipher=cipher), _RESULT_SCHEMA
    )
    result = struct(
        coalesce(substituted["text"].cast("string"), col("text")).alias("text"),
        size(substituted["pseudonyms"]).cast("long").alias("n_pseudonyms"),
        substituted["pseudonyms"].alias("pseudonyms"),
    )
    return with_struct_fields(docs, result)


def _substitute_texts(texts: list[bytes], cipher: FeistelCipher) -> dict[str, Any]:
    new_texts, pseudonyms = zip(*(_substitute_text(text, cipher) for text in texts))
    return {"text": new_texts, "pseudonyms": pseudonyms}


def _substitute_text(
    text: bytes, cipher: FeistelCipher
) -> tuple[bytes | None, list[tuple]]:
    """Return the new text (None if nothing was replaced) and the list of replacements."""
    if 1 not in text.translate(_PII_TRIGGER_BYTES):
        return None, []
    pseudonyms = []

    def replace_match(match: re.Match[str]) -> str:
        _, make_pseudonym = IDENTIFIER_TYPES[match.lastgroup]
        value = make_pseudonym(match[0], cipher)
        if value is None:
            return match[0]
        pseudonyms.append((match.lastgroup, match.start(), value))
        return value

    new_text = IDENTIFIER_PATTERN.sub(
        replace_match, text.decode(errors="surrogateescape")
    )
    return (
        new_text.encode(errors="surrogateescape") if pseudonyms else None
    ), pseudonyms
