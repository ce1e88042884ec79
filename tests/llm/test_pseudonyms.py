"""Tests that pseudonyms are format-preserving, valid, consistent and reversible only with the key."""

import re

import pytest

from hopwright.llm import queries
from hopwright.llm.feistel import FeistelCipher
from hopwright.llm.identifiers import IDENTIFIER_PATTERN, IDENTIFIER_TYPES
from hopwright.llm.pseudonyms import pseudonymize, restore
from tests.compare import assert_rows_equal, collect_by_key
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, read_rows

# The key and all PII in this module are synthetic test data.
KEY = b"test key"
VALID_PII = [
    ("card", "4111111111111111"),
    ("card", "3782 822463 10005"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("ssn", "078-05-1120"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "+49 30 901820"),
    ("ipv4", "192.0.2.17"),
    ("date", "2024-02-29"),
    ("date", "31.12.1999"),
    ("email", "Zoë.77@mail.example.com"),
]
INVALID_PII = [
    "4111111111111112",
    "DE88370400440532013000",
    "666-05-1120",
    "192.0.2.256",
    "192.0.02.17",
    "1.2.3.4.5",
    "2023-02-29",
    "1066-10-14",
    "x4111111111111111",
    "version 4.0, 12 pages @ home",
]


def shape(value):
    return re.sub("[A-ZÀ-Þ]", "A", re.sub("[a-zß-ÿ]", "a", re.sub(r"\d", "9", value)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_cipher_is_invertible_permutation(size):
    permuted = [FeistelCipher(KEY).permute(n, size, "t") for n in range(size)]
    assert sorted(permuted) == list(range(size))
    assert [
        FeistelCipher(KEY, inverse=True).permute(n, size, "t") for n in permuted
    ] == list(range(size))


@pytest.mark.parametrize("kind, value", VALID_PII)
def test_pseudonym_is_valid_and_preserves_format(kind, value):
    _, transform = IDENTIFIER_TYPES[kind]
    keys = [bytes([n]) for n in range(200)]
    pseudonyms = [transform(value, FeistelCipher(key)) for key in keys]
    assert len(set(pseudonyms) - {value}) > 190
    for key, pseudonym in zip(keys, pseudonyms):
        assert (
            shape(pseudonym) == shape(value)
            and IDENTIFIER_PATTERN.match(pseudonym).lastgroup == kind
        )
        assert transform(pseudonym, FeistelCipher(key, inverse=True)) == value


def test_replaces_only_valid_pii_and_restores_it_with_key(spark):
    pii_text = "é " + " and ".join(value for _, value in VALID_PII) + "."
    rows = [*EDGE_CASE_DOCUMENTS, (1, pii_text), (2, " or ".join(INVALID_PII))]
    docs = make_documents_df(spark, rows)
    result = pseudonymize(docs, KEY)
    assert result.columns == [*docs.columns, "n_pseudonyms", "pseudonyms"]
    assert_rows_equal(
        result.filter("n_pseudonyms = 0").select("doc_id", "text"),
        rows[:-2] + rows[-1:],
    )
    actual = result.filter("doc_id = 1").first()
    for (kind, value), pseudonym in zip(VALID_PII, actual["pseudonyms"], strict=True):
        assert (pseudonym["kind"], pseudonym["start"]) == (kind, pii_text.index(value))
        assert value not in actual["text"] and actual["text"].startswith(
            pseudonym["value"], pseudonym["start"]
        )
    assert_rows_equal(restore(result, KEY).select("doc_id", "text"), rows)
    assert (
        restore(result, b"other key").filter("doc_id = 1").first()["text"] != pii_text
    )


def test_equal_values_get_consistent_pseudonyms_across_formats(spark):
    rows = [
        (1, "4111111111111111, 2024-02-29T10:00, +1 (202) 555-0143 192.0.2.17"),
        (2, "4111-1111-1111-1111, 02/29/2024, 202.555.0143 192.0.2.17"),
    ]
    result = pseudonymize(make_documents_df(spark, rows), KEY)
    actual = collect_by_key(result.select("doc_id", "pseudonyms"), "doc_id")
    first, second = (
        [re.sub(r"\D", "", pseudonym["value"]) for pseudonym in actual[n]]
        for n in (1, 2)
    )
    assert first == [
        second[0],
        second[1][4:] + second[1][:4],
        "1" + second[2],
        second[3],
    ]


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError, match="key"):
        pseudonymize(make_documents_df(spark, []), b"")


def test_replaces_all_emails_phone_numbers_and_ips_in_sample_data(spark, medium_data):
    rows = read_rows(medium_data, "documents", "doc_id", "text")
    result = queries.pseudonymized_documents(spark, medium_data)
    texts = collect_by_key(result.select("doc_id", "text"), "doc_id")
    pii_pattern = re.compile(r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+")
    pii_values = [
        (doc_id, value) for doc_id, text in rows for value in pii_pattern.findall(text)
    ]
    assert pii_values and not [
        value for doc_id, value in pii_values if value in texts[doc_id]
    ]
    assert_rows_equal(
        restore(result, queries.DEMO_SECRET.encode()).select("doc_id", "text"), rows
    )
