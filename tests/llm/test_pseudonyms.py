"""Tests for PII pseudonymisation. The key and all personal data are synthetic."""

import datetime
import ipaddress
import re
import sys
from collections import Counter

import pytest

from tests.llm.corpora import make_edge_case_rows, generate_text, create_texts_df
from tickloom.llm.alphabets import alphabet_of, fold_case
from tickloom.llm.feistel import Permutation
from tickloom.llm.pseudonyms import pseudonymise, restore, rewrite_text

KEY = b"a key for the tests only"
VALUES = [
    "4111111111111111",
    "5500-0000-0000-0004",
    "3782 822463 10005",
    "DE89 3704 0044 0532 0130 00",
    "GB82WEST12345698765432",
    "NO93 8601 1117 947",
    "SC18 SSCB 1101 0000 0000 0000 1497 USD",
    "2001:db8::8A2E:370:7334",
    "078-05-1120",
    "192.0.2.17",
    "2024-02-29",
    "31.12.1999",
    "12/25/2020",
    "25/12/2020",
    "+1 (414) 555-0134",
    "414-555-0134",
    "+49 30 901820",
    "Ann.Lee67@mail3.example.com",
]


def hidden(text: str, key: bytes = KEY) -> str:
    return rewrite_text(text, Permutation(key))[0]


def shape(text: str) -> str:
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_permutation_has_no_fixed_points_and_is_invertible(size):
    permuted = [Permutation(KEY).number(value, size, "test") for value in range(size)]
    assert sorted(permuted) == list(range(size))
    assert all(
        new != old and Permutation(KEY, -1).number(new, size, "test") == old
        for old, new in enumerate(permuted)
    )


@pytest.mark.parametrize("value", VALUES)
def test_pseudonym_is_valid_and_preserves_format(value):
    text = f"Write to ({value}), or else {value}."
    for _ in range(25):
        rewritten, count = rewrite_text(text, Permutation(KEY))
        assert count == 2 and value not in rewritten and shape(rewritten) == shape(text)
        assert rewrite_text(rewritten, Permutation(KEY, -1)) == (text, 2)
        text = rewritten
    assert hidden(value) != hidden(value, b"quite another key for the tests")


def test_pseudonyms_are_consistent_across_formats():
    assert hidden("4111 1111 1111 1111").replace(" ", "") == hidden("4111111111111111")
    assert re.sub(r"\D", "", hidden("+1 (414) 555-0134")) == "1" + hidden(
        "414.555.0134"
    ).replace(".", "")
    assert hidden("ANN@Example.org").lower() == hidden("ann@example.org")
    pseudonym_date = datetime.date.fromisoformat(hidden("2020-12-25T10:00")[:10])
    assert (hidden("25.12.2020"), hidden("12/25/2020")) == (
        f"{pseudonym_date:%d.%m.%Y}",
        f"{pseudonym_date:%m/%d/%Y}",
    )


def test_textual_and_numeric_dates_map_to_same_date():
    for date in (
        datetime.date(1984, 1, 1) + datetime.timedelta(11 * step) for step in range(40)
    ):
        pseudonym_date = datetime.date.fromisoformat(hidden(date.isoformat()))
        assert (
            hidden(f"{date:%B} {date.day}, {date.year}")
            == f"{pseudonym_date:%B} {pseudonym_date.day}, {pseudonym_date.year}"
        )
    for textual_date in (
        "5 March 1984",
        "March 5th, 1984",
        "5. März 1984",
        "5 mars 1984",
        "5 de marzo de 1984",
    ):
        iso_date = "1984-03-05"
        for _ in range(60):
            assert rewrite_text(hidden(textual_date), Permutation(KEY, -1)) == (
                textual_date,
                1,
            )
            textual_date = hidden(textual_date)
            iso_date = hidden(iso_date)
            assert re.findall("[0-9]+", textual_date) == [
                iso_date[8:].lstrip("0"),
                iso_date[:4],
            ]


def test_exploded_and_compressed_ipv6_map_to_same_address():
    address = ipaddress.IPv6Address("2001:db8::8a2e:370:7334")
    assert (
        ipaddress.IPv6Address(hidden(address.exploded))
        == ipaddress.IPv6Address(hidden(str(address)))
        != address
    )


@pytest.mark.parametrize(
    "address",
    ["Иван.Петров@почта.рф", "山田太郎@例え.jp", "ΝΙΚΟΣ@δοκιμή.gr", "Éè.ßü@äö.de"],
)
def test_email_pseudonyms_preserve_unicode_script(address):
    pseudonym = hidden(address)
    assert all(old != new for old, new in zip(address.split("@"), pseudonym.split("@")))
    assert [(new.isascii(), new.isupper()) for new in pseudonym] == [
        (old.isascii(), old.isupper()) for old in address
    ]
    assert rewrite_text(pseudonym, Permutation(KEY, -1)) == (address, 1)


def test_email_match_excludes_adjacent_cjk_text():
    for address in ("ann@example.org", "1234567@example.org"):
        assert hidden(f"请联系{address}谢谢") == f"请联系{hidden(address)}谢谢"


def test_every_alphanumeric_char_has_case_preserving_alphabet():
    for char in filter(str.isalnum, map(chr, range(sys.maxunicode + 1))):
        alphabet = alphabet_of(fold_case(char))
        assert fold_case(char) in alphabet
        assert fold_case(char) == char or all(
            fold_case(other.upper()) == other != other.upper() for other in alphabet
        )


def test_iban_match_excludes_trailing_number():
    iban = "AT61 1904 3002 3457 3201"
    assert hidden(f"{iban} 2024") == f"{hidden(iban)} 2024" != f"{iban} 2024"


def test_adjacent_values_are_replaced_independently():
    for value in ("4111111111111111", "+1 (414) 555-0134", "192.0.2.17"):
        assert (
            hidden(f"{value} 4111111111111111")
            == f"{hidden(value)} {hidden('4111111111111111')}"
        )
    assert hidden("2021 4111 1111 1111 1111") == "2021 " + hidden("4111 1111 1111 1111")


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112 0.4111111111111111 x4111111111111111",
        "DE88 3704 0044 0532 0130 00",
        "000-12-3456 666-12-3456",
        "256.1.1.1 1.2.3.4.5 version 4.0.",
        "2023-02-29 1850-01-01 13/13/2020",
        "February 30, 2020, 31. April 2020, 5 mars 1850, in May 2020",
        "2020:12:25 2001:db8::1::2 values[2000::2]",
        "meet @ 10, +5 degrees, 123-456-7890",
    ],
)
def test_values_failing_validation_are_unchanged(text):
    assert rewrite_text(text, Permutation(KEY)) == (text, 0)


def test_edge_case_rows_round_trip_through_pseudonymise_and_restore(spark):
    pii_rows = [
        (1, "Call 414-555-0134 é"),
        (1, "Call 414-555-0134 é"),
        (None, generate_text(1, 30_000) + " 414-555-0134"),
    ]
    documents = create_texts_df(
        spark, make_edge_case_rows() + pii_rows, "n_replaced", "other"
    )
    pseudonymised_docs = pseudonymise(documents, KEY)
    expected = [(doc_id, "clash", text, 0) for doc_id, text in make_edge_case_rows()]
    expected += [
        (doc_id, "clash", text.replace("414-555-0134", hidden("414-555-0134")), 1)
        for doc_id, text in pii_rows
    ]
    assert Counter(map(tuple, pseudonymised_docs.collect())) == Counter(expected)
    assert Counter(
        (row.doc_id, row.text) for row in restore(pseudonymised_docs, KEY).collect()
    ) == Counter(make_edge_case_rows() + pii_rows)
    assert pseudonymise(documents.limit(0), KEY).isEmpty()


def test_rejects_short_key(spark):
    with pytest.raises(ValueError, match="at least 16 bytes"):
        pseudonymise(create_texts_df(spark, []), b"short")
