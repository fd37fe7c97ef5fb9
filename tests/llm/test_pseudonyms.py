"""Tests that pseudonymisation is format-preserving, deterministic and reversible with the key.

The key and all personal data here are made up for the test.
"""

import re

import pytest

from tests.comparing import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    create_docs_df,
    generate_text,
    read_table_rows,
)
from waybill.llm.feistel import FeistelPermutation
from waybill.llm.pseudonyms import pseudonymise
from waybill.llm.queries import pseudonymised_texts

KEY = b"a key that is made up"
PII_SAMPLES = {
    "Ann.Lee+7@mail.example.": "email",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "3782-822463-10005": "card",
    "122222222222229": "card",
    "7000111111111118": "card",
    "9792111111111116": "card",
    "192.0.2.17": "ipv4",
    "123-45-6789": "ssn",
    "1987-03-09": "date",
    "09.03.1987": "date",
    "03/09/1987": "date",
    "25/12/1990": "date",
    "+1 (017) 555-0142": "phone",
    "017-555-0142": "phone",
    "+44 20 7946 0958": "phone",
}


def get_format_mask(text: str) -> str:
    return re.sub("[0-9]", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text)))


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_permutation_has_no_fixed_points_and_is_invertible(size):
    permuted = [
        FeistelPermutation(KEY).of_number(number, size, "tweak")
        for number in range(size)
    ]
    assert sorted(permuted) == list(range(size))
    assert all(value != number for number, value in enumerate(permuted))
    restored = [
        FeistelPermutation(KEY, -1).of_number(value, size, "tweak")
        for value in permuted
    ]
    assert restored == list(range(size))


def test_permutation_depends_on_key_and_tweak():
    permuted = {
        FeistelPermutation(key).of_number(5, 10**9, tweak)
        for key in (KEY, b"k")
        for tweak in "ab"
    }
    assert len(permuted) == 4


def test_pseudonyms_are_valid_format_preserving_and_consistent(spark):
    suffixes = {"email": "org"}
    texts = [
        f"😀 é: {value}{suffixes.get(kind, '')}. So"
        for value, kind in PII_SAMPLES.items()
    ]
    combined_text = f" {generate_text(1, 60)} ".join(texts) + " ".join(texts)
    docs = create_docs_df(spark, list(enumerate([*texts, combined_text])))
    pseudonymised = pseudonymise(docs, KEY)
    result = by_id(pseudonymised)

    pseudonyms = {}
    for doc_id, (value, kind) in enumerate(PII_SAMPLES.items()):
        assert result[doc_id]["pii"] == [
            {"kind": kind, "start": 5, "end": 5 + len(value)}
        ]
        pseudonyms[value] = result[doc_id]["text"][5 : 5 + len(value)]
        assert result[doc_id]["text"] == texts[doc_id].replace(value, pseudonyms[value])
        assert pseudonyms[value] != value and get_format_mask(
            pseudonyms[value]
        ) == get_format_mask(value)
        assert result[len(texts)]["text"].count(pseudonyms[value]) == 2
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert (
        pseudonyms["1987-03-09"].split("-") == pseudonyms["09.03.1987"].split(".")[::-1]
    )
    assert pseudonyms["+1 (017) 555-0142"][-8:] == pseudonyms["017-555-0142"][-8:]

    # Only values that pass validation are reversed, so the round trip also checks validity.
    restored = pseudonymise(pseudonymised, KEY, reverse=True)
    assert values(restored, "text", by="doc_id") == [*texts, combined_text]


def test_values_that_fail_validation_are_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "4111111111111112 DE88370400440532013000 999.1.1.1 1.2.3.4.5 01.2.3.4 666-12-3456",
        "2023-02-30, 1850-01-01, version 2.0, +12 34, a@b and ab4111111111111111",
        "at 1741200000006 ms or 1741200000000008 µs, in the book 9780000000008",
        "1" * 20_000 + "@" * 20_000,
    ]
    result = pseudonymise(create_docs_df(spark, list(enumerate(texts))), KEY)
    assert values(result, "text", "pii", by="doc_id") == [(text, []) for text in texts]


def test_replaces_all_contact_details_in_corpus(spark, medium_dir):
    contact_pattern = re.compile(
        r"\S+@\S+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    )
    result = by_id(pseudonymised_texts(spark, medium_dir, secret="made up"))
    num_contacts = 0
    for doc in read_table_rows(medium_dir):
        pseudonymised = result[doc["doc_id"]]
        assert (pseudonymised["text"] == doc["text"]) == (pseudonymised["n_pii"] == 0)
        for contact in contact_pattern.findall(doc["text"]):
            num_contacts += 1
            assert contact not in pseudonymised["text"]
    assert num_contacts > 20


def test_short_key_raises_and_default_key_warns(spark, small_dir):
    with pytest.raises(ValueError, match="at least"):
        pseudonymise(create_docs_df(spark, []), b"short")
    with pytest.warns(UserWarning, match="anyone can undo"):
        pseudonymised_texts(spark, small_dir)
