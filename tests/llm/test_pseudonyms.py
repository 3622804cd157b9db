"""Tests for format-preserving pseudonymization. All secrets and personal data are synthetic."""

import ipaddress
import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from airshed.llm import feistel
from airshed.llm.identifiers import standard_formats
from airshed.llm.pseudonyms import pseudonymize, depseudonymize
from tests.llm.support import (
    clashing_columns_preserved,
    make_documents,
    with_clashing_columns,
)
from tests.support import make_df, plan_of

SECRET = "not a real secret"
VALID = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "219-09-9999": "ssn",
    "899-99-0001": "ssn",
    "+1 (301) 555-0146": "phone",
    "301.555.0146": "phone",
    "+1 (152) 555-0146": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.44": "ipv4",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "Zoë.Lind_7@mail.example.com": "email",
    "zoë.lind_7@mail.example.com": "email",
}
INVALID = [
    "4111111111111112",
    "GB83 WEST 1234 5698 7654 32",
    "666-12-3456",
    "(101) 555-0146",
    "192.0.2.256",
    "192.0.02.44",
    "1.192.0.2.44",
    "2023-02-29",
    "1799-12-31",
    "x4111111111111111",
    "0.4111111111111111",
    "a@b",
]
LONG_TEXT = "word 12 " * 100_000
EDGE_CASE_ROWS = [
    (100, None),
    (101, ""),
    (None, "(192.0.2.44)"),
    (None, "(192.0.2.44)"),
    (102, LONG_TEXT + "2024-02-29T10:00"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(
        make_documents(
            spark, *(f"See {value}." for value in [*VALID, *INVALID]), *EDGE_CASE_ROWS
        )
    )


@pytest.fixture(scope="module")
def rewritten(docs):
    return pseudonymize(docs, SECRET)


@pytest.fixture(scope="module")
def rows(rewritten):
    return rewritten.collect()


@pytest.fixture(scope="module")
def pseudonyms(rows):
    return {
        value: row.text.removeprefix("See ").removesuffix(".")
        for value, row in zip([*VALID, *INVALID], rows)
    }


def shape(text):
    return [
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    ]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def test_replaces_only_valid_values_and_preserves_format(rows, pseudonyms):
    expected = [[(kind, pseudonyms[value])] for value, kind in VALID.items()]
    assert [row.replaced for row in rows[: len(VALID)]] == expected
    assert all(
        pseudonyms[value] != value and shape(pseudonyms[value]) == shape(value)
        for value in VALID
    )
    assert [pseudonyms[value] for value in INVALID] == INVALID


def test_pseudonyms_are_valid_identifiers(pseudonyms):
    for card in ("4111111111111111", "3782-822463-10005"):
        luhn_terms = (
            int(digit) * (1 + position % 2)
            for position, digit in enumerate(extract_digits(pseudonyms[card])[::-1])
        )
        assert sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    iban = pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert ipaddress.ip_address(pseudonyms["192.0.2.44"])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (301) 555-0146"]) == "1" + extract_digits(
        pseudonyms["301.555.0146"]
    )
    assert (
        pseudonyms["Zoë.Lind_7@mail.example.com"].lower()
        == pseudonyms["zoë.lind_7@mail.example.com"]
    )
    expected_date = date.fromisoformat(pseudonyms["2024-02-29"])
    assert (
        datetime.strptime(pseudonyms["29.02.2024"], "%d.%m.%Y").date() == expected_date
    )
    assert (
        datetime.strptime(pseudonyms["02/29/2024"], "%m/%d/%Y").date() == expected_date
    )


def test_handles_edge_cases(rows, pseudonyms):
    address = f"({pseudonyms['192.0.2.44']})"
    assert [row.text for row in rows[-5:]] == [
        None,
        "",
        address,
        address,
        f"{LONG_TEXT}{pseudonyms['2024-02-29']}T10:00",
    ]
    assert rows[-5].replaced == [] and clashing_columns_preserved(rows)


def test_depseudonymize_restores_original_text(spark, docs, rows):
    restored = depseudonymize(
        make_documents(spark, *(row.text for row in rows)), SECRET
    )
    assert [row.text for row in restored.collect()] == [
        row.text for row in docs.collect()
    ]


def test_feistel_network_is_permutation_keyed_by_secret_and_tweak(spark):
    radices = [7, 10, 1, 3]
    domain = [list(values) for values in product(*map(range, radices))]
    tweak_secret_pairs = [("a", SECRET), ("b", SECRET), ("a", SECRET + "?")]
    permuted_columns = (
        feistel.permute(col("values"), lit(radices), lit(tweak), secret)
        for tweak, secret in tweak_secret_pairs
    )
    first, *others = map(
        list,
        zip(
            *make_df(spark, "values array<int>", *domain)
            .select(*permuted_columns)
            .collect()
        ),
    )
    assert sorted(first) == domain
    assert all(
        sum(a == b for a, b in zip(first, other)) < 8 for other in (domain, *others)
    )


def test_selected_formats_empty_input_and_query_plan(spark, rewritten):
    date_formats = [
        fmt for fmt in standard_formats(day_first=True) if fmt.kind == "date"
    ]
    (row,) = pseudonymize(
        make_documents(spark, "29/02/2024 192.0.2.44"), SECRET, formats=date_formats
    ).collect()
    assert [replacement.kind for replacement in row.replaced] == ["date"]
    assert (
        pseudonymize(make_documents(spark), SECRET, formats=date_formats).collect()
        == []
    )
    assert not re.search(
        "Python|Arrow|Exchange", plan_of(rewritten)
    ) and SECRET not in plan_of(rewritten)
