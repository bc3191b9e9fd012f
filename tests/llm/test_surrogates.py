"""Tests that surrogates preserve format, gender, script, uniqueness and coreference.

All data is synthetic.
"""

import re
from ipaddress import IPv6Address

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import create_df, collect_sorted_tuples
from tillhouse.llm import queries
from tillhouse.llm.personal_data import GIVEN_NAMES
from tillhouse.llm.surrogates import assign_surrogates, replace_personal_data

TEXTS = {
    10: "Mail Zoë.Vel7@mail3.example.com, or ZOË.VEL7@MAIL3.EXAMPLE.COM!",
    11: "Call +1 (017) 555-7713 or 017-555-7713 or +49 30 5550123.",
    12: "Card 4068 5168 9250 5468 = 4068516892505468; id 078-05-1120; host 203.0.113.97.",
    13: "Anna Weber met Mr. Paul Weber-Quast. Later, Weber wrote to Anna.",
    14: "Ольга Петрова и Иван Петров, Νίκος Παπαδόπουλος.",
    15: "Dr. Weber has 203.0.113.97",
    16: "Version 1.2.3.4.5 of the Public License, 2024-09-01, costs 3.14159265358979 in May."
    " At 12:30:45, call add::face() or 2024::x on AB12 CDEF GHIJ KLMN OPQR.",
    17: "Pay DE00 1234 5678 0000 1111 22 (DE00123456780000111122) or GB00 TEST 0000 0011 2233 44.",
    18: "From 2001:db8::7a:1, [2001:0DB8:0:0:0:0:007A:0001]:80, fe80::1 and 2001:db8:5::/48.",
}


@pytest.fixture(scope="module")
def replaced(spark):
    rows = [*TEXTS.items(), *EDGE_CASE_ROWS, *[(None, TEXTS[15])] * 2]
    return replace_personal_data(documents(spark, rows), "made-up key").collect()


@pytest.fixture(scope="module")
def new(replaced):
    return {row.doc_id: [r.text for r in row.replacements] for row in replaced}


def shape(text: str) -> list:
    return [(c.isdigit(), c.isupper()) if c.isalnum() else c for c in text]


def passes_luhn(number: str) -> bool:
    digits = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(number))
    ]
    return sum(digit // 10 + digit % 10 for digit in digits) % 10 == 0


def test_replaces_all_identifiers_and_preserves_format(replaced):
    for row in (row for row in replaced if row.doc_id in (10, 11, 12)):
        assert shape(row.text) == shape(TEXTS[row.doc_id])
        assert row.n_replaced == {10: 2, 11: 3, 12: 4}[row.doc_id]
        assert all(
            r.text in row.text and r.text not in TEXTS[row.doc_id]
            for r in row.replacements
        )


def test_entity_variants_share_surrogate_across_documents(new):
    assert new[10][0].upper() == new[10][1]
    assert re.sub(r"\D", "", new[11][0]) == "1" + re.sub(r"\D", "", new[11][1])
    assert new[11][2].startswith("+49 ")
    assert new[12][0].replace(" ", "") == new[12][1] and passes_luhn(new[12][1])
    anna, weber, _, weber_quast, *later_mentions = new[13]
    assert later_mentions == [weber, anna] and len({weber, weber_quast, "Weber"}) == 3
    assert new[15] == [weber, new[12][3]]


def test_iban_surrogates_preserve_country_and_format_with_valid_checksum(replaced, new):
    assert [shape(row.text) for row in replaced if row.doc_id == 17] == [
        shape(TEXTS[17])
    ]
    spaced, compact, british = (iban.replace(" ", "") for iban in new[17])
    assert spaced == compact and compact not in TEXTS[17]
    assert (compact[:2], british[:2]) == ("DE", "GB")
    for iban in (compact, british):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_equivalent_ipv6_notations_share_surrogate(replaced, new):
    assert [shape(row.text) for row in replaced if row.doc_id == 18] == [
        shape(TEXTS[18])
    ]
    compressed, expanded, link_local, network = map(IPv6Address, new[18])
    assert compressed == expanded != IPv6Address("2001:db8::7a:1")
    assert (
        link_local.is_link_local
        and str(link_local) != "fe80::1"
        and str(network) != "2001:db8:5::"
    )


def test_ipv6_surrogates_expand_when_compressed_format_is_exhausted(spark):
    originals = [f"fe80::{n}" for n in range(10)]
    row = replace_personal_data(
        documents(spark, [(1, " ".join(originals))]), "made-up key"
    ).first()
    assert len(set(map(IPv6Address, row.text.split() + originals))) == 2 * len(
        originals
    )


def test_name_surrogates_preserve_gender_and_script(new):
    olga, petrova, ivan, petrov, nikos, papadopoulos = new[14]
    for surrogate, original, pool_key in [
        (new[13][0], "Anna", ("latin", "female")),
        (new[13][2], "Paul", ("latin", "male")),
        (olga, "Ольга", ("cyrillic", "female")),
        (ivan, "Иван", ("cyrillic", "male")),
        (nikos, "Νίκος", ("greek", "male")),
    ]:
        assert surrogate.istitle() and surrogate != original
        assert surrogate.lower() in GIVEN_NAMES[pool_key]
    assert re.fullmatch("[А-Я][а-я]+ова [А-Я][а-я]+ов", f"{petrova} {petrov}")
    assert re.fullmatch("[Α-Ω][α-ω]+ος", papadopoulos)


def test_pii_free_and_edge_case_rows_are_unchanged(replaced):
    unchanged = [(row.doc_id, row.text) for row in replaced if not row.n_replaced]
    assert sorted(unchanged, key=repr) == sorted(
        [*EDGE_CASE_ROWS, (16, TEXTS[16])], key=repr
    )
    duplicates = [
        row.text for row in replaced if row.n_replaced and row.doc_id in (15, None)
    ]
    assert len(duplicates) == 3 and len(set(duplicates)) == 1


def test_resolves_collisions_when_format_is_exhausted(spark):
    # Only 90 names match this format, and 60 of them are already in the input.
    names = [consonant + vowel for consonant in "bcdfghjklmnp" for vowel in "aeiou"]
    entities_df = create_df(
        spark, "kind string, value string", [("name", name) for name in names]
    )
    assignments = collect_sorted_tuples(
        assign_surrogates(entities_df, "made-up key"), "value", "surrogate"
    )
    assert [value for value, _ in assignments] == names
    assert len({surrogate for _, surrogate in assignments} - set(names)) == len(names)


def test_surrogates_are_determined_by_secret_key(spark, new):
    entities_df = create_df(
        spark, "kind string, value string", [("ip", "203.0.113.97")]
    )
    same_key_ip, other_key_ip = (
        assign_surrogates(entities_df, k).first().surrogate
        for k in ("made-up key", "2")
    )
    assert same_key_ip == new[12][3] != other_key_ip


def test_query_replaces_only_identifiers(spark, corpus_dir, given_texts):
    identifier_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{16}\b|\+1 \(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}"
    )
    rows = queries.pseudonymized_documents(spark, corpus_dir).collect()
    assert len(rows) == len(given_texts) and any(row.n_replaced for row in rows)
    for row in rows:
        original = given_texts[row.doc_id]
        matches = identifier_pattern.findall(original)
        assert row.n_replaced == len(matches) and not any(
            value in row.text for value in matches
        )
        assert identifier_pattern.split(row.text) == identifier_pattern.split(original)


def test_empty_table(spark):
    assert replace_personal_data(documents(spark, []), "made-up key").collect() == []
