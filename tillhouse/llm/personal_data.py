"""Regex patterns, given names and alphabets for handling personal data (PII) in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    flatten,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
)

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "alice anna barbara camille carmen claire claudia elena elizabeth emily emma hannah isabel "
        "jane jennifer jessica julia karen laura linda lisa lucía maria marie maría mary olivia "
        "patricia petra sabine sarah sofia sophie susan ursula"
    ).split(),
    ("latin", "male"): (
        "andreas antonio carlos charles daniel david françois george hans jacques james javier "
        "john josé joseph juan jürgen klaus luis manuel matthew michael miguel nicolas paul peter "
        "philippe pierre richard robert stefan thomas william wolfgang"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "анна екатерина елена ирина мария наталья ольга светлана".split(),
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей дмитрий иван михаил николай сергей".split(),
    ("greek", "female"): "άννα βασιλική δήμητρα ελένη κατερίνα μαρία σοφία".split(),
    (
        "greek",
        "male",
    ): "γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος".split(),
}

# Classes of interchangeable characters: digits, then each script's vowels and consonants. The
# first string holds the characters used in output, the second those only recognized in input.
ALPHABETS = (
    ("0123456789", ""),
    ("aeiou", "yàáâãäåæāăąèéêëēėęěìíîïīıòóôõöøōőœùúûüūůűýÿ"),
    ("bcdfghjklmnprstvwz", "qxçćčďðğłñńňřśşšßţťþźżž"),
    ("аеиоуя", "ёыэюєії"),
    ("бвгдзклмнпрстфхчш", "жйцщъьґ"),
    ("αεηιουω", "άέήίόύώϊϋ"),
    ("βγδζθκλμνξπρστφχ", "ψς"),
)

# Gendered surname suffixes in Slavic languages and Greek.
GENDERED_ENDING = (
    "(?<=..)(?:ова|ева|ина|ская|ов|ев|ин|ский|ová|ova|eva|ska|ski|ος|ου|ης|ας|η|α)$"
)

# European country codes, keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
}

_TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_IBAN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

# Identifier patterns by kind. If several patterns match, the first takes precedence.
IDENTIFIERS = {
    "email": r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    # Global, private and link-local addresses only, to avoid matching code such as "add::face".
    "ipv6": (
        rf"(?i:[23]\p{{XDigit}}{{3}}|f[cd]\p{{XDigit}}{{2}}|fe80)(?=::?{_HEXTET})"
        rf"(?:(?::{_HEXTET}){{7}}|(?!(?:::?{_HEXTET}){{7}})"
        rf"(?::{_HEXTET}){{0,6}}+::(?:{_HEXTET}(?::{_HEXTET}){{0,5}}+)?+)(?!:{_HEXTET}|\.\d)"
    ),
    "iban": rf"(?=[A-Z]{{2}}\d)(?:{_IBAN})",
    "card": r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,11}"
    ),
}

_GIVEN = "|".join(name.capitalize() for names in GIVEN_NAMES.values() for name in names)
_TITLE = "|".join(_TITLES)
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}\p{L}{0,30}+(?:-\p{Lu}\p{L}{1,30}+)?(?!\p{L})"
# Match a person's name after a title, or as a known given name followed by another name.
_PERSON = (
    rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{_TITLE})\.? |(?=\p{{L}}++ \p{{Lu}})(?=(?:{_GIVEN}) {_NAME}))"
    rf"((?:(?:{_GIVEN}) ){{0,2}}{_NAME}(?: {_NAME})?)"
)


def mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches the PII mentions in ``text``.

    Each part of a detected name is matched anywhere in the text, so "Anna Weber" and a later
    "Weber" are treated as the same person.
    """
    identifier_pattern = (
        rf"(?<![A-Za-z0-9])(?:{'|'.join(IDENTIFIERS.values())})(?![A-Za-z0-9])"
    )
    full_names = regexp_extract_all(text, lit(_PERSON), 1)
    name_parts = array_distinct(
        flatten(transform(full_names, lambda name: split(name, " ")))
    )
    # Sort in descending order so that "Smith-Jones" is tried before "Smith".
    name_pattern = array_join(sort_array(name_parts, asc=False), "|")
    return concat(
        lit(identifier_pattern),
        regexp_replace(name_pattern, ".+", r"|(?<!\\p{L})(?:$0)(?!\\p{L})"),
    )


def mention_kind(mention: Column) -> Column:
    """Classify a mention as one of the ``IDENTIFIERS`` kinds, falling back to ``name``."""
    kinds = (
        when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in IDENTIFIERS.items()
    )
    return coalesce(*kinds, lit("name"))


def mention_value(kind: Column, mention: Column) -> Column:
    """Return a mention's canonical form, normalizing case, separators and omitted IPv6 zeros."""
    return (
        when(kind.isin("email", "name"), lower(mention))
        .when(kind == "ip", mention)
        .when(kind == "ipv6", _expand_ipv6(mention))
        .when(kind == "iban", lower(translate(mention, " ", "")))
        .otherwise(regexp_replace(mention, r"^\+1|[^+\d]", ""))
    )


def _expand_ipv6(address: Column) -> Column:
    """Expand an IPv6 address to eight groups of four hex digits."""
    separators = repeat(lit(":"), 10 - size(split(address, ":")))
    groups = split(replace(lower(address), lit("::"), separators), ":")
    return array_join(transform(groups, lambda group: lpad(group, 4, "0")), ":")
