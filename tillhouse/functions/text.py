"""Normalize names, addresses and contact details. All functions propagate nulls."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    rtrim,
    split,
    substr,
    substring_index,
    transform,
    trim,
    upper,
    when,
)

# Placeholders that source systems use for missing values.
PLACEHOLDERS = ("", "None", "NA", "N/A", "null")

# Valid formats for a lower-case email address, an upper-case tax id and a phone number.
EMAIL_PATTERN = r"\A[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,4}\z"
TAX_ID_PATTERN = r"\A[A-Z]{5}[0-9]{4}[A-Z]\z"
PHONE_DIGITS = 10

# A word starts after whitespace or ASCII punctuation other than ' ` and =.
_WORD_START = r"(?<=[\s\p{Punct}&&[^'`=]])"
_WHITE_SPACE = " \t\n\v\f\r"
# Pattern and prefix of the point-of-sale product tag, such as (P-1001).
_PRODUCT_TAG = r"\A\(P-\d++\)\z"
_PRODUCT_TAG_PREFIX = "(P-"


def squash(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space, then trim."""
    # Most values contain only single spaces, and checking first is far cheaper than a regex replace.
    needs_normalization = reduce(or_, map(text.contains, ["  ", *_WHITE_SPACE[1:]]))
    return trim(
        when(needs_normalization, regexp_replace(text, r"\s+", " ")).otherwise(text)
    )


def title_case(text: Column) -> Column:
    """Capitalize every word: 'upper-nym (east)' becomes 'Upper-Nym (East)'.

    Spark's ``initcap`` is not used because it starts words after blanks only.
    """
    words = split(lower(text), _WORD_START)
    return array_join(transform(words, _capitalize), "")


def trimmed_title(text: Column) -> Column:
    """Trim, then capitalize every word."""
    return title_case(trim(text))


def squashed_title(text: Column) -> Column:
    """Normalize whitespace, then capitalize every word."""
    return title_case(squash(text))


def trimmed_upper(text: Column) -> Column:
    """Trim and convert to upper case, the canonical form of codes such as status or country."""
    return upper(trim(text))


def is_placeholder(text: Column, placeholders: Sequence[str] = PLACEHOLDERS) -> Column:
    """Check whether the trimmed text is a missing-value placeholder (case-sensitive)."""
    return trim(text).isin(*placeholders)


def postal_address(text: Column) -> Column:
    """Normalize whitespace in an address, returning null for a placeholder."""
    return when(~is_placeholder(text), squash(text))


def local_phone(text: Column) -> Column:
    """Extract a phone number's digits, returning null unless there are exactly ten."""
    digits = _extract_digits(text)
    return when(length(digits) == PHONE_DIGITS, digits)


def international_phone(text: Column) -> Column:
    """Extract a phone number's digits and plus signs, returning null for fewer than ten digits."""
    return when(
        length(_extract_digits(text)) >= PHONE_DIGITS,
        regexp_replace(text, "[^0-9+]", ""),
    )


def email_address(text: Column) -> Column:
    """Return a trimmed, lower-case email address, or null if it is malformed."""
    normalized = lower(trim(text))
    return when(normalized.rlike(EMAIL_PATTERN), normalized)


def tax_id(text: Column) -> Column:
    """Return a trimmed, upper-case tax id, or null if it is malformed."""
    normalized = trimmed_upper(text)
    return when(normalized.rlike(TAX_ID_PATTERN), normalized)


def without_product_tag(text: Column) -> Column:
    """Strip one trailing product tag and its preceding whitespace from a name, then trim."""
    # Searching from the end is three times as fast as matching a regex at every position.
    suffix = concat(
        lit(_PRODUCT_TAG_PREFIX), substring_index(text, _PRODUCT_TAG_PREFIX, -1)
    )
    is_tagged = suffix.rlike(_PRODUCT_TAG) & text.endswith(suffix)
    name = left(text, length(text) - length(suffix))
    return trim(when(is_tagged, rtrim(name, lit(_WHITE_SPACE))).otherwise(text))


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def _capitalize(word: Column) -> Column:
    return concat(upper(word.substr(1, 1)), substr(word, lit(2)))
