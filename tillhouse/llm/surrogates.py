"""Pseudonymize personal data with realistic keyed surrogates, preserving referential integrity.

Uses only native DataFrame operations, so no Python runs on the executors.
"""

from __future__ import annotations

import hmac
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    contains,
    conv,
    expr,
    isnull,
    left,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm import personal_data
from tillhouse.llm.tables import select_id_and_text, bloom_filter_join
from tillhouse.operators.joins import join_skewed, union_by_name
from tillhouse.scratch import materialize

# After this many collisions, treat the format as exhausted and generate longer surrogates.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 6


def replace_personal_data(
    docs: DataFrame, secret_key: str, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Replace personal data (PII) in each document with format-preserving surrogates.

    Covers email and IP addresses, IBANs, card, social security and phone numbers, and person
    names. Surrogates preserve the kind, format, case and script of the original. Given names and
    surname endings keep their gender, and card numbers and IBANs have valid check digits.

    All spellings of an entity map to the same surrogate across the corpus, and distinct entities
    map to distinct surrogates. A surrogate never equals another entity's real value, except that
    known given names are permuted among themselves.

    Text without personal data is unchanged, and nulls are preserved. Each input row produces one
    output row, even if its id is null or duplicated. Other columns are ignored.

    Args:
        docs: Input documents.
        secret_key: Key used to derive the surrogates. Anyone who has it can test guesses of the
            original values. A digest of it that allows the same attack appears in the query
            plan, so protect both.
        id_col: Name of the integer document id column.
        text_col: Name of the text column.

    Returns:
        A DataFrame with ``doc_id``, the new ``text``, ``n_replaced`` and ``replacements``.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        col(text_col).cast("string").alias("text"),
    )
    row_key = struct("doc_id", xxhash64("text")).alias("row_key")
    pattern = personal_data.mention_pattern(col("text"))

    matches = posexplode(regexp_extract_all("text", pattern, 0)).alias(
        "place", "mention"
    )
    mentions = materialize(
        select_id_and_text(docs, id_col, text_col)
        .select(row_key, "text")
        .select("row_key", matches)
        .distinct()
        .withColumn("kind", personal_data.mention_kind(col("mention")))
        .withColumn("value", personal_data.mention_value(col("kind"), col("mention")))
        .withColumn("entity", concat_ws(":", "kind", "value"))
    )
    surrogates = assign_surrogates(
        mentions.select("kind", "value").distinct(), secret_key
    ).select(concat_ws(":", "kind", "value").alias("entity"), "surrogate")
    replacement = struct("kind", _apply_mention_format().alias("text")).alias(
        "replacement"
    )
    edits = (
        join_skewed(mentions, surrogates, "entity", "left")
        .groupBy("row_key")
        .agg(sort_array(collect_list(struct("place", replacement))).alias("edits"))
        .select("row_key", col("edits.replacement").alias("replacements"))
    )

    texts_with_edits = bloom_filter_join(
        texts.select("*", row_key), materialize(edits), ["row_key"], "left"
    )
    segments = zip_with(
        split("text", pattern),
        "replacements.text",
        lambda segment, surrogate: concat_ws("", segment, surrogate),
    )
    has_no_pii = isnull("replacements")
    return texts_with_edits.select(
        "doc_id",
        when(has_no_pii, col("text")).otherwise(array_join(segments, "")).alias("text"),
        coalesce(array_size("replacements"), lit(0)).cast("long").alias("n_replaced"),
        coalesce("replacements", array()).alias("replacements"),
    )


def assign_surrogates(entities: DataFrame, secret_key: str) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) pair a ``surrogate`` unique within its kind.

    Each attempt generates a candidate for every unassigned entity. A candidate is rejected if it
    equals a real value, is already assigned, or collides with the candidate of a smaller value.
    """
    entities = materialize(entities)
    name_mapping = _build_given_name_mapping(secret_key)
    is_given_name = (col("kind") == "name") & col("value").isin(list(name_mapping))
    name_lookup = map_from_arrays(
        lit(list(name_mapping)), lit(list(name_mapping.values()))
    )
    assigned = [
        entities.filter(is_given_name).withColumn(
            "surrogate", name_lookup[col("value")]
        )
    ]

    pending = entities.filter(~is_given_name)
    for attempt in count():
        reserved = union_by_name(
            [entities.withColumnRenamed("value", "surrogate"), *assigned]
        )
        accepted = (
            _generate_candidates(pending, secret_key, attempt)
            .filter(~col("surrogate").isin(list(name_mapping)))
            .join(reserved, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
        )
        assigned.append(materialize(accepted))
        pending = materialize(
            pending.join(assigned[-1], ["kind", "value"], "left_anti")
        )
        if pending.isEmpty():
            break
    return union_by_name(assigned)


def _hmac_sha256(key: str, message: str) -> str:
    return hmac.digest(key.encode(), message.encode(), "sha256").hex()


def _build_given_name_mapping(secret_key: str) -> dict[str, str]:
    """Build a keyed cyclic permutation of the given names within each script and gender."""
    name_mapping = {}
    for names in personal_data.GIVEN_NAMES.values():
        shuffled = sorted(names, key=lambda name: _hmac_sha256(secret_key, name))
        name_mapping.update(zip(shuffled, shuffled[1:] + shuffled[:1], strict=True))
    return name_mapping


def _generate_candidates(
    entities: DataFrame, secret_key: str, attempt: int
) -> DataFrame:
    """Generate a candidate for each value, preserving its non-identifying prefix and suffix."""
    kind, value = col("kind"), col("value")
    prefix = (
        when(kind == "card", left(value, lit(1)))
        .when(kind == "iban", left(value, lit(2)))
        .when(kind == "phone", regexp_extract(value, r"^\+\d\d", 0))
        .otherwise("")
    )
    suffix = (
        when(kind == "name", regexp_extract(value, personal_data.GENDERED_ENDING, 0))
        .when(kind == "email", regexp_extract(value, r"\.[^.]+$", 0))
        .otherwise("")
    )
    seed = sha2(
        concat_ws(
            ":", lit(_hmac_sha256(secret_key, f"attempt {attempt}")), kind, value
        ),
        256,
    )
    extra_length = max(attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS, 0)
    randomized = (
        entities.withColumns({"head": prefix, "tail": suffix, "seed": seed})
        .withColumn(
            "body", expr("substr(left(value, len(value) - len(tail)), len(head) + 1)")
        )
        .withColumn("body", expr(f"repeat(left(body, 1), {extra_length}) || body"))
        .withColumn(
            "drawn", concat("head", _randomize_text("body", col("seed")), "tail")
        )
    )
    surrogate = (
        when(
            kind == "ip",
            _randomize_ipv4(value, col("seed"), keep_widths=not extra_length),
        )
        .when(
            kind == "ipv6",
            _randomize_ipv6(value, col("seed"), keep_zeros=not extra_length),
        )
        .when(kind == "card", _with_luhn_check_digit(col("drawn")))
        .when(kind == "iban", _with_iban_check_digits(col("drawn")))
        .otherwise(col("drawn"))
    )
    # Materialize so that downstream filters do not re-evaluate the surrogate expression.
    return materialize(randomized.select("kind", "value", surrogate.alias("surrogate")))


def _seeded_random_int(seed: Column, index: Column, upper_bound: Column) -> Column:
    """Return an integer in ``[0, upper_bound)`` that is unpredictable without the seed."""
    digest = sha2(concat(seed, index.cast("string")), 256)
    return (conv(left(digest, lit(8)), 16, 10).cast("long") % upper_bound).cast("int")


def _randomize_text(text_col: str, seed: Column) -> Column:
    """Replace each digit, vowel and consonant with a random character from the same alphabet."""

    def randomize_char(char: Column, index: Column) -> Column:
        alphabets = (
            when(contains(lit(output_chars + extra_input_chars), char), output_chars)
            for output_chars, extra_input_chars in personal_data.ALPHABETS
        )
        fallback_alphabet = when(char.rlike(r"\p{L}"), personal_data.ALPHABETS[2][0])
        alphabet = coalesce(*alphabets, fallback_alphabet, char)
        return substr(
            alphabet, _seeded_random_int(seed, index, length(alphabet)) + 1, lit(1)
        )

    return array_join(transform(split(text_col, ""), randomize_char), "")


def _randomize_ipv4(address: Column, seed: Column, keep_widths: bool) -> Column:
    def randomize_octet(octet: Column, index: Column) -> Column:
        width = length(octet) if keep_widths else lit(0)
        min_value = lit([0, 1, 10, 100])[width]
        n_values = lit([256, 9, 90, 155])[width]
        return (min_value + _seeded_random_int(seed, index, n_values)).cast("string")

    return array_join(transform(split(address, r"\."), randomize_octet), ".")


def _randomize_ipv6(address: Column, seed: Column, keep_zeros: bool) -> Column:
    """Randomize all but the first group. ``keep_zeros`` preserves how the address abbreviates."""
    alphabets = ("123456789", "abcdef") if keep_zeros else ("0123456789abcdef",)

    def randomize_digit(digit: Column, index: Column) -> Column:
        matches = (
            when((index > 3) & lit(digits).contains(digit), digits)
            for digits in alphabets
        )
        alphabet = coalesce(*matches, digit)
        return substr(
            alphabet, _seeded_random_int(seed, index, length(alphabet)) + 1, lit(1)
        )

    return array_join(transform(split(address, ""), randomize_digit), "")


def _with_iban_check_digits(iban: Column) -> Column:
    """Recompute the IBAN's mod-97 check digits (its third and fourth characters)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    country = left(iban, lit(2))
    account = substr(iban, lit(5))
    chars = split(concat(account, country, lit("00")), "")
    check_digits = 98 - aggregate(chars, lit(0), update_remainder)
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)


def _with_luhn_check_digit(number: Column) -> Column:
    """Replace the last digit with a valid Luhn check digit."""

    def apply_weight(digit: Column, index: Column) -> Column:
        return when(
            index % 2 == 0, translate(digit, "123456789", "246813579")
        ).otherwise(digit)

    payload = left(number, length(number) - 1)
    digits = transform(split(reverse(payload), ""), apply_weight)
    total = aggregate(digits, lit(0), lambda acc, digit: acc + digit.cast("int"))
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _apply_mention_format() -> Column:
    """Format a surrogate to match the original mention's case, or separators and country code."""
    mention = col("mention")
    surrogate = col("surrogate")
    value = col("value")
    extra_chars = substr(surrogate, length(value) + 1)

    def match_case(new_char: Column, index: Column) -> Column:
        old_char = substr(mention, index + 1, lit(1))
        return when(old_char != lower(old_char), upper(new_char)).otherwise(new_char)

    def replace_digit(old_char: Column, index: Column) -> Column:
        remaining_digits = regexp_count(substr(mention, index + 1), lit(r"\d"))
        position = length(value) - remaining_digits + 1
        new_char = substr(surrogate, position, lit(1))
        return when(old_char.rlike(r"\d") & (position > 0), new_char).otherwise(
            old_char
        )

    def replace_matching_chars(char_class: str) -> Column:
        """Replace the mention's characters in ``char_class`` with the surrogate's, in order."""
        surrogate_chars = regexp_replace(surrogate, f"[^{char_class}]", "")

        def replace_char(old_char: Column, index: Column) -> Column:
            position = regexp_count(
                left(mention, index + 1), lit(f"(?i)[{char_class}]")
            )
            new_char = substr(surrogate_chars, position, lit(1))
            return when(
                old_char.rlike(f"(?i)[{char_class}]"), match_case(new_char, index)
            ).otherwise(old_char)

        return array_join(transform(split(mention, ""), replace_char), "")

    formatted_word = array_join(transform(split(surrogate, ""), match_case), "")
    formatted_number = array_join(transform(split(mention, ""), replace_digit), "")
    new_zero_mask, old_zero_mask = (
        regexp_replace(text, "[^0]", "x") for text in (surrogate, value)
    )
    kind = col("kind")
    return (
        when(kind.isin("email", "name"), formatted_word)
        .when(
            (kind == "ipv6") & (new_zero_mask == old_zero_mask),
            replace_matching_chars("1-9a-f"),
        )
        .when(kind.isin("ip", "ipv6"), surrogate)
        .when(kind == "iban", concat(replace_matching_chars("0-9a-z"), extra_chars))
        .otherwise(concat(formatted_number, extra_chars))
    )
