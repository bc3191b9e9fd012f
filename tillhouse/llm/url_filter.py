"""Classify URLs against host/path rules and a block list, prefiltered by a blocked Bloom filter.

Most URLs match nothing. The broadcast Bloom filter drops nearly all of those before the join, and
the exact hash join then removes the remaining false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_join,
    bool_or,
    call_function,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    isnull,
    least,
    left,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
)

from tillhouse.llm.bloom import BITS_PER_KEY, MAX_BLOCKS, BloomFilter
from tillhouse.llm.tables import hint_join_build_side, text_or_empty
from tillhouse.operators.joins import join_skewed, union_by_name
from tillhouse.scratch import materialize

# DNS and common browser limits. They bound the number of rule lengths collected to the driver.
MAX_HOST_LABELS = 127
MAX_PATH_LENGTH = 2048

# Query parameters that track the traffic source and do not affect page content.
_TRACKING_PARAMETER = r"^(utm_\w+|ref|fbclid|gclid|msclkid)(=|$)"
# Percent-encoded unreserved characters (letters, digits and "-._~"), which are safe to decode.
_UNRESERVED_ESCAPE = "(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end."""
    return _ascii_lower(regexp_extract(url, "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from after the host to ``?``, ``#`` or the end."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, default port, ``www.``, index file, empty path segments, tracking
    parameters and fragment. Resolves ``.`` and ``..`` segments, decodes unreserved characters and
    sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443))?$", "")
    path = regexp_replace(
        _normalize_percent_encoding(url_path(url)), r"/\.?(?=/|$)", ""
    )
    path = regexp_replace(_resolve_parent_segments(path), r"/index\.(html?|php)$", "")
    parameters = F.filter(
        split(
            _normalize_percent_encoding(
                regexp_extract(url, r"://[^?#]*(?:\?([^#]*))?", 1)
            ),
            "&",
        ),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAMETER),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    block_list: DataFrame | None = None,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    bits_per_entry: int = BITS_PER_KEY,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``is_listed`` per page.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest matching rule takes precedence, with ties broken by longer host and then by ``block``.
    A URL with no matching rule is blocked if its canonical form is on the block list, and allowed
    otherwise.

    Each input row produces one output row, even if its ID is null or duplicated. A URL that is null
    or has no ``://`` gets an empty host and path and is allowed. Rules without a host or verdict
    and block list URLs without a host are ignored. A null rule path is treated as empty. Other
    columns are ignored.

    Args:
        pages: Pages to classify.
        rules: Rules with ``host``, ``path`` and ``verdict`` (``allow`` or ``block``) columns.
        block_list: Individual pages to block, with a ``url`` column that need not be canonical.
        id_col: Name of the page ID column.
        url_col: Name of the URL column.
        bits_per_entry: Bloom filter bits per key. At 16, the false positive rate is about 0.1%.
        max_blocks: Maximum size of the broadcast filter, in 64-byte blocks. Hitting the cap sends
            more false positives to the exact join but does not change the result.

    Raises:
        ValueError: If a rule exceeds ``MAX_HOST_LABELS`` or ``MAX_PATH_LENGTH``.
    """
    entries = _build_rule_entries(rules)
    if block_list is not None:
        blocked_keys = block_list.select(_page_key(col("url")).alias("key"))
        entries = union_by_name(
            [entries, blocked_keys.filter("key IS NOT NULL").distinct()]
        )
    entries = materialize(entries)
    n_entries = entries.count()
    bloom = BloomFilter.of(entries.select("key"), n_entries, bits_per_entry, max_blocks)

    urls = pages.select(
        col(id_col).alias("page_id"), text_or_empty(url_col).alias("url")
    )
    candidates = bloom.possible_members(
        _explode_lookup_keys(urls.select("url"), _collect_rule_lengths(entries))
    )
    matches = (
        join_skewed(
            candidates,
            hint_join_build_side(entries.select("key", "rule"), n_entries),
            "key",
        )
        .groupBy("url")
        .agg(F.max("rule").alias("best"), bool_or(isnull("rule")).alias("is_listed"))
    )
    return join_skewed(urls, matches, "url", "left").select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
        col("best.name").alias("rule"),
        expr("coalesce(best.verdict, if(is_listed, 'block', 'allow')) AS verdict"),
        expr("is_listed IS TRUE AS is_listed"),
    )


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase all other escapes."""

    def normalize_escape(part: Column) -> Column:
        code = substring(part, 2, 2)
        rest = substr(part, lit(4))
        return (
            when(
                part.rlike(_UNRESERVED_ESCAPE), concat(unhex(code).cast("string"), rest)
            )
            .when(part.rlike(r"^%\p{XDigit}{2}"), concat(lit("%"), upper(code), rest))
            .otherwise(part)
        )

    parts = transform(split(text, "(?=%)"), normalize_escape)
    return when(text.contains("%"), array_join(parts, "")).otherwise(text)


def _resolve_parent_segments(path: Column) -> Column:
    """Remove each ``..`` path segment along with the preceding segment."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        last_segment_length = F.length(substring_index(acc, "/", -1)) + 1
        parent = left(acc, F.length(acc) - last_segment_length)
        return when(segment == "/..", parent).otherwise(concat(acc, segment))

    resolved = aggregate(split(path, "(?=/)"), lit(""), apply_segment)
    return when(path.contains("/.."), resolved).otherwise(path)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _page_key(url: Column) -> Column:
    return concat(lit("#"), canonical_url(url))


def _rule_key(host: Column, path: Column) -> Column:
    """Build the join key for a rule.

    Hosts never contain ``?`` or ``#``, so it cannot collide with other rule keys or page keys.
    """
    return concat(host, lit("?"), path)


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path. The ``rule`` struct's field order defines precedence."""
    host = _ascii_lower(col("host"))
    path = text_or_empty("path")
    rule = struct(
        F.length(concat(host, path)).alias("length"),
        F.length(host).alias("host_length"),
        "verdict",
        concat(host, path).alias("name"),
        size(split(host, r"\.")).alias("labels"),
    )
    valid_rules = rules.filter("host != '' AND verdict IS NOT NULL")
    return valid_rules.groupBy(_rule_key(host, path).alias("key")).agg(
        F.max(rule).alias("rule")
    )


def _collect_rule_lengths(entries: DataFrame) -> list[list[int]]:
    """Collect the distinct (host label count, path length) pairs across all rules."""
    rule_lengths = entries.filter("rule IS NOT NULL").select(
        least("rule.labels", lit(MAX_HOST_LABELS + 1)),
        least(expr("rule.length - rule.host_length"), lit(MAX_PATH_LENGTH + 1)),
    )
    rule_lengths = [list(row) for row in rule_lengths.distinct().collect()]
    if any(
        labels > MAX_HOST_LABELS or length > MAX_PATH_LENGTH
        for labels, length in rule_lengths
    ):
        raise ValueError("A rule's host or path is longer than any URL's may be.")
    return rule_lengths


def _explode_lookup_keys(urls: DataFrame, rule_lengths: list[list[int]]) -> DataFrame:
    """Explode each URL into every join ``key`` that could match a rule or block list entry."""
    url = col("url")
    rule_keys = transform(
        lit(rule_lengths).cast("array<array<int>>"),
        lambda lengths: _rule_key(
            call_function("substring_index", col("host"), lit("."), -lengths[0]),
            left("path", lengths[1]),
        ),
    )
    parsed_urls = urls.withColumns({"host": url_host(url), "path": url_path(url)})
    keys = array_distinct(array_append(rule_keys, _page_key(url)))
    return parsed_urls.select("url", explode(keys).alias("key")).filter(
        "key IS NOT NULL"
    )
