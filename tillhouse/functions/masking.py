"""Role-based masking of PII columns."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, left, lit, right, when

ROLE_COLUMN = "caller_role"


def mask_unless_authorized(
    authorized_roles: Collection[str], value: Column, mask: Column | str | None
) -> Column:
    """Return ``value`` where ``caller_role`` is authorized, and ``mask`` otherwise."""
    return when(col(ROLE_COLUMN).isin(*authorized_roles), value).otherwise(mask)


def phone_ending(phone: Column) -> Column:
    """Mask all but the last four digits of a phone number."""
    return concat(lit("***-***-"), right(phone, lit(4)))


def tax_id_edges(tax_id: Column) -> Column:
    """Mask all but the first two and last two characters of a tax id."""
    return concat(left(tax_id, lit(2)), lit("******"), right(tax_id, lit(2)))
