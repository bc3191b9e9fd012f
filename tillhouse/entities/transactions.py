"""Orders and related transactional entities. Rejected rows go to dead-letter tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql.functions import coalesce, col, date_add, lit

from tillhouse.entities.base import Entity, build_integer_id_rules
from tillhouse.functions.amounts import unit_price
from tillhouse.functions.parsing import to_day, to_integer, to_money
from tillhouse.functions.text import is_placeholder, trimmed_upper, without_product_tag

FIRST_TRADING_DAY = date(2018, 1, 1)

# Valid carrier statuses, terminal statuses, and the status of an unshipped order.
SHIPMENT_STATUSES = ("SHIPPED", "DELIVERED", "LATE")
RESOLVED_STATUSES = ("DELIVERED", "LATE")
UNSHIPPED_STATUS = "PENDING"
# Placeholders that carriers send for a missing status.
_STATUS_PLACEHOLDERS = ("", "None", "NA", "null")

ORDERS = Entity(
    name="orders",
    parsers={
        "order_id": to_integer,
        "customer_id": to_integer,
        "store_id": to_integer,
        "order_date": to_day,
        "promotion_id": to_integer,
    },
    rules=lambda today: {
        **build_integer_id_rules("order_id", "customer_id", "store_id"),
        "INVALID_ORDER_DATE_FORMAT": col("order_date").isNotNull(),
        # Allow tomorrow because a store's local date can be ahead of the warehouse's.
        "OUT_OF_RANGE_ORDER_DATE": col("order_date").between(
            FIRST_TRADING_DAY, date_add(today, 1)
        ),
    },
    precedence=("order_date",),
)

ORDER_ITEMS = Entity(
    name="order_items",
    parsers={
        "order_item_id": to_integer,
        "order_id": to_integer,
        "product_id": to_integer,
        "product_name": lambda name: coalesce(
            without_product_tag(name), lit("UNKNOWN")
        ),
        "qty": to_integer,
        "total_transaction": to_money,
    },
    rules=lambda today: {
        **build_integer_id_rules("order_item_id", "order_id", "product_id"),
        "INVALID_QUANTITY": col("qty") > 0,
        "INVALID_TRANSACTION_AMOUNT": col("total_transaction") > 0,
    },
    derived={"unit_price": lambda: unit_price(col("total_transaction"), col("qty"))},
)

PAYMENTS = Entity(
    name="payments",
    parsers={
        "payment_id": to_integer,
        "order_id": to_integer,
        "payment_amount": to_money,
    },
    rules=lambda today: {
        **build_integer_id_rules("payment_id", "order_id"),
        "NON_NUMERIC_AMOUNT": col("payment_amount").isNotNull(),
        "ZERO_OR_NEGATIVE_AMOUNT": col("payment_amount") > 0,
    },
)

RETURNS = Entity(
    name="returns",
    parsers={"return_id": to_integer, "order_item_id": to_integer, "refund": to_money},
    rules=lambda today: {
        **build_integer_id_rules("return_id", "order_item_id"),
        "NON_NUMERIC_REFUND": col("refund").isNotNull(),
        "ZERO_OR_NEGATIVE_REFUND": col("refund") > 0,
    },
)


def build_shipment_entity(allowed_statuses: Sequence[str]) -> Entity:
    """Build a shipment entity that accepts the given upper-case statuses."""
    return Entity(
        name="shipments",
        parsers={
            "shipment_id": to_integer,
            "order_id": to_integer,
            "status": trimmed_upper,
        },
        rules=lambda today: {
            **build_integer_id_rules("shipment_id", "order_id"),
            "MISSING_STATUS": ~is_placeholder(col("raw.status"), _STATUS_PLACEHOLDERS),
            "UNKNOWN_STATUS_VALUE": col("status").isin(*allowed_statuses),
        },
    )


SHIPMENTS = build_shipment_entity(SHIPMENT_STATUSES)
