"""Schemas, validation rules and history tracking policies for the twelve business entities."""

from tillhouse.entities.base import Entity, MasterEntity
from tillhouse.entities.masters import (
    CATEGORIES,
    CUSTOMERS,
    EMPLOYEES,
    PRODUCTS,
    PROMOTIONS,
    STORES,
    SUPPLIERS,
)
from tillhouse.entities.transactions import (
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    RETURNS,
    SHIPMENTS,
)

TRANSACTIONS = (ORDERS, ORDER_ITEMS, PAYMENTS, RETURNS, SHIPMENTS)
MASTERS = (STORES, SUPPLIERS, CUSTOMERS, EMPLOYEES, PRODUCTS, CATEGORIES, PROMOTIONS)
ENTITIES = TRANSACTIONS + MASTERS

__all__ = [
    "CATEGORIES",
    "CUSTOMERS",
    "EMPLOYEES",
    "ENTITIES",
    "MASTERS",
    "ORDERS",
    "ORDER_ITEMS",
    "PAYMENTS",
    "PRODUCTS",
    "PROMOTIONS",
    "RETURNS",
    "SHIPMENTS",
    "STORES",
    "SUPPLIERS",
    "TRANSACTIONS",
    "Entity",
    "MasterEntity",
]
