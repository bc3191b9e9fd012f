"""Shipment statuses approved by the operations team, persisted in the warehouse state."""

from __future__ import annotations

import functools
from collections.abc import Iterable

from tillhouse.entities import SHIPMENTS, Entity
from tillhouse.entities.transactions import SHIPMENT_STATUSES, build_shipment_entity
from tillhouse.sources.warehouse import Snapshot, Transaction

_APPROVED_STATUSES_STATE_KEY = f"{SHIPMENTS.raw_table}/approved_statuses"


def approve_statuses(txn: Transaction, statuses: Iterable[str]) -> None:
    """Approve these statuses for all later runs, ignoring case and surrounding spaces."""
    normalized = {status.strip(" ").upper() for status in statuses}
    txn.marks[_APPROVED_STATUSES_STATE_KEY] = sorted(
        normalized.union(get_approved_statuses(txn))
    )


def get_approved_statuses(snapshot: Snapshot) -> list[str]:
    """Return the statuses approved so far."""
    return snapshot.marks.get(_APPROVED_STATUSES_STATE_KEY, [])


def apply_approvals(snapshot: Snapshot, entity: Entity) -> Entity:
    """Extend the shipment entity's rules with the approved statuses. Return others unchanged."""
    approved = get_approved_statuses(snapshot)
    return (
        _shipments_with_extra_statuses(*approved)
        if approved and entity is SHIPMENTS
        else entity
    )


@functools.cache
def _shipments_with_extra_statuses(*statuses: str) -> Entity:
    return build_shipment_entity(SHIPMENT_STATUSES + statuses)
