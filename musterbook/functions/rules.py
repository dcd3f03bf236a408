"""Shared business rules, defined as column expressions over the source tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, get

from musterbook.functions.dates import timestamp_ntz_literal


def is_deleted() -> Column:
    """Check the soft-delete flag of a timecard, assignment or schedule. Null means not deleted."""
    return expr("is_deleted IS TRUE")


def is_not_deleted_at(as_of: datetime) -> Column:
    """Check that a booking or assignment is not deleted at `as_of`. A deletion at exactly that time counts."""
    deleted_at = col("deleted_at")
    return deleted_at.isNull() | (deleted_at > timestamp_ntz_literal(as_of))


def is_assignment_active(as_of: datetime) -> Column:
    return ~is_deleted() & is_not_deleted_at(as_of)


def is_approved(statuses: Collection[str]) -> Column:
    return col("status").isin(*statuses)


def card_day() -> Column:
    return expr("date(applied_for)")


def card_facility() -> Column:
    """Return a timecard's expected facility, falling back to the facility of its first punch.

    Selecting the field before indexing lets nested schema pruning skip the punch times and directions.
    """
    return coalesce("expected_work_day.facility_id", get("punches.facility_id", 0))


def detail_join_key() -> Column:
    """Return the string key that joins a request detail to its bookings. Only the canonical decimal form matches."""
    return expr("string(detail_id) AS staff_requirement_detail_id")
