"""Business-rule predicates on the standard delivery and audit event columns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens import rules


def is_done() -> Column:
    return F.col("last_delivery_status").eqNullSafe(rules.STATUS_DONE)


def is_cancelled_as_done() -> Column:
    """Check for the cancellation reason that controllers use when a driver forgot to close a completed delivery."""
    is_cancelled = F.col("last_delivery_status").eqNullSafe(rules.STATUS_CANCELLED)
    return is_cancelled & F.col("cancellation_reason").eqNullSafe(
        rules.REASON_DELIVERED
    )


def is_delivered() -> Column:
    """Check whether the order was delivered to the customer. Never null."""
    return is_done() | is_cancelled_as_done()


def is_test_order() -> Column:
    """Check whether the restaurant, driver or order id marks a delivery as a test. Never null."""
    has_test_marker = (
        (F.col("restaurant_name") == rules.TEST_RESTAURANT)
        | F.col("driver_username").rlike(r"(?i)\Ademo|test")
        | F.col("source_id").rlike("(?i)test")
    )
    return F.coalesce(has_test_marker, F.lit(False))


def is_by_real_driver() -> Column:
    """Check that the driver is not a staff or demo account and the cancellation reason is neither null nor a test.

    This is the stricter filter used for backfills.
    """
    is_staff = F.col("driver_username").rlike(
        "|".join(map(re.escape, rules.STAFF_LOGIN_MARKERS))
    )
    return ~is_staff & (F.col("cancellation_reason") != rules.REASON_TEST)


def is_driver_event() -> Column:
    """Check whether an audit event is a route acceptance. Null-safe, so its negation keeps events with a null name."""
    return F.col("event").eqNullSafe(rules.ACCEPT_ROUTE)
