"""Delivery key index: every day partition and fleet under which a delivery has been stored or reported.

A timestamp correction can move a delivery to another day, so its previous partition must be rewritten too. The index
is append-only and written before the delivery table, so a retry of an interrupted job can still find that partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlens.operators.merge import get_last_per_key
from fleetlens.sinks.keyed import KeyTable
from fleetlens.sinks.tables import Table
from fleetlens.sources.reports import FETCH_ORDER, with_fetch_order


def build_index_rows(deliveries: DataFrame) -> DataFrame:
    """Return the index rows for the given deliveries."""
    renamed_df = with_fetch_order(deliveries).withColumnRenamed(
        "fleet_backend_name", "fleet"
    )
    return renamed_df.select("delivery_uuid", "gastronomic_day", "fleet", *FETCH_ORDER)


def enter_stored(whereabouts: KeyTable, stored: Table) -> None:
    """Bootstrap the index from the stored deliveries, unless it is already initialized and its files still exist."""
    if not whereabouts.rows.note("opened") or (
        not whereabouts.rows.has_files() and stored.has_files()
    ):
        if stored.exists():
            whereabouts.replace(build_index_rows(stored.read()))
        whereabouts.rows.set_note("opened", True)


def find_candidate_days(
    whereabouts: KeyTable, stored: Table, batch: DataFrame
) -> set[str]:
    """Return the day partitions that may contain the batch's deliveries. The lookup reads only the index's filters."""
    enter_stored(whereabouts, stored)
    return whereabouts.days_with(batch)


def lookup_fleets(whereabouts: KeyTable, deliveries: DataFrame) -> DataFrame:
    """Return ``delivery_uuid`` and the current ``fleet`` for each given delivery found in the index."""
    latest_df = get_last_per_key(
        whereabouts.look_up(deliveries), ["delivery_uuid"], FETCH_ORDER
    )
    return latest_df.select("delivery_uuid", "fleet")
