"""CSV exports of the fleet, driver and restaurant directories for the operations teams."""

from __future__ import annotations

from functools import partial

from pyspark.sql import functions as F

from fleetlens.jobs.run import Outcome, Run
from fleetlens.plans import directories
from fleetlens.session import run_concurrently
from fleetlens.sources.pages import read_invalid_documents
from fleetlens.storage import materialize

# Map exported columns to the CSV headers that downstream consumers expect.
FLEET_TITLES = {
    "fleet_name": "Fleet Name",
    "fleet_uuid": "Fleet UUID",
    "cc_phone": "Customer Care phone",
    "created_at": "created_at",
    "modified_at": "modified_at",
    "deleted_at": "deleted_at",
}
MEMBER_TITLES = {
    "driver": {
        "fleet_name": "Fleet Name",
        "fleet_uuid": "Fleet UUID",
        "member_uuid": "Driver UUID",
    },
    "restaurant": {
        "fleet_name": "Fleet Name",
        "fleet_uuid": "Fleet UUID",
        "member_uuid": "Restaurant UUID",
    },
}
DRIVER_TITLES = {
    "username": "Username",
    "name": "Name",
    "fleet_name": "Fleet name",
    "phone_number": "Phone number",
    "driver_uuid": "Driver UUID",
    "user_uuid": "User UUID",
    "fleet_uuid": "Fleet UUID",
    "created_at": "created_at",
    "deleted_at": "deleted_at",
}
RESTAURANT_TITLES = {
    "fleet_name": "Fleet name",
    "restaurant_name": "Restaurant Name",
    "country": "Country",
    "city": "City",
    "zipcode": "ZIP code",
    "street": "Street",
    "house_number": "Number",
    "formatted_address": "Formatted Address",
    "raw_address": "Raw Address",
    "phone_number": "Phone number",
    "lat": "Latitude",
    "lng": "Longitude",
    "dont_process": "Don't process",
    "restaurant_uuid": "UUID",
}


def export_fleets(run: Run) -> Outcome:
    """Export the listed fleets, and quarantine invalid fleet list and fleet record responses."""
    responses_df = run.sources["backend_responses"]
    fleets_df = directories.build_fleet_directory(responses_df)
    invalid_df = read_invalid_documents(responses_df, "fleet_list").unionByName(
        read_invalid_documents(responses_df, "fleet_record")
    )
    export = run.with_quarantine(
        "fleets",
        invalid_df,
        lambda: run.warehouse.export_csv("fleets", fleets_df, FLEET_TITLES),
    )
    return run.outcome("fleet directory", fleets_df, export=export)


def export_fleet_members(run: Run) -> Outcome:
    """Export each fleet's driver and restaurant memberships as two tables."""
    members_df = materialize(
        directories.extract_fleet_members(run.sources["backend_responses"])
    )
    exports = run_concurrently(
        run.spark,
        *(
            partial(
                run.warehouse.export_csv,
                f"fleet_{kind}s",
                members_df.filter(F.col("member_kind") == kind),
                headers,
            )
            for kind, headers in MEMBER_TITLES.items()
        ),
    )
    return run.outcome("fleet members", members_df, exports=exports)


def export_drivers(run: Run) -> Outcome:
    """Export all drivers with username, name, fleet and phone number."""
    drivers_df = directories.build_driver_directory(
        run.sources["drivers"], run.sources["app_users"], run.sources["fleets"]
    )
    return run.outcome(
        "driver directory",
        drivers_df,
        export=run.warehouse.export_csv("drivers", drivers_df, DRIVER_TITLES),
    )


def export_restaurants(run: Run, strict: bool = False) -> Outcome:
    """Export each fleet's restaurants, and quarantine listed ids that have no matching record."""
    sources = run.sources
    restaurants_df = materialize(
        directories.build_restaurant_directory(
            sources["backend_responses"], sources["restaurants"]
        )
    )
    valid_df = restaurants_df.filter(F.col("problem").isNull()).drop("problem")
    unmatched_df = restaurants_df.filter(F.col("problem").isNotNull()).select(
        "fleet_uuid", "restaurant_uuid", "problem"
    )
    export = run.with_quarantine(
        "restaurants",
        unmatched_df,
        lambda: run.warehouse.export_csv("restaurants", valid_df, RESTAURANT_TITLES),
        strict,
    )
    return run.outcome("restaurant directory", valid_df, export=export)
