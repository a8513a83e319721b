"""Factories for small source tables. All names, numbers and addresses in the tests are synthetic."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.schemas import SOURCE_SCHEMAS
from fleetlens.sources.reports import DELIVERY_REPORT, SHIFT_REPORT, ReportLayout

Row = dict[str, Any]

RUN_AT = datetime(2016, 3, 14, 9, tzinfo=UTC)

FLEETS = [
    {
        "uuid": "f-north",
        "backend_name": "north_side",
        "display_name": "North",
        "country_code": "UK",
        "city": "Norby",
    },
    {
        "uuid": "f-south",
        "backend_name": "south",
        "display_name": "South",
        "country_code": "UK",
        "city": "Sudby",
    },
    {
        "uuid": "f-trial",
        "backend_name": "trial_kitchen",
        "display_name": "Trial",
        "country_code": "UK",
    },
]

SCHEMAS = {
    **SOURCE_SCHEMAS,
    "roster_employees": """
        salary_identifier string, first_name string, last_name string, username string, city string,
        employee_group_managers double, employee_group_zuvo_drivers_north double""",
}


def local(text: str) -> datetime:
    return datetime.fromisoformat(text)


def utc(text: str) -> datetime:
    return local(text).replace(tzinfo=UTC)


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_source_df(
    spark: SparkSession, source_name: str, rows: Iterable[Row]
) -> DataFrame:
    return make_df(spark, SCHEMAS[source_name], rows)


def make_delivery(uuid: str, created: str, **fields: Any) -> Row:
    created_at = local(created)
    return {
        "delivery_uuid": uuid,
        "created_at_timestamp": created_at,
        "gastronomic_day": (created_at - timedelta(hours=8)).date(),
        "fleet": "north_side",
        "driver_username": "ada",
        "restaurant_name": "Grill",
        "last_delivery_status": "done",
        "cancellation_reason": "",
        **fields,
    }


def make_shift(driver: str, start: str, end: str | None, **fields: Any) -> Row:
    timestamps = {
        "on_shift_timestamp": local(start),
        "off_shift_timestamp": end and local(end),
    }
    return {"driver_username": driver, "fleet_uuid": "f-north", **timestamps, **fields}


def make_event(
    uuid: str,
    name: str | None,
    time: str | None,
    delivery: str | None = "d1",
    **fields: Any,
) -> Row:
    return {
        "uuid": uuid,
        "event": name and f"{name}-clicked",
        "event_timestamp": time and utc(time),
        "created_at": utc(time or "2016-02-01"),
        "metadata": {"route" if name == "acceptRoute" else "delivery": delivery},
        **fields,
    }


def make_point(uuid: str, time: datetime | None, **fields: Any) -> Row:
    defaults = {"driver": "ada", "device": "phone", "lat": 52.0, "lng": 13.0}
    return {
        "uuid": uuid,
        "datetime": time,
        "created_at": time or RUN_AT,
        **defaults,
        **fields,
    }


def make_response(
    response_id: int, endpoint: str, body: str | dict | None, **fields: Any
) -> Row:
    return {
        "response_id": response_id,
        "endpoint": endpoint,
        "fetched_at": utc("2016-03-02") + timedelta(hours=response_id),
        "fleet_uuid": "f-north",
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **fields,
    }


def make_report_csv(layout: ReportLayout, records: Iterable[Row]) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(layout.columns), extrasaction="ignore")
    writer.writeheader()
    for record in records:
        writer.writerow(
            {
                name: (
                    f"{cell.isoformat()}+01:00" if isinstance(cell, datetime) else cell
                )
                for name, cell in record.items()
            }
        )
    return buffer.getvalue()


def delivery_report(response_id: int, *records: Row, **fields: Any) -> Row:
    return make_response(
        response_id,
        "delivery_report",
        make_report_csv(DELIVERY_REPORT, records),
        **fields,
    )


def shift_report(response_id: int, *records: Row, **fields: Any) -> Row:
    return make_response(
        response_id, "shift_report", make_report_csv(SHIFT_REPORT, records), **fields
    )


def event_page(response_id: int, *events: Row) -> Row:
    items = [{**event, "timestamp": event["event_timestamp"]} for event in events]
    return make_response(
        response_id,
        "event_page",
        json.dumps({"items": items}, default=datetime.isoformat),
    )


def make_erp_record(
    record_id: int, model: str, field_types: Mapping[str, str], body: str | dict
) -> Row:
    payload = body if isinstance(body, str) else json.dumps(body)
    return {
        "record_id": record_id,
        "model": model,
        "field_types": json.dumps(field_types),
        "body": payload,
    }


def make_partner(record_id: int, username: str | bool, **fields: Any) -> Row:
    body = {
        "supplier": True,
        "active": True,
        "company_id": [3, "UK"],
        "x_driver_app_username": username,
        **fields,
    }
    return make_erp_record(record_id, "res.partner", {"company_id": "many2one"}, body)
