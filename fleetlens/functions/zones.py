"""Time zone conversion for local times."""

from __future__ import annotations

import zoneinfo
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone database entries that the JVM rejects.
_UNUSABLE_ZONES = {"Factory", "ROC", "localtime"}


@cache
def _valid_zones_sql() -> str:
    return ", ".join(
        f"'{name}'" for name in sorted(zoneinfo.available_timezones() - _UNUSABLE_ZONES)
    )


def local_to_utc(local_time: Column, zone_column: str) -> Column:
    """Convert a local time to a UTC ``timestamp_ntz``. Returns null unless ``zone_column`` holds an exact IANA name.

    Ambiguous or nonexistent times, such as those at DST transitions, use the offset from before the transition.
    """
    is_valid_zone = F.expr(f"`{zone_column}` IN ({_valid_zones_sql()})")
    zone = F.when(is_valid_zone, F.col(zone_column))
    return F.convert_timezone(zone, F.lit("UTC"), local_time)
