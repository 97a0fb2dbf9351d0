"""Column expressions shared by the batch and streaming jobs."""

from firewatch.functions.columns import (
    duration_seconds,
    is_suspicious,
    month_start,
    parse_partition_date,
    partition_date_of,
    partition_hour_of,
    port_in_range,
    week_start,
    zoned_iso_timestamp,
)

__all__ = [
    "duration_seconds",
    "is_suspicious",
    "month_start",
    "parse_partition_date",
    "partition_date_of",
    "partition_hour_of",
    "port_in_range",
    "week_start",
    "zoned_iso_timestamp",
]
