"""Column functions: zone-free time arithmetic and JSON value typing."""

from starmart.functions.temporal import (
    calendar_parts, epoch_ms_to_start_time, epoch_ms_to_timestamp,
    epoch_ms_to_utc_date, epoch_ms_to_utc_hour,
)

__all__ = ["calendar_parts", "epoch_ms_to_start_time", "epoch_ms_to_timestamp",
           "epoch_ms_to_utc_date", "epoch_ms_to_utc_hour"]
