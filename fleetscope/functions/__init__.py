"""Column expressions shared by the operators and jobs."""

from fleetscope.functions.payload import payload_fields, with_payload_fields
from fleetscope.functions.time import (
    MICROS_PER_HOUR, MICROS_PER_SECOND, ceil_to, floor_to, utc_day,
)
from fleetscope.functions.values import is_usable

__all__ = [
    "MICROS_PER_HOUR", "MICROS_PER_SECOND", "ceil_to", "floor_to", "is_usable",
    "payload_fields", "utc_day", "with_payload_fields",
]
