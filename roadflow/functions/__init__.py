"""Column expressions used across the jobs."""

from roadflow.functions.measures import (
    INDEX_SCALE,
    SPEED_SCALE,
    exact_mean,
    exact_sum,
    scaled,
)
from roadflow.functions.status import classify_status, window_flag
from roadflow.functions.time import (
    add_seconds,
    floor_time,
    iso_weekday,
    micros_between,
    parse_event_time,
    seconds_between,
)

__all__ = [
    "INDEX_SCALE",
    "SPEED_SCALE",
    "add_seconds",
    "classify_status",
    "exact_mean",
    "exact_sum",
    "floor_time",
    "iso_weekday",
    "micros_between",
    "parse_event_time",
    "scaled",
    "seconds_between",
    "window_flag",
]
