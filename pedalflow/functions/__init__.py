"""Column functions: feed timestamps, day keys, period calendars, geometry."""

from pedalflow.functions.timestamps import day_epoch, feed_timestamp, month_label, start_day
from pedalflow.functions.calendar import period_calendar, period_manifest
from pedalflow.functions.geo import great_circle_km

__all__ = [
    "day_epoch",
    "feed_timestamp",
    "great_circle_km",
    "month_label",
    "period_calendar",
    "period_manifest",
    "start_day",
]
