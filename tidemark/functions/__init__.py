"""Column expressions used across the jobs; all are built-in Spark functions."""

from tidemark.functions.email import email_domain, is_listed
from tidemark.functions.time import event_instant, format_epoch_millis, in_event_range, iso_weekday, utc_day

__all__ = [
    "email_domain",
    "is_listed",
    "event_instant",
    "format_epoch_millis",
    "in_event_range",
    "iso_weekday",
    "utc_day",
]
