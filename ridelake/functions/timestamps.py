"""Parsing of the event-time text written by producers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time layout: date, 'T' or one space, time, optional 1-6 digit
# fraction, optional 'Z' or +HH:MM / -HH:MM offset.  Anything else is not a time, a final
# line break included (which "$" would let pass).
EVENT_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def parse_event_ts(text: Column) -> Column:
    """Event-time text to a timestamp (an instant), or NULL.

    The layout check comes first because Spark's lenient parser would accept a
    bare year or a bare time of day.  Text without a zone is read as UTC by
    appending 'Z', so the result does not depend on the session time zone.
    Impossible calendar dates fail the parse and give NULL.
    """
    zoned = F.when(text.rlike(_ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(EVENT_TS_PATTERN), F.try_to_timestamp(zoned))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant (the session zone is pinned to UTC)."""
    return F.to_date(ts)


def utc_hour(ts: Column) -> Column:
    return F.date_trunc("hour", ts)
