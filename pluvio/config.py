"""Default job parameters.

Jobs that depend on "now" take an explicit ``as_of`` instead of reading the
wall clock, so a job gives the same answer whenever it is rerun. The defaults
below are the reporting point of the bundled sample warehouse.
"""

from __future__ import annotations

import datetime as dt

# Reporting time (UTC) used when a job is not given one.
DEFAULT_AS_OF = "2030-06-28 06:30:00"
# Last date of date-ranged reports, and the landing date of date-scoped loads.
DEFAULT_END_DATE = "2030-06-28"
# Dates covered by the health checks and by the status report.
HEALTH_DAYS = 3
STATUS_DAYS = 7
# Forecast horizon length.
HORIZON_HOURS = 24


def parse_timestamp(value: str | dt.datetime | None) -> dt.datetime:
    """A ``datetime`` in UTC from text or a datetime; default DEFAULT_AS_OF.

    Values without an offset are UTC. The result carries its zone, because Spark
    reads a ``datetime`` without one in the zone of the machine.
    """
    if value is None:
        value = DEFAULT_AS_OF
    if not isinstance(value, dt.datetime):
        value = dt.datetime.fromisoformat(str(value))
    return (value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None
            else value.astimezone(dt.timezone.utc))


def parse_date(value: str | dt.date | None, default: str = DEFAULT_END_DATE) -> dt.date:
    if value is None:
        value = default
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
