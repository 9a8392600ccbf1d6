"""Date and time expressions.

Incident exports carry times as text like ``07/04/2014 09:05:00 PM`` where month, day and hour
may lack their leading zeros. They are wall-clock times without a zone, so they are parsed to
``timestamp_ntz`` and never shifted by the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of incident dates; single letters accept one or two digits when parsing.
INCIDENT_FORMAT = "M/d/yyyy h:mm:ss a"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def incident_instant(c) -> Column:
    """Parse as if the wall-clock time were UTC: null when empty, malformed or impossible.

    UTC has no daylight-saving gaps, so this is a zone-independent validity test and the
    difference of two such values is the exact wall-clock difference.
    """
    return F.try_to_timestamp(F.concat(_col(c), F.lit(" +0000")),
                              F.lit(INCIDENT_FORMAT + " Z"))


def incident_timestamp(c) -> Column:
    """Wall-clock ``timestamp_ntz`` of an incident date string, null when it does not parse."""
    c = _col(c)
    return F.when(incident_instant(c).isNotNull(), F.to_timestamp_ntz(c, F.lit(INCIDENT_FORMAT)))


def month_key(ts) -> Column:
    """``year * 100 + month`` of a date or timestamp, as an int."""
    ts = _col(ts)
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def month_index(ts) -> Column:
    """Months since year 0, for calendar-month arithmetic."""
    ts = _col(ts)
    return (F.year(ts) * 12 + F.month(ts) - 1).cast("int")


def incident_month(c) -> Column:
    """``yyyyMM`` of an incident date string; null for a null, empty or impossible date."""
    return month_key(incident_timestamp(c))


def incident_hour(c) -> Column:
    """Hour 0-23 of an incident date string (12 AM is 0, 12 PM is 12)."""
    return F.hour(incident_timestamp(c))


def lag_hours(start, end) -> Column:
    """Hours from one incident time string to another, as a double."""
    seconds = F.unix_seconds(incident_instant(end)) - F.unix_seconds(incident_instant(start))
    return seconds.cast("double") / F.lit(3600.0)


# English month abbreviations of quote dates, in calendar order; matching is case-sensitive.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_QUOTE_DATE = r"^[0-9]{2}-(" + "|".join(MONTH_ABBREVIATIONS) + r")-[0-9]{4}$"


def quote_date(c) -> Column:
    """Parse ``dd-MMM-yyyy`` (e.g. ``02-Jan-2019``) to a date; null when it does not parse.

    The pattern check enforces the month spelling exactly; the parse rejects impossible days.
    """
    c = _col(c)
    return F.when(c.rlike(_QUOTE_DATE), F.try_to_date(c, "dd-MMM-yyyy"))
