"""Incident time parsing.

Three layouts are accepted: ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd`` (midnight)
and ``MM/dd/yyyy hh:mm:ss AM|PM``.  Each value is matched against the layouts
independently, so the result never depends on row order.  The fields are
assembled with ``try_make_timestamp_ntz``, which rejects impossible calendar
values (month 13, 30 February) and never applies a time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
US_DATETIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (AM|PM)\z"


def _field(col: Column, pos: int, length: int) -> Column:
    """An integer field at a fixed position; the layout test before it guarantees the digits."""
    return F.substring(col, pos, length).cast("int")


def parse_report_time(col: Column) -> Column:
    """Parse raw incident time text into ``timestamp_ntz``; null when it is not a real time."""
    iso = F.try_make_timestamp_ntz(_field(col, 1, 4), _field(col, 6, 2), _field(col, 9, 2),
                                   _field(col, 12, 2), _field(col, 15, 2), _field(col, 18, 2))
    day = F.try_make_timestamp_ntz(_field(col, 1, 4), _field(col, 6, 2), _field(col, 9, 2),
                                   F.lit(0), F.lit(0), F.lit(0))
    h12 = _field(col, 12, 2)
    pm = F.substring(col, 21, 2) == F.lit("PM")
    h24 = F.when((h12 >= 1) & (h12 <= 12), h12 % 12 + F.when(pm, 12).otherwise(0))
    us = F.try_make_timestamp_ntz(_field(col, 7, 4), _field(col, 1, 2), _field(col, 4, 2),
                                  h24, _field(col, 15, 2), _field(col, 18, 2))
    return (F.when(col.rlike(ISO_DATETIME), iso)
            .when(col.rlike(ISO_DATE), day)
            .when(col.rlike(US_DATETIME), us))


def is_placeholder_time(ts: Column) -> Column:
    """True when the time of day is exactly 00:00:00 or 12:00:00 (false for null)."""
    exact = (F.minute(ts) == 0) & (F.second(ts) == 0) & F.hour(ts).isin(0, 12)
    return F.coalesce(exact, F.lit(False))


def incident_hour(ts: Column) -> Column:
    """Hour of day, null for placeholder times."""
    return F.when(~is_placeholder_time(ts), F.hour(ts))
