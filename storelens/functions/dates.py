"""Strict date and timestamp parsing from text.

Only exact layouts are accepted and the value must name a real calendar date;
anything else gives null. Parsing goes through ``try_cast`` on an ISO rewrite,
which involves no session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _us_to_iso(c: Column) -> Column:
    return F.concat(F.substr(c, F.lit(7), F.lit(4)), F.lit("-"),
                    F.substr(c, F.lit(1), F.lit(2)), F.lit("-"),
                    F.substr(c, F.lit(4), F.lit(2)))


def parse_date_text(c) -> Column:
    """``yyyy-MM-dd`` (tried first) or ``MM/dd/yyyy`` to a date; else null."""
    c = _col(c)
    return F.coalesce(
        F.when(c.rlike(ISO_DATE), c.try_cast("date")),
        F.when(c.rlike(US_DATE), _us_to_iso(c).try_cast("date")),
    )


def parse_timestamp_text(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd`` or ``MM/dd/yyyy`` to timestamp_ntz."""
    c = _col(c)
    return F.coalesce(
        F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp_ntz")),
        F.when(c.rlike(ISO_DATE), c.try_cast("timestamp_ntz")),
        F.when(c.rlike(US_DATE), _us_to_iso(c).try_cast("timestamp_ntz")),
    )


def whole_days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end`` (timestamp_ntz), rounded down.

    Subtracting two timestamp_ntz values gives a day-time interval with no time
    zone involved; its day field is the count of whole days.
    """
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("bigint")
