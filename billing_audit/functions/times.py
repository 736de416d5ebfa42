"""Moments and durations that do not depend on the session's time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def moment(value: dt.datetime | str) -> Column:
    """A literal timestamp without zone, exactly as given."""
    return F.lit(str(value)).cast("timestamp_ntz")


def days_between(begin: str, end: str) -> Column:
    """Days from one timestamp without zone to another, parts of days included."""

    def seconds(c: str) -> Column:
        return F.hour(c) * 3600 + F.minute(c) * 60 + F.extract(F.lit("SECOND"), F.col(c)).cast("double")

    return (F.datediff(end, begin) * F.lit(86400.0) + seconds(end) - seconds(begin)) / F.lit(86400.0)
