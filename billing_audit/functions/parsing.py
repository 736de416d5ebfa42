"""Reading the text fields of billing exports.

Exports deliver every field as text.  A field is *missing* when it is null or
exactly one of ``MISSING_TOKENS``; any other text is read as a decimal number
(surrounding spaces ignored, an exponent such as ``1e8`` allowed, a decimal
comma not) or as a ``YYYY-MM-DD HH:MM:SS`` timestamp.  Text that cannot be
read becomes null, so "missing", "unreadable" and "valid" stay distinguishable
by comparing the raw and the typed column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billing_audit.config import MISSING_TOKENS

# Wide enough for any five-digit customer number, any bigint key and any
# amount of decimal(19,4), with room for ten decimal places.
_NUMBER_TYPE = "decimal(38,10)"
_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"
# A number without exponent, and one without decimals other than zeros.
_PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)\z"
_PLAIN_WHOLE = r"^[+-]?(\d+\.?0*|\.0+)\z"
# (1-based start, width) of year, month, day, hour, minute and second in a matching text.
_TIMESTAMP_FIELDS = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the field is null or exactly a missing-value token."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def present_text(c: Column | str) -> Column:
    """The field's text, or null when it is missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def as_number(c: Column | str) -> Column:
    """The field read as an exact decimal number; null if missing or unreadable."""
    return F.trim(present_text(c)).try_cast(_NUMBER_TYPE)


def _plain(c: Column | str) -> Column:
    return F.trim(present_text(c)).rlike(_PLAIN_NUMBER)


def as_whole(c: Column | str) -> Column:
    """The number as a bigint if it is whole and fits, else null (no truncation)."""
    d = as_number(c)
    # Many decimals would be rounded away by the number type, so plain text decides by its digits.
    whole = F.when(_plain(c), F.trim(present_text(c)).rlike(_PLAIN_WHOLE)).otherwise(d == F.floor(d))
    # Most fields are plain digits, which need none of this.
    return F.coalesce(F.trim(present_text(c)).try_cast("bigint"), F.when(whole, d.try_cast("bigint")))


def as_truncated(c: Column | str) -> Column:
    """The number cut toward zero to a bigint; null if missing, unreadable or too large."""
    front = F.substring_index(F.trim(present_text(c)), ".", 1)
    cut = F.when(front.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(front.try_cast("bigint"))
    return F.when(_plain(c), cut).otherwise(as_number(c).try_cast("bigint"))


def as_int(c: Column | str) -> Column:
    """The number as an int if it is whole and within int range, else null."""
    return as_whole(c).try_cast("int")


def as_money(c: Column | str) -> Column:
    """The number rounded to four places as decimal(19,4); null if it does not fit."""
    return as_number(c).try_cast("decimal(19,4)")


def as_timestamp(c: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text as a timestamp without zone; anything else is null.

    One anchored regular expression checks the shape; the fields then sit at
    fixed places and are assembled with ``try_make_timestamp_ntz``, so the
    session time zone plays no part and impossible dates (30 February, hour
    24) give null instead of an error.
    """
    c = _col(c)
    parts = [F.substring(c, start, width).try_cast("int") for start, width in _TIMESTAMP_FIELDS]
    return F.when(c.rlike(_TIMESTAMP_PATTERN), F.try_make_timestamp_ntz(*parts))
