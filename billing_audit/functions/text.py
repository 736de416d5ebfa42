"""Small text helpers for report columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(c: Column | str) -> Column:
    """A key printed without decimals, or ``NaN`` when it is missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit("NaN"))


def joined_sorted_distinct(c: Column | str, sep: str = ",") -> Column:
    """Aggregate: the distinct non-null values sorted and joined; null if there are none.

    The set of values per group is bounded by the caller (rule ids, issue
    types), so collecting the set is safe.
    """
    c = F.col(c) if isinstance(c, str) else c
    values = F.array_sort(F.collect_set(c))
    return F.when(F.size(values) > 0, F.array_join(values, sep))
