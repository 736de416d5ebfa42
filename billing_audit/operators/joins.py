"""Outer and anti joins whose row side may hold many null keys.

A null key never matches, yet a shuffle join still sends every row with a
null key to the one partition that null hashes to; when a third of the rows
lack the key, one task receives all of them.  ``join_spreading_nulls`` gives
such rows a join value computed from their own columns, plus a flag that
keeps them from matching anything, so they spread over all partitions.  The
spread value is a hash, not a random number, so a retried task routes every
row exactly as the first attempt did.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HOWS = ("left", "left_outer", "left_anti")


def join_spreading_nulls(
    rows: DataFrame,
    keys: DataFrame,
    row_key: str,
    key: str,
    how: str,
    spread: Sequence[str],
) -> DataFrame:
    """``rows`` joined to ``keys`` on ``rows[row_key] == keys[key]`` (a left or left anti join).

    Rows whose ``row_key`` is null keep the semantics of SQL: they match
    nothing, so a left join gives them null right columns and an anti join
    keeps them.  ``spread`` names columns of ``rows`` that tell its rows apart
    (the landing file and record number, say); their hash places null-key rows.
    Both keys must be integral.  The output holds the columns of both sides
    (only those of ``rows`` for an anti join), so clashing names must be
    renamed first.
    """
    if how not in _HOWS:
        raise ValueError(f"how must be one of {_HOWS}, not {how!r}")
    k = F.col(row_key)
    left = rows.withColumn("_jn_key", F.coalesce(k.cast("bigint"), F.xxhash64(*[F.col(c) for c in spread]))).withColumn(
        "_jn_null", k.isNull()
    )
    right = keys.where(F.col(key).isNotNull()).withColumn("_jn_rkey", F.col(key).cast("bigint"))
    cond = (left["_jn_key"] == right["_jn_rkey"]) & ~left["_jn_null"]
    return left.join(right, cond, how).drop("_jn_key", "_jn_null", "_jn_rkey")
