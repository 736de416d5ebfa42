"""Gap-free consecutive numbering of stored rows.

A global ``row_number()`` without a partition moves every row into one task.
Parquet files know the place of each row, however a scan cuts them into tasks.
So each file's rows are counted, the counts are turned into offsets, and every
row takes its file's offset plus its place in the file.  The offsets have one row
per file and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_consecutive_ids(stored: DataFrame, start: int, name: str) -> DataFrame:
    """``stored`` with ``name`` = start, start + 1, ... without gaps (order open).

    ``stored`` must be read straight from Parquet files that do not change meanwhile.
    """
    placed = stored.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place")
    )
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file.
    offsets = (
        placed.groupBy("_file")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    )
    number = (F.lit(int(start)) + F.col("_offset") + F.col("_place")).cast("bigint")
    return placed.join(F.broadcast(offsets), "_file").withColumn(name, number).drop("_file", "_place", "_offset")
