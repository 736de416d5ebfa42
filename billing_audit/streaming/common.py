"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def landed_files(
    spark: SparkSession, landing: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet export files landing in ``landing``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def run(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    until_idle: bool = True,
    interval: str = "1 minute",
) -> None:
    """Run ``handle`` on every micro-batch; with ``until_idle`` stop once all landed files are done."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_idle else writer.trigger(processingTime=interval)
    query = writer.start()
    if until_idle:
        query.awaitTermination()


def batch_part(batch_id: int) -> str:
    """The part of a table that holds one micro-batch; a batch that Spark runs again replaces its own part."""
    return f"batch-{batch_id:010d}"
