"""Small helpers that the text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billing_audit.storage import new_folder


def documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Only the columns an operator works on, so that others can neither clash nor travel along."""
    return docs.select(*[F.col(f"`{c}`") for c in columns])


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df`` where it lies."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from function(batch)

    return df.mapInArrow(each, schema)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a table in the session's shared work folder, which outlives lost executors; computed once."""
    path = f"{new_folder(df.sparkSession, label)}/{uuid.uuid4().hex[:8]}"
    schema = df.schema
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: A key is common if it has more than this share of all counted rows, so fewer keys than this can be.
COMMON_KEYS = 10_000


def looked_up(rows: DataFrame, table: DataFrame, keys: list[str], count: str) -> DataFrame:
    """``rows`` with ``found``, the columns of ``table`` for their keys as a struct, null where ``table`` lacks them.

    ``table`` is stored and has each key once, with the number of rows that have it in ``count``.  The most common keys
    (fewer than ``COMMON_KEYS``) reach every task, and their rows are spread over all tasks; so no key gathers its rows.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    common = F.col(count) > total // COMMON_KEYS
    values = F.struct(*[c for c in table.columns if c not in keys])
    many = F.broadcast(table.filter(common).select(*keys, values.alias("_common")))
    few = table.filter(~common).select(*keys, values.alias("_other"), F.lit(0).alias("_part"))
    part = F.when(F.col("_common").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(*[f"`{c}`" for c in rows.columns]), F.lit(1 << 20)))
    return (
        rows.join(many, keys, "left")
        .withColumn("_part", part.cast("int"))
        .join(few.hint("merge"), [*keys, "_part"], "left")
        .select(*rows.columns, F.coalesce("_common", "_other").alias("found"))
    )
