"""Writing the typed billing tables into an external relational database.

Spark's JDBC writer inserts in parallel, one connection per task, and commits
per task, so a failed job can leave part of a table written.  Replacement
therefore truncates and refills the target only after the constraints have
passed, and callers who need all-or-nothing write into a staging table and
switch it inside the database.  Credentials travel as connection properties
and are never logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from billing_audit.operators import typing as typed

# Target table names per typed table.
TABLE_NAMES = {"positions": "billing_positions", "invoices": "billing_invoices", "customers": "billing_customers"}


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    properties: dict | None = None,
    batch_size: int = 10000,
    partitions: int | None = None,
) -> None:
    """Write ``df`` to ``table``; ``overwrite`` truncates and refills, ``append`` adds rows."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    if partitions is not None:
        # Bounds the number of concurrent database connections.
        df = df.coalesce(partitions)
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("truncate", "true")
        .mode(mode)
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def export_typed_tables(
    raw: dict[str, DataFrame], url: str, mode: str = "overwrite", properties: dict | None = None
) -> None:
    """Type the three raw exports and write them to the database, in load order."""
    typers = {
        "positions": typed.type_positions,
        "invoices": typed.type_invoices,
        "customers": typed.type_customers,
    }
    for table in ("positions", "invoices", "customers"):
        write_table(typers[table](raw[table], landing=()), url, TABLE_NAMES[table], mode, properties)
