"""The raw billing tables of one delivery folder and their typed forms.

A delivery folder holds one Parquet table per export: ``positions`` (invoice
lines), ``invoices``, ``customers`` (publishers) and ``issue_log`` (the prior
issue ledger).  Raw tables keep every source field as text plus the landing
columns ``source_file``, ``row_index`` and ``exported_at``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from billing_audit.operators import typing as typed


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one Parquet table of a delivery folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class BillingTables:
    """Lazy access to the raw and typed tables of a delivery folder.

    Nothing is read until a DataFrame is used, and nothing is cached: each
    job's plan reads only the columns and row groups it needs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def positions(self) -> DataFrame:
        return read_table(self.spark, self.folder, "positions")

    @cached_property
    def invoices(self) -> DataFrame:
        return read_table(self.spark, self.folder, "invoices")

    @cached_property
    def customers(self) -> DataFrame:
        return read_table(self.spark, self.folder, "customers")

    @cached_property
    def issue_log(self) -> DataFrame:
        return read_table(self.spark, self.folder, "issue_log")

    @cached_property
    def typed_positions(self) -> DataFrame:
        return typed.type_positions(self.positions)

    @cached_property
    def typed_invoices(self) -> DataFrame:
        return typed.type_invoices(self.invoices)

    @cached_property
    def typed_customers(self) -> DataFrame:
        return typed.type_customers(self.customers)
