"""Typing raw exports by column name, as the load writes them.

Columns are bound by name, never by position, so a reordered export types the
same.  Missing fields become null; unreadable text also becomes null and is
reported separately by ``constraints``.  Landing columns (``source_file``,
``row_index``, ``exported_at``) are carried along when present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billing_audit.functions import as_int, as_money, as_timestamp, as_whole, present_text

LANDING_COLUMNS = ("source_file", "row_index", "exported_at")

# typed name -> (raw name, reader); the order is the typed table's column order.
POSITION_FIELDS = {
    "position_id": ("position_id", None),
    "invoice_id": ("invoice_ref", as_whole),
    "customer_id": ("customer_ref", as_whole),
    "net_amount": ("net_amount", as_money),
    "media_id": ("media_ref", as_whole),
    "publication_date": ("published_at", as_timestamp),
}

INVOICE_FIELDS = {
    "invoice_id": ("invoice_no", as_whole),
    "net_total": ("net_total", as_money),
    "vat_rate": ("vat_rate", as_int),
    "paid_gross": ("paid_gross", as_money),
    "customer_id": ("customer_ref", as_whole),
    "extra_costs": ("extra_costs", as_money),
    "invoice_date": ("invoice_date", as_timestamp),
    "payment_date": ("payment_date", as_timestamp),
}

CUSTOMER_FIELDS = {
    "customer_row_id": ("row_id", None),
    "customer_id": ("customer_no", as_whole),
    "customer_name": ("publisher_name", present_text),
    "region": ("region", present_text),
}


def _type(raw: DataFrame, fields: dict, landing: tuple[str, ...]) -> DataFrame:
    cols = []
    for name, (source, reader) in fields.items():
        expr = F.col(source).cast("bigint") if reader is None else reader(source)
        cols.append(expr.alias(name))
    present = set(raw.columns)
    cols += [F.col(c) for c in landing if c in present]
    return raw.select(*cols)


def type_positions(raw: DataFrame, landing: tuple[str, ...] = LANDING_COLUMNS) -> DataFrame:
    """Typed invoice lines: ids as bigint, amount as decimal(19,4), date as timestamp_ntz."""
    return _type(raw, POSITION_FIELDS, landing)


def type_invoices(raw: DataFrame, landing: tuple[str, ...] = LANDING_COLUMNS) -> DataFrame:
    """Typed invoices; a zero paid amount stays 0."""
    return _type(raw, INVOICE_FIELDS, landing)


def type_customers(raw: DataFrame, landing: tuple[str, ...] = LANDING_COLUMNS) -> DataFrame:
    """Typed publishers; names and regions are kept exactly apart from missing tokens."""
    return _type(raw, CUSTOMER_FIELDS, landing)
