"""Column expressions used by the operators; all run inside Spark's codegen."""

from billing_audit.functions.parsing import (
    as_int,
    as_money,
    as_number,
    as_timestamp,
    as_truncated,
    as_whole,
    is_missing,
    present_text,
)
from billing_audit.functions.text import joined_sorted_distinct, key_text

__all__ = [
    "as_int",
    "as_money",
    "as_number",
    "as_timestamp",
    "as_truncated",
    "as_whole",
    "is_missing",
    "joined_sorted_distinct",
    "key_text",
    "present_text",
]
