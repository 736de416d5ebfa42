"""Settings shared by every job."""

from __future__ import annotations

# Media number that billing systems use when no real image is attached.
PLACEHOLDER_MEDIA_ID = 100000000

# Field texts that an export writes for "no value".  A field equal to one of
# these (case-sensitive, no trimming) is missing, exactly like a real null.
MISSING_TOKENS = (
    "",
    "NULL",
    "null",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Largest customer number the five-digit customer column can hold.
CUSTOMER_ID_LIMIT = 99999

# Longest publisher name and region the publisher table accepts.
NAME_LENGTH_LIMIT = 100
REGION_LENGTH_LIMIT = 50

# Suffix of export files that re-send lines or invoices.
RESEND_SUFFIX = "_resend.csv"
