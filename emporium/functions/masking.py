"""Masking of personal user fields, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mainland mobile numbers: a known 3-digit prefix, then 8 digits.
PHONE_PATTERN = r"^(13[0-9]|14[01456879]|15[0-35-9]|16[2567]|17[0-8]|18[0-9]|19[0-35-9])\d{8}$"
# Email: word characters or '-' before '@', then dotted domain labels; a dot before '@' is invalid.
EMAIL_PATTERN = r"^[a-zA-Z0-9_-]+@[a-zA-Z0-9_-]+(\.[a-zA-Z0-9_-]+)+$"


def _whole_match(c: Column, pattern: str) -> Column:
    # Java's '$' also matches before a final line break, so compare the match with the whole value.
    return F.regexp_extract(c, pattern, 0) == c


def mask_name(c: Column) -> Column:
    """First character (code point) followed by '*'; NULL stays NULL."""
    return F.concat(F.substring(c, 1, 1), F.lit("*"))


def mask_phone(c: Column) -> Column:
    """First three digits followed by '*' for a valid mobile number, else NULL."""
    return F.when(_whole_match(c, PHONE_PATTERN), F.concat(F.substring(c, 1, 3), F.lit("*")))


def mask_email(c: Column) -> Column:
    """'*@' followed by the domain for a valid address, else NULL."""
    return F.when(_whole_match(c, EMAIL_PATTERN), F.concat(F.lit("*@"), F.substring_index(c, "@", -1)))
