"""Normalization of phone numbers, email addresses and product numbers for matching."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

PHONE_DIGITS = 10
PLACEHOLDER_PHONE = "0" * PHONE_DIGITS


def normalize_phone(phone: Column | str) -> Column:
    """Strip formatting and return a phone number's last ten digits, or null if it has fewer."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(
        F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS))
    )


def customer_number(phone: Column | str) -> Column:
    """Return the normalized phone as a customer key, or null for the all-zero placeholder."""
    return F.nullif(normalize_phone(phone), F.lit(PLACEHOLDER_PHONE))


def email_address(email: Column | str) -> Column:
    """Trim an email address and lowercase its ASCII letters; return null if it has no @."""
    normalized = F.translate(F.trim(email), ascii_uppercase, ascii_lowercase)
    return F.when(F.contains(email, F.lit("@")), normalized)


def canonical_product_number(number: Column) -> Column:
    """Strip surrounding spaces and leading zeros from a product number, keeping it a string."""
    return F.ltrim(F.trim(number), F.lit("0"))
