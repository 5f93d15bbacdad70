"""Cleaning of contact details. Each ``*_columns`` function returns the named columns derived from one raw field."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.functions import text

# A well-formed e-mail address.
EMAIL_PATTERN = r"[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}"

# Brazilian phone numbers: the country code, and the lengths of an area code plus a landline or mobile number.
COUNTRY_CODE = "55"
NATIONAL_LENGTHS = (10, 11)

# Hash of the empty string, shared by every missing e-mail address, phone number and tax number.
EMPTY_HASH = hashlib.sha256(b"").hexdigest()

UNKNOWN_BRAND = "Unknown"


def name_columns(name: Column) -> dict[str, Column]:
    full_name = text.strip(name)
    collapsed = text.collapse_spaces(full_name)
    return {
        "complete_name": full_name,
        "name_clean": text.title_case(collapsed),
        "first_name": text.null_if_empty(F.substring_index(collapsed, " ", 1)),
        "last_name": text.null_if_empty(F.substring_index(collapsed, " ", -1)),
    }


def email_columns(email: Column) -> dict[str, Column]:
    stripped = text.strip(email)
    normalized = F.lower(stripped)
    return {
        "email_raw": stripped,
        "email_normalized": normalized,
        "email_is_valid": text.matches(normalized, EMAIL_PATTERN),
        "email_hash": text.sha256_hex(normalized),
    }


def phone_columns(phone: Column) -> dict[str, Column]:
    """Return the trimmed, digits-only, E.164 and hashed forms of a phone number.

    Length determines whether a country code is present, since 55 is also an area code. The hash uses the
    digits as entered, so the same number hashes differently with and without its country code.
    """
    digits = text.ascii_digits(phone)
    length = F.length(digits)
    is_international = (length - len(COUNTRY_CODE)).isin(
        *NATIONAL_LENGTHS
    ) & digits.startswith(COUNTRY_CODE)
    prefix = F.when(length.isin(*NATIONAL_LENGTHS), f"+{COUNTRY_CODE}").when(
        is_international, "+"
    )
    return {
        "phone_raw": text.strip(phone),
        "phone_digits": digits,
        "phone_e164": F.concat(prefix, digits),
        "phone_hash": text.sha256_hex(digits),
    }


def clean_brand(brand: Column) -> Column:
    return text.title_case(
        text.null_if_empty(text.strip(brand)), spaces=text.ASCII_WHITE_SPACE
    )


def brand_label() -> Column:
    """Return a cleaned enrolment's ``brand_name`` for reporting, replacing null with ``UNKNOWN_BRAND``."""
    return F.coalesce("brand_name", F.lit(UNKNOWN_BRAND)).alias("brand_name")


def valid_email() -> Column:
    """Return a cleaned row's e-mail address if it is valid, otherwise null."""
    return F.when(F.col("email_is_valid"), F.col("email_normalized"))


def email_domain() -> Column:
    return F.substring_index("email_normalized", "@", -1).alias("domain")


def null_if_empty_hash(column: str) -> Column:
    """Return the contact hash, or null if it is the hash of a missing value."""
    return F.nullif(F.col(column), F.lit(EMPTY_HASH))
