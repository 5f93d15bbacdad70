"""Trimming, capitalising and hashing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = "\t\n\x0b\f\r "

# Every character with the Unicode White_Space property.
UNICODE_WHITE_SPACE = ASCII_WHITE_SPACE + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

# Word delimiters, escaped for use inside a regex character class.
PUNCTUATION = r"""\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-"""


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. By default, Spark's ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(UNICODE_WHITE_SPACE))


def collapse_spaces(text: Column) -> Column:
    """Replace each run of spaces, tabs, line breaks and form feeds with a single space."""
    return F.regexp_replace(text, r"[ \t\n\f\r]+", " ")


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def empty_if_null(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def title_case(text: Column, spaces: str = " ") -> Column:
    """Convert to title case. Words are delimited by ``spaces`` and punctuation, but not by apostrophes."""
    delimiters = spaces + PUNCTUATION
    words = F.regexp_extract_all(
        F.lower(text), F.lit(f"[^{delimiters}]+[{delimiters}]*|[{delimiters}]+"), 0
    )
    capitalised = F.transform(
        words,
        lambda word: F.concat(
            F.upper(F.substring(word, 1, 1)), F.substr(word, F.lit(2))
        ),
    )
    return F.array_join(capitalised, "")


def ascii_digits(text: Column) -> Column:
    """Keep only the digits 0-9. Null becomes an empty string."""
    return F.regexp_replace(empty_if_null(text), "[^0-9]+", "")


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_eight_digits(text: Column) -> Column:
    """Check whether the string is exactly eight digits.

    This runs on every event, so it uses a cast, which is four times as fast as a regex.
    """
    number = F.concat(F.lit("1"), text).try_cast("int")
    return (F.octet_length(text) == 8) & (F.zeroifnull(number) >= 10**8)


def fingerprint(*columns: str) -> Column:
    """Return a 32-byte hash of ``columns`` that can be shuffled instead of their full values.

    The hash distinguishes null from empty values and is sensitive to array order.
    """
    json_options = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"}
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), json_options), 256))


def sha256_hex(text: Column) -> Column:
    """Return the SHA-256 as lower-case hex. Null is hashed as an empty string, so the result is never null."""
    return F.sha2(empty_if_null(text), 256)
