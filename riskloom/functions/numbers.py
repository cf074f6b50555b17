"""Strict number and date parsing, and order-preserving bucketing. Invalid input returns null instead of raising."""

from riskloom.functions.text import matches, matches_trimmed, strip

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MICROS_PER_DAY = 86_400_000_000

# Just above -ln of the smallest positive double, so that shifted logarithms are positive.
_LOG_SHIFT = 746


def is_finite(number: str) -> str:
    """Check that the number is neither NaN nor infinite. Null input returns null."""
    return f"abs({number}) < double('inf')"


def parse_decimal(text: str) -> str:
    """Parse a decimal string as a double, ignoring padding. Unlike a cast, this rejects ``1.5d``, ``NaN`` and hex."""
    return f"IF({matches_trimmed(text, DECIMAL_PATTERN)}, try_cast({strip(text)} AS DOUBLE), NULL)"


def finite_or_null(number: str) -> str:
    """Return the number if it is finite, otherwise null."""
    return f"IF({is_finite(number)}, {number}, NULL)"


def parse_iso_date(text: str) -> str:
    """Parse a valid date in exactly YYYY-MM-DD format. Any other input returns null."""
    return f"IF({matches(text, ISO_DATE_PATTERN)}, try_cast({text} AS DATE), NULL)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}))"


def ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def magnitude_bucket(number: str, bits: int) -> str:
    """Map a number to a monotonically non-decreasing bigint bucket ID, with relative bucket width ``2 ** -bits``.

    The data's range need not be known in advance, and all doubles fit in ``2 ** (bits + 12)`` buckets.
    """
    bucket = f"floor((ln(abs(double({number}))) + {_LOG_SHIFT}) * {2**bits}D)"
    return f"CASE WHEN {number} > 0 THEN {bucket} WHEN {number} < 0 THEN -{bucket} WHEN {number} = 0 THEN 0 END"
