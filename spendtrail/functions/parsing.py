"""Column expressions that parse comma-separated purchase and profile lines.

Lines have no quoting: every comma splits, and empty trailing fields are kept,
so a blank line is one empty field. Numbers may carry surrounding spaces; the
text of a field is otherwise taken exactly as written. All parsing is built-in
expressions, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header lines of the purchase log start with this text (case-sensitive).
HEADER_PREFIX = "user"

# Field layout of a purchase line: user, order date (yyyyMMdd), item count, amount.
USER_FIELD, DATE_FIELD, PRODUCTS_FIELD, AMOUNT_FIELD = 1, 2, 3, 4

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
CENTS_PATTERN = r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$"
DATE_PATTERN = r"^[0-9]{8}$"

AMOUNT_TYPE = "decimal(18,2)"

WHITE_SPACE = " \t\n\x0b\f\r"


def fields(line: Column | str) -> Column:
    """Split on every comma, keeping empty fields (limit -1)."""
    return F.split(F.col(line) if isinstance(line, str) else line, ",", -1)


def field(parts: Column, position: int) -> Column:
    """1-based field, null when the line has fewer fields."""
    return F.get(parts, position - 1)


def strip_spaces(text: Column) -> Column:
    """Remove surrounding space characters only."""
    return F.trim(text)


def integer_or_null(text: Column, sql_type: str = "bigint") -> Column:
    """An optionally signed integer (spaces around it allowed) that fits the type."""
    stripped = strip_spaces(text)
    return F.when(stripped.rlike(INTEGER_PATTERN), stripped.try_cast(sql_type))


def decimal_or_null(text: Column, sql_type: str = AMOUNT_TYPE) -> Column:
    """A plain decimal number (spaces around it allowed), cast to the money type."""
    stripped = strip_spaces(text)
    return F.when(stripped.rlike(DECIMAL_PATTERN), stripped.try_cast(sql_type))


def cents_or_null(text: Column, sql_type: str = AMOUNT_TYPE) -> Column:
    """Like :func:`decimal_or_null` but with at most two fraction digits."""
    stripped = strip_spaces(text)
    return F.when(stripped.rlike(CENTS_PATTERN), stripped.try_cast(sql_type))


def date_or_null(text: Column) -> Column:
    """An existing calendar date written yyyyMMdd, else null."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyyMMdd"))


def utc_midnight(date: Column) -> Column:
    """The instant 00:00 UTC of a date, independent of the session time zone."""
    return F.timestamp_micros(F.unix_date(date).cast("bigint") * F.lit(86_400_000_000))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def landed_user(line: Column) -> Column:
    """The user of a line whose exporter may put any white space around numbers; null if it is no integer."""
    return integer_or_null(F.trim(field(fields(line), USER_FIELD), F.lit(WHITE_SPACE)))


def landed_amount(line: Column) -> Column:
    """As :func:`landed_user`, the amount; null if it is no decimal number of at most two decimals."""
    return cents_or_null(F.trim(field(fields(line), AMOUNT_FIELD), F.lit(WHITE_SPACE)), "decimal(38,2)")


def is_header(line: Column, prefix: str = HEADER_PREFIX) -> Column:
    """True when the raw text starts with the prefix (no trimming, case-sensitive)."""
    return line.startswith(prefix)
