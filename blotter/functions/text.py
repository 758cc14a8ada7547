"""Column expressions for text fields: declared lengths, code recoding and
strict integer parsing. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fits_length(c, n: int) -> Column:
    """True when the text, ignoring trailing blanks, has at most ``n``
    characters, or is null. Lengths count characters, not bytes."""
    c = _col(c)
    return c.isNull() | (F.char_length(F.rtrim(c)) <= F.lit(n))


def fit_char(c, n: int) -> Column:
    """CHAR(n): right-pad with blanks to ``n`` characters; a value too long
    even without its trailing blanks becomes null (check ``fits_length``)."""
    c = _col(c)
    trimmed = F.rtrim(c)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.char_length(trimmed) > F.lit(n), F.lit(None).cast("string"))
            .when(F.char_length(c) <= F.lit(n), F.rpad(c, n, " "))
            .otherwise(F.rpad(trimmed, n, " ")))


def fit_varchar(c, n: int) -> Column:
    """VARCHAR(n): keep values of at most ``n`` characters, cut a longer value
    whose excess is all blanks, and give null for any other value."""
    c = _col(c)
    return (F.when(F.char_length(c) <= F.lit(n), c)
            .when(F.char_length(F.rtrim(c)) <= F.lit(n), F.substring(c, 1, n))
            .otherwise(F.lit(None).cast("string")))


def pad_to(c, n: int) -> Column:
    """Right-pad shorter text with blanks to ``n`` characters; longer text and
    null pass through unchanged (``rpad`` alone would cut long text)."""
    c = _col(c)
    return F.when(F.char_length(c) < F.lit(n), F.rpad(c, n, " ")).otherwise(c)


def recode(c, codes: Iterable[str], to: str) -> Column:
    """Replace whole values equal to one of ``codes`` (exact match) by ``to``;
    null and every other value pass through."""
    c = _col(c)
    return F.when(c.isin(*codes), F.lit(to)).otherwise(c)


_INT_PATTERN = r"^-?[0-9]+\z"


def parse_integer(c, type_: str = "smallint") -> Column:
    """Read text as an optional minus sign and base-10 digits, after trimming
    leading and trailing blanks, as the given integer type. Anything else,
    including an out-of-range number, gives null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_INT_PATTERN), t.try_cast(type_))


def parse_digits(c, type_: str = "int") -> Column:
    """Read trimmed text made only of digits as a non-negative integer;
    anything else (codes, signs, junk) gives null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast(type_))


MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")


def iso_date(c) -> Column:
    """Dates written like 05-JAN-23 as 2023-01-05; years 70 to 99 are 19xx. Any
    other text passes through."""
    c = _col(c)
    month = F.array_position(F.array(*map(F.lit, MONTHS)), F.upper(F.substring(c, 4, 3)))
    year = F.substring(c, 8, 2)
    return F.when(c.rlike(r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}\z") & (month > 0), F.concat(
        F.when(year >= "70", F.lit("19")).otherwise(F.lit("20")), year, F.lit("-"),
        F.lpad(month.cast("string"), 2, "0"), F.lit("-"), F.substring(c, 1, 2))).otherwise(c)


_ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?\z"


def parse_iso(c, type_: str = "timestamp_ntz") -> Column:
    """Read a whole date, with or without a time, as the given type. Anything
    else, such as a year alone, gives null."""
    c = _col(c)
    return F.when(c.cast("string").rlike(_ISO_PATTERN), c.try_cast(type_))


def parse_timestamp(c, formats) -> Column:
    """Read text that fits one of the datetime patterns, tried in order, in full
    and without a time zone; anything else gives null."""
    c = _col(c)
    return F.coalesce(*[F.when(F.try_to_timestamp(c, F.lit(f)).isNotNull(), F.to_timestamp_ntz(c, F.lit(f))) for f in formats])
