"""String expressions: field splitting, slicing, normalised keys and delimited line layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_field(c, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) field of ``c`` split on the literal ``sep``; '' when absent."""
    return F.split_part(_col(c), F.lit(sep), F.lit(index + 1))


def substring(c, pos: int, length: int) -> Column:
    """Fixed-offset slice, 1-based like SQL ``substr``."""
    return F.substring(_col(c), pos, length)


def concat_strings(*cols) -> Column:
    return F.concat(*[_col(c) for c in cols])


def format_line(cols, sep: str) -> Column:
    """Join values as text with ``sep``; nulls become empty fields so columns never shift.

    Numbers never carry an exponent, unless they have more than 28 digits.
    """
    parts = [F.coalesce(_without_exponent(_col(c)), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts)


def _without_exponent(c: Column) -> Column:
    text = c.cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,10)").cast("string"), r"(\.[0-9]+?)0+\z", "$1")
    return F.when(F.typeof(c).isin("double", "float") & text.contains("E"), F.coalesce(digits, text)).otherwise(text)


def plain_number(c) -> Column:
    """A money amount as text with one or two decimals, never with an exponent."""
    return F.regexp_replace(_col(c).cast("decimal(38,2)").cast("string"), r"(\.[0-9])0\z", "$1")


def strip_space(c) -> Column:
    """Remove leading and trailing white space (any Unicode white space, not only blanks)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def name_key(c) -> Column:
    """Matching key for names and addresses: surrounding white space removed, lower-cased."""
    return F.lower(strip_space(c))


def type_key(c) -> Column:
    """Group key for a text category taken exactly as stored, with null counted as ''."""
    return F.coalesce(_col(c), F.lit(""))
