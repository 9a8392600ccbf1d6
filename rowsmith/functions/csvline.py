"""Splitting raw CSV lines into fields with built-in regular expressions.

Quoted fields may hold commas; a doubled quote inside a quoted field stands for one quote.
The split runs in the JVM (``regexp_extract_all``), so parsing a line table is a plain
projection that codegen pipelines with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field after its comma; the line gets a leading comma first. A comma inside quotes does
# not end the field, wherever the quotes start; a quote that is never closed is a plain character.
_FIELD = r',((?:[^",]++|"[^"]*+"|")*+)'

# \z is the very end; $ would also match before a final line end.
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted_fields(c) -> Column:
    """Array of the raw fields of a CSV line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(c)), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Strip surrounding quotes and undouble inner ones; empty fields become null."""
    quoted = (F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"'))
              & (F.length(field) >= 2))
    stripped = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, stripped).otherwise(field)
    return F.nullif(value, F.lit(""))


def csv_fields(c) -> Column:
    """Array of field values of a quoted CSV line: unquoted, empty ones null."""
    return F.transform(quoted_fields(c), unquote)


def with_fields(df: DataFrame, fields: Column, name: str = "_f") -> DataFrame:
    """Add the field array of each line as column ``name``, computed once per line.

    The array comes out of a one-element ``explode``, so it is a generated column: filters
    on values derived from it (a parse status, a typed field) run after the split instead of
    being pushed below it with the whole split re-evaluated inside every predicate.
    """
    return df.select("*", F.explode(F.array(fields)).alias(name))


def plain_fields(c) -> Column:
    """Array of fields of a line split on every comma; quotes mean nothing."""
    return F.split(_col(c), ",", -1)


def is_integer_text(c) -> Column:
    return _col(c).rlike(INTEGER_TEXT)


def is_decimal_text(c) -> Column:
    return _col(c).rlike(DECIMAL_TEXT)


def parse_long(c) -> Column:
    """64-bit integer of plain digit text; null when not an integer or out of range."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def parse_int(c) -> Column:
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("int"))


def parse_double(c) -> Column:
    """Double of plain decimal text (``12``, ``-0.5``); null for anything else."""
    c = _col(c)
    return F.when(is_decimal_text(c), c.try_cast("double"))


def parse_boolean(c) -> Column:
    """``true`` / ``false`` exactly; null for anything else."""
    c = _col(c)
    return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))


def parse_as(c, data_type) -> Column:
    """Parse text to ``data_type`` with the rules above; strings pass through unchanged."""
    kind = data_type.simpleString()
    if kind == "bigint":
        return parse_long(c)
    if kind == "int":
        return parse_int(c)
    if kind == "double":
        return parse_double(c)
    if kind == "boolean":
        return parse_boolean(c)
    if kind == "string":
        return _col(c)
    return _col(c).try_cast(data_type)
