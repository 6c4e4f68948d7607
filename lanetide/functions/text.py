"""Text expressions for cleaning categorical values and strictly parsing CSV fields and numbers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# Matches a quoted field (inner quotes doubled), an unquoted field or an empty field. Possessive
# quantifiers keep matching time linear in the field length.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"][^,]*+|)'


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Check whether `text` contains `substring`, ignoring case."""
    return text.rlike(rf"(?i)\Q{substring}\E")


def lookup_score(text: Column, scores: Mapping[str, int], default: int) -> Column:
    """Look up `text` in `scores`, returning `default` for unmapped or null values."""
    return coalesce(
        *(when(text == name, score) for name, score in scores.items()), lit(default)
    )


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"),
        transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    content = F.substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_number(text: Column, data_type: str) -> Column:
    """Parse an optionally space-padded number as `int`, `bigint` or `double`, or return null if it is invalid.

    A plain cast is too permissive: it accepts `1d`, `0x1p3` and `inf` as doubles.
    """
    return when(
        text.rlike(_DECIMAL_PATTERN if data_type == "double" else _INTEGER_PATTERN),
        text.try_cast(data_type),
    )
