"""CSV line parsing that is stricter than Spark's built-in reader, which tolerates malformed quotes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted, with embedded quotes escaped by doubling, or contains no quotes.
# Possessive quantifiers prevent backtracking, so lines of any length match in linear time.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes. Returns null if the quoting is malformed."""
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")),
    )


def field_text(field: Column) -> Column:
    """Unquote a field from `split_line` without trimming it. Empty fields, quoted or not, become null."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
