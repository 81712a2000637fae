"""Extract string fields from JSON payloads that may be truncated, wrongly typed or invalid."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(body: Column, field_names: Iterable[str]) -> Column:
    """Parse the given top-level fields into a struct of variants, or null unless `body` is exactly one JSON object.

    Field names are case-sensitive. For duplicate keys, the last value is used.

    `from_json` ignores trailing content after the first value, so the body is wrapped in an array with
    its checksum appended as a sentinel. The checksum is parsed as the second element only if the
    body is a single complete value.
    """
    checksum = F.md5(body)
    fields_ddl = ", ".join(f"`{name}`: variant" for name in field_names)
    wrapped = F.concat(
        F.lit("["), body, F.lit(',{"_checksum":"'), checksum, F.lit('"}]')
    )
    parsed = F.from_json(
        wrapped, f"array<struct<{fields_ddl}, _checksum: string>>", _STRICT_JSON_OPTIONS
    )
    return F.when(F.get(parsed, 1)["_checksum"] == checksum, F.get(parsed, 0))


def json_text(field: Column) -> Column:
    """Return a field from `parse_json_object` as an unescaped string, or null if it is missing or not a JSON string."""
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))
