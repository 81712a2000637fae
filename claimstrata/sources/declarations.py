"""Declared schemas: the single source of truth for each table's columns, types and constraints."""

from __future__ import annotations

import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cache
from importlib import resources
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TYPE_NAME_PATTERN = re.compile(
    "string|binary|boolean|date|timestamp|timestamp_ntz|float|double"
    r"|tinyint|byte|smallint|short|int|integer|bigint|long|decimal\(\d+, ?\d+\)"
)


class DeclarationError(ValueError):
    """Raised for an unknown layer, table, column type or primary key column."""


@dataclass(frozen=True)
class DeclaredColumn:
    """A column's name, Spark SQL type, nullability and, if different, storage type."""

    name: str
    type: str
    optional: bool = False
    stored_as: str | None = None

    def __post_init__(self) -> None:
        for type_name in (self.type, self.stored_as or self.type):
            if not _TYPE_NAME_PATTERN.fullmatch(type_name):
                raise DeclarationError(
                    f"column {self.name!r} has the unknown type {type_name!r}"
                )


@dataclass(frozen=True)
class DeclaredTable:
    """A table's ordered columns and primary key."""

    name: str
    columns: tuple[DeclaredColumn, ...]
    primary_key: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if unknown := set(self.primary_key) - set(self.names):
            raise DeclarationError(
                f"the primary key of {self.name!r} has unknown columns: {sorted(unknown)}"
            )

    @property
    def names(self) -> list[str]:
        """The names of all columns."""
        return [column.name for column in self.columns]

    @property
    def required(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [column.name for column in self.columns if not column.optional]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{column.name} {column.type}" for column in self.columns)

    @property
    def as_stored(self) -> DeclaredTable:
        """A copy of this declaration that uses each column's storage type."""
        stored_columns = (
            replace(column, type=column.stored_as or column.type)
            for column in self.columns
        )
        return replace(self, columns=tuple(stored_columns))

    def enforce(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns. A null in a required column fails the job that evaluates it."""

        def cast_and_validate(column: DeclaredColumn) -> Column:
            value = F.col(column.name).cast(column.type)
            if column.optional:
                return value
            return F.coalesce(
                value, F.raise_error(f"{self.name}.{column.name} is declared not null")
            )

        return df.select(
            [cast_and_validate(column).alias(column.name) for column in self.columns]
        )


@cache
def _load_packaged_declarations() -> dict[str, Any]:
    return tomllib.loads(
        resources.files(__package__)
        .joinpath("declarations.toml")
        .read_text(encoding="utf-8")
    )


def get_declared_table(
    name: str, declarations: Mapping[str, Any] | None = None
) -> DeclaredTable:
    """Look up table `<layer>_<name>` in `declarations`, which defaults to the packaged `declarations.toml`."""
    layers = _load_packaged_declarations() if declarations is None else declarations
    layer, _, short_name = name.partition("_")
    if layer not in layers:
        raise DeclarationError(
            f"unknown layer {layer!r}; declared are {sorted(layers)}"
        )
    if short_name not in layers[layer]:
        raise DeclarationError(
            f"unknown table {name!r}; layer {layer!r} has {sorted(layers[layer])}"
        )
    table_config = layers[layer][short_name]
    columns = tuple(DeclaredColumn(**column) for column in table_config["columns"])
    return DeclaredTable(name, columns, tuple(table_config.get("primary_key", ())))


CLAIM = get_declared_table("bronze_claim")
CONTRACT = get_declared_table("bronze_contract")
DIGEST = get_declared_table("bronze_nse_id")
SILVER = get_declared_table("silver_transaction")
