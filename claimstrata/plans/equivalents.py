"""Independent DuckDB SQL reference implementations that the tests compare the queries against.

Each query's SQL is in a `.sql` file of the same name next to its module. It may use the tables in the data
directory and the views in `typed_views.sql`. The SQL is written for readability rather than scalability.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def with_typed_views(statement: str) -> str:
    """Prepend the shared views to the statement to form a self-contained query."""
    views = (
        resources.files(__package__)
        .joinpath("typed_views.sql")
        .read_text(encoding="utf-8")
    )
    return f"{views}\nSELECT * FROM (\n{statement}\n)"


def get_equivalent_sql(query: Callable) -> str:
    """Load the reference SQL that returns the same rows as the query function."""
    package = query.__module__.rpartition(".")[0]
    return with_typed_views(
        resources.files(package)
        .joinpath(f"{query.__name__}.sql")
        .read_text(encoding="utf-8")
    )
