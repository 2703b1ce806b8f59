"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

Each file is named after its query. Tests validate the Spark results against these definitions.
Shared subqueries are in ``views``.
"""

import re
from functools import cache
from importlib.resources import files


def load_query_definitions() -> dict[str, str]:
    """Load each query's SQL, expanded to reference only the input tables."""
    return {
        name: _inline_dependencies(sql) for name, sql in _read_sql_files(".").items()
    }


def load_shared_views() -> dict[str, str]:
    """Load each view's SQL, expanded to reference only the input tables."""
    return {
        name: _inline_dependencies(sql)
        for name, sql in _read_sql_files("views").items()
    }


@cache
def _read_sql_files(folder: str) -> dict[str, str]:
    paths = [
        file
        for file in (files(__name__) / folder).iterdir()
        if file.name.endswith(".sql")
    ]
    return dict(
        sorted(
            (file.name.removesuffix(".sql"), file.read_text("utf-8")) for file in paths
        )
    )


def _inline_dependencies(sql: str) -> str:
    """Recursively inline referenced views and queries as CTEs."""
    definitions = {**_read_sql_files("views"), **_read_sql_files(".")}
    dependencies = sorted(
        definitions.keys() & re.findall(r"\b(?:FROM|JOIN) (\w+)", sql)
    )
    ctes = ", ".join(
        f"{name} AS ({_inline_dependencies(definitions[name])})"
        for name in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM ({sql})" if dependencies else sql
