"""Reference DuckDB SQL for the queries, used to verify the Spark results independently.

Each ``<query>.sql`` file sits next to the query's code and reads the input tables by name. It may
also reference relations defined in ``shared/``, which are prepended as common table expressions.
"""

import re
from importlib.resources import files

_QUERIES_DIR = files("cubemill.queries")


def get_query_sql(query_name: str) -> str:
    """Return a self-contained SQL statement for the named query."""
    return with_shared_ctes(_load_query_statements()[query_name])


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that ``statement`` depends on, directly or transitively."""
    shared_ctes = _read_sql_files("shared")
    required_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in shared_ctes:
                definition = shared_ctes.pop(name)
                collect_dependencies(definition)
                required_ctes[name] = definition

    collect_dependencies(statement)
    if not required_ctes:
        return statement
    definitions = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in required_ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(_load_query_statements())


def _load_query_statements() -> dict[str, str]:
    folders = (
        entry.name
        for entry in _QUERIES_DIR.iterdir()
        if entry.is_dir() and entry.name != "shared"
    )
    return {
        name: sql for folder in folders for name, sql in _read_sql_files(folder).items()
    }


def _read_sql_files(folder: str) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in (_QUERIES_DIR / folder).iterdir()
        if file.name.endswith(".sql")
    }
