"""Reference queries in DuckDB SQL that define each plan's expected output.

The queries are in ``sql/``, one per plan, and read a data folder's tables as views. They are not
designed to scale: they document the results, and the tests compare the plans against them.
"""

from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"
_SHARED_CTES_NAME = "shared_definitions"


def _read_sql(name: str) -> str:
    return (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def list_sql_plans() -> list[str]:
    """Return the names of the plans that have a reference query."""
    return sorted(
        {file.name.removesuffix(".sql") for file in _SQL_FOLDER.iterdir()}
        - {_SHARED_CTES_NAME}
    )


def statement(plan_name: str) -> str:
    """Return a plan's reference query, including the shared CTEs."""
    return with_shared_ctes(_read_sql(plan_name))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``clean_lines`` and ``hourly_values``, to a query."""
    return f"{_read_sql(_SHARED_CTES_NAME)}SELECT * FROM (\n{query})"
