"""Independent DuckDB reference queries that define the expected results of the plans.

Each `<plan>.sql` reads the input tables as views of the same name, and may use the CTEs defined in
`_shared.sql`. The queries favour obvious correctness over performance.
"""

from __future__ import annotations

from importlib.resources import files


def list_statement_names() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        n.removesuffix(".sql") for n in filenames if n.endswith(".sql") and n[0] != "_"
    )


def statement(name: str) -> str:
    """Return a plan's complete reference query, including the shared CTEs."""
    return with_shared_ctes(_read_sql_file(name))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query."""
    return f"{_read_sql_file('_shared')}SELECT * FROM (\n{query}\n)"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
