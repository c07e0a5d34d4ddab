"""DuckDB reference SQL that defines each exact query's result independently of the Spark code.

The statements serve as precise documentation, and the tests compare every query with its statement. Each
is stored in the ``sql`` directory of its query's package and may use the views in ``shared_views.sql``.
"""

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(path.stem for path in PACKAGE_DIR.glob("*/sql/*.sql"))


def with_shared_views(query: str) -> str:
    """Prepend the shared views to a query to form a complete statement. Table names match the data directory's."""
    return f"{(PACKAGE_DIR / 'shared_views.sql').read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def get_sql_statement(name: str) -> str:
    """Return the complete SQL statement for the named query."""
    (path,) = PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return with_shared_views(path.read_text(encoding="utf-8"))
