"""Load the reference SQL that is stored alongside the queries and defines their expected results.

The statements target DuckDB and favour clarity over scalability. Tests compare the Spark
implementations against them; the library itself never runs them.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_CTES_PATH = _PACKAGE_DIR / "plans" / "rides.sql"


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs (``ride``, ``trip``, etc.) to a SQL statement."""
    return f"{_SHARED_CTES_PATH.read_text()}SELECT * FROM (\n{statement})"


def load_sql_queries() -> dict[str, str]:
    """Return the available reference SQL by query name, runnable against the ten input tables."""
    return {
        path.stem: with_shared_ctes(path.read_text())
        for path in sorted(_PACKAGE_DIR.rglob("*.sql"))
        if path != _SHARED_CTES_PATH
    }
