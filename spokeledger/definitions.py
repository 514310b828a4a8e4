"""Reference SQL definitions of the named queries, for DuckDB over the source tables.

The statements are in the ``sql`` folder of each query's package. They share no code with the Spark
jobs and are not tuned for scale, so they serve as a readable specification and a cross-check. A
statement may use the CTEs in ``shared_terms.sql`` and any definitions it declares with ``-- uses``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_defined_queries() -> list[str]:
    """Return the names of all queries that have an SQL definition."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def get_sql_definition(name: str) -> str:
    """Return the standalone SQL statement that defines the named query."""
    return build_standalone_sql(_load_statement(name))


def build_standalone_sql(statement: str) -> str:
    """Wrap a statement with the shared CTEs and the definitions it depends on."""
    shared_ctes = (_PACKAGE_DIR / "shared_terms.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{_with_dependency_ctes(statement)})"


def _load_statement(name: str) -> str:
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"no SQL defines {name}")


def _with_dependency_ctes(statement: str) -> str:
    dependencies = re.findall(r"^-- uses (\w+)$", statement, re.MULTILINE)
    ctes = ",\n".join(
        f"{name} AS (\n{_with_dependency_ctes(_load_statement(name))})"
        for name in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if dependencies else statement
