"""Reference DuckDB queries over the source tables for the exact analyses.

The queries define the expected results that tests compare against and are not designed to scale.
A ``-- uses: a, b`` header on the first line prepends queries ``a`` and ``b`` as common table
expressions. Queries used by multiple analyses are in ``shared/``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"\A-- uses: (.*)\n")


def names() -> list[str]:
    """Return the sorted names of analyses that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for an analysis, with its dependencies as CTEs."""
    queries = _load_with_dependencies(name)
    main_query = queries.pop(name)
    if not queries:
        return main_query
    ctes = ",\n".join(
        f"{cte_name} AS (\n{query}\n)" for cte_name, query in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{main_query}\n)"


def _load_with_dependencies(name: str) -> dict[str, str]:
    """Load a query and its transitive dependencies, keyed by name in topological order."""
    analysis_path = _SQL_DIR / f"{name}.sql"
    shared_path = _SQL_DIR / "shared" / f"{name}.sql"
    sql_text = (shared_path if shared_path.exists() else analysis_path).read_text(
        encoding="utf-8"
    )
    header = _USES_PATTERN.match(sql_text)
    queries = {}
    for dependency in header.group(1).split(", ") if header else []:
        queries |= _load_with_dependencies(dependency)
    return queries | {name: _USES_PATTERN.sub("", sql_text).strip()}
