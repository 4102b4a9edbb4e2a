"""Load the reference SQL definitions of the queries from each package's ``sql`` directory.

The definitions are written for DuckDB, favor clarity over speed, and are used to cross-check the
Spark jobs on small datasets. A ``-- uses:`` directive lists other definitions to include as CTEs.
A ``-- inserts: name`` directive inlines a whole definition, evaluated against the tables in scope
at that point. The ``<package>`` placeholder expands to the library's directory.
"""

import re
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INSERTS_DIRECTIVE = re.compile(r"^-- inserts: (\w+)$", re.MULTILINE)


def _read_sql(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8").replace(
        "<package>", str(Path(__file__).parent)
    )


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> dict[str, str]:
    """Add the transitive dependencies of ``sql`` to ``dependencies`` in topological order."""
    for names in _USES_DIRECTIVE.findall(sql):
        for name in names.split(", "):
            if name not in dependencies:
                dependency_sql = _read_sql(name)
                _collect_dependencies(dependency_sql, dependencies)
                dependencies[name] = dependency_sql
    return dependencies


def inline_dependencies(sql: str) -> str:
    """Expand inserts and prepend dependencies as CTEs so the query needs only the raw tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{text})" for name, text in _collect_dependencies(sql, {}).items()
    )
    body = _INSERTS_DIRECTIVE.sub(lambda match: load_definition(match[1]), sql)
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def load_definition(name: str) -> str:
    """Return the named definition as a standalone SQL statement."""
    return inline_dependencies(_read_sql(name))
