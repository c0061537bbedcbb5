"""Reference SQL that defines each query's expected output, used to validate results with DuckDB.

Each statement is stored in ``<name>.sql`` next to the code it describes and refers to the input tables by name.
A ``-- uses: a, b`` line makes the statements ``a.sql`` and ``b.sql`` available to it as CTEs.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_plain_sql(name: str) -> bool:
    return name in _load_statements()


def plain_sql(name: str) -> str:
    """Build a single query from the statement ``name`` and its dependencies."""
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{_load_statements()[dep]})"
        for dep in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name``, followed by ``name`` itself."""
    directive = re.search(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE)
    return [
        resolved
        for dep in (directive[1].split(", ") if directive else [])
        for resolved in _resolve_dependencies(dep)
    ] + [name]
