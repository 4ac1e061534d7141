"""Plain SQL reference implementations of the exact queries, which specify results without regard for scale.

The statements are DuckDB SQL over the input tables, stored in a ``sql`` directory next to the code that
they specify. The tests compare the two. A first line ``-- uses: a, b`` lets a statement read other
statements as tables.
"""

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def build_plain_sql(name: str) -> str:
    """Build a self-contained statement for ``name``, with its dependencies as CTEs."""
    ctes = [
        f"{dep} AS (\n{_load_statements()[dep]})" for dep in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _load_statements()[name].partition("\n")[0]
    deps = (
        first_line.removeprefix(_DEPENDENCY_PREFIX).split(",")
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    transitive_deps = [
        table for dep in deps for table in _resolve_dependencies(dep.strip())
    ]
    return list(dict.fromkeys([*transitive_deps, name]))


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
