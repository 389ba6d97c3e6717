"""Independent DuckDB reference implementations of each query, run on views named after the input tables.

A ``-- uses: a, b`` header on a file's first line declares the statements it depends on.
"""

from __future__ import annotations

from importlib.resources import files

_USES_PREFIX = "-- uses: "


def names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    if sql.startswith(_USES_PREFIX):
        for dependency in sql.splitlines()[0].removeprefix(_USES_PREFIX).split(", "):
            _resolve_dependencies(dependency, resolved)
    resolved.setdefault(name, sql)
    return resolved


def build_statement(name: str) -> str:
    """Build the named SQL statement, including its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
