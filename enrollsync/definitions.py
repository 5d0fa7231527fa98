"""Reference SQL for each job's output, run in DuckDB over views named after the landing tables.

The queries are written independently of the Spark code, and the tests compare the two. Each is stored in the
``sql`` directory of its job's package and may reference any other definition by name as if it were a table.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_definition(name: str) -> bool:
    return name in _load_definitions()


def sql_definition(name: str) -> str:
    """Return the named definition as a single SQL statement, with its dependencies included as CTEs."""
    definitions, ctes = _load_definitions(), {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"(?:FROM|JOIN)\s+(\w+)", definitions[cte_name]):
            if dependency in definitions and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{definitions[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
