"""Independent DuckDB reference queries that specify each job's output from the input tables.

The statements are stored next to the jobs, in ``sql/<name>.sql``, and can reference each other as
``{name}``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_REFERENCE_PATTERN = re.compile(r"\{([a-z_]+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> set[str]:
    """Return all statement names, including both job queries and their shared steps."""
    return set(_find_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained query with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _find_sql_files()[cte_name].read_text(encoding="utf-8")
        for dependency in _REFERENCE_PATTERN.findall(sql):
            if dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = _REFERENCE_PATTERN.sub(r"\1", sql)

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
