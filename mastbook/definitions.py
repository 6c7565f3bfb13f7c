"""Reference implementations of the jobs in DuckDB SQL.

Each query is stored in a ``.sql`` file next to its job's code. The queries favour clarity over
performance, and the tests compare the Spark jobs' output against them. A ``-- uses: a, b`` line
declares a query's dependencies.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every reference query, keyed by name."""
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_definition_sql(name: str) -> str:
    """Build a self-contained query over the source tables, with its dependencies as CTEs.

    Each CTE is materialized; otherwise DuckDB may choose a join order that grows quadratically
    on a skewed station key.
    """
    ctes = [
        f"{cte} AS MATERIALIZED (\n{statements()[cte]})"
        for cte in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    deps = [
        dep
        for line in _USES_PATTERN.findall(statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [*(cte for dep in deps for cte in _resolve_dependencies(dep)), name]
        )
    )
