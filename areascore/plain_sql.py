"""DuckDB SQL reference implementations of the jobs, used as an independent check on small data.

Each ``sql/<name>.sql`` next to the jobs contains one query. A ``-- uses: a, b`` line declares the
other queries it reads as tables. A ``-- variant: v = a(b=c)`` line defines table ``v`` as the
result of ``a`` with its dependency ``b`` overridden by ``c``. These queries favour being easy to
verify over performance.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
VARIANT_PATTERN = re.compile(r"^-- variant: (\w+) = (\w+)\((.*)\)$", re.MULTILINE)


def names() -> set[str]:
    """Return the names of the available reference queries."""
    return set(_load_sql_files())


def build_statement(name: str, **overrides: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies inlined as CTEs."""
    queries, deps, pending = {}, {}, [name]
    while pending:
        cte = pending.pop()
        queries[cte] = _load_sql_files()[overrides.get(cte, cte)]
        deps[cte] = [
            dep
            for line in USES_PATTERN.findall(queries[cte])
            for dep in line.split(", ")
        ]
        pending.extend(dep for dep in deps[cte] if dep not in deps)
        for alias, base_name, override_spec in VARIANT_PATTERN.findall(queries[cte]):
            queries[alias] = build_statement(
                base_name, **dict(re.findall(r"(\w+)=(\w+)", override_spec))
            )
            deps[cte].append(alias)
    ctes = (
        f"{cte} AS (\n{queries[cte]})" for cte in TopologicalSorter(deps).static_order()
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/**/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}
