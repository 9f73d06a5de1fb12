"""Reference implementations of the jobs in DuckDB SQL, used by tests to compute expected results.

A `.sql` file next to a job's code contains one query over the input tables. It can declare dependencies
on other queries with a `-- uses: ...` line. It can also inline another file as a macro with
`<file name>{<argument>}`, where the argument replaces that file's `$arg` placeholder.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _load_sql_files()


def build_definition_query(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as CTEs."""
    deps, pending = {}, [name]
    while pending:
        current = pending.pop()
        deps[current] = re.findall(
            r"\w+",
            " ".join(
                re.findall(r"^-- uses:(.*)", _load_sql_files()[current], re.MULTILINE)
            ),
        )
        pending += [dep for dep in deps[current] if dep not in deps]
    ctes = ",\n".join(
        f"{cte} AS (\n{_expand_sql(cte)}\n)"
        for cte in TopologicalSorter(deps).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _expand_sql(name: str) -> str:
    sql = re.sub(r"^--.*\n", "", _load_sql_files()[name], flags=re.MULTILINE).strip()
    return re.sub(
        r"([a-z_]{4,})\{([^{}]+)\}",
        lambda match: f"({_expand_sql(match[1]).replace('$arg', match[2])})",
        sql,
    )


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
