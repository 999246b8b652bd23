"""DuckDB SQL reference implementations of the named queries, used by tests to verify results.

Each file contains one ``SELECT`` over the input tables. A ``-- uses: a, b`` line includes other
files as CTEs of the same name, and ``a=b`` substitutes file ``b`` for ``a`` throughout the query.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether a query has reference SQL. Model-based and approximate queries do not."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement from a file and its transitive dependencies."""
    ctes: dict[str, str] = {}

    def add_cte(entry: str) -> None:
        alias, _, file_stem = entry.partition("=")
        if alias in ctes:
            return
        sql = (
            files(__name__)
            .joinpath(f"{file_stem or alias}.sql")
            .read_text(encoding="utf-8")
        )
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes[alias] = sql

    add_cte(name)
    cte_definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
