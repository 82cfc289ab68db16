"""Load the reference SQL implementations of the queries, written in DuckDB's dialect.

The statements live in each package's `sql/` folder and share no logic with its code, so the tests use
them as an independent check. A statement declares its dependencies in a `-- uses: a, b` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def find_statement_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_statement(name: str) -> str:
    """Load the named statement with its dependencies resolved, ready to run against the input tables."""
    return with_dependencies(find_statement_files()[name].read_text("utf-8"))


def with_dependencies(statement: str) -> str:
    """Return `statement` with its direct and transitive dependencies prepended as common table expressions."""
    files, ctes = find_statement_files(), {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", ",".join(_USES_PATTERN.findall(sql))):
            if name not in ctes:
                dependency_sql = files[name].read_text("utf-8")
                collect_dependencies(dependency_sql)
                ctes[name] = f"{name} AS (\n{dependency_sql})"

    collect_dependencies(statement)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )
