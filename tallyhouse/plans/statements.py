"""Load the queries' reference SQL for execution against views named after the input tables.

A file can declare dependencies on other files with a ``-- uses: first, second`` comment line.
The ``:space`` placeholder expands to a string of all whitespace characters.
"""

import re
from functools import cache
from pathlib import Path

from tallyhouse.functions.text import WHITE_SPACE

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_WHITESPACE_SQL = (
    "(" + " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE) + ")"
)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def has_statement(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return name in _load_sql_files()


def load_statement(name: str) -> str:
    """Load the named SQL file as a single self-contained statement."""
    return inline_dependencies(_load_sql_files()[name])


def inline_dependencies(sql: str) -> str:
    """Prepend a statement's dependencies as common table expressions and expand ``:space``."""
    ctes: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for line in _USES_PATTERN.findall(statement):
            for name in line.split(", "):
                collect_dependencies(_load_sql_files()[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{_load_sql_files()[name]})"

    collect_dependencies(sql)
    full_sql = (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql})"
        if ctes
        else sql
    )
    return full_sql.replace(":space", _WHITESPACE_SQL)
