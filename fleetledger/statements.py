"""Loader for the reference ``.sql`` files stored alongside the jobs.

Each defines a job's result in plain DuckDB SQL over views named after the sources, without optimizing for scale. They
document the jobs precisely, and the tests compare job output against them. ``{{name}}`` expands to another file's SQL
in parentheses; in ``{{name | a | b}}`` the arguments replace that file's ``$1`` and ``$2`` placeholders.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def statement(name: str, *arguments: str) -> str:
    """Return the named SQL statement with placeholders substituted and includes expanded recursively."""
    sql = re.sub(
        r"\$(\d)",
        lambda match: f"({arguments[int(match[1]) - 1]})",
        _find_sql_files()[name].read_text("utf-8"),
    )
    return re.sub(
        r"\{\{(.+?)\}\}",
        lambda match: f"({statement(*map(str.strip, match[1].split('|')))})",
        sql,
    )
