"""Reference SQL (DuckDB dialect) for each query, used as documentation and in tests.

Statements live in the `sql` folder next to their query's code and reference the tables of a data
folder by name. `{{other}}` expands to the statement or table with that name, and
`{{other input=table}}` also binds `{{input}}` to `table` within that statement.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return name in _find_sql_files()


def render_statement(name: str, **inputs: str) -> str:
    """Return the named SQL statement with its placeholders expanded recursively."""

    def resolve_placeholder(placeholder: re.Match) -> str:
        relation, *bindings = placeholder[1].split()
        relation = inputs.get(relation, relation)
        if not has_statement(relation):
            return relation
        return f"(\n{render_statement(relation, **dict(binding.split('=') for binding in bindings))})"

    return re.sub(
        r"\{\{([\w =]+)\}\}",
        resolve_placeholder,
        _find_sql_files()[name].read_text(encoding="utf-8"),
    )
