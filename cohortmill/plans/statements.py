"""Load the reference SQL files that are stored alongside the jobs and define their expected output."""

import re
from pathlib import Path

_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.parent.rglob("*.sql"))
}


def list_statement_names() -> list[str]:
    """Return the names of all SQL statements."""
    return list(_FILES)


def load_statement(name: str) -> str:
    """Load a DuckDB statement by name, recursively expanding each ``${other}`` reference into a subquery."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_statement(match[1])})",
        _FILES[name].read_text(),
    )
