"""Reference SQL definitions of the queries.

Each package stores them in its ``sql`` directory, in the DuckDB dialect. They are written for clarity
rather than scale, and the tests validate the Spark queries against them. A ``${name}`` placeholder
expands to the named definition as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_ROOT = Path(__file__).parent


def load_sql_definition(name: str, *extra_roots: Path) -> str:
    """Load the SQL definition ``name`` from the library or ``extra_roots`` and expand its placeholders."""
    paths = [
        path
        for root in (PACKAGE_ROOT, *extra_roots)
        for path in root.glob(f"*/sql/{name}.sql")
    ]
    if len(paths) != 1:
        raise LookupError(
            f"Expected one SQL definition named {name}, found {len(paths)}."
        )
    template = paths[0].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_sql_definition(match[1], *extra_roots)})",
        template,
    )
