"""Reference DuckDB queries that define the jobs' expected output over views of the input tables.

The queries live in the ``sql`` directories next to the jobs, each named after what it computes.
Tests compare job results against them. A ``{{name}}`` placeholder inlines the named query.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    return list(_find_sql_files())


def sql(name: str) -> str:
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{sql(match[1])})", template)
