"""DuckDB SQL reference implementations of the jobs, used by the tests to verify their results.

The queries live in the ``sql`` directories next to the jobs. They are deliberately naive, using
brute-force comparisons where the jobs use tiling, slicing and weighting.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_query(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _SQL_FILES


def load_sql_query(name: str) -> str:
    """Load a query over views named after the input tables, expanding ``{{other}}`` includes."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_query(match[1])})", sql
    )
