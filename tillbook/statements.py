"""Reference SQL for validating query results on another engine.

The statements are stored in the ``sql`` folder next to their queries. They are written for DuckDB
and read views named after the input tables. ``${name}`` expands to another statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_SUBQUERY_PATTERN = re.compile(r"\$\{(\w+)\}")


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def statement(name: str) -> str:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return _SUBQUERY_PATTERN.sub(lambda match: f"(\n{statement(match[1])})", sql)
