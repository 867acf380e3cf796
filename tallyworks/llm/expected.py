"""Brute-force DuckDB reference queries that define the expected output of the exact corpus jobs."""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def load_expected_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, recursively replacing ``${other}`` with the SQL in ``other.sql``."""
    query = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
    return re.sub(r"\$\{(\w+)\}", lambda match: load_expected_sql(match[1]), query)
