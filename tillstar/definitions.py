"""Reference SQL definitions of the query results.

Each package's `sql` folder defines its expected results in plain DuckDB SQL, written for clarity
rather than scale. The tests validate the Spark jobs against these definitions.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Return a self-contained SELECT over the raw tables, the ledger and the landing archive."""
    return expand_definitions(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_definitions(sql: str) -> str:
    """Replace each `{name}` placeholder with the named definition as a subquery."""
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_definition(match[1])})", sql
    )
