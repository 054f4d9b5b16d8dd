"""DuckDB reference queries that define the expected job results.

Each ``.sql`` file sits next to the code it describes and favors clarity over scalability. Tests
compare job output against these queries. A file can include another as a subquery with ``{{name}}``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql(name: str) -> str | None:
    """Load the named query with its subqueries expanded, or return ``None`` if not found."""
    if name not in _find_sql_files():
        return None
    query = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", query)
