"""Reference SQL for the queries.

A query's reference SQL is the ``.sql`` file of the same name next to its module. It defines the expected result in
DuckDB's dialect, favoring clarity over scalability, using the input tables and the definitions in ``specs.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_reference_sql(query: Callable) -> str | None:
    """Return the query's reference SQL as a self-contained statement, or ``None`` if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_definitions(path.read_text()) if path.exists() else None


def with_definitions(sql: str) -> str:
    """Prepend the shared definitions to a query to form one self-contained statement."""
    return f"{Path(__file__).with_suffix('.sql').read_text()}SELECT * FROM (\n{sql}\n)"
