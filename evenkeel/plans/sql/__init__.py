"""SQL (DuckDB dialect) stating what some jobs return.

Each file computes, over the project's tables registered as views under
their own names, the exact result of the jobs that name it.  Salted, split
and broadcast forms of a job share the SQL of the plain query.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def sql_text(name: str) -> str:
    """The SQL of ``<name>.sql`` in this folder."""
    return (_HERE / f"{name}.sql").read_text()
