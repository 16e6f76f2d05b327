"""Reference SQL for DuckDB that specifies the expected result of each query.

Each spec is stored next to its query as `<name>.sql` and may use the subqueries in `shared.sql`.
Specs favor clarity over scalability, and the tests compare the query results against them.
"""

from pathlib import Path

_ROOT = Path(__file__).parent


def list_spec_names() -> list[str]:
    """Return the sorted names of all SQL specs."""
    return sorted(path.stem for path in _ROOT.glob("*/*.sql"))


def with_shared_subqueries(statement: str) -> str:
    """Prepend the shared subqueries so the statement only needs views named after input tables."""
    shared_sql = (_ROOT / "shared.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{statement})"


def load_spec_sql(name: str) -> str:
    """Load the named spec as a self-contained SQL statement."""
    (path,) = _ROOT.glob(f"*/{name}.sql")
    return with_shared_subqueries(path.read_text(encoding="utf-8"))
