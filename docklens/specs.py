"""Reference SQL for the queries, written for DuckDB with the time zone set to UTC.

Each package has one ``sql/<query>.sql`` per query next to its ``queries.py``. The statements favour
readability over scalability; the tests run them on the same tables and compare the results.
A ``$name`` placeholder expands to that SQL file, such as a shared fragment in ``docklens/sql``.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_sql_spec(name: str) -> bool:
    return name in _files()


def render_sql_spec(name: str) -> str:
    """Return the full SQL for a query, recursively expanding the fragments it references."""
    template = Template(_files()[name].read_text(encoding="utf-8").strip())
    return template.substitute(
        {part: render_sql_spec(part) for part in template.get_identifiers()}
    )
