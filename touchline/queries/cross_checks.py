"""Load the DuckDB cross-check SQL stored next to the queries.

Statements reference input tables by name. A ``$other`` placeholder expands to ``other.sql`` as a subquery.
"""

from pathlib import Path
from string import Template


def duckdb_sql(name: str) -> str:
    """Return the DuckDB SQL for query ``name``, with all placeholders expanded recursively."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {
            dependency: f"(\n{duckdb_sql(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
