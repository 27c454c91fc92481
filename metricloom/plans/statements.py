"""Reference SQL that defines each query's expected result, in the DuckDB dialect.

The statements favour clarity over speed and share no code with the Spark plans, which makes them an
independent check. A ``$name`` placeholder expands to the contents of ``fragments/name.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

_FRAGMENTS_DIR = Path(__file__).with_name("fragments")


def load_query_sql(query: Callable) -> str | None:
    """Load and expand ``<query name>.sql`` from the query's directory, or return None if the file is missing."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        expand_sql_fragments(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def expand_sql_fragments(sql: str) -> str:
    """Recursively replace ``$name`` placeholders with their SQL fragments."""
    template = Template(sql)
    fragments = {
        name: (_FRAGMENTS_DIR / f"{name}.sql").read_text(encoding="utf-8")
        for name in template.get_identifiers()
    }
    return template.safe_substitute(
        {name: expand_sql_fragments(text) for name, text in fragments.items()}
    )
