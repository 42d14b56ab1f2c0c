"""Reference SQL for each job's output, stored as `<job>.sql` next to the job's code.

The queries are straightforward DuckDB SQL, using recursion and range joins where the jobs use window functions
and pre-aggregation, so the tests compare two independent implementations. `${name}` includes another file.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Return a job's SQL with all includes expanded. It expects views named after the input tables."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            include_name: load_sql(include_name)
            for include_name in template.get_identifiers()
        }
    )
